"""Simple-8b encoding of token ids, with escaped values and independently decodable blocks.

See Anh and Moffat, "Index compression using 64-bit words" (2010). The top 4 bits of a word select how many
values are packed into the other 60. One large id would widen every slot in its word, so ids are encoded as
id + 1 if that fits in `escape_bits`, and otherwise encoded as 0 and stored separately. Each block starts on
a word boundary and records its word and escape offsets, so any range of blocks can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_SIZE = 480

# Values per word and bits per value, indexed by selector.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# Zero-width selectors encode a run of this value, which is the code for id 0.
_RUN_VALUE = 1


@dataclass(frozen=True, eq=False)
class PackedIds:
    """A packed sequence of `count` ids. Block `i` starts at `word_offsets[i]` and `escape_offsets[i]`."""

    count: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def unpack(self, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
        """Decode the ids in a range of blocks (all by default), vectorized over words with the same selector."""
        end_block = len(self.word_offsets) - 1 if end_block is None else end_block
        words = self.words[
            self.word_offsets[first_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> 60).astype(np.uint8)
        counts = _SELECTOR_COUNTS[selectors]
        starts = np.cumsum(counts) - counts
        codes = np.full(counts.sum(), _RUN_VALUE, np.uint32)
        for word_indices, count, width in _group_by_selector(selectors):
            payloads = words[word_indices]
            positions = starts[word_indices]
            for slot in range(count):
                codes[slot:][positions] = payloads >> (slot * width) & (
                    (1 << width) - 1
                )
        ids = codes - 1
        ids[codes == 0] = self.escapes[
            self.escape_offsets[first_block] : self.escape_offsets[end_block]
        ]
        return ids[: self.count - first_block * BLOCK_SIZE]


def pack(ids: np.ndarray, escape_bits: int = 15) -> PackedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word. Vectorized across blocks."""
    padded = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_SIZE))
    escape_indices = np.flatnonzero(padded >= (1 << escape_bits) - 1)
    codes = padded + 1
    codes[escape_indices] = 0

    densest_selectors = _find_densest_selectors(codes.reshape(-1, BLOCK_SIZE)).ravel()
    block_offsets = np.arange(0, len(codes) + 1, BLOCK_SIZE)
    is_word_start = np.zeros(len(codes) + 1, bool)
    positions = block_offsets[:-1]
    is_word_start[block_offsets] = True
    while len(positions):
        positions = positions + _SELECTOR_COUNTS[densest_selectors[positions]]
        positions = positions[~is_word_start[positions]]
        is_word_start[positions] = True

    starts = np.flatnonzero(is_word_start[:-1])
    selectors = densest_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for word_indices, count, width in _group_by_selector(selectors):
        payloads = words[word_indices]
        positions = starts[word_indices]
        for slot in range(count):
            payloads |= codes[slot:][positions].astype(np.uint64) << (slot * width)
        words[word_indices] = payloads
    return PackedIds(
        len(ids),
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
        words,
        padded[escape_indices],
    )


def _find_densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Find the selector that packs the most values from each position without crossing a block boundary.

    If a selector fits, so does every selector with fewer values, so it is enough to count those that fit.
    """
    selectors = np.full(blocks.shape, len(_SELECTOR_COUNTS) - 1, np.uint8)
    # Sliding maximum over the `window_size` values starting at each position.
    window_max, window_size = blocks, 1
    for count, width in zip(
        _SELECTOR_COUNTS[-2::-1].tolist(), _SELECTOR_BIT_WIDTHS[-2::-1].tolist()
    ):
        if width == 0:
            window_max, window_size = blocks != _RUN_VALUE, 1
        while window_size < count:
            step = min(window_size, count - window_size)
            window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
            window_size = window_size + step
        fits = window_max < 1 << width
        if not fits.any():
            break
        selectors[:, : BLOCK_SIZE - count + 1] -= fits
    return selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, values per word, bit width) for each selector in use with a nonzero width."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(_SELECTOR_COUNTS)) * _SELECTOR_BIT_WIDTHS
    )
    return [
        (
            np.flatnonzero(selectors == selector),
            int(_SELECTOR_COUNTS[selector]),
            int(_SELECTOR_BIT_WIDTHS[selector]),
        )
        for selector in used_selectors.tolist()
    ]
