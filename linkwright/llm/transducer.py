"""A lexicon mapping words to token id sequences, stored as a minimal acyclic transducer in one flat array.

See Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers" (2001). Common output
prefixes are pushed towards the root, which lets words with a common suffix share states. The array contains
no pointers, so it can be memory-mapped from a file and shared by all workers on a host.
"""

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np

from linkwright.llm.ragged import Ragged

LEXICON_DTYPE = np.dtype("<i8")

# An arc's label is either a byte or the end-of-word marker, which leads to the single final state.
_END_LABEL = 256
_NUM_LABELS = 257

TokenIds = tuple[int, ...]


def compile_lexicon(entries: Iterable[tuple[bytes, TokenIds]]) -> np.ndarray:
    """Compile (word, token ids) pairs into a flat transducer array. Words must be unique."""
    state_ids: dict[tuple, int] = {(): 0}
    # States on the previous word's path, as lists of (label, output, target) arcs. All other states are frozen.
    path: list[list[tuple[int, TokenIds, int]]] = [[]]

    def freeze_suffix(word: bytes, depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            output_prefix = commonprefix([output for _, output, _ in arcs])
            state = tuple(
                (label, output[len(output_prefix) :], target)
                for label, output, target in arcs
            )
            path[-1].append(
                (
                    word[len(path) - 1],
                    output_prefix,
                    state_ids.setdefault(state, len(state_ids)),
                )
            )

    previous_word = b""
    for word, ids in sorted(entries):
        freeze_suffix(previous_word, len(commonprefix([previous_word, word])))
        path.extend([] for _ in range(len(word) + 1 - len(path)))
        path[-1].append((_END_LABEL, ids, 0))
        previous_word = word
    freeze_suffix(previous_word, 0)
    root = state_ids.setdefault(tuple(path[0]), len(state_ids))

    arcs = sorted(
        (index * _NUM_LABELS + label, *rest)
        for state, index in state_ids.items()
        for label, *rest in state
    )
    keys, outputs, targets = zip(*arcs) if arcs else ((), (), ())
    ids = Ragged.of_lists(outputs)
    sections = ([root, len(arcs)], keys, targets, ids.offsets, ids.values)
    return np.concatenate([np.asarray(section, LEXICON_DTYPE) for section in sections])


class Lexicon:
    """Zero-copy reader for an array built by `compile_lexicon`."""

    def __init__(self, array: np.ndarray) -> None:
        self._root, n_arcs = array[:2]
        _, self._keys, self._targets, offsets, ids = np.split(
            np.asarray(array), np.cumsum([2, n_arcs, n_arcs, n_arcs + 1])
        )
        self._outputs = Ragged(ids, offsets)

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        return cls(np.memmap(path, LEXICON_DTYPE, "r"))

    @property
    def states(self) -> int:
        return int(self._root) + 1

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of the words found in the lexicon, and the token ids of those words.

        The traversal is vectorised across words and consumes one byte per step.
        """
        found = np.zeros(len(words), bool)
        lengths = words.lengths
        if not len(self._keys) or not len(words):
            return found, Ragged.of_lists([])
        labels = np.insert(words.values.astype(np.int16), words.offsets[1:], _END_LABEL)
        active = np.arange(len(words))
        states = np.full(len(words), self._root)
        steps = []
        while len(active):
            arc_keys = (
                states * _NUM_LABELS
                + labels[words.offsets[active] + active + len(steps)]
            )
            arcs = np.minimum(
                np.searchsorted(self._keys, arc_keys), len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == arc_keys
            at_end = lengths[active] == len(steps)
            found[active[has_arc & at_end]] = True
            steps.append((active, arcs))
            active = active[has_arc & ~at_end]
            states = self._targets[arcs[has_arc & ~at_end]]

        word_indices, arcs = map(np.concatenate, zip(*steps))
        paths = arcs[found[word_indices]][
            np.argsort(word_indices[found[word_indices]], kind="stable")
        ]
        ids = self._outputs.take(paths).joined(
            np.cumsum(np.append(0, lengths[found] + 1))
        )
        return found, Ragged(ids.values.astype(np.int32), ids.offsets)
