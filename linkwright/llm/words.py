"""Word splitting and hashing, with one word definition for both Spark expressions and UTF-8 byte batches."""

import numpy as np
import xxhash

from linkwright.llm.ragged import Ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be this by are at from have not
    der die und in den von zu das mit sich auf des für ist im nicht dem eine ein als
    de la le et les des en un du une que est pour qui dans au par sur pas avec
    de la que el en y los se del las por un con una no para su es al lo
    """.split())


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    return (data >= ord("A")) & (data <= ord("Z"))


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(
        texts.values | (is_ascii_upper(texts.values).view(np.uint8) << 5), texts.offsets
    )


def word_hashes(texts: Ragged) -> Ragged:
    """Return the `hash_word` value of every word in each text, in order."""
    non_space = ~is_space(texts.values)
    is_start = non_space.copy()
    is_start[1:] &= ~non_space[:-1]
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_start[text_starts] = non_space[text_starts]

    word_bytes = texts.values[non_space]
    words = (
        Ragged(
            word_bytes, np.append(np.flatnonzero(is_start[non_space]), len(word_bytes))
        )
        .as_binaries()
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return Ragged.of_lengths(hashes[words.indices.to_numpy()], texts.count(is_start))


def hash_word(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode())


def shingle_hashes(words: Ragged, shingle_size: int) -> Ragged:
    """Return a 64-bit hash of every shingle of `shingle_size` words in each text.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    word_counts = words.lengths
    remaining = np.repeat(words.offsets[1:], word_counts) - np.arange(len(words.values))
    hashes = words.values.copy()
    for step in range(1, shingle_size):
        extended_hashes = _mix_bits(hashes[:-step]) + words.values[step:]
        np.copyto(hashes[:-step], extended_hashes, where=remaining[:-step] > step)
    is_shingle_start = remaining >= shingle_size
    is_shingle_start[words.offsets[:-1][word_counts > 0]] = True
    return Ragged.of_lengths(
        hashes[is_shingle_start],
        np.maximum(word_counts - shingle_size + 1, word_counts > 0),
    )


def _mix_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that shingle hashes depend on word order."""
    return (hashes ^ (hashes >> 29)) * np.uint64(0x9E3779B97F4A7C15)
