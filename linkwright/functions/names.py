"""Expressions that compute signatures (blocking keys) for fuzzy matching of organisation names.

A signature is a 64-bit hash whose lowest bits encode its match kind.
"""

import unicodedata
from enum import IntEnum


class MatchKind(IntEnum):
    """The type of match between two names that share a signature, ordered from strongest to weakest."""

    NAME = 0
    WORDS = 1
    LETTERS = 2
    WORDS_BUT_A_TYPO = 3
    WORD_PAIR = 4


_KIND_BITS = 3
_WORD_PARTS = 5

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def words(name: str) -> str:
    """Split the name into lowercase alphanumeric words with accents removed."""
    folded = f"translate(lower({name}), '{''.join(_BASE_LETTERS)}', '{''.join(_BASE_LETTERS.values())}')"
    normalised = rf"if(length({name}) = octet_length({name}), lower({name}), regexp_replace({folded}, r'\p{{M}}', ''))"
    return rf"regexp_extract_all({normalised}, r'[\p{{L}}\p{{N}}]++', 0)"


def word_set_hash(name_words: str) -> str:
    """XOR the hashes of the distinct words, so one word can be replaced without rehashing the rest."""
    return f"aggregate(array_distinct({name_words}), 0L, (bag, word) -> bag ^ xxhash64(word))"


def signature(kind: MatchKind, value_hash: str) -> str:
    return f"(shiftleft({value_hash}, {_KIND_BITS}) | {kind})"


def signature_kind(signature_expr: str) -> str:
    return f"int({signature_expr} & {2**_KIND_BITS - 1})"


def fuzzy_signatures(name_words: str, set_hash: str) -> str:
    """Build the distinct signatures of kind `LETTERS` and weaker from one or more words and their `word_set_hash`.

    Two words that differ by one typo are identical outside one of a few overlapping parts of the shorter word.
    Each word is hashed with each part omitted in turn, once as the shorter word and once as the longer, so the
    cost is linear in its length.
    """
    letters_sig = signature(
        MatchKind.LETTERS, f"xxhash64(array_join({name_words}, ''))"
    )
    shorter_len = f"(length(word) - turn DIV {_WORD_PARTS})"
    part_index = f"(turn % {_WORD_PARTS})"
    prefix = f"left(word, int({shorter_len} * {part_index} DIV {_WORD_PARTS}))"
    suffix = f"right(word, int({shorter_len} - 1 - {shorter_len} * ({part_index} + 1) DIV {_WORD_PARTS}))"
    typo_sig = signature(
        MatchKind.WORDS_BUT_A_TYPO,
        f"{set_hash} ^ xxhash64(word) ^ xxhash64({shorter_len}, {prefix}, {suffix})",
    )
    typo_sigs = f"flatten(transform({name_words}, word -> transform(sequence(0, {2 * _WORD_PARTS - 1}), turn -> {typo_sig})))"
    pair_sig = signature(MatchKind.WORD_PAIR, f"xxhash64({name_words}[before] || word)")
    return f"""array_distinct(
        array({letters_sig}) || {typo_sigs}
        || transform(slice({name_words}, 2, size({name_words})), (word, before) -> {pair_sig}))"""
