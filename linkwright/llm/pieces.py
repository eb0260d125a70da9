"""Tokenization that splits texts into pieces and encodes each distinct piece once.

Common BPE tokenizers never merge a word with the whitespace or punctuation that follows it. Splitting at
those boundaries leaves the token ids unchanged, and since most pieces are duplicates, few need encoding.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linkwright.llm.ragged import Ragged
from linkwright.llm.words import is_space

# Larger chunks have a higher share of duplicate pieces.
CHUNK_BYTES = 2 << 20
# Encode in batches because pieces use many times more memory as Python objects.
_PIECE_BATCH_SIZE = 8192

# The two tokenizer configurations for which `split_into_pieces` preserves token ids.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOSSLESS_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {**_BYTE_LEVEL, "use_regex": True},
}
_LOWERCASE_WORDS_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
}

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTE_MAP = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_UNSPLIT_TOKEN_PATTERN = re.compile(r"[\w<>|\[\]]+", re.ASCII)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def to_byte_level_text(data: bytes) -> str:
    """Convert bytes to their representation in a byte-level vocabulary."""
    return data.decode("latin-1").translate(_UNPRINTABLE_BYTE_MAP)


def supports_splitting(config: dict) -> bool:
    """Return whether a parsed tokenizer config produces the same ids for a whole text as for its pieces."""
    added_tokens_supported = all(
        _UNSPLIT_TOKEN_PATTERN.fullmatch(token["content"])
        and not any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in config["added_tokens"]
    )
    return added_tokens_supported and {
        key: config[key] for key in _LOSSLESS_CONFIG
    } in (_LOSSLESS_CONFIG, _LOWERCASE_WORDS_CONFIG)


def drops_whitespace(config: dict) -> bool:
    return supports_splitting(config) and config["normalizer"] is not None


def split_into_pieces(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces, and return it with each text's offset into that array."""
    data = texts.values
    # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    ends_non_space = data > 0x20
    ends_non_space[1:] &= data[:-1] != 0xC2
    ends_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_space[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Ragged(data, offsets).as_binaries(), np.searchsorted(offsets, texts.offsets)


class CachedPieceEncoder:
    """Encodes texts piece by piece, caching up to `max_bytes` of pieces with no eviction."""

    def __init__(self, max_bytes: int = 12 << 20) -> None:
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = Ragged.of_lists([])

    def encode(
        self, texts: pa.Array, encode_pieces: Callable[[list[str]], Ragged]
    ) -> Ragged:
        pieces, text_offsets = split_into_pieces(Ragged.of_texts(texts))
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_rows = np.full(len(dict_encoded.dictionary), -1)
        cache_rows[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)

        misses = dict_encoded.dictionary.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._ids) + np.arange(len(misses))
        batches = (
            misses[start : start + _PIECE_BATCH_SIZE]
            for start in range(0, len(misses), _PIECE_BATCH_SIZE)
        )
        ids = Ragged.stack(
            [self._ids, *(encode_pieces(to_string_list(batch)) for batch in batches)]
        )
        if self._pieces.nbytes + misses.nbytes <= self._max_bytes:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids
        return (
            ids.take(cache_rows)
            .take(dict_encoded.indices.to_numpy())
            .joined(text_offsets)
        )


def to_string_list(texts: pa.Array) -> list[str]:
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


class PreTokenizer:
    """Runs normalization and pre-tokenization for a tokenizer config that satisfies `supports_splitting`."""

    def __init__(self, config: dict) -> None:
        pipeline = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = pipeline.normalizer
        self._pre_tokenizer = pipeline.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def words(self, piece: str) -> list[str]:
        """Split a piece into the byte-level words passed to the model, keeping special tokens in place."""
        if word := self.plain_word(piece):
            return [word]
        words = []
        for i, part in enumerate(self._special.split(piece)):
            if i % 2:
                words.append(part)
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words.extend(
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
        return words

    def plain_word(self, piece: str) -> str | None:
        """Return the byte-level word for a run of Latin letters, or None for any other piece.

        Such a run is always a single word, so it can skip the expensive normalizer and pre-tokenizer.
        """
        if not _PLAIN_WORD_PATTERN.fullmatch(piece):
            return None
        return to_byte_level_text(
            (piece if self._normalizer is None else piece.lstrip().lower()).encode()
        )


class LibraryTokenizer:
    """Wraps a `tokenizers` tokenizer loaded from JSON. Does not add special tokens, truncate or pad."""

    def __init__(self, source: str) -> None:
        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(source)
        self._splitter = PreTokenizer(config) if supports_splitting(config) else None
        self._memo = CachedPieceEncoder()

    def encode(self, texts: pa.Array) -> Ragged:
        if self._splitter:
            return self._memo.encode(texts, self._encode_pieces)
        return Ragged.of_lists(
            [self._encode_text(text) for text in to_string_list(texts)]
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_pieces(self, pieces: list[str]) -> Ragged:
        tokenize = self._tokenizer.model.tokenize
        plain_word = self._splitter.plain_word
        return Ragged.of_lists(
            [
                (
                    [token.id for token in tokenize(word)]
                    if (word := plain_word(piece))
                    else self._encode_text(piece)
                )
                for piece in pieces
            ]
        )
