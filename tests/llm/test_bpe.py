import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from linkwright.llm.bpe import BpeTokenizer, Vocabulary, build_lexicon
from linkwright.llm.pieces import LibraryTokenizer, CachedPieceEncoder, tokenizer_file
from linkwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from linkwright.llm.ragged import Ragged
from linkwright.llm.transducer import Lexicon, compile_lexicon
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


def make_random_texts(count):
    random = Random(0)
    fragments = [
        *sorted(set("".join(filter(None, EDGE_CASE_TEXTS)))),
        *" " * 15,
        *"\n\n''",
        "<|endoftext|>",
        "the",
        "ll",
        "é",
    ]
    return [
        "".join(random.choices(fragments, k=random.randrange(25))) for _ in range(count)
    ]


def look_up(lexicon, words):
    found_mask, ids = lexicon.look_up(Ragged.of_texts(pa.array(words, pa.binary())))
    return dict(
        zip(
            np.array(words, object)[found_mask],
            map(tuple, ids.as_lists().to_pylist()),
            strict=True,
        )
    )


def test_memory_mapped_lexicon_matches_exactly_the_compiled_words(tmp_path):
    random = Random(1)
    words = sorted(
        {
            bytes(random.choices(b"ab\x00\xff", k=random.randrange(7)))
            for _ in range(2000)
        }
    )
    entries = {
        word: tuple(random.choices(range(3), k=random.randrange(4)))
        for word in words[::2]
    }
    compile_lexicon(entries.items()).tofile(tmp_path / "lexicon")
    assert look_up(Lexicon.mapped(tmp_path / "lexicon"), words) == entries
    assert look_up(Lexicon(compile_lexicon([])), words) == {}


def test_common_suffixes_share_states():
    stems = {b"b": 1, b"k": 2, b"s": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    entries = {
        stem + suffix: (stem_id, suffix_id)
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    lexicon = Lexicon(compile_lexicon(entries.items()))
    # Expected states: the initial state; one each after a stem, "i", "in", "e" and a full word; and the final state.
    assert lexicon.states == 7 and look_up(lexicon, list(entries)) == entries


@PARAMETRIZE_TOKENIZERS
def test_splitting_into_pieces_preserves_token_ids(name, library):
    texts = make_random_texts(20_000)
    tokenizer = LibraryTokenizer(tokenizer_file(name).read_text())
    ids = [
        row
        for batch in (texts[:10_000], texts[10_000:])
        for row in tokenizer.encode(pa.array(batch)).rows()
    ]
    assert [row.tolist() for row in ids] == [
        encoding.ids for encoding in library(name).encode_batch(texts)
    ]


@PARAMETRIZE_TOKENIZERS
def test_long_words_match_reference_with_bounded_merge_passes(
    name, library, monkeypatch
):
    random = Random(2)
    vocabulary = Vocabulary(tokenizer_file(name).read_text())
    alphabets = ("etaoinshrdlu", "a", "ab", "!.-", "的一是不了人")
    lengths = (3, 256, 257, 20_000)
    words = [
        "".join(random.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]
    passes, original_rank_at = [], vocabulary._rank_at
    monkeypatch.setattr(
        vocabulary,
        "_rank_at",
        lambda *args: passes.append(1) or original_rank_at(*args),
    )
    merged = vocabulary.merge(Ragged.of_texts(pa.array(words)))
    assert merged.as_lists().to_pylist() == [
        encoding.ids for encoding in library(name).encode_batch(words)
    ]
    assert len(passes) <= 257


def test_full_cache_recomputes_uncached_pieces():
    def encode_as_lengths(pieces):
        cache_misses.extend(pieces)
        return Ragged.of_lists([[len(piece)] for piece in pieces])

    cache_misses = []
    encoder = CachedPieceEncoder(max_bytes=25)
    for text, lengths in (
        ("a bb bb", [1, 3, 3]),
        ("a ccc", [1, 4]),
        ("a ccc bb", [1, 4, 3]),
    ):
        assert (
            encoder.encode(pa.array([text]), encode_as_lengths).values.tolist()
            == lengths
        )
    assert cache_misses == ["a", " bb", " ccc", " ccc"]


@PARAMETRIZE_TOKENIZERS
@pytest.mark.parametrize("lexicon_size", [0, 1000])
def test_round_trip_matches_reference_tokenizer(
    spark, frame, odd_docs, library, tmp_path, name, lexicon_size
):
    random_rows = list(enumerate(make_random_texts(2000), 100))
    docs = add_conflicting_columns(
        odd_docs.union(frame(DOCS_SCHEMA, *random_rows)).coalesce(3), "ids", "decoded"
    )
    path = tokenizer_file(name)
    round_trip_df = BpeTokenizer(
        spark, path, build_lexicon(docs, path, lexicon_size, str(tmp_path / "a folder"))
    ).round_trip(docs)
    rows = round_trip_df.toArrow().to_pylist()
    assert to_multiset((row["doc_id"], row["text"]) for row in rows) == to_multiset(
        [*make_edge_case_rows(), *random_rows]
    )
    for row in rows:
        assert (
            row["ids"]
            == library(name).encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == library(name).decode(
            row["ids"], skip_special_tokens=False
        )


@PARAMETRIZE_TOKENIZERS
def test_encode_and_decode_work_independently(spark, frame, library, name):
    bpe = BpeTokenizer(
        spark,
        tokenizer_file(name),
        build_lexicon(frame(DOCS_SCHEMA), tokenizer_file(name)),
    )
    encoded_df = bpe.encode(frame(DOCS_SCHEMA, (1, "Grüße, world")))
    assert encoded_df.first().ids == library(name).encode(
        "Grüße, world"
    ).ids and "Exchange" not in get_physical_plan(encoded_df)
    input_ids = [None, [], [127, 64], [64, None, 99_999, 65]]
    expected = [
        library(name).decode(
            [token_id for token_id in ids or [] if token_id], skip_special_tokens=False
        )
        for ids in input_ids
    ]
    assert [
        row.decoded
        for row in bpe.decode(frame("ids array<int>", *zip(input_ids))).collect()
    ] == expected
    assert bpe.round_trip(frame(DOCS_SCHEMA)).collect() == []


def test_unsupported_tokenizer_skips_splitting_and_fails_to_compile():
    spec = json.loads(tokenizer_file(BYTE_TOKENIZER).read_text())
    tokenizer_json = json.dumps(
        spec
        | {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "a b"},
                "content": "!",
            }
        }
    )
    assert LibraryTokenizer(tokenizer_json).encode(
        pa.array(["a b"])
    ).values.tolist() == [0]
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        Vocabulary(tokenizer_json)
