import pytest
from sentencepiece import SentencePieceProcessor

from linkwright.llm.pieces import tokenizer_file
from linkwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from linkwright.llm.token_counts import TokenCounter
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, add_conflicting_columns
from tests.support import to_multiset


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_edge_cases(
    spark, odd_docs, library, tmp_path, name
):
    path = tokenizer_file(name)
    encode = (
        library(name) if name.endswith(".json") else SentencePieceProcessor(str(path))
    ).encode
    counts_df = TokenCounter(spark, path, str(tmp_path)).count(
        add_conflicting_columns(odd_docs, "digest", "n_tokens", "tokenizer")
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    )


def test_cache_stores_distinct_misses_and_reuses_hits(spark, frame, tmp_path, any_size):
    counter = TokenCounter(spark, tokenizer_file(WORD_TOKENIZER), str(tmp_path))
    duplicates_df = frame(
        DOCS_SCHEMA,
        *[(n, "red fox") for n in range(3000)],
        (-1, " red\n\tfox  "),
        (-2, "owl")
    )
    assert to_multiset(counter.count(duplicates_df).select("n_tokens")) == {
        (2,): 3001,
        (1,): 1,
    }
    assert counter.entries().count() == 2
    counter.count(frame(DOCS_SCHEMA, (1, "owl"), (2, "a new text")))
    assert to_multiset(counter.entries().select("n_tokens")) == to_multiset(
        zip([1, 2, 3])
    )

    cache_files = set(tmp_path.rglob("*"))
    new_counter = TokenCounter(spark, tokenizer_file(WORD_TOKENIZER), str(tmp_path))
    assert new_counter.count(frame(DOCS_SCHEMA, (7, "red  fox"))).collect() == [
        (7, 8, 2)
    ]
    assert (
        new_counter.count(frame(DOCS_SCHEMA)).collect() == []
        and set(tmp_path.rglob("*")) == cache_files
    )


def test_shared_cache_isolates_entries_by_tokenizer(spark, frame, tmp_path):
    counters = [
        TokenCounter(spark, tokenizer_file(name), str(tmp_path))
        for name in (WORD_TOKENIZER, BYTE_TOKENIZER)
    ]
    assert counters[0].count(frame(DOCS_SCHEMA)).collect() == []
    assert [
        counter.count(frame(DOCS_SCHEMA, (1, "2000"))).first().n_tokens
        for counter in counters
    ] == [4, 1]
