import hashlib
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from linkwright.llm import queries
from tests.llm.corpus import (
    LANGUAGES,
    OUT_OF_DISTRIBUTION_TEXTS,
    mutate_text,
    junk,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_corpus(folder, docs_df, labels_df):
    docs_df.coalesce(2).write.parquet(str(folder / "documents.parquet"))
    labels_df.coalesce(1).write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_affects_only_its_target_documents(
    spark, frame, staging, library, tmp_path
):
    rng = Random(0)
    clean = [
        (n, prose(rng, 200, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*LANGUAGES] * 40, 100)
    ]
    low_quality = [(n, junk(rng, 100), "en", "s0") for n in range(300, 340)]
    near_duplicates = [
        (n + 300, mutate_text(rng, text, n % 2), *rest) for n, text, *rest in clean[:20]
    ]
    multilingual = [(500, " ".join(prose(rng, 300, lang) for lang in LANGUAGES))]
    out_of_distribution = list(enumerate(OUT_OF_DISTRIBUTION_TEXTS, 600))
    rows = [
        *clean,
        *low_quality,
        *near_duplicates,
        clean[-1],
        *[
            (*row, None, None)
            for row in (*multilingual, *out_of_distribution, *make_edge_case_rows())
        ],
    ]
    labels_df = frame(
        "doc_id bigint, quality int",
        *[
            (row[0], int(row not in low_quality))
            for row in (*clean, *near_duplicates, *low_quality)
        ],
    )
    docs_df = add_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *rows),
        "score",
        "statistics",
        "copies",
        "ids",
        "quality",
        "component_id",
    )
    folder = write_corpus(tmp_path, docs_df, labels_df)
    columns = docs_df.columns
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = staging.keep(stage(spark, docs_df, folder))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    def get_ids(*groups):
        return {row[0] for group in groups for row in group}

    assert get_ids(clean, near_duplicates, multilingual) <= set(
        id_counts["language_id"]
    )
    assert not {0, 1, 4, *get_ids(out_of_distribution)} & set(id_counts["language_id"])
    assert get_ids(clean, near_duplicates, low_quality) & set(
        id_counts["quality_classifier"]
    ) == get_ids(clean, near_duplicates)
    assert get_ids(clean, near_duplicates) & set(id_counts["near_dedup"]) == get_ids(
        clean
    ) and set(id_counts["near_dedup"].values()) == {1}
    assert (
        max(id_counts["source_mix"].values()) == 2
        and id_counts["bpe_encoding"] == id_counts["source_mix"]
    )
    text_by_id = {row[0]: row[1] for row in rows}
    assert all(
        row.ids == library(queries.WORD_TOKENIZER).encode(text_by_id[row.doc_id]).ids
        for row in docs_df.collect()
    )


def test_pipeline_returns_empty_result_for_empty_input(spark, frame, tmp_path):
    folder = write_corpus(
        tmp_path, frame(DOCUMENTS_SCHEMA), frame("doc_id bigint, quality int")
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "source", "n_tokens", "ids", "decoded_sha256"],
        [],
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.source_mix,
            "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
        ),
        (
            queries.packed_tokens,
            "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
        ),
        (
            queries.near_duplicates,
            "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
        ),
        (
            queries.token_counts,
            "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
        ),
    ],
)
def test_query_returns_one_row_per_document(spark, data_root, query, columns):
    result_df = query(spark, str(data_root / "sf0.001"))
    docs_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    assert result_df.schema.simpleString().startswith(f"struct<{columns}")
    assert to_multiset(result_df.select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_bpe_round_trip_hashes_match_reference_tokenizer(spark, data_root, library):
    tokenizer = library(queries.WORD_TOKENIZER)

    def compute_expected_row(row):
        token_ids = tokenizer.encode(row.text).ids
        texts = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        return (
            row.doc_id,
            len(token_ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).collect()
    assert to_multiset(
        queries.bpe_round_trip(spark, str(data_root / "sf0.001"))
    ) == to_multiset(map(compute_expected_row, docs))
