"""Queries that run each operator on the `documents`, `labels` and `embeddings` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from linkwright.llm.bpe import BpeTokenizer, build_lexicon
from linkwright.llm.language import fit_language_model
from linkwright.llm.licenses import scan_licenses
from linkwright.llm.minhash import SimilaritySettings
from linkwright.llm.mixing import plan_mix, assign_round_robin_weights
from linkwright.llm.near_duplicates import find_duplicate_groups
from linkwright.llm.neighbours import build_index
from linkwright.llm.pieces import tokenizer_file
from linkwright.llm.quality_classifier import fit_quality_model, with_statistics
from linkwright.llm.quality_rules import apply_rules
from linkwright.llm.token_counts import TokenCounter
from linkwright.llm.token_files import read_tokens, write_tokens
from linkwright.sources.tables import ParquetTables
from linkwright.storage.staging import Staging, new_staging_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
CONTEXT_TOKENS = 2048

TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS run
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark documents as `kept` if they pass the length, repetition and prose rules."""
    base_failed_expr = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return apply_rules(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed_expr} AS base_failed",
        f"passed AND NOT ({base_failed_expr}) AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with a third of the documents held out, then score every document."""
    holdout_expr = _in_fold(1, of=3)
    features_df = Staging(spark).keep(
        with_statistics(_read_documents(spark, data_dir)).select("doc_id", "statistics")
    )
    model = fit_quality_model(
        features_df,
        ParquetTables(spark, data_dir)["labels"].filter(f"NOT {holdout_expr}"),
    )
    return model.score(features_df).selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix targeting 150% of the corpus word count, with at most two copies of each document."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find the top 20 other embeddings by inner product."""
    embeddings_df = ParquetTables(spark, data_dir)["embeddings"]
    return build_index(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all licenses detected in it."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "license",
        "coverage",
        "size(notices) AS n_notices",
        "array_join(array_distinct(notices.license), ',') AS licenses",
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_dir = new_staging_path(spark, "tokens")
    write_tokens(
        ParquetTables(spark, data_dir)["documents"],
        tokenizer_file(BYTE_TOKENIZER),
        output_dir,
        end_id=0,
    )
    return read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "ids_crc32"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural classifier with a quarter of the documents held out, then predict every document's language."""
    docs = _read_documents(spark, data_dir)
    holdout_expr = _in_fold(2, of=4)
    predictions_df = fit_language_model(docs.filter(f"NOT {holdout_expr}")).identify(
        docs
    )
    return predictions_df.selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles, and mark the first of each group as `kept`."""
    groups_df = find_duplicate_groups(
        _read_documents(spark, data_dir), SimilaritySettings(percent=85)
    )
    return groups_df.selectExpr("*", "doc_id = component_id AS kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    return (
        BpeTokenizer(spark, tokenizer_path, build_lexicon(docs, tokenizer_path))
        .round_trip(docs)
        .selectExpr(
            "doc_id",
            "bigint(size(ids)) AS n_tokens",
            "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, starting from an empty cache, and flag documents that exceed the context window."""
    counter = TokenCounter(
        spark, tokenizer_file(WORD_TOKENIZER), new_staging_path(spark, "token-counts")
    )
    return counter.count(_read_documents(spark, data_dir)).selectExpr(
        "*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir).on_all_cores("documents")


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(string(doc_id)) % {of} = {fold})"
