"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
return input rows unchanged, including any extra columns. Empty input produces empty output. Long texts are
never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from linkwright.llm.bpe import BpeTokenizer, build_lexicon
from linkwright.llm.language import fit_language_model
from linkwright.llm.mixing import apply_mix, plan_mix, assign_round_robin_weights
from linkwright.llm.near_duplicates import drop_near_duplicates
from linkwright.llm.pieces import tokenizer_file
from linkwright.llm.quality_classifier import fit_quality_model, with_statistics
from linkwright.llm.queries import MIX_VOLUME, SOURCE_WEIGHTS, WORD_TOKENIZER
from linkwright.operators.joins import prefilter_by_keys
from linkwright.sources.tables import ParquetTables
from linkwright.storage.staging import Staging


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are mostly outside the corpus's languages. Ties are kept.

    The model is trained on the documents' `lang` column. A null `lang` only excludes a row from training.
    Mixed-language texts, such as those with foreign boilerplate, are allowed. Duplicate rows are kept or
    dropped together.
    """
    return fit_language_model(docs).keep_known(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no words, or are classified as low quality.

    The classifier is trained on the `labels` table in `sf_dir`. Ties are kept, so without labels every text
    with at least one word passes. Duplicate rows are kept or dropped together.
    """
    labels = ParquetTables(spark, sf_dir)["labels"]
    examples = prefilter_by_keys(docs.select("doc_id", "text"), labels.select("doc_id"))
    return fit_quality_model(with_statistics(examples), labels).keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the one with the smallest id.

    Duplicate rows are kept once and rows without an id are dropped. Null and empty texts never count as
    near-duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights, targeting 150% of the input word count.

    Null is treated as a separate source. Texts without words are dropped, and rows with the same id and
    source are sampled together.
    """
    return apply_mix(
        docs,
        plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates.

    Returns `doc_id`, `source`, `n_tokens`, `ids` and the SHA-256 of the decoded text. A null or empty text
    has no token ids.
    """
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    return (
        BpeTokenizer(spark, tokenizer, build_lexicon(docs, tokenizer))
        .round_trip(docs)
        .selectExpr(
            "doc_id",
            "source",
            "bigint(size(ids)) AS n_tokens",
            "ids",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, staging each result as Parquet in the shared folder."""
    docs = ParquetTables(spark, sf_dir).on_all_cores("documents")
    with Staging(spark) as staging:
        for _, stage in STAGES[:-1]:
            docs = staging.keep(stage(spark, docs, sf_dir))
        return Staging(spark).keep(STAGES[-1][1](spark, docs, sf_dir))
