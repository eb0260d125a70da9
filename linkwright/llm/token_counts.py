"""Token counting with a cache keyed by text digest, so each distinct text is encoded only once."""

import hashlib
import json
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from linkwright.functions.expressions import let
from linkwright.llm.pieces import (
    CHUNK_BYTES,
    LibraryTokenizer,
    drops_whitespace,
    to_string_list,
)
from linkwright.llm.tasks import TEXT_EXPR, apply_text_udf, cache_per_worker
from linkwright.operators.frames import aggregate, create_literal_df
from linkwright.operators.joins import lookup, prefilter_by_keys
from linkwright.storage.location import Location
from linkwright.storage.staging import Staging

_CACHE_KEY = ["tokenizer", "digest"]
_CACHE_SCHEMA = "tokenizer binary, digest binary, n_tokens bigint"
# Most texts have no consecutive spaces, and checking for them is much cheaper than running the regex.
_COLLAPSE_WHITESPACE_EXPR = let(
    "flat",
    rf"regexp_replace({TEXT_EXPR}, r'[\x09-\x0D]', ' ')",
    "trim(if(contains(flat, '  '), regexp_replace(flat, '  +', ' '), flat))",
)
# A non-nullable join key stops Spark from inferring a null filter, which would compute the digest twice.
_DIGEST_EXPR = "coalesce(unhex(sha2(text, 256)), X'') AS digest"


class TokenCounter:
    """Counts tokens using a `tokenizers` (.json) or `sentencepiece` (.model) file.

    No special tokens are added, and texts are not truncated.

    `cache_dir` is an append-only Parquet cache of (`tokenizer`, `digest`, `n_tokens`). `tokenizer` is a hash of
    the file and its library version, so changing either invalidates the cache. `digest` is the SHA-256 of the
    text, with whitespace normalized if the tokenizer discards it anyway. Entries are independent of each other,
    so jobs can share the directory, and failed jobs or duplicate entries are harmless.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | Path, cache_dir: str
    ) -> None:
        source = Path(tokenizer_file).read_bytes()
        is_json = Path(tokenizer_file).suffix == ".json"
        library = tokenizers if is_json else sentencepiece
        self._version = hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + source
        ).hexdigest()[:32]
        ignores_whitespace = is_json and drops_whitespace(json.loads(source))
        self._normal_text = (
            _COLLAPSE_WHITESPACE_EXPR if ignores_whitespace else TEXT_EXPR
        )
        self._count = cache_per_worker(
            spark, source, _json_counter if is_json else _sentencepiece_counter
        )
        self._spark = spark
        self._folder = Location(spark, f"{cache_dir}/{self._version}")

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, adding any missing counts to the cache.

        Null text is treated as empty, and long texts are not truncated. Each input row produces one output
        row, even if its id is null or duplicated, and empty input gives empty output. Other columns are ignored.
        """
        texts_df = docs.selectExpr(
            "doc_id",
            f"bigint(octet_length({TEXT_EXPR})) AS n_bytes",
            f"{self._normal_text} AS text",
        )
        keyed_df = texts_df.selectExpr(
            "*", f"X'{self._version}' AS tokenizer", _DIGEST_EXPR
        )
        digests_df = Staging(self._spark).keep(keyed_df.drop("text"))
        with Staging(self._spark) as staging:
            uncached_df = (
                digests_df.select(*_CACHE_KEY)
                .distinct()
                .join(self.entries(), _CACHE_KEY, "left_anti")
            )
            misses_df, counts = staging.keep_counting(uncached_df.select("digest"))
            if counts["rows"]:
                self._append(
                    prefilter_by_keys(keyed_df.select("digest", "text"), misses_df),
                    misses_df,
                )
        cached_df = aggregate(
            prefilter_by_keys(self.entries(), digests_df.select("digest")),
            _CACHE_KEY,
            n_tokens="min(n_tokens)",
        )
        return lookup(digests_df, cached_df, _CACHE_KEY).select(
            "doc_id", "n_bytes", "n_tokens"
        )

    def entries(self) -> DataFrame:
        """Return the cache entries for this tokenizer."""
        if not self._folder.exists():
            return create_literal_df(self._spark, [], _CACHE_SCHEMA)
        return (
            self._spark.read.schema(_CACHE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._folder.uri)
        )

    def _append(self, texts_df: DataFrame, misses_df: DataFrame) -> None:
        # Deduplication also runs map-side, so a text with millions of duplicates is shuffled only once per task.
        deduped_df = texts_df.dropDuplicates(["digest"]).join(
            misses_df, "digest", "left_semi"
        )
        get_counter = self._count
        n_tokens = apply_text_udf(
            lambda chunk: get_counter()(chunk), "bigint", CHUNK_BYTES
        )
        entries_df = deduped_df.withColumn("n_tokens", n_tokens).selectExpr(
            f"X'{self._version}' AS tokenizer", "digest", "n_tokens"
        )
        entries_df.write.parquet(f"{self._folder.uri}/{uuid4().hex}")


def _json_counter(source: bytes) -> Callable[[pa.Array], pa.Array]:
    tokenizer = LibraryTokenizer(source.decode())
    return lambda texts: pa.array(tokenizer.encode(texts).lengths)


def _sentencepiece_counter(source: bytes) -> Callable[[pa.Array], pa.Array]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=source)
    return lambda texts: pa.array(
        (len(processor.encode(text)) for text in to_string_list(texts)), pa.int64()
    )
