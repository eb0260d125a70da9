"""Many-to-one joins that broadcast the lookup table if it is small enough and salt hot keys otherwise.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Here the
lookup side is usually aggregated on the join key, which prevents that optimisation, so hot keys are salted.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.functions.expressions import quoted
from linkwright.operators.frames import aggregate

SALT_BUCKETS = "_slices"

_KEY_HASH = "_key_hash"
_SALT = "_salt"
# Hot keys compress well, so only inputs far below the broadcast threshold are certain to have few rows.
_MIN_SKEW_SIZE_RATIO = 0.25
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_HITS = 3
_SALT_BUCKETS_PER_PARTITION = 4
_MAX_TASKS = 200_000
_HASH_ROW_BYTES = 16
# Prefiltering costs an extra pass, which pays off only if the table is this many times larger than the key set.
_MIN_PREFILTER_RATIO = 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes. It ignores filters and is conservative for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, fraction: float = 1) -> bool:
    """Whether the estimated size is within a share of `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession) * fraction
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count from the input size, with at least one task per core."""
    task_count = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // bytes_per_task,
    )
    return min(task_count, _MAX_TASKS)


def repartition_for_compute(df: DataFrame, key: str, bytes_per_task: int) -> DataFrame:
    """Repartition by `key` for compute-heavy work, where Spark's size-based partitioning would leave cores idle."""
    return df.repartition(estimate_task_count(df, bytes_per_task), key)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], /, **aggs: str
) -> DataFrame | None:
    """Return the keys that would fill over a quarter of a shuffle partition, or None if there are none.

    Each row includes the key's required number of `SALT_BUCKETS` and the aggregates `aggs`, all computed from
    a sample. The result has at most four rows per shuffle partition, regardless of the size of `df`. It only
    affects partitioning, so sampling error never changes query results.
    """
    hot_keys = _sample_hot_keys(df, keys, aggs)
    return None if hot_keys is None else df.sparkSession.createDataFrame(hot_keys)


def _sample_hot_keys(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, str]
) -> pa.Table | None:
    if fits_broadcast(df, _MIN_SKEW_SIZE_RATIO):
        return None
    spark = df.sparkSession
    n_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    sample_df = _with_key_hash(df.sample(_SAMPLE_FRACTION, seed=0), keys)
    counts_df = aggregate(sample_df, [_KEY_HASH], _hits="count(*)", **aggs)
    counts_df = counts_df.coalesce(spark.sparkContext.defaultParallelism).persist()
    try:
        sample_size = counts_df.selectExpr("coalesce(sum(_hits), 1)").collect()[0][0]
        hot_df = counts_df.filter(
            f"_hits >= {_MIN_SAMPLE_HITS} AND _hits * {n_buckets} > {sample_size}"
        )
        hot_keys = hot_df.selectExpr(
            _KEY_HASH,
            f"ceil(_hits * {n_buckets} / {sample_size}) AS {SALT_BUCKETS}",
            *aggs,
        ).toArrow()
    finally:
        counts_df.unpersist()
    return hot_keys if hot_keys.num_rows else None


def tag_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add the columns of a `find_hot_keys` result. They are null for rows whose key is not hot."""
    return (
        _with_key_hash(df, keys)
        .join(F.broadcast(hot_keys_df), _KEY_HASH, "left")
        .drop(_KEY_HASH)
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed or null, to `table`, which has at most one row per key.

    Rows with a hot key are salted across several tasks, and the matching `table` row is replicated to each.
    `like` is an optional DataFrame with the same keys as `df` that is cheaper to sample.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    hot_keys = _sample_hot_keys(df if like is None else like, keys, {})
    if hot_keys is None:
        return df.join(table, list(keys), how)
    _require_same_key_types(df, table, keys)
    n_buckets = _salt_bucket_count(_key_hash(df, keys), hot_keys)
    # The partition id spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    salt = f"if({SALT_BUCKETS} = 1, 0, pmod(xxhash64({quoted(*df.columns)}, spark_partition_id()), {SALT_BUCKETS}))"
    salted_df = (
        df.withColumn(SALT_BUCKETS, n_buckets)
        .withColumn(_SALT, F.expr(salt))
        .drop(SALT_BUCKETS)
    )
    replicated_df = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, count_first: bool = False
) -> DataFrame:
    """Prefilter a large table to avoid shuffling all of it when only the keys in `keys_df` will be looked up.

    If the key set is small and its hashes can be broadcast, unmatched rows are dropped during the scan.
    Otherwise `df` is returned unchanged. Use `count_first` when a filter may have left far fewer keys than
    Spark estimates.
    """
    if fits_broadcast(df):
        return df
    key_hashes_df = _with_key_hash(keys_df, keys_df.columns).select(_KEY_HASH)
    limit = min(
        _get_broadcast_threshold(df.sparkSession),
        estimate_size_bytes(df) // _MIN_PREFILTER_RATIO,
    )
    if estimate_size_bytes(key_hashes_df) > limit and not (
        count_first and key_hashes_df.count() * _HASH_ROW_BYTES <= limit
    ):
        return df
    _require_same_key_types(df, keys_df, keys_df.columns)
    hashed_df = _with_key_hash(df, keys_df.columns)
    return hashed_df.join(
        F.broadcast(key_hashes_df.distinct()), _KEY_HASH, "left_semi"
    ).drop(_KEY_HASH)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the types used to hash the keys. Integers are widened so that int and bigint keys hash identically."""
    return [
        "bigint" if dtype.endswith("int") else dtype
        for _, dtype in df.selectExpr(*map(quoted, keys)).dtypes
    ]


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    if _key_types(left, keys) != _key_types(right, keys):
        raise TypeError(
            f"{list(keys)} are {_key_types(left, keys)} on one side, but {_key_types(right, keys)}"
        )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    cast_exprs = ", ".join(
        f"CAST({quoted(key)} AS {dtype})"
        for key, dtype in zip(keys, _key_types(df, keys))
    )
    return f"xxhash64({cast_exprs})"


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(_KEY_HASH, F.expr(_key_hash(df, keys)))


def _salt_bucket_count(key_hash: str, hot_keys: pa.Table) -> Column:
    """Build an expression for each key's salt bucket count without a join.

    Counts are rounded up to a power of two, so only a few set lookups are needed.
    """
    hashes_by_count: dict[int, list[str]] = {}
    for row in hot_keys.to_pylist():
        hashes_by_count.setdefault(
            1 << (row[SALT_BUCKETS] - 1).bit_length(), []
        ).append(f"{row[_KEY_HASH]}L")
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}L"
        for n, hashes in hashes_by_count.items()
    )
    return F.expr(f"CASE {cases} ELSE 1L END")
