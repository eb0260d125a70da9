"""Approximate change feed statistics, computed in one pass with mergeable sketches. No feed rows are shuffled."""

from pyspark.sql import DataFrame

from linkwright.entities import VERSION_COLUMN
from linkwright.functions.times import seconds_between, utc_month
from linkwright.operators.frames import aggregate

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# A sketch of this size overestimates a key's count by at most 0.022% of all rows.
_MAX_TRACKED_KEYS = 10_000
# Given that bound, this threshold keeps every key with at least 0.1% of the rows and none with under 0.05%.
_HOT_KEY_FRACTION = 0.00075
_MAX_HOT_KEYS = 2_000
# Merge sketches in two levels so that no single task has to read all the sketches of a large scan.
_TASKS_PER_MERGE = 256


def changed_records(feed: DataFrame) -> DataFrame:
    """Return delivery counts and approximate distinct record counts per model, by month and overall (`all`)."""
    record_hashes = feed.selectExpr(
        "model", f"{utc_month('as_at')} AS month", "xxhash64(crm_id) AS record"
    )
    sketch_expr = f"hll_sketch_agg(record, {_DISTINCT_PRECISION})"
    monthly_sketches = aggregate(
        record_hashes, ["model", "month"], deliveries="count(*)", sketch=sketch_expr
    )
    return aggregate(
        monthly_sketches.selectExpr("*", "explode(array(month, 'all')) AS period"),
        ["model", "period"],
        deliveries="sum(deliveries)",
        records="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def delivery_lag(feed: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of the change-to-delivery lag per model, in seconds."""
    lags = feed.filter(f"{VERSION_COLUMN} IS NOT NULL").selectExpr(
        "model", f"{seconds_between(VERSION_COLUMN, 'as_at')} AS lag"
    )
    quantiles_expr = (
        f"percentile_approx(lag, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return aggregate(
        lags,
        ["model"],
        deliveries="count(*)",
        quantiles=quantiles_expr,
        max_lag="max(lag)",
    ).selectExpr(
        "model",
        "deliveries",
        "quantiles[0] AS p50_lag",
        "quantiles[1] AS p90_lag",
        "quantiles[2] AS p99_lag",
        "max_lag",
    )


def flooding_keys(feed: DataFrame) -> DataFrame:
    """Return hot keys and their estimated counts: application ids with about 0.1% or more of the `total` keyed rows."""
    keys = feed.filter("id IS NOT NULL").selectExpr(
        "hex(model) || ' ' || id AS key",
        f"spark_partition_id() div {_TASKS_PER_MERGE} AS tasks",
    )
    partial_sketches = aggregate(
        keys,
        ["tasks"],
        total="count(*)",
        sketch=f"approx_top_k_accumulate(key, {_MAX_TRACKED_KEYS})",
    )
    # Group by a constant so that an empty feed, which has no sketches to combine, produces no rows.
    combine_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS})"
    merged_sketch = aggregate(
        partial_sketches.selectExpr("*", "true AS feed"),
        ["feed"],
        total="sum(total)",
        sketch=combine_expr,
    )
    top_keys = merged_sketch.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {_MAX_HOT_KEYS}))"
    )
    return top_keys.filter(f"count >= total * {_HOT_KEY_FRACTION}").selectExpr(
        "string(unhex(substring_index(item, ' ', 1))) AS model",
        "substr(item, instr(item, ' ') + 1) AS id",
        "count AS deliveries",
        "total",
    )
