"""Collapse timestamped observations into validity periods of constant value (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkwright.functions.expressions import quoted
from linkwright.operators.frames import aggregate, union_all
from linkwright.operators.joins import (
    SALT_BUCKETS,
    find_hot_keys,
    shuffle_partitions,
    tag_hot_keys,
)

# Observations are bursty, so a hot key's time span is first split into this many quantile ranges. Each range
# is then split into as many time buckets as the whole span would need if it were uniformly distributed.
_SPAN_PARTS = 16


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return each key's periods of constant value, from `valid_from` up to `valid_to` (null for the last period).

    If several values share a timestamp, the greatest is used. A hot key is never sorted in a single task: its
    time span is split into buckets that are processed independently, and only their boundary periods are merged.
    """
    df = df.selectExpr(*keys, f"{time_col} AS valid_from", value_col)
    output_cols = [*keys, "valid_from", "valid_to", value_col]
    percentiles = ", ".join(str(i / _SPAN_PARTS) for i in range(_SPAN_PARTS + 1))
    hot_keys_df = find_hot_keys(
        df,
        keys,
        _quantiles=f"percentile_approx(unix_micros(valid_from), array({percentiles}))",
    )
    max_value_agg = {value_col: f"max({value_col})"}

    def build_unbucketed_periods(input_df: DataFrame) -> DataFrame:
        # Repartition by key so that the aggregate and the windows share one shuffle.
        deduped_df = aggregate(
            input_df.repartition(*keys), [*keys, "valid_from"], **max_value_agg
        )
        return _runs(deduped_df, keys, value_col).select(*output_cols)

    if hot_keys_df is None:
        return build_unbucketed_periods(df)
    tagged_df = tag_hot_keys(df, keys, hot_keys_df)
    hot_deduped_df = aggregate(
        tagged_df.filter(f"{SALT_BUCKETS} IS NOT NULL"),
        ["valid_from", *keys],
        **max_value_agg,
    )
    periods_df = _runs(
        _assign_time_buckets(hot_deduped_df, keys, hot_keys_df),
        ["_stretch", *keys],
        value_col,
    )
    is_boundary = "(_first OR valid_to IS NULL)"
    interior_df = periods_df.filter(f"NOT {is_boundary}").select(*output_cols)
    merged_df = _merge_boundary_periods(periods_df.filter(is_boundary), keys, value_col)
    return union_all(
        [
            build_unbucketed_periods(tagged_df.filter(f"{SALT_BUCKETS} IS NULL")),
            interior_df,
            merged_df,
        ]
    )


def _assign_time_buckets(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add the time bucket id `_stretch`, derived from each timestamp's quantile range and its position within it."""
    exploded_df = hot_keys_df.selectExpr(
        "*", f"explode(sequence(1, {_SPAN_PARTS})) AS _part"
    )
    ranges_df = exploded_df.selectExpr(
        "*", "_quantiles[_part - 1] AS _low", "_quantiles[_part] AS _high"
    ).drop("_quantiles")
    micros = "unix_micros(valid_from)"
    in_range = f"(_part = 1 OR {micros} >= _low) AND (_part = {_SPAN_PARTS} OR {micros} < _high)"
    bucket_expr = f"width_bucket({micros} - _low, 0, _high - _low + 1, {SALT_BUCKETS}) * {_SPAN_PARTS} + _part"
    tagged_df = tag_hot_keys(df, keys, ranges_df).filter(in_range)
    bucketed_df = tagged_df.selectExpr(
        "*", f"xxhash64({quoted(*keys)}) ^ ({bucket_expr}) AS _stretch"
    )
    # Set an explicit partition count: one key's rows compress so well that AQE would coalesce them into one task.
    return bucketed_df.repartition(shuffle_partitions(df.sparkSession), "_stretch")


def _runs(df: DataFrame, partition_cols: Sequence[str], value_col: str) -> DataFrame:
    window = _time_ordered_window(partition_cols)
    lagged_df = df.selectExpr(
        "*",
        f"row_number() {window} = 1 AS _first",
        f"lag({value_col}) {window} AS _before",
    )
    period_starts_df = lagged_df.filter(f"_first OR NOT _before <=> {value_col}")
    return period_starts_df.selectExpr("*", f"lead(valid_from) {window} AS valid_to")


def _merge_boundary_periods(
    boundary_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Close each bucket's last period, or merge it with the next bucket's first if the value is unchanged."""
    window = _time_ordered_window(keys)
    closed_df = boundary_df.selectExpr(
        "*",
        f"_first AND lag({value_col}) {window} <=> {value_col} AS _goes_on",
        f"coalesce(valid_to, lead(valid_from) {window}) AS _end",
    )
    numbered_df = closed_df.selectExpr(
        "*", f"count_if(NOT _goes_on) {window} AS _period"
    )
    period_aggs = {
        "valid_from": "min(valid_from)",
        "valid_to": "max_by(_end, valid_from)",
    }
    return aggregate(numbered_df, [*keys, "_period", value_col], **period_aggs).drop(
        "_period"
    )


def _time_ordered_window(partition_cols: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {quoted(*partition_cols)} ORDER BY valid_from)"
