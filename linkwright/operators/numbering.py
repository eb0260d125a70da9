"""Distributed row numbering that avoids moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.operators.frames import aggregate
from linkwright.storage.staging import Staging

# `monotonically_increasing_id` stores the row's index within its partition in the lower 33 bits.
_PARTITION_POSITION_EXPRS = (
    "spark_partition_id() AS _task",
    f"monotonically_increasing_id() & {2**33 - 1} AS _row",
)


def assign_row_numbers(
    rows: DataFrame, order_cols: Sequence[str], staging: Staging
) -> tuple[DataFrame, int]:
    """Return the rows with a consecutive, 1-based `position` ordered by `order_cols`, and the row count.

    Each range partition is numbered independently and then offset by the sizes of the preceding partitions.
    The partitions are materialised first because their bounds are sampled and could change on recomputation.
    """
    staged_df = staging.keep(
        rows.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .selectExpr("*", *_PARTITION_POSITION_EXPRS)
    )
    partition_sizes = dict(aggregate(staged_df, ["_task"], size="count(*)").collect())
    offsets = [1]
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    position = F.expr(f"from_json('{offsets}', 'array<bigint>')[_task] + _row")
    return (
        staged_df.withColumn("position", position).drop("_task", "_row"),
        offsets[-1] - 1,
    )


def assign_unique_positions(
    rows: DataFrame, staging: Staging, /, **aggs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add a unique, 1-based `position` without a shuffle, and return the rows and the values of `aggs` over them.

    Positions are interleaved across partitions, so there are gaps, but the maximum stays close to the row count.
    The rows are materialised first, which keeps their positions stable if an executor is lost.
    """
    staged_df, counts = staging.keep_counting(
        rows.selectExpr("*", *_PARTITION_POSITION_EXPRS), tasks="max(_task) + 1", **aggs
    )
    position = F.expr(f"_row * {counts.pop('tasks')} + _task + 1")
    return staged_df.withColumn("position", position).drop("_task", "_row"), counts
