"""Test generic operators against Python references, and for skew when one key holds a third of the rows."""

from itertools import groupby
from random import Random

import pytest
from pyspark import TaskContext

from linkwright.operators.ancestry import find_roots
from linkwright.operators.components import connected_components
from linkwright.operators.joins import find_hot_keys, lookup, prefilter_by_keys
from linkwright.operators.numbering import assign_row_numbers, assign_unique_positions
from linkwright.operators.periods import build_validity_periods
from linkwright.session import map_partitions, run_concurrently
from tests.support import (
    to_multiset,
    get_max_partition_share,
    get_physical_plan,
    settings,
)


@pytest.fixture
def fixed_partitions(spark, no_broadcast):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(
    spark, fixed_partitions, hot
):
    skewed_df = spark.range(0, 30_000, 1, 24).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("int(id) AS key", "-id AS value")
    assert get_max_partition_share(skewed_df.join(lookup_df, "key", "left")) > 0.33
    assert get_max_partition_share(lookup(skewed_df, lookup_df, ["key"])) < 0.22


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, no_broadcast, how):
    skewed_df = spark.range(6000).selectExpr(
        "element_at(array(7, -1, NULL, id), int(id % 4) + 1) AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    assert find_hot_keys(skewed_df, ["key"]).count() == 3
    assert to_multiset(lookup(skewed_df, lookup_df, ["key"], how)) == to_multiset(
        skewed_df.join(lookup_df, "key", how)
    )


def test_lookup_rejects_incompatible_join_key_types(spark, no_broadcast):
    with pytest.raises(TypeError, match="on one side"):
        lookup(spark.range(1000).selectExpr("'7' AS id"), spark.range(10), ["id"])


def test_lookup_broadcasts_only_small_tables(spark):
    df = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(df, spark.range(1000), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(lookup(df, spark.range(10**10), ["id"]))


def test_prefilter_applies_only_to_small_key_sets(spark):
    large_df = spark.range(5_000_000)
    assert prefilter_by_keys(large_df, spark.range(3)).count() == 3
    assert prefilter_by_keys(large_df, large_df, count_first=True) is large_df
    assert prefilter_by_keys(large_df, large_df.filter("id < 3")) is large_df
    assert (
        prefilter_by_keys(large_df, large_df.filter("id < 3"), count_first=True).count()
        == 3
    )


def test_row_numbers_are_ordered_and_contiguous_across_partitions(
    spark, staging, fixed_partitions
):
    numbered_df, count = assign_row_numbers(
        spark.range(3000).selectExpr("string(id) AS key"), ["key"], staging
    )
    assert count == 3000
    assert to_multiset(numbered_df) == to_multiset(
        (key, row_number)
        for row_number, key in enumerate(sorted(map(str, range(3000))), 1)
    )


def test_positions_stay_unique_and_nearly_contiguous_after_task_retries(spark, staging):
    def fail_first_attempt(rows):
        for index, row in enumerate(rows):
            if index == 400 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield row

    numbered_df, counts = assign_unique_positions(
        map_partitions(spark.range(0, 2002, 1, 4), fail_first_attempt, "id bigint"),
        staging,
    )
    positions = [row.position for row in numbered_df.collect()]
    assert counts["rows"] == len(set(positions)) == 2002
    assert 1 <= min(positions) and max(positions) <= 2004


def test_validity_periods_match_python_reference(frame, any_size):
    rng = Random(3)
    events = [("hot", time, str(time // 700 % 2)) for time in range(0, 6000, 2)]
    events += [
        ("burst", time, str(time // 9 % 2))
        for time in [*range(1500), *range(10**8, 10**9, 10**7)]
    ]
    events += [("flapping", rng.randrange(900), rng.choice("ab")) for _ in range(2000)]
    events += [
        (f"cold {rng.randrange(200)}", rng.randrange(9), rng.choice("ab"))
        for _ in range(1000)
    ]
    expected = []
    for key, key_events in groupby(sorted(events), lambda event: event[0]):
        values_by_time = {time: value for _, time, value in key_events}
        starts = [
            next(times) for _, times in groupby(values_by_time, values_by_time.get)
        ]
        expected += [
            (key, start, end, values_by_time[start])
            for start, end in zip(starts, [*starts[1:], None])
        ]

    events_df = frame("key string, second int, value string", *events).selectExpr(
        "*", "timestamp_seconds(second) AS time"
    )
    periods_df = build_validity_periods(events_df, ["key"], "time", "value")
    assert to_multiset(
        periods_df.selectExpr(
            "key", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "value"
        )
    ) == to_multiset(expected)


def test_validity_periods_distribute_bursty_hot_key_across_partitions(
    spark, fixed_partitions
):
    time_expr = "timestamp_seconds(if(id % 20 = 0, id * 10000, id)) AS time"
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", time_expr, "id AS value"
    )
    assert (
        get_max_partition_share(
            build_validity_periods(skewed_df, ["key"], "time", "value")
        )
        < 0.15
    )


def test_adaptive_execution_does_not_coalesce_hot_key_partitions(spark, no_broadcast):
    skewed_df = spark.range(30_000).selectExpr(
        "0 AS key", "timestamp_seconds(id) AS time", "id AS value"
    )
    assert (
        get_max_partition_share(
            build_validity_periods(skewed_df, ["key"], "time", "value")
        )
        < 0.25
    )


def test_find_roots_matches_python_reference(frame, staging, any_size):
    rng = Random(4)
    parents = {
        node: rng.choice([None, 5, 5, -1, *rng.sample(range(900), 4)])
        for node in range(600)
    }
    parents |= {node: node + 1 for node in range(600, 900)} | {
        749: None,
        799: 760,
        815: 800,
        816: 816,
    }

    def find_root_label_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return -node, depth
            node = parents[node]
        return None, None

    nodes_df = frame(
        "node int, parent int, label int",
        *[(node, parent, -node) for node, parent in parents.items()],
    )
    assert to_multiset(find_roots(nodes_df, staging)) == to_multiset(
        (node, *find_root_label_and_depth(node)) for node in parents
    )


def test_connected_components_match_python_reference(frame, staging):
    rng = Random(5)
    edges = [(f"chain {n:03d}", f"chain {n + 1:03d}") for n in range(200)] + [
        ("hub", f"leaf {n}") for n in range(200)
    ]
    edges += [tuple(map(str, rng.sample(range(300), 2))) for _ in range(150)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])

    actual = {}
    for row in connected_components(
        frame("a string, b string", *edges, ("loop", "loop")), staging
    ).collect():
        actual.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_run_concurrently_raises_only_after_all_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "failing": lambda: 1 / 0,
                "slow": lambda: results.append(spark.range(10).count()),
            },
        )
    assert results == [10]
