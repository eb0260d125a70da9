from contextlib import suppress
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from linkwright.marks import Marks
from linkwright.operators.merge import MergeCounts, MergeRule, merge
from linkwright.plans.setup import initialise
from linkwright.session import run_concurrently
from linkwright.storage import warehouse as warehouse_module
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import CommitConflict
from tests.support import (
    to_multiset,
    collect_tables,
    get_physical_plan,
    settings,
    list_staging_folders,
    seed_warehouse,
)

UPSERT = MergeRule(match=["key"], update=["value"], insert=True)
ROW_COUNT = 40_000


def make_key_value_df(spark, start, end, value):
    return spark.range(start, end, 1, 2).selectExpr(
        "md5(string(id)) AS key", f"'{value}' AS value"
    )


def load(warehouse, source_df, rule=UPSERT):
    tx = warehouse.begin()
    counts = tx.merge("things", source_df, rule)
    tx.commit("load")
    return counts, tx.tables["things"]


def values(warehouse):
    return {
        value: count
        for (value,), count in to_multiset(
            warehouse.snapshot()["things"].select("value")
        ).items()
    }


def test_commit_is_atomic(spark, warehouse):
    seed_warehouse(warehouse, a=spark.range(1), b=spark.range(1))
    tables_before = collect_tables(warehouse)
    tx = warehouse.begin()
    tx.replace("a", spark.range(2))
    tx.append("b", spark.range(1))
    assert collect_tables(warehouse) == tables_before
    tx.commit("both", {"note": 1})
    assert collect_tables(warehouse) == {"a": {(0,): 1, (1,): 1}, "b": {(0,): 2}}
    assert (warehouse.snapshot().job, warehouse.snapshot().report) == (
        "both",
        {"note": 1},
    )


def test_commit_fails_on_write_write_conflict(spark, warehouse):
    stale_tx = warehouse.begin()
    stale_tx.replace("a", spark.range(5))
    seed_warehouse(warehouse, a=spark.range(1))
    with pytest.raises(CommitConflict):
        stale_tx.commit("late")
    assert collect_tables(warehouse) == {"a": {(0,): 1}}


def test_commit_fails_on_read_write_conflict(spark, warehouse):
    seed_warehouse(warehouse, a=spark.range(1))
    stale_tx = warehouse.begin()
    stale_tx.replace("copy", stale_tx["a"])
    seed_warehouse(warehouse, a=spark.range(2))
    with pytest.raises(CommitConflict):
        stale_tx.commit("late")


def test_exactly_one_concurrent_commit_succeeds(spark, warehouse):
    barrier = Barrier(6)

    def try_commit(name):
        tx = warehouse.begin()
        tx.state[name] = True
        barrier.wait(timeout=60)
        with suppress(CommitConflict):
            return tx.commit(name)

    versions = run_concurrently(
        spark, {name: partial(try_commit, name) for name in "abcdef"}
    )
    (committed_job,) = filter(versions.get, versions)
    assert (warehouse.snapshot().version, warehouse.snapshot().state) == (
        1,
        {committed_job: True},
    )


def test_restore_rolls_back_tables_and_watermarks_and_preserves_history(
    spark, warehouse
):
    seed_warehouse(warehouse, a=spark.range(1))
    tx = warehouse.begin()
    tx.replace("a", spark.range(5))
    tx.set_marks(Marks({"organisation": "2024-01-01T00:00:00Z"}))
    bad_version = tx.commit("bad")
    warehouse.restore(bad_version - 1)
    assert (warehouse.snapshot()["a"].count(), warehouse.snapshot().marks) == (
        1,
        Marks(),
    )
    assert warehouse.snapshot(bad_version)["a"].count() == 5
    assert (warehouse.unused_folders(1), warehouse.unused_folders(2)) == (
        tx.tables["a"].folders,
        [],
    )


def test_large_table_is_patched_until_changes_exceed_rewrite_threshold(
    spark, warehouse
):
    seed_warehouse(warehouse, things=make_key_value_df(spark, 0, ROW_COUNT, "old"))
    original_folders = warehouse.snapshot().tables["things"].folders
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        load(warehouse, make_key_value_df(spark, 0, 20, "first"))
        counts, table = load(warehouse, make_key_value_df(spark, -5, 10, "second"))
        assert counts == MergeCounts(updated=10, changed=10, inserted=5)
        assert table.folders == original_folders and [
            spark.read.parquet(patch).count() for patch in table.patches
        ] == [20, 15]
        assert values(warehouse) == {"old": ROW_COUNT - 20, "first": 10, "second": 15}
        assert "Exchange hashpartitioning" not in get_physical_plan(
            warehouse.snapshot()["things"]
        )
        actions = to_multiset(
            warehouse.snapshot().read("things", notes=True).select("_action")
        )
        assert actions == {("changed",): 10, ("inserted",): 5, (None,): ROW_COUNT - 10}
        assert (
            load(warehouse, make_key_value_df(spark, 0, 0, "nothing"))[1].patches
            == table.patches
        )
        assert to_multiset(
            warehouse.snapshot().read("things", notes=True).select("_action")
        ) == {(None,): ROW_COUNT + 5}

        _, table = load(
            warehouse, make_key_value_df(spark, 15, ROW_COUNT // 2, "third")
        )
    assert table.folders != original_folders and not table.patches
    assert values(warehouse) == {
        "old": ROW_COUNT // 2,
        "first": 5,
        "second": 15,
        "third": ROW_COUNT // 2 - 15,
    }


def test_patch_adds_row_versions_and_is_preserved_after_append(spark, warehouse):
    seed_warehouse(warehouse, things=make_key_value_df(spark, 0, ROW_COUNT, "old"))
    rule = MergeRule(match=["key"], update=["value"], order=["version"], versioned=True)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        load(
            warehouse,
            make_key_value_df(spark, 0, 10, "newer").selectExpr("*", "2 AS version"),
            rule,
        )
        tx = warehouse.begin()
        tx.append("things", make_key_value_df(spark, -3, 0, "added"))
        tx.commit("append")
        _, table = load(
            warehouse,
            make_key_value_df(spark, -1, 12, "older").selectExpr("*", "1 AS version"),
            rule,
        )
    assert table.patches
    assert values(warehouse) == {
        "old": ROW_COUNT - 12,
        "newer": 10,
        "older": 3,
        "added": 2,
    }


def test_very_large_table_is_bucketed_to_avoid_shuffles(
    spark, warehouse, no_broadcast, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "BUCKET_BYTES", 100_000)
    seed_warehouse(warehouse, things=make_key_value_df(spark, 0, ROW_COUNT, "old"))
    counts, table = load(warehouse, make_key_value_df(spark, -5, 20, "first"))
    assert (counts, table.buckets) == (MergeCounts(20, 20, 5), 16)
    assert len(warehouse.snapshot()["things"].inputFiles()) == 16
    assert (
        get_physical_plan(
            merge(
                warehouse.snapshot()["things"],
                make_key_value_df(spark, 0, 9, "x"),
                UPSERT,
            )
        ).count("Bucketed: true")
        == 1
    )

    _, patched_table = load(warehouse, make_key_value_df(spark, -7, 10, "second"))
    assert patched_table.patches and patched_table.folders == table.folders
    assert get_physical_plan(warehouse.snapshot()["things"]).count("Exchange") == 0
    assert values(warehouse) == {"old": ROW_COUNT - 20, "first": 10, "second": 17}

    _, rewritten_table = load(
        warehouse, make_key_value_df(spark, 0, ROW_COUNT, "third")
    )
    assert (rewritten_table.patches, rewritten_table.buckets) == ([], 16)
    assert values(warehouse) == {"third": ROW_COUNT, "second": 7}

    tx = warehouse.begin()
    for write in (partial(tx.append, "things"), partial(tx.replace, "things")):
        write(make_key_value_df(spark, -9, -8, "added"))
        assert (
            get_physical_plan(
                merge(tx["things"], make_key_value_df(spark, 0, 9, "x"), UPSERT)
            ).count("Bucketed: true")
            == 1
        )
        assert (
            len(
                tx["things"]
                .join(make_key_value_df(spark, -9, -8, "x"), "key")
                .collect()
            )
            == 1
        )
    assert not spark.catalog.listTables()


def test_patch_compaction_keeps_latest_values(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 3)
    seed_warehouse(warehouse, things=make_key_value_df(spark, 0, ROW_COUNT, "old"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        patch_counts = [
            len(load(warehouse, make_key_value_df(spark, i, i + 3, i))[1].patches)
            for i in range(6)
        ]
        assert values(warehouse) == {
            "old": ROW_COUNT - 8,
            **dict.fromkeys("01234", 1),
            "5": 3,
        }
    assert patch_counts == [1, 2, 3, 2, 3, 2]


def test_append_once_overwrites_rows_from_same_run(spark, warehouse):
    tx = warehouse.begin()
    for run_id, start, end in [
        ("a", 0, 2),
        ("b", 0, 1),
        ("a", 5, 6),
        ("c", 9, 10),
        ("c", 0, 0),
        *[(None, 7, 8)] * 2,
    ]:
        assert tx.append_once("log", spark.range(start, end), run_id) == end - start
    assert to_multiset(tx["log"]) == to_multiset(zip([0, 5, 7]))


def test_repeated_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 4)
    tx = warehouse.begin()
    for i in range(9):
        tx.append("log", spark.range(i, i + 1, 1, 1))
    assert len(tx.tables["log"].folders) <= 4
    assert to_multiset(tx["log"]) == to_multiset(spark.range(9))


def test_clone_does_not_modify_source_files(odd, odd_folder, warehouse, frame):
    original_bytes = Path(odd_folder, "app_domains.parquet").read_bytes()
    initialise(warehouse, odd, ["app_domains"])
    seed_warehouse(warehouse, app_domains=frame("app_domains"))
    assert Path(odd_folder, "app_domains.parquet").read_bytes() == original_bytes
    assert warehouse.unused_folders(1) == []
    with pytest.raises(FileExistsError):
        initialise(warehouse, odd, ["app_domains"])


def test_staging_uses_shared_folder_and_is_cleaned_up_on_failure(spark):
    folders_before = list_staging_folders(spark)
    with pytest.raises(ZeroDivisionError), Staging(spark) as staging:
        staging.keep(spark.range(3))
        assert len(list_staging_folders(spark) - folders_before) == 1
        raise ZeroDivisionError
    assert list_staging_folders(spark) == folders_before
