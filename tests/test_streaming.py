"""Test streaming jobs by checking the state visible to readers between micro-batches and after failures."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from linkwright.plans.apply import apply_files, mirror
from linkwright.plans.identity import add_missing_links
from linkwright.plans.setup import initialise
from linkwright.queries.trial import ENTITY_TABLES, IDENTITY_TABLES, PlannedStop
from linkwright.streaming import changes, orphans, result_sets, targets
from linkwright.streaming.arrivals import watch_table
from linkwright.streaming.catalogue import STREAMS
from tests.support import to_multiset, collect_tables, day, settings, seed_warehouse


def crash(tx, batch):
    raise PlannedStop("in a batch")


def crash_after(job, num_steps, warehouse):
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        replace(job, steps=[*job.steps[:num_steps], crash]).drain(warehouse)


@pytest.fixture
def inbox(spark, frame, tmp_path):
    """Provide a factory that returns a table's input stream and a function to append rows to it."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def make_source(table):
        def append_rows(*rows):
            frame(table, *rows).coalesce(1).write.mode("append").parquet(
                str(source_dir)
            )

        return watch_table(spark, str(source_dir), table), append_rows

    return make_source


def version(crm_id, last_modified, key="1", owner=None, run=day(28)):
    return crm_id, "domain", key, None, owner, last_modified, run


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(name, odd, warehouse, inbox):
    initialise(warehouse, odd, [*ENTITY_TABLES, *IDENTITY_TABLES])
    table, make_job = STREAMS[name]
    stream, append_rows = inbox(table)
    job = make_job(stream, warehouse, lambda: odd)
    append_rows(*to_multiset(odd[table]).elements())
    crash_after(job, len(job.steps), warehouse)
    snapshot_before_replay = warehouse.snapshot()
    job.drain(warehouse)
    assert (
        snapshot_before_replay.job.startswith(name)
        and warehouse.snapshot().version == snapshot_before_replay.version
    )


def test_state_is_rebuilt_from_replayed_batch(warehouse, inbox):
    stream, append_rows = inbox("change_feed")
    job = changes.live_statistics(stream)
    append_rows(version("a", day(5)), version("b", None, key=None))
    crash_after(job, 1, warehouse)
    job.drain(warehouse)
    append_rows(version("c", day(3)))
    job.drain(warehouse)
    assert collect_tables(warehouse)[changes.LIVE_STATS] == to_multiset(
        [(day(28), "domain", 3, 1, day(3), day(5))]
    )


def test_stale_checkpoint_is_rejected(frame, warehouse, inbox):
    job = changes.enrich_with_owners(inbox("change_feed")[0], frame("crm_accounts"))
    job.handle(warehouse, frame("change_feed"), 4)
    with pytest.raises(RuntimeError, match="has committed batch 4"):
        job.handle(warehouse, frame("change_feed"), 0)


def test_link_upsert_preserves_id_and_keeps_latest_value(frame, warehouse, inbox):
    seed_warehouse(
        warehouse,
        identity_links=frame("identity_links"),
        content_types=frame("content_types", (7, "a", "domain")),
    )
    stream, append_rows = inbox("change_feed")
    job, link_history = STREAMS["identity_updates"][1](stream, warehouse, dict), []
    for change in (
        version("first", day(5)),
        version("late", day(1)),
        version("newer", day(9)),
    ):
        append_rows(change, version("keyless", day(1), key=None))
        job.drain(warehouse)
        link_history += collect_tables(warehouse)["identity_links"].elements()
    assert [link[3] for link in link_history] == ["first", "first", "newer"] and len(
        {link[0] for link in link_history}
    ) == 1
    assert to_multiset(
        warehouse.snapshot()["rejected_lookup_rows"].select("verdict")
    ) == {("null_id",): 3}


def test_file_is_archived_only_after_its_changes_are_committed(frame, warehouse, inbox):
    domains_df = frame("app_domains", ("1", None, None, None))
    seed_warehouse(
        warehouse, app_domains=domains_df, app_organisations=frame("app_organisations")
    )
    stream, append_rows = inbox("landed_files")
    job = targets.file_updates(stream)
    file_row = ("f.csv", "domain", "id,crm_id\n1,new\n")
    append_rows(file_row)
    crash_after(job, 1, warehouse)
    assert warehouse.snapshot()["app_domains"].first().crm_id == "new"
    assert targets.ARCHIVED_FILES not in warehouse.snapshot()
    job.drain(warehouse)
    assert collect_tables(warehouse)[targets.ARCHIVED_FILES] == to_multiset([file_row])


def test_result_set_is_published_when_complete_and_retracted_when_incomplete(
    warehouse, inbox
):
    def make_page(page_no, *crm_ids, **extra_fields):
        body = json.dumps(
            {
                "totalSize": 2,
                "records": [{"Id": crm_id} for crm_id in crm_ids],
                **extra_fields,
            }
        )
        return f"{page_no}.json", "organisation", day(1), page_no, body

    stream, append_rows = inbox("result_pages")
    job = result_sets.complete_answers(stream)
    batch_results = []
    for page in (
        make_page(2, "b"),
        make_page(1, "a", nextRecordsUrl="/next"),
        make_page(4),
        make_page(3),
    ):
        append_rows(page)
        job.drain(warehouse)
        snapshot = warehouse.snapshot()
        published_ids = sorted(
            row.crm_id
            for row in result_sets.get_complete_set_records(snapshot).collect()
        )
        batch_results.append(
            (
                published_ids,
                [row.status for row in result_sets.waiting_sets(snapshot).collect()],
            )
        )
    assert batch_results == [([], ["missing_page"]), (["a", "b"], [])] * 2


@pytest.mark.parametrize("others", [0, 30_000])
def test_orphan_accounts_reflect_domain_ownership_changes(
    spark, frame, warehouse, inbox, others
):
    """With enough padding rows, the tables are treated as large and patched instead of rewritten."""
    padding_df = spark.range(others).selectExpr(
        "md5(string(id)) AS id", "md5(string(id)) AS organisation__c"
    )
    accounts_df = frame(
        "crm_accounts", ("x", None, None, day(1)), ("y", None, None, day(1))
    )
    domains_df = frame("crm_domains", ("d", None, "x", None, None, None, day(5)))
    crm_tables = {
        "crm_accounts": accounts_df.unionByName(padding_df, True),
        "crm_domains": domains_df.unionByName(padding_df, True),
    }
    orphans.initialize_orphan_tables(warehouse, crm_tables)
    stream, append_rows = inbox("change_feed")
    job = orphans.orphan_updates(stream)
    orphans_per_batch = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        for domain_id, modified_day, owner in (
            ("d", 6, "y"),
            ("d", 4, "x"),
            ("d", 7, None),
            ("new", 1, "x"),
        ):
            append_rows(version(domain_id, day(modified_day), owner=owner))
            job.drain(warehouse)
            orphans_per_batch.append(
                "".join(
                    sorted(
                        row.crm_id
                        for row in orphans.get_orphan_accounts(
                            warehouse.snapshot()
                        ).collect()
                    )
                )
            )
    assert orphans_per_batch == ["x", "x", "xy", "y"]
    assert all(
        bool(table.patches) == bool(others)
        for table in warehouse.snapshot().tables.values()
    )


def test_identity_stream_detects_links_inserted_by_another_job(frame, warehouse, inbox):
    seed_warehouse(
        warehouse,
        identity_links=frame("identity_links"),
        content_types=frame("content_types", (7, "a", "domain")),
    )
    stream, append_rows = inbox("change_feed")
    job = STREAMS["identity_updates"][1](stream, warehouse, dict)
    append_rows(version("a", day(1)))
    job.drain(warehouse)
    add_missing_links(warehouse, frame("lookup_rows", ("2", "by hand", "domain")))
    append_rows(version("b", day(1), key="2"), version("c", day(1), key="3"))
    job.drain(warehouse)
    links = (
        warehouse.snapshot()["identity_links"]
        .select("id", "object_id", "crm_id")
        .collect()
    )
    assert [link[1:] for link in sorted(links)] == [("1", "a"), ("2", "b"), ("3", "c")]
    assert len({link.id for link in links}) == 3


def test_step_is_retried_on_commit_conflict(spark, frame, warehouse, inbox):
    def append_with_conflict(tx, batch):
        if "other" not in tx:
            seed_warehouse(warehouse, other=spark.range(1))
        return tx.append("log", batch)

    job = replace(
        changes.distinct_changes(inbox("change_feed")[0]), steps=[append_with_conflict]
    )
    job.handle(warehouse, spark.range(1), 0)
    assert collect_tables(warehouse) == {"other": {(0,): 1}, "log": {(0,): 1}}
