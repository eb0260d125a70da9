"""Jobs on tables that count as large: their results must not change, nor their cost per batch grow."""

import json
from functools import partial

import pytest

from linkwright.plans.lookups import ContentTypes
from linkwright.queries import streams, trial
from linkwright.session import run_concurrently
from linkwright.storage import warehouse as warehouse_module
from linkwright.storage.stored_table import StoredTable
from linkwright.storage.warehouse import Transaction, Warehouse
from linkwright.streaming import changes, orphans, result_sets, targets
from tests.support import to_multiset, day, get_physical_plan, seed_warehouse

QUERIES = [
    streams.stream_entity_updates,
    streams.stream_identity_sync,
    streams.stream_restart_replay,
    streams.stream_result_sets,
    streams.stream_land_changes,
    streams.stream_orphans,
]


def test_rows_and_reports_are_the_same_whether_tables_are_rewritten_patched_or_bucketed(
    spark, odd_folder, monkeypatch
):
    opened = {}
    monkeypatch.setattr(
        trial,
        "Warehouse",
        lambda session, path: opened.setdefault(session, Warehouse(session, path)),
    )

    def outcome(query):
        session = spark.newSession()
        rows = query(session, odd_folder)
        # The ids of added links are left open.
        rows = to_multiset(rows.drop("id") if "old_id" in rows.columns else rows)
        reports = json.dumps([commit.report for commit in opened[session].history(100)])
        return rows, json.loads(
            reports, object_hook=lambda report: report | {"last_old_id": None}
        )

    jobs = {query.__name__: partial(outcome, query) for query in QUERIES}
    rewritten = run_concurrently(spark, jobs)
    monkeypatch.setattr(Transaction, "_patch_pays", lambda tx, table, keys: True)
    assert run_concurrently(spark, jobs) == rewritten
    monkeypatch.setattr(
        Transaction, "_patch_pays", lambda tx, table, keys: bool(table.buckets)
    )
    monkeypatch.setattr(
        warehouse_module,
        "_layout_for",
        lambda rows, key: StoredTable({}, key=key, buckets=8),
    )
    assert run_concurrently(spark, jobs) == rewritten


@pytest.mark.parametrize(
    "name", ["distinct_changes", "identity_updates", "complete_answers", "orphans"]
)
def test_a_batch_neither_rewrites_nor_shuffles_the_history(
    spark, warehouse, staging, no_broadcast, monkeypatch, name
):
    def feed(start, end):
        rows = spark.range(start, end, 1, 1).selectExpr(
            "id AS number", "md5(string(id)) AS id"
        )
        return staging.keep(
            rows.selectExpr(
                "id",
                "id AS crm_id",
                "'domain' AS model",
                "'n' AS name",
                "md5(string(number % 20000)) AS organisation__c",
                f"timestamp'{day(1)}' AS last_modified",
                "id AS external_id__c",
                "id AS file_name",
                "id AS entity",
                "last_modified AS as_at",
                "1 AS page_no",
                """'{"totalSize":0,"records":[]}' AS body""",
            )
        )

    monkeypatch.setattr(
        warehouse_module,
        "_layout_for",
        lambda rows, key: StoredTable({}, key=key, buckets=8),
    )
    history = feed(0, 20_000)
    no_links = spark.range(0).selectExpr(
        "id", "'' AS object_id", "id AS content_type_id", "'' AS crm_id"
    )
    seed_warehouse(warehouse, identity_links=no_links)
    orphans.initialize_orphan_tables(
        warehouse, {"crm_accounts": history, "crm_domains": history.limit(0)}
    )
    make_job = {
        "distinct_changes": changes.distinct_changes,
        "identity_updates": partial(
            targets.identity_updates, types=ContentTypes(["domain"], {"domain": 7})
        ),
        "complete_answers": lambda rows: result_sets.complete_answers(
            rows["entity", "as_at", "page_no", "body"]
        ),
        "orphans": orphans.orphan_updates,
    }[name]

    written = []
    for number, batch in enumerate(
        [history, *(feed(start, start + 50) for start in range(20_000, 20_200, 50))]
    ):
        job, before = make_job(batch), warehouse.begin()
        for table, layout in job.tables.items():
            before.create(table, layout)
        before.commit("create")
        job.handle(warehouse, job.stream, number)
        written.append(
            sum(
                spark.read.parquet(new).count()
                for new in warehouse.snapshot().folders - before.folders
            )
        )
    assert len(set(written[1:])) == 1 and written[-1] <= 100

    now = warehouse.snapshot()
    keyed = {table: stored.key for table, stored in now.tables.items() if stored.key}
    assert keyed
    for table, key in keyed.items():
        explained = get_physical_plan(
            now.matching(table, staging.keep(now[table].select(*key).limit(5)))
        )
        assert "Bucketed: true" in explained and "Bucketed: false" not in explained
