import pytest

from linkwright.audits.previews import reconcile_identity_sync
from linkwright.operators.merge import MergeCounts
from linkwright.plans.apply import apply_feed, apply_files, mirror
from linkwright.plans.identity import CountMismatchError, PhaseCounts, sync_links
from linkwright.plans.identity_upkeep import prune_links, repair_links
from linkwright.plans.setup import initialise
from linkwright.queries import landed
from linkwright.queries.trial import ENTITY_TABLES, IDENTITY_TABLES
from tests.support import (
    to_multiset,
    collect_tables,
    day,
    run_duckdb_query,
    seed_warehouse,
)

TABLES = (*ENTITY_TABLES, *IDENTITY_TABLES, "run_stats")


@pytest.fixture
def cloned(warehouse, odd):
    initialise(warehouse, odd, TABLES)
    return warehouse


def test_apply_files_preserves_other_columns_and_quarantines_invalid_input(
    cloned, odd, odd_folder
):
    report = apply_files(cloned, odd["landed_files"], odd["lookup_rows"])
    snapshot = cloned.snapshot()
    for name in ENTITY_TABLES:
        assert snapshot[name].columns == odd[name].columns
        assert to_multiset(snapshot[name].drop("crm_id")) == to_multiset(
            odd[name].drop("crm_id")
        )
    skipped_sql = f"""SELECT file_name, status FROM ({landed.CHECK_LANDED_FILES_SQL})
                  WHERE model IN ('organisation', 'domain') AND records IS NULL"""
    assert to_multiset(
        snapshot["skipped_files"].select("file_name", "reason")
    ) == to_multiset(run_duckdb_query(odd_folder, skipped_sql))
    assert (
        snapshot["rejected_lookup_rows"].count() + report.identity.phases[0].expected
        == odd["lookup_rows"].count()
    )


def test_upsert_reports_counts_and_quarantines_null_key_rows(frame, warehouse):
    existing_rows = [("same", "S", "a"), ("moved", "M", "a"), ("alone", "A", "a")]
    seed_warehouse(
        warehouse,
        app_organisations=frame("app_organisations", *existing_rows),
        app_domains=frame("app_domains"),
    )
    feed = [("a", "same"), ("b", "moved"), ("c", "new"), ("d", None)]
    changes_df = frame(
        "change_feed",
        *[
            (crm_id, "organisation", key, "N", None, day(1), day(2))
            for crm_id, key in feed
        ],
    )
    report = apply_feed(warehouse, changes_df, insert=True)
    assert report.entities == {
        "organisation": MergeCounts(2, 1, 1),
        "domain": MergeCounts(0, 0, 0),
    }
    assert ("new", None, "c") in collect_tables(warehouse)["app_organisations"]
    assert [
        row.crm_id for row in warehouse.snapshot()["keyless_changes"].collect()
    ] == ["d"]


def test_mirror_warns_when_column_is_cleared_but_not_repopulated(cloned, odd, caplog):
    mirror(cloned, odd)
    assert (
        "app_domains.crm_organisation_id is cleared but not refilled" in caplog.messages
    )


def test_identity_sync_produces_expected_counts_and_links(frame, warehouse):
    links = [(0, "1", 7, "old", "batch"), (4, "1", 7, "second", None)]
    links += [(5, "2", 7, "old", None), (9, None, 7, "x", None)]
    content_types_df = frame(
        "content_types", (8, "imports", "domain"), (7, "registry", "domain")
    )
    seed_warehouse(
        warehouse,
        identity_links=frame("identity_links", *links),
        content_types=content_types_df,
    )
    rows = [
        ("1", "a", "domain"),
        ("1", "b", "domain"),
        ("2", None, "domain"),
        ("1", "c", "organisation"),
    ]
    lookup_df = frame("lookup_rows", *rows, ("3" * 256, "d", "domain"))
    expected = [
        ("content_type_updates", 3, 4),
        ("existing_updates", 2, 3),
        ("new_inserts", 1, 1),
    ]
    assert to_multiset(
        reconcile_identity_sync(warehouse.snapshot(), lookup_df).drop("ok")
    ) == to_multiset(expected)

    with pytest.raises(CountMismatchError):
        sync_links(warehouse, lookup_df, strict=True)
    assert warehouse.snapshot().version == 1
    assert sync_links(warehouse, lookup_df).phases == [
        PhaseCounts(*phase) for phase in expected
    ]
    *existing_links, inserted_link = sorted(collect_tables(warehouse)["identity_links"])
    assert existing_links == [
        (0, "1", 7, "b", "batch"),
        links[1],
        (5, "2", 7, None, None),
        links[3],
    ]
    assert inserted_link[1:] == ("1", 0, "c", None)
    assert collect_tables(warehouse)["rejected_lookup_rows"] == to_multiset(
        [("3" * 256, "d", "domain", "too_long", None)]
    )


def test_repair_and_prune_modify_only_reported_links(cloned, odd):
    expected_links = {
        link.id: link.asDict() for link in odd["identity_links"].collect()
    }
    assert repair_links(cloned, odd)["repaired"] > 0 and prune_links(cloned) > 0
    snapshot = cloned.snapshot()
    for repair in snapshot["link_repairs"].collect():
        expected_links[repair.id]["object_id"] = repair.object_id
    for removed in snapshot["removed_links"].collect():
        del expected_links[removed.id]
    assert to_multiset(snapshot["identity_links"]) == to_multiset(
        tuple(link.values()) for link in expected_links.values()
    )
