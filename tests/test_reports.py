"""Test each report on a small synthetic dataset against manually computed results."""

from datetime import UTC, datetime

import pytest

from linkwright.marks import INITIAL_WATERMARK
from linkwright.queries import feed, reports
from tests.support import to_multiset, day, write_tables

ORG, DOM = "organisation", "domain"
BEFORE_MIN_WATERMARK = datetime(2022, 6, 1, tzinfo=UTC)
MARCH, JUNE, AUGUST, DECEMBER = (day(5, month) for month in (3, 6, 8, 12))

TABLES = {
    "crm_accounts": [
        ("A1", "Alm", "1", MARCH),
        ("A2", "Alm again", "1", AUGUST),
        ("A3", "Bok", " 02.0", AUGUST),
        ("A4", "Cur", "", DECEMBER),
        ("A5", "Dal", None, BEFORE_MIN_WATERMARK),
        ("A6", "Esk", "4", AUGUST),
    ],
    # Columns: ID, name, owner, parent, suffix, application ID, last modified
    "crm_domains": [
        ("D1", "alm.example", "A1", None, None, "1", MARCH),
        ("D2", "x.alm.example", "a1", "D1", None, "2", MARCH),
        ("D3", "y.x.alm.example", None, "D2", None, "2", MARCH),
        ("D4", "lost.example", "A1", "gone", None, "01", JUNE),
        ("D5", "loop.example", "", "D5", None, None, JUNE),
    ],
    "app_organisations": [
        ("1", "Alm", "A1"),
        ("2", "Bok", "A1"),
        ("3", "Cur", "a4"),
        ("4", "Esk", None),
    ],
    "app_domains": [("1", None, "D1", "A1"), ("2", None, None, "gone")],
    "content_types": [(10, "core", ORG), (20, "core", DOM), (30, "imports", DOM)],
    "identity_links": [
        (0, "1", 10, "A1", None),
        (1, "1", 10, "A2", None),
        (2, "1", 20, "d1", "manual"),
        (3, "2", 30, "gone", None),
        (4, None, 20, "D2", None),
        (5, "7", 20, "D2", None),
        (6, "8", 99, None, None),
    ],
    "sync_marks": [(ORG, "2024-03-05T02:00:00+02:00"), ("domainRelation", "last week")],
    # Columns: CRM ID, model, application ID, name, owner, last modified, run timestamp
    "change_feed": [
        ("D1", DOM, "1", "old", "A1", day(1), MARCH),
        ("D1", DOM, "1", "old", "A1", day(1), MARCH),
        ("D2", DOM, "1", None, None, day(3), MARCH),
        ("A1", ORG, "1", None, None, None, MARCH),
        ("D1", DOM, "1", "new", "A2", JUNE, AUGUST),
        ("D2", DOM, "2", None, None, day(2), AUGUST),
        ("D3", DOM, "3", None, None, DECEMBER, AUGUST),
    ],
    "run_stats": [
        (entity, str(run_time.timestamp()), record_count)
        for run_time, counts in ((MARCH, (1, 3, 0)), (AUGUST, (621, 4)))
        for entity, record_count in zip(
            (ORG, "domainRelation", "orphanOrganisation"), counts
        )
    ],
}

EXPECTED = {
    reports.null_key_quarantine: [
        (ORG, "A4", "Cur", None, DECEMBER),
        (DOM, "D5", "loop.example", "", JUNE),
    ],
    reports.duplicate_source_keys: [
        (ORG, "A1", "1", 2, "A2"),
        (ORG, "A2", "1", 2, "A2"),
        (DOM, "D2", "2", 2, "D3"),
        (DOM, "D3", "2", 2, "D3"),
    ],
    reports.check_references: [
        (ORG, "A3", "external_id__c", " 02.0"),
        (DOM, "D2", "organisation__c", "a1"),
        (DOM, "D4", "external_id__c", "01"),
        (DOM, "D4", "parent_domain__c", "gone"),
    ],
    reports.damaged_external_ids: [
        (ORG, "A3", " 02.0", "2", False),
        (DOM, "D4", "01", "1", True),
    ],
    reports.reconcile_entity_updates: [
        (ORG, 5, 1, 1, 1, 2, 2),
        (DOM, 5, 1, 1, 1, 2, 1),
    ],
    reports.sync_dry_run: [
        (ORG, "1", "update_entity", "A1", "A2"),
        (ORG, "1", "update_link", "A1", "A2"),
        (ORG, " 02.0", "add_link", None, "A3"),
        (ORG, "4", "update_entity", None, "A6"),
        (ORG, "4", "add_link", None, "A6"),
        (DOM, "1", "update_link", "d1", "D1"),
        (DOM, "2", "update_entity", None, "D3"),
        (DOM, "2", "add_link", None, "D3"),
        (DOM, "01", "add_link", None, "D4"),
    ],
    reports.sync_backlog: [
        (ORG, MARCH, 6, 4, 1, AUGUST, DECEMBER),
        ("domainRelation", INITIAL_WATERMARK, 5, 5, 1, MARCH, JUNE),
        ("orphanOrganisation", INITIAL_WATERMARK, 5, 4, 1, AUGUST, DECEMBER),
    ],
    reports.drift_audit: [
        (ORG, "1", "A2", "A1", "different"),
        (ORG, " 02.0", "A3", None, "missing_in_app"),
        (ORG, "2", None, "A1", "missing_in_crm"),
        (ORG, "3", None, "a4", "missing_in_crm"),
        (ORG, "4", "A6", None, "unlinked"),
        (DOM, "1", "D1", "D1", "in_sync"),
        (DOM, "2", "D3", None, "unlinked"),
        (DOM, "01", "D4", None, "missing_in_app"),
    ],
    reports.identity_consistency: [
        (ORG, "2", "A1", None, None, 0, "no_link"),
        (ORG, "3", "a4", None, None, 0, "no_link"),
        (DOM, "1", "D1", 2, "d1", 1, "differs"),
    ],
    reports.deleted_crm_references: [
        (ORG, "3", None, "a4"),
        ("domain_owner", "2", None, "gone"),
        ("identity", "1", 2, "d1"),
    ],
    reports.shared_crm_ids: [(ORG, "1", "A1", 2, True), (ORG, "2", "A1", 2, False)],
    reports.translate_domain_references: [
        ("D1", None, None, "1"),
        ("D2", "7", None, None),
        ("D3", None, "7", None),
        ("D4", None, None, "1"),
        ("D5", None, None, None),
    ],
    reports.organisation_coverage: [
        ("A1", "Alm", 2, 2, 1, 1, JUNE),
        *[(*account[:2], 0, 0, 0, 0, None) for account in TABLES["crm_accounts"][1:]],
    ],
    reports.invalid_identity_links: [
        (2, "1", 20, "d1", "manual", "bad_batch"),
        (4, None, 20, "D2", None, "no_object"),
        (6, "8", 99, None, None, "unknown_type"),
    ],
    reports.damaged_crm_ids: [(ORG, "3", "a4", "A4", 1)],
    reports.check_run_stats: [
        (ORG, AUGUST, 0, 621),
        ("domainRelation", AUGUST, 3, 4),
        ("orphanOrganisation", AUGUST, 0, None),
    ],
    reports.domain_roots: [
        ("D1", "D1", 0, "rooted"),
        ("D2", "D1", 1, "rooted"),
        ("D3", "D1", 2, "rooted"),
        ("D4", "D4", 0, "dangling"),
        ("D5", None, None, "cycle"),
    ],
    reports.inherit_organisation: [
        ("D1", "A1", "D1", 0),
        ("D2", "A1", "D1", 1),
        ("D3", "A1", "D1", 2),
        ("D4", "A1", "D4", 0),
        ("D5", None, None, None),
    ],
    feed.compact_changes: [
        (DOM, "D1", "1", "new", "A2", JUNE, AUGUST, 3),
        (DOM, "D2", "1", None, None, day(3), MARCH, 2),
        (DOM, "D3", "3", None, None, DECEMBER, AUGUST, 1),
        (ORG, "A1", "1", None, None, None, MARCH, 1),
    ],
    feed.run_delivery_quality: [
        (MARCH, None, 4, 1, 2, 1, 0, 0),
        (AUGUST, MARCH, 3, 0, 3, 0, 1, 1),
    ],
    feed.link_history: [
        (DOM, "1", day(1), day(3), "D1"),
        (DOM, "1", day(3), JUNE, "D2"),
        (DOM, "1", JUNE, None, "D1"),
        (DOM, "2", day(2), None, "D2"),
        (DOM, "3", DECEMBER, None, "D3"),
    ],
    feed.diff_between_runs: [
        (DOM, "D1", "changed", "1", "1", "A1", "A2"),
        (DOM, "D3", "added", None, "3", None, None),
    ],
    feed.identity_clusters: [
        (DOM, "1", "1", 2, 2),
        (DOM, "2", "1", 2, 2),
        (DOM, "3", "3", 1, 1),
        (ORG, "1", "1", 1, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(spark, folder, report):
    assert to_multiset(report(spark, folder)) == to_multiset(EXPECTED[report])
