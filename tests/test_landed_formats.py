"""Tests for CSV files and JSON pages. All test data, valid or malformed, is synthetic."""

import json
from linkwright.marks import Marks
from linkwright.queries import landed
from linkwright.sources.pages import (
    parse_pages,
    get_rejected_pages,
    summarize_result_sets,
)
from linkwright.sources.recorded_answers import RecordedPulls
from tests.odd_tables import PULL_STATUSES
from tests.support import to_multiset, day


def parse_csv_reference(body: str) -> list[list[str]] | None:
    """Parse a CSV document into rows of fields, or return None if its quoting is malformed."""
    rows, state = [[""]], "start"
    for character in body.removesuffix("\n"):
        if state == "quoted":
            state = "closed" if character == '"' else state
            rows[-1][-1] += character.strip('"')
        elif character == '"':
            if state == "plain":
                return None
            rows[-1][-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character in ",\n":
            rows += [[]] if character == "\n" else []
            rows[-1].append("")
            state = "start"
        elif state == "closed":
            return None
        else:
            rows[-1][-1] += character
            state = "plain"
    return None if state == "quoted" else rows


def test_query_results_do_not_rescan_raw_input_files(spark, odd_folder):
    for query in (
        landed.read_landed_files,
        landed.flatten_result_pages,
        landed.check_result_sets,
    ):
        assert not any(
            odd_folder in file for file in query(spark, odd_folder).inputFiles()
        )


def make_parsed_pages(frame, *pages):
    rows = [
        ("f", entity, day(1), page_no, json.dumps(body))
        for entity, page_no, body in pages
    ]
    return parse_pages(frame("result_pages", *rows))


def test_result_sets_get_first_matching_status(frame):
    first_page = {"totalSize": 2, "nextRecordsUrl": "/n", "records": [{}]}
    last_page = {"totalSize": 9, "records": [{}]}
    cases = {
        "whole": ([(2, last_page), (1, first_page)], "complete"),
        "nothing changed": ([(1, {"totalSize": 0, "records": []})], "complete"),
        "error": ([(1, first_page), (3, [{"errorCode": "X"}])], "bad_page"),
        "gap": ([(1, first_page), (3, last_page)], "missing_page"),
        "twice": ([(1, first_page), (1, first_page), (3, last_page)], "missing_page"),
        "no end": ([(1, first_page), (2, first_page)], "missing_page"),
        "short": ([(1, last_page)], "count_mismatch"),
        "no total": ([(1, {"records": []})], "count_mismatch"),
    }
    summary_df = summarize_result_sets(
        make_parsed_pages(
            frame,
            *[(name, *page) for name, (pages, _) in cases.items() for page in pages]
        )
    )
    assert to_multiset(summary_df.select("entity", "status")) == to_multiset(
        (name, status) for name, (_, status) in cases.items()
    )


def test_page_truncated_at_any_position_is_rejected(frame):
    body = json.dumps(
        {
            "totalSize": 2,
            "records": [{"Id": "a"}, {"Id": "b", "x": {"y": []}}],
            "done": True,
        }
    )
    pages_df = frame(
        "result_pages",
        *[("f", "e", day(1), length, body[:length]) for length in range(len(body) + 1)]
    )
    rejected_df = get_rejected_pages(parse_pages(pages_df)).select("reason", "body")
    assert to_multiset(rejected_df) == to_multiset(
        ("unreadable", body[:length]) for length in range(len(body))
    )


def test_only_complete_recorded_pulls_yield_new_and_undated_records(odd, staging):
    pulls = RecordedPulls(odd["crm_answers"], staging)
    assert [
        row.status
        for row in sorted(pulls.outcomes.filter("entity = 'organisation'").collect())
    ] == PULL_STATUSES
    changes_df = pulls.changes(Marks.from_table(odd["sync_marks"]))
    actual_df = changes_df.selectExpr(
        "instance_id", "crm_id", "last_modified IS NOT NULL"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(0, "r1", True), (0, "r0", False), (0, "r1", False)]
    )
