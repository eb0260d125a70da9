import json
import shutil
from dataclasses import asdict

import pytest

from linkwright.audits.catalogue import AUDITS
from linkwright.cli import main
from linkwright.entities import DOMAIN_WITH_OWNER
from linkwright.marks import Marks
from linkwright.queries.trial import ENTITY_TABLES, IDENTITY_TABLES, RUN_TIME
from linkwright.streaming.result_sets import get_complete_set_records
from tests.support import to_multiset

RUN_TIME_ARGS = ("--run-time", "2024-12-01T00:00:00Z")


@pytest.fixture
def run(spark, warehouse, odd_folder, capsys):
    """Initialise the warehouse and provide a function that runs a CLI command and returns its parsed report."""

    def run_command(*args):
        main([*map(str, args), "--warehouse", warehouse.folder])
        return json.loads(capsys.readouterr().out)

    run_command(
        "init", *ENTITY_TABLES, *IDENTITY_TABLES, "sync_marks", "--source", odd_folder
    )
    return run_command


def test_apply_uses_config_from_extract_manifest(
    run, warehouse, odd, odd_folder, tmp_path
):
    config_path = tmp_path / "config.json"
    config_path.write_text(
        json.dumps({"entities": [asdict(DOMAIN_WITH_OWNER), "orphanOrganisation"]})
    )
    extract_counts = run(
        "extract", "--source", odd_folder, "--config", config_path, *RUN_TIME_ARGS
    )
    assert set(extract_counts) == {"domainRelation", "orphanOrganisation"}
    assert list(run("apply")[0]["entities"]) == ["domain"]
    owner_columns = ["id", "crm_organisation_id"]
    assert to_multiset(
        warehouse.snapshot()["app_domains"].select(owner_columns)
    ) != to_multiset(odd["app_domains"].select(owner_columns))


def test_stream_load_and_maintenance_commands_report_changes(run, odd_folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_folder}/change_feed.parquet", tmp_path / "inbox")
    assert (
        run("stream", "entity_updates", "--input", tmp_path / "inbox")["entities"][
            "organisation"
        ]["updated"]
        > 0
    )
    assert (
        run("load", "upsert", "--source", odd_folder)["entities"]["domain"]["inserted"]
        > 0
    )
    assert run("tidy", "--source", odd_folder)["removed"] > 0
    assert run("mirror", "--source", odd_folder)["entities"]["domain"]["updated"] > 0


def test_suggestions_and_table_extracts_are_written_to_warehouse(
    run, warehouse, odd_folder
):
    suggest_report = run(
        "suggest", "--source", odd_folder, "--train-before", "2024-07-01T00:00:00Z"
    )
    extract_counts = run(
        "extract", "--source", odd_folder, "--format", "table", "--full", *RUN_TIME_ARGS
    )
    snapshot = warehouse.snapshot()
    assert snapshot["suggested_links"].count() == suggest_report["rows"] > 0
    assert snapshot["domain_extract"].count() == extract_counts["domainRelation"] > 0


def test_streams_ingest_page_and_csv_files_from_disk(
    run, warehouse, odd, odd_folder, tmp_path
):
    folder = tmp_path / "landing"
    key = odd["app_domains"].filter("id RLIKE '^[0-9]{2}$'").first().id
    extract_counts = run(
        "extract",
        "--source",
        odd_folder,
        "--format",
        "pages",
        "--landing",
        folder,
        *RUN_TIME_ARGS,
    )
    (folder / "changes-domainRelation-1.csv").write_text(
        f'id,crm_id\n{key},"two\nlines"\n'
    )
    assert run("stream", "complete_answers", "--input", folder)["waiting_sets"] == 0
    assert run("stream", "file_updates", "--input", folder) == 1
    snapshot = warehouse.snapshot()
    complete_record_counts = to_multiset(
        get_complete_set_records(snapshot).select("entity", "as_at")
    )
    assert complete_record_counts == {
        (entity, RUN_TIME): count for entity, count in extract_counts.items()
    }
    assert (key, "two\nlines") in to_multiset(
        snapshot["app_domains"].select("id", "crm_id")
    )
    with pytest.raises(ValueError, match="cannot be ranked"):
        run("load", "pages", "--source", odd_folder)


@pytest.mark.parametrize("name", AUDITS)
def test_every_audit_returns_rows_for_edge_case_tables(name, odd, staging):
    assert not AUDITS[name](odd, Marks(), staging).isEmpty()
