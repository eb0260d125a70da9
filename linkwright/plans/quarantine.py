"""Quarantine tables that store input a job could not process, so that nothing is silently dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.entities import SYNCED_MODELS, VERSION_COLUMN
from linkwright.functions.expressions import is_in
from linkwright.functions.keys import is_non_empty
from linkwright.marks import Marks
from linkwright.sources.crm import union_crm_records
from linkwright.sources.csv_files import file_records, parse_files, skipped_files
from linkwright.sources.pages import parse_pages, get_rejected_pages
from linkwright.sources.tables import Tables
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Warehouse

SKIPPED_FILES_TABLE = "skipped_files"
REJECTED_PAGES_TABLE = "rejected_pages"
INCOMPLETE_SETS_TABLE = "incomplete_result_sets"
KEYLESS_CHANGES_TABLE = "keyless_changes"
KEYLESS_RECORDS_TABLE = "keyless_records"
UNUSABLE_RECORDS_TABLE = "unusable_records"


def quarantine_keyless_records(warehouse: Warehouse, crm_tables: Tables) -> int:
    """Write a snapshot of the CRM records that have no application id and therefore cannot be matched."""
    keyless_records = union_crm_records(crm_tables, Marks()).filter(
        f"NOT {is_non_empty('id')}"
    )
    tx = warehouse.begin()
    report = tx.replace(
        KEYLESS_RECORDS_TABLE,
        keyless_records.select(
            "model", "crm_id", "name", "organisation__c", VERSION_COLUMN
        ),
    )
    tx.commit("quarantine_keyless_records", report)
    return report["rows"]


def quarantine_pages(warehouse: Warehouse, pages: DataFrame) -> int:
    """Quarantine pages that contain an error response or cannot be parsed."""
    return _write_quarantine(
        warehouse, REJECTED_PAGES_TABLE, get_rejected_pages(parse_pages(pages))
    )


def stage_valid_pages(
    warehouse: Warehouse, pages: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Parse and stage the pages, write the invalid ones to quarantine, and return all staged pages."""
    parsed = parse_pages(pages, fields).withColumn(
        "body", F.expr("if(records IS NULL, body, NULL)")
    )
    parsed = Staging(warehouse.spark).keep(parsed)
    _write_quarantine(warehouse, REJECTED_PAGES_TABLE, get_rejected_pages(parsed))
    return parsed


def stage_valid_records(
    warehouse: Warehouse, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse and stage the synced models' CSV files, quarantine invalid files, and return the remaining records."""
    parsed = Staging(warehouse.spark).keep(
        parse_files(files.filter(is_in("model", SYNCED_MODELS)), columns)
    )
    _write_quarantine(warehouse, SKIPPED_FILES_TABLE, skipped_files(parsed))
    return file_records(parsed)


def _write_quarantine(warehouse: Warehouse, table: str, rows: DataFrame) -> int:
    tx = warehouse.begin()
    count = tx.append_once(table, rows)
    tx.commit("set_aside", {table: count})
    return count
