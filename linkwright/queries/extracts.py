"""Variants of the extract step. Each returns its landed output, read back from storage."""

from pyspark.sql import DataFrame, SparkSession

from linkwright.entities import DOMAIN, ORPHAN, VERSION_COLUMN
from linkwright.plans.extract import Run, run_extract, run_table_extract
from linkwright.plans.paged_extract import PAGE_MANIFEST_TABLE, run_paged_extract
from linkwright.queries import sql_parts as sql
from linkwright.queries.trial import RUN_TIME, create_landing, set_up_trial
from linkwright.sources.crm import CrmTables
from linkwright.sources.pages import parse_pages
from linkwright.storage.named_files import read_files
from linkwright.storage.staging import new_staging_path

# Domain extract columns, excluding the ID, model and version columns.
DETAIL_COLUMNS = [
    name
    for name in DOMAIN.columns
    if name not in ("crm_id", "id", "model", VERSION_COLUMN)
]


def extract_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the watermarks and extract all records after the minimum watermark to CSV. Return both extracts."""
    tables, warehouse = set_up_trial(spark, data_dir)
    landing = create_landing(spark)
    manifest = run_extract(
        CrmTables(tables), warehouse, landing, Run(RUN_TIME, full=True)
    )
    return landing.read_extracts(manifest).select(
        "model", "crm_id", "id", *DETAIL_COLUMNS
    )


EXTRACT_FULL_SQL = f"""
WITH {sql.FULL_LOAD_RECORDS}
SELECT nullif(COLUMNS(*), '') FROM (
    SELECT model, crm_id, r.id, r.name, organisation__c, parent_domain__c, public_suffix__c,
           owner.id AS organisation__r_id, owner.name AS organisation__r_name
    FROM taken r LEFT JOIN crm_accounts owner ON owner.id = organisation__c)"""


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records changed between the stored watermarks and the run time. Return the ID lookup."""
    tables, warehouse = set_up_trial(spark, data_dir, "sync_marks")
    landing = create_landing(spark)
    return landing.read_lookup(
        run_extract(CrmTables(tables), warehouse, landing, Run(RUN_TIME))
    )


EXTRACT_INCREMENTAL_SQL = f"""
WITH {sql.INCREMENTAL_RECORDS} SELECT nullif(id, '') AS id, nullif(crm_id, '') AS crm_id, model FROM taken"""


def extract_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally extract organisations that own no domain, and advance only their watermark."""
    tables, warehouse = set_up_trial(spark, data_dir, "sync_marks")
    run_table_extract(CrmTables(tables), warehouse, Run(RUN_TIME, [ORPHAN]))
    return warehouse.snapshot()["orphan_extract"].select(
        "crm_id", "object_id", "name", "model"
    )


EXTRACT_ORPHANS_SQL = f"""
WITH {sql.WATERMARKS}
SELECT id AS crm_id, external_id__c AS object_id, name, 'orphan' AS model
FROM crm_accounts a
WHERE last_modified > (SELECT mark FROM marks WHERE entity = 'orphanOrganisation')
  AND last_modified <= {sql.RUN_TIME}
  AND NOT EXISTS (SELECT 1 FROM crm_domains WHERE organisation__c = a.id)"""


def extract_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one incremental window to dated, numbered JSON files. Return a summary of each file."""
    tables, warehouse = set_up_trial(spark, data_dir, "sync_marks")
    pages_dir = new_staging_path(spark, "pages")
    run_paged_extract(CrmTables(tables), warehouse, pages_dir, Run(RUN_TIME))
    manifest_df = warehouse.snapshot()[PAGE_MANIFEST_TABLE].select(
        "file_name", "entity", "page_no"
    )
    return parse_pages(read_files(manifest_df, pages_dir)).selectExpr(
        "entity",
        "page_no",
        "total_size",
        "bigint(size(records)) AS records",
        "array_min(records.Id) AS first_id",
        "array_max(records.Id) AS last_id",
        "next_link IS NOT NULL AS has_next",
    )


EXTRACT_TO_PAGES_SQL = f"""
WITH {sql.INCREMENTAL_RECORDS}, placed AS (
    SELECT entity, crm_id, count(*) OVER (PARTITION BY entity) AS total_size,
           ((row_number() OVER (PARTITION BY entity ORDER BY crm_id) + 199) // 200)::INTEGER AS page_no
    FROM taken)
SELECT entity, page_no, total_size, count(*) AS records, min(crm_id) AS first_id, max(crm_id) AS last_id,
       page_no * 200 < total_size AS has_next
FROM placed GROUP BY entity, page_no, total_size"""
