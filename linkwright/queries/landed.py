"""Queries that read, validate and archive landed CSV files and JSON result pages."""

from pyspark.sql import DataFrame, SparkSession

from linkwright.entities import DOMAIN
from linkwright.plans.quarantine import (
    REJECTED_PAGES_TABLE,
    quarantine_pages,
    stage_valid_pages,
    stage_valid_records,
)
from linkwright.queries import sql_parts as sql
from linkwright.queries.extracts import DETAIL_COLUMNS
from linkwright.queries.trial import set_up_trial
from linkwright.sources.csv_files import file_checks
from linkwright.sources.pages import (
    RESULT_SET_KEY,
    explode_page_records,
    validate_result_sets,
)
from linkwright.sources.tables import ParquetTables
from linkwright.storage.archive import OwnLanding, record_archiving
from linkwright.storage.staging import Staging, new_staging_path


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid CSV extracts into a common schema regardless of their columns, preserving text values."""
    tables, warehouse = set_up_trial(spark, data_dir)
    return stage_valid_records(
        warehouse, tables["landed_files"], ["id", "crm_id", *DETAIL_COLUMNS]
    )


READ_LANDED_FILES_SQL = f"""
WITH {sql.FILES}
SELECT file_name, model, id, crm_id,
       {", ".join(f"line[list_position(header, '{name}')] AS {name}" for name in DETAIL_COLUMNS)}
FROM file_records WHERE {sql.SYNCED_MODEL_FILTER}"""


def check_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing directory against the manifest, reporting whether each file is valid or why it is not."""
    return file_checks(ParquetTables(spark, data_dir)["landed_files"])


CHECK_LANDED_FILES_SQL = f"""
WITH {sql.FILES}, counts AS (
    SELECT file_name, count(line) AS records, count(line) - count(id) AS null_ids,
           count(DISTINCT id) AS distinct_ids
    FROM files LEFT JOIN file_records USING (file_name) WHERE status IN ('ok', 'empty') GROUP BY file_name)
SELECT file_name, model, status, records, null_ids, distinct_ids FROM files LEFT JOIN counts USING (file_name)"""


def archive_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the files to a landing directory and archive those in the manifest. Return each file's location."""
    tables, warehouse = set_up_trial(spark, data_dir)
    files_df = tables["landed_files"]
    landing = OwnLanding(files_df, archive=new_staging_path(spark, "archive"))
    record_archiving(
        warehouse, landing.move_to_archive(files_df.filter("model IS NOT NULL"))
    )
    return landing.inventory(files_df)


ARCHIVE_PROCESSED_FILES_SQL = """
SELECT file_name,
       CASE WHEN body IS NULL THEN 'missing' WHEN model IS NULL THEN 'landing' ELSE 'archive' END AS location,
       strlen(body) AS size_bytes, sha256(body) AS sha256
FROM landed_files"""


def flatten_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages to one row per record, using the landing column names. Quarantine invalid pages."""
    tables, warehouse = set_up_trial(spark, data_dir)
    records_df = explode_page_records(
        stage_valid_pages(warehouse, tables["result_pages"], DOMAIN.fields),
        DOMAIN,
        DOMAIN.fields,
    )
    return records_df.select(
        *RESULT_SET_KEY, "page_no", "model", "crm_id", "id", *DETAIL_COLUMNS
    )


FLATTEN_RESULT_PAGES_SQL = f"""
WITH {sql.PAGES}
SELECT entity, as_at, page_no,
    CASE entity WHEN 'organisation' THEN 'organisation' WHEN 'domainRelation' THEN 'domain'
                WHEN 'orphanOrganisation' THEN 'orphan' END AS model,
    item ->> 'Id' AS crm_id, item ->> 'external_id__c' AS id, item ->> 'Name' AS name,
    item ->> 'Organisation__c' AS organisation__c, item ->> 'Parent_domain__c' AS parent_domain__c,
    item ->> 'Public_suffix__c' AS public_suffix__c, item ->> '$.Organisation__r.Id' AS organisation__r_id,
    item ->> '$.Organisation__r.Name' AS organisation__r_name
FROM page_records"""


def check_result_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all pages and records of each paginated result set were landed."""
    return validate_result_sets(
        ParquetTables(spark, data_dir)["result_pages"], Staging(spark)
    )


CHECK_RESULT_SETS_SQL = f"""
WITH {sql.PAGES}, ids AS (SELECT entity, as_at, count(DISTINCT item ->> 'Id') AS n FROM page_records GROUP BY ALL)
SELECT entity, as_at, pages, bad_pages, total_size, records, coalesce(n, 0) AS distinct_ids, status
FROM sets LEFT JOIN ids USING (entity, as_at)"""


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine pages that contain an error response or cannot be parsed. Return them without their bodies."""
    tables, warehouse = set_up_trial(spark, data_dir)
    quarantine_pages(warehouse, tables["result_pages"])
    return warehouse.snapshot()[REJECTED_PAGES_TABLE].drop("body")


REJECTED_PAGES_SQL = f"""
WITH {sql.PAGES}, rejected AS (SELECT *, doc ->> '$[0].errorCode' AS error_code FROM paged WHERE items IS NULL)
SELECT file_name, entity, as_at, page_no, if(error_code IS NULL, 'unreadable', 'error') AS reason, error_code,
       if(error_code IS NULL, NULL, doc ->> '$[0].message') AS message
FROM rejected"""
