"""Queries that store, summarise and profile the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkwright.audits import deliveries, estimates
from linkwright.plans.statistics import RUN_STATS, record_feed_counts
from linkwright.queries import sql_parts as sql
from linkwright.queries.trial import MID_YEAR, RUN_TIME, set_up_trial
from linkwright.sources.feed import filter_latest_run, get_latest_versions
from linkwright.sources.tables import ParquetTables
from linkwright.storage.history import write_history, read_history
from linkwright.storage.staging import materialize_with_staging


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["change_feed"]


def land_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs to dated directories, then rewrite the latest to simulate a retry. Return the history."""
    tables, warehouse = set_up_trial(spark, data_dir)
    write_history(warehouse, tables["change_feed"])
    write_history(warehouse, filter_latest_run(tables["change_feed"]))
    history_df = read_history(warehouse)
    return history_df.select(
        "model", "as_at", "crm_id", "id", "name", "organisation__c", "last_modified"
    )


RUN_HISTORY_SQL = "SELECT model, as_at, crm_id, id, name, organisation__c, last_modified FROM change_feed"


def record_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the row counts per run and entity. Return the statistics table."""
    tables, warehouse = set_up_trial(spark, data_dir, RUN_STATS)
    record_feed_counts(warehouse, tables["change_feed"])
    return warehouse.snapshot()[RUN_STATS]


RECORD_RUN_STATS_SQL = f"""
WITH runs AS (
    SELECT {sql.EPOCH_TEXT} AS as_at_datetime,
           count(*) FILTER (model = 'organisation') AS organisation,
           count(*) FILTER (model = 'domain') AS domainRelation,
           count(*) FILTER (model = 'orphan') AS orphanOrganisation
    FROM change_feed GROUP BY as_at),
counted AS (UNPIVOT runs ON organisation, domainRelation, orphanOrganisation INTO NAME entity VALUE n)
SELECT entity, as_at_datetime, coalesce(n, records) AS records
FROM run_stats FULL JOIN counted USING (entity, as_at_datetime)"""


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest version of each CRM record with its delivery count."""
    tables, warehouse = set_up_trial(spark, data_dir)
    latest_df = get_latest_versions(tables.on_all_cores("change_feed"))
    tx = warehouse.begin()
    tx.commit("compact_changes", tx.replace("compacted_changes", latest_df))
    return tx["compacted_changes"]


COMPACT_CHANGES_SQL = """
SELECT DISTINCT ON (model, crm_id) model, crm_id, id, name, organisation__c, last_modified, as_at,
       count(*) OVER (PARTITION BY model, crm_id) AS deliveries
FROM change_feed
ORDER BY last_modified DESC NULLS LAST, as_at DESC, id DESC NULLS LAST, name DESC NULLS LAST,
         organisation__c DESC NULLS LAST"""


def run_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's duplicate deliveries and the late-arriving changes that a watermark scan would miss."""
    return materialize_with_staging(
        spark, partial(deliveries.run_quality, _read_change_feed(spark, data_dir))
    )


RUN_DELIVERY_QUALITY_SQL = """
WITH runs AS (SELECT as_at, lag(as_at) OVER (ORDER BY as_at) AS previous_as_at FROM change_feed GROUP BY as_at),
marked AS (
    SELECT *, last_modified IS NOT NULL
              AND row_number() OVER (PARTITION BY model, crm_id, last_modified ORDER BY as_at) = 1 AS fresh
    FROM change_feed)
SELECT as_at, previous_as_at, count(*) AS delivered, count(*) - count(last_modified) AS undated,
       count(*) FILTER (fresh) AS new_versions, count(last_modified) FILTER (NOT fresh) AS repeats,
       count(*) FILTER (fresh AND last_modified <= previous_as_at) AS late,
       count(*) FILTER (fresh AND last_modified > as_at) AS ahead
FROM marked JOIN runs USING (as_at) GROUP BY ALL"""


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods (SCD Type 2) of each application object's link to a CRM record."""
    return deliveries.link_periods(_read_change_feed(spark, data_dir))


LINK_HISTORY_SQL = f"""
WITH points AS (
    SELECT model, id, last_modified AS valid_from, max(crm_id) AS crm_id FROM change_feed
    WHERE {sql.SYNCED_MODEL_FILTER} AND id IS NOT NULL AND last_modified IS NOT NULL GROUP BY ALL),
starts AS (
    SELECT * FROM points
    QUALIFY crm_id IS DISTINCT FROM lag(crm_id) OVER (PARTITION BY model, id ORDER BY valid_from))
SELECT model, id, valid_from,
       lead(valid_from) OVER (PARTITION BY model, id ORDER BY valid_from) AS valid_to, crm_id
FROM starts"""


def diff_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that were added, or whose key or owner changed, between mid-year and the run time."""
    return deliveries.get_changes_between(
        ParquetTables(spark, data_dir).on_all_cores("change_feed"), MID_YEAR, RUN_TIME
    )


_SNAPSHOT_AS_OF = f"""(
    SELECT DISTINCT ON (model, crm_id) * FROM change_feed WHERE {sql.SYNCED_MODEL_FILTER} AND as_at <= {{}}
    ORDER BY last_modified DESC NULLS LAST, as_at DESC, id DESC NULLS LAST, organisation__c DESC NULLS LAST)"""

DIFF_BETWEEN_RUNS_SQL = f"""
SELECT model, crm_id, if(a.as_at IS NULL, 'added', 'changed') AS change, a.id AS old_id, b.id AS new_id,
       a.organisation__c AS old_owner, b.organisation__c AS new_owner
FROM {_SNAPSHOT_AS_OF.format(sql.RUN_TIME)} b LEFT JOIN {_SNAPSHOT_AS_OF.format(sql.MID_YEAR)} a USING (model, crm_id)
WHERE change = 'added' OR old_id IS DISTINCT FROM new_id OR old_owner IS DISTINCT FROM new_owner"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group application IDs into connected components, linked transitively by shared CRM IDs."""
    return materialize_with_staging(
        spark, partial(deliveries.tangles, _read_change_feed(spark, data_dir))
    )


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE ties AS (SELECT DISTINCT model, id, crm_id FROM change_feed WHERE {sql.SYNCED_MODEL_FILTER} AND id != ''),
steps AS (SELECT DISTINCT model, a.id, b.id AS other FROM ties a JOIN ties b USING (model, crm_id)),
reach AS (
    SELECT * FROM steps
    UNION SELECT r.model, r.id, s.other FROM reach r JOIN steps s ON s.model = r.model AND s.id = r.other)
SELECT r.model, r.id, min(other) AS cluster_id, count(DISTINCT other) AS app_ids, count(DISTINCT crm_id) AS crm_ids
FROM reach r JOIN ties t ON t.model = r.model AND t.id = r.other GROUP BY ALL"""


def approx_changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed records per month and overall, to compare incremental and full loads."""
    return estimates.changed_records(_read_change_feed(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery lag of changes, to help choose the schedule and the overlap between runs."""
    return estimates.delivery_lag(_read_change_feed(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's most frequent application IDs, e.g. from automation loops or shared placeholder IDs."""
    return estimates.flooding_keys(_read_change_feed(spark, data_dir))
