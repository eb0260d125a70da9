"""Reports on CRM data and application tables. None of them modifies a target table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkwright.audits import crm_quality, hierarchy, previews, stored_values, targets
from linkwright.marks import Marks
from linkwright.plans.quarantine import (
    KEYLESS_RECORDS_TABLE,
    quarantine_keyless_records,
)
from linkwright.plans.suggestions import SUGGESTIONS_TABLE, suggest_links
from linkwright.queries import sql_parts as sql
from linkwright.queries.trial import MID_YEAR, RUN_TIME, set_up_trial
from linkwright.sources.tables import ParquetTables
from linkwright.storage.staging import materialize_with_staging


def null_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the CRM records that have no application ID."""
    tables, warehouse = set_up_trial(spark, data_dir)
    quarantine_keyless_records(warehouse, tables)
    return warehouse.snapshot()[KEYLESS_RECORDS_TABLE]


NULL_KEY_QUARANTINE_SQL = f"""
WITH {sql.FULL_LOAD_RECORDS}
SELECT model, crm_id, name, organisation__c, last_modified FROM taken WHERE coalesce(id, '') = ''"""


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CRM records that share an application ID, and identify the one that deduplication keeps."""
    return crm_quality.competing_records(ParquetTables(spark, data_dir))


DUPLICATE_SOURCE_KEYS_SQL = f"""
WITH {sql.RECORDS}
SELECT model, crm_id, id, count(*) OVER same AS records,
       first_value(crm_id) OVER (same ORDER BY {sql.NEWEST_FIRST}) AS winner_crm_id
FROM records WHERE id != '' WINDOW same AS (PARTITION BY model, id) QUALIFY count(*) OVER same > 1"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling references from CRM records to application IDs, owners and parent domains."""
    return crm_quality.broken_references(ParquetTables(spark, data_dir))


CHECK_REFERENCES_SQL = f"""
WITH {sql.RECORDS}, {sql.OBJECTS}, broken(model, crm_id, field, value) AS (
    SELECT model, crm_id, 'external_id__c', id FROM records ANTI JOIN objects USING (model, id)
    UNION ALL SELECT model, crm_id, 'organisation__c', organisation__c FROM records
              WHERE organisation__c NOT IN (SELECT id FROM crm_accounts)
    UNION ALL SELECT model, crm_id, 'parent_domain__c', parent_domain__c FROM records
              WHERE parent_domain__c NOT IN (SELECT id FROM crm_domains))
SELECT * FROM broken WHERE value != ''"""


def damaged_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application IDs in the CRM corrupted by padding or numeric conversion, with the repaired ID."""
    return crm_quality.mangled_ids(ParquetTables(spark, data_dir))


DAMAGED_EXTERNAL_IDS_SQL = rf"""
WITH {sql.RECORDS}, {sql.OBJECTS}, candidates AS (
    SELECT model, crm_id, id AS external_id__c,
           coalesce(nullif(ltrim(regexp_extract(id, '[0-9]+'), '0'), ''), '0') AS repaired_id
    FROM records ANTI JOIN objects USING (model, id) WHERE regexp_full_match(id, ' *[0-9]+(\.0)? *'))
SELECT *, EXISTS (SELECT 1 FROM records WHERE model = c.model AND id = repaired_id) AS taken
FROM candidates c WHERE EXISTS (SELECT 1 FROM objects WHERE model = c.model AND id = repaired_id)"""


def reconcile_entity_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by the outcome they would have in a full load: null key, superseded, unmatched or applied."""
    return previews.entity_update_balance(ParquetTables(spark, data_dir), Marks())


RECONCILE_ENTITY_UPDATES_SQL = f"""
WITH {sql.FULL_LOAD_RECORDS}, {sql.OBJECTS}, fates AS (
    SELECT model, CASE WHEN coalesce(id, '') = '' THEN 'null_key' WHEN rank > 1 THEN 'superseded'
                       WHEN o.id IS NULL THEN 'unmatched' WHEN o.crm_id = r.crm_id THEN 'confirmed'
                       ELSE 'changed' END AS fate
    FROM (SELECT *, row_number() OVER (PARTITION BY model, id ORDER BY {sql.NEWEST_FIRST}) AS rank FROM taken) r
    LEFT JOIN objects o USING (model, id))
SELECT model, count(fate) AS extracted, count(*) FILTER (fate = 'null_key') AS null_keys,
       count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'unmatched') AS unmatched,
       count(*) FILTER (fate IN ('confirmed', 'changed')) AS updated, count(*) FILTER (fate = 'changed') AS changed
FROM (VALUES ('organisation'), ('domain')) models(model) LEFT JOIN fates USING (model) GROUP BY model"""


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the values that the next incremental sync would update and the links that it would insert."""
    tables = ParquetTables(spark, data_dir)
    return previews.preview_pending_changes(
        tables, Marks.from_table(tables["sync_marks"]), RUN_TIME
    )


SYNC_DRY_RUN_SQL = f"""
WITH {sql.INCREMENTAL_RECORDS}, {sql.OBJECTS}, {sql.CONTENT_TYPE_IDS},
best AS (SELECT model, id, id AS object_id, crm_id FROM {sql.select_latest_per_key("taken WHERE length(id) BETWEEN 1 AND 255")}),
actions(model, object_id, action, old_crm_id, new_crm_id) AS (
    SELECT model, id, 'update_entity', o.crm_id, best.crm_id FROM best JOIN objects o USING (model, id)
    UNION ALL
    SELECT model, id, if(link_id IS NULL, 'add_link', 'update_link'), link_crm_id, crm_id
    FROM best JOIN types USING (model) LEFT JOIN first_links USING (content_type_id, object_id))
SELECT * FROM actions WHERE old_crm_id IS DISTINCT FROM new_crm_id"""


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records modified after each entity's watermark that are pending for the next run."""
    tables = ParquetTables(spark, data_dir)
    return previews.summarize_backlog(tables, Marks.from_table(tables["sync_marks"]))


SYNC_BACKLOG_SQL = f"""
WITH {sql.RECORDS}, {sql.WATERMARKS}, covered AS (
    SELECT entity, id, last_modified FROM records
    UNION ALL SELECT 'orphanOrganisation', external_id__c, last_modified
              FROM crm_accounts a ANTI JOIN crm_domains d ON d.organisation__c = a.id),
marked AS (SELECT *, if(last_modified > mark, last_modified, NULL) AS due FROM marks LEFT JOIN covered USING (entity))
SELECT entity, mark, count(last_modified) AS records, count(due) AS pending,
       count(due) FILTER (coalesce(id, '') = '') AS pending_null_keys,
       min(due) AS oldest_pending, max(due) AS newest_pending
FROM marked GROUP BY entity, mark"""


def drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all CRM records with the entity tables by key to find changes that incremental runs missed."""
    return targets.drift(ParquetTables(spark, data_dir))


DRIFT_AUDIT_SQL = f"""
WITH {sql.RECORDS}, {sql.OBJECTS}
SELECT model, id, w.crm_id AS source_crm_id, o.crm_id AS app_crm_id,
    CASE WHEN o.id IS NULL THEN 'missing_in_app' WHEN w.id IS NULL THEN 'missing_in_crm'
         WHEN o.crm_id IS NULL THEN 'unlinked' WHEN o.crm_id = w.crm_id THEN 'in_sync'
         ELSE 'different' END AS status
FROM {sql.select_latest_per_key("records WHERE id != ''")} w FULL JOIN objects o USING (model, id)"""


def identity_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose CRM ID is inconsistent between the entity tables and the identity table."""
    return targets.link_disagreements(ParquetTables(spark, data_dir))


IDENTITY_CONSISTENCY_SQL = f"""
WITH {sql.OBJECTS}, {sql.CONTENT_TYPE_IDS}
SELECT model, id, crm_id AS entity_crm_id, link_id, link_crm_id, coalesce(links, 0) AS links,
    CASE WHEN link_id IS NULL AND crm_id IS NOT NULL THEN 'no_link'
         WHEN link_id IS NOT NULL AND crm_id IS DISTINCT FROM link_crm_id THEN 'differs' END AS problem
FROM objects JOIN types t USING (model)
LEFT JOIN first_links l ON l.content_type_id = t.content_type_id AND object_id = id
WHERE problem IS NOT NULL"""


def deleted_crm_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored CRM IDs whose record no longer exists, and report where they are stored."""
    return targets.deleted_references(ParquetTables(spark, data_dir))


DELETED_CRM_REFERENCES_SQL = f"""
WITH {sql.RECORDS}, {sql.OBJECTS}, {sql.CONTENT_TYPE_IDS}, stored(place, object_id, link_id, crm_id, model) AS (
    SELECT 'identity', object_id, id, crm_id, model FROM own_links
    UNION ALL SELECT model, id, NULL, crm_id, model FROM objects
    UNION ALL SELECT 'domain_owner', id, NULL, crm_organisation_id, 'organisation' FROM app_domains)
SELECT * EXCLUDE (model) FROM stored ANTI JOIN records USING (model, crm_id) WHERE crm_id IS NOT NULL"""


def shared_crm_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CRM IDs shared by multiple application rows. These arise because relinking never clears the old row."""
    return targets.shared_ids(ParquetTables(spark, data_dir))


SHARED_CRM_IDS_SQL = f"""
WITH {sql.RECORDS}, {sql.OBJECTS}
SELECT model, id, crm_id, count(*) OVER (PARTITION BY model, crm_id) AS holders, entity IS NOT NULL AS confirmed
FROM objects LEFT JOIN records USING (model, id, crm_id) WHERE crm_id != '' QUALIFY holders > 1"""


def translate_domain_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CRM domain, its parent and its owner to application IDs."""
    return targets.domains_in_app_ids(ParquetTables(spark, data_dir))


TRANSLATE_DOMAIN_REFERENCES_SQL = f"""
WITH {sql.CONTENT_TYPE_IDS}, names AS (
    SELECT DISTINCT ON (model, crm_id) model, crm_id, object_id
    FROM identity_links JOIN types USING (content_type_id) WHERE object_id IS NOT NULL ORDER BY id)
SELECT d.id AS crm_id, own.object_id AS domain_id, up.object_id AS parent_id, owner.object_id AS organisation_id
FROM crm_domains d
LEFT JOIN names own ON own.model = 'domain' AND own.crm_id = d.id
LEFT JOIN names up ON up.model = 'domain' AND up.crm_id = parent_domain__c
LEFT JOIN names owner ON owner.model = 'organisation' AND owner.crm_id = organisation__c"""


def organisation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each organisation's domains are correctly synced to the application."""
    return targets.domain_coverage(ParquetTables(spark, data_dir))


ORGANISATION_COVERAGE_SQL = """
SELECT a.id AS crm_id, a.name, count(d.id) AS domains, count(nullif(d.external_id__c, '')) AS keyed,
       count(o.id) AS known, count(*) FILTER (o.crm_id = d.id) AS in_sync, max(d.last_modified) AS last_change
FROM crm_accounts a LEFT JOIN crm_domains d ON d.organisation__c = a.id
LEFT JOIN app_domains o ON o.id = nullif(d.external_id__c, '') GROUP BY a.id, a.name"""


def invalid_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links with a missing object ID, an unknown content type, an ID that is too long or a non-UUID batch."""
    return stored_values.invalid_links(ParquetTables(spark, data_dir))


INVALID_IDENTITY_LINKS_SQL = """
SELECT *, 'no_object' AS fault FROM identity_links WHERE coalesce(object_id, '') = ''
UNION ALL SELECT *, 'unknown_type' FROM identity_links ANTI JOIN content_types t ON t.id = content_type_id
UNION ALL SELECT *, 'too_long' FROM identity_links WHERE greatest(length(object_id), length(crm_id)) > 255
UNION ALL SELECT *, 'bad_batch' FROM identity_links
          WHERE regexp_replace(batch, '[0-9a-fA-F]', '0', 'g') != '00000000-0000-0000-0000-000000000000'"""


def damaged_crm_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truncated or lowercased CRM IDs in the entity tables, with the repaired ID where it is unambiguous."""
    return stored_values.mangled_crm_ids(ParquetTables(spark, data_dir))


DAMAGED_CRM_IDS_SQL = f"""
WITH {sql.RECORDS}, {sql.OBJECTS}, lost AS (SELECT * FROM objects ANTI JOIN records USING (model, crm_id)),
fitting AS (
    SELECT o.model, o.id, o.crm_id, r.crm_id AS meant
    FROM lost o JOIN records r ON r.model = o.model AND lower(r.crm_id) = o.crm_id
    UNION SELECT o.model, o.id, o.crm_id, r.crm_id
    FROM lost o JOIN records r ON r.model = o.model AND r.crm_id[:15] = o.crm_id)
SELECT model, id, crm_id, if(count(*) = 1, min(meant), NULL) AS repaired_crm_id, count(*) AS candidates
FROM fitting GROUP BY model, id, crm_id"""


def check_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs and entities whose recorded count is missing or differs from the delivered row count."""
    return stored_values.miscounted_runs(ParquetTables(spark, data_dir))


CHECK_RUN_STATS_SQL = f"""
WITH entities(model, entity) AS (
    VALUES ('organisation', 'organisation'), ('domain', 'domainRelation'), ('orphan', 'orphanOrganisation')),
runs AS (
    SELECT entity, as_at, count(*) FILTER (f.model = e.model) AS delivered FROM change_feed f, entities e GROUP BY ALL)
SELECT r.entity, as_at, delivered, records AS recorded
FROM runs r LEFT JOIN run_stats s ON s.entity = r.entity AND as_at_datetime = {sql.EPOCH_TEXT}
WHERE records IS DISTINCT FROM delivered"""


def domain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each domain's root and depth, flagging dangling parent references and cycles."""
    return materialize_with_staging(
        spark, partial(hierarchy.roots, ParquetTables(spark, data_dir)["crm_domains"])
    )


DOMAIN_ROOTS_SQL = """
WITH RECURSIVE tree AS (
    SELECT id, id AS root_id, 0 AS depth, if(parent_domain__c IS NULL, 'rooted', 'dangling') AS status
    FROM crm_domains d WHERE NOT EXISTS (SELECT 1 FROM crm_domains WHERE id = d.parent_domain__c)
    UNION ALL SELECT d.id, root_id, depth + 1, status FROM crm_domains d JOIN tree ON tree.id = parent_domain__c)
SELECT id AS crm_id, root_id, depth, coalesce(status, 'cycle') AS status FROM crm_domains LEFT JOIN tree USING (id)"""


def inherit_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each domain's owner, falling back to the nearest ancestor with a valid owner."""
    tables = ParquetTables(spark, data_dir)
    return materialize_with_staging(
        spark,
        partial(
            hierarchy.inherited_owners, tables["crm_domains"], tables["crm_accounts"]
        ),
    )


INHERIT_ORGANISATION_SQL = """
WITH RECURSIVE marked AS (
    SELECT *, EXISTS (SELECT 1 FROM crm_accounts a WHERE a.id = organisation__c) AS owned FROM crm_domains),
heirs AS (
    SELECT id, organisation__c AS organisation_crm_id, id AS from_domain_id, 0 AS distance FROM marked WHERE owned
    UNION ALL SELECT d.id, organisation_crm_id, from_domain_id, distance + 1
              FROM marked d JOIN heirs ON heirs.id = parent_domain__c WHERE NOT owned)
SELECT id AS crm_id, organisation_crm_id, from_domain_id, distance FROM crm_domains LEFT JOIN heirs USING (id)"""


def suggest_organisation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn name variants from accounts linked before mid-year, and suggest an organisation for all others."""
    tables, warehouse = set_up_trial(spark, data_dir)
    suggest_links(
        warehouse, tables["crm_accounts"], tables["app_organisations"], MID_YEAR
    )
    return warehouse.snapshot()[SUGGESTIONS_TABLE]
