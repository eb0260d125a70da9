"""Queries over a log of recorded CRM API responses."""

from pyspark.sql import DataFrame, SparkSession

from linkwright.marks import Marks
from linkwright.queries import sql_parts as sql
from linkwright.sources.recorded_answers import RecordedPulls
from linkwright.sources.tables import ParquetTables
from linkwright.storage.staging import materialize_with_staging

_PULLS = """RECURSIVE docs AS (SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM crm_answers),
best AS (
    SELECT DISTINCT ON (instance_id, request) instance_id, request, try_cast(doc ->> 'totalSize' AS BIGINT) AS total,
           CASE WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_extract(doc, '$.records[*]') END AS items,
           if(items IS NULL, NULL, doc ->> 'nextRecordsUrl') AS link
    FROM docs WHERE request != 'token' ORDER BY items IS NULL, answer_id DESC),
walk AS (
    SELECT *, request AS entity, [request] AS seen FROM best WHERE request IN ('organisation', 'domainRelation')
    UNION ALL SELECT b.*, entity, list_append(seen, b.request)
              FROM walk w JOIN best b ON b.instance_id = w.instance_id AND b.request = w.link
              WHERE NOT list_contains(seen, b.request)),
walked AS (
    SELECT instance_id, entity, count(*) AS pages, sum(len(items))::BIGINT AS records, count(items) AS usable,
           first(total ORDER BY len(seen)) AS total, last(link ORDER BY len(seen)) AS last_link,
           last(seen ORDER BY len(seen)) AS path
    FROM walk GROUP BY ALL),
instances AS (
    SELECT instance_id, bool_or(request = 'token' AND (doc ->> 'access_token') IS NOT NULL) AS granted
    FROM docs GROUP BY ALL),
pulls AS (
    SELECT instance_id, entity, pages, records,
        CASE WHEN NOT granted THEN 'no_token' WHEN pages IS NULL THEN 'not_asked'
             WHEN list_contains(path, last_link) THEN 'loop' WHEN usable < pages THEN 'bad_page'
             WHEN last_link IS NOT NULL THEN 'missing_page'
             WHEN EXISTS (SELECT 1 FROM best b WHERE b.instance_id = i.instance_id AND list_contains(path[2:], b.link)
                          AND NOT list_contains(path, b.request)) THEN 'tangled'
             WHEN records = total THEN 'complete' ELSE 'count_mismatch' END AS status
    FROM (SELECT *, unnest(['organisation', 'domainRelation']) AS entity FROM instances) i
    LEFT JOIN walked USING (instance_id, entity))"""


def check_recorded_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the pull completed for each CRM instance and entity, with the failure reason if not."""
    responses_df = ParquetTables(spark, data_dir)["crm_answers"]
    return materialize_with_staging(
        spark, lambda staging: RecordedPulls(responses_df, staging).outcomes
    )


PULL_OUTCOMES_SQL = f"""
WITH {_PULLS}
SELECT instance_id, entity, status, if(status = 'complete', pages, NULL) AS pages,
       if(status = 'complete', records, NULL) AS records
FROM pulls"""


def recover_recorded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records changed since the watermarks, from the complete pulls of all CRM instances."""
    tables = ParquetTables(spark, data_dir)
    watermarks = Marks.from_table(tables["sync_marks"])
    columns = [
        "instance_id",
        "model",
        "crm_id",
        "id",
        "name",
        "organisation__c",
        "last_modified",
    ]
    return materialize_with_staging(
        spark,
        lambda staging: RecordedPulls(tables["crm_answers"], staging).changes(
            watermarks
        )[columns],
    )


RECORDED_CHANGES_SQL = rf"""
WITH {_PULLS}, {sql.WATERMARKS}, taken AS (
    SELECT instance_id, entity, mark, unnest(items) AS item
    FROM walk JOIN pulls USING (instance_id, entity) JOIN marks USING (entity) WHERE status = 'complete')
SELECT instance_id, if(entity = 'organisation', entity, 'domain') AS model, item ->> 'Id' AS crm_id,
       item ->> 'external_id__c' AS id, item ->> 'Name' AS name,
       if(model = 'domain', item ->> 'Organisation__c', NULL) AS organisation__c,
       CASE WHEN regexp_matches(item ->> 'LastModifiedDate', 'T.*(Z|[+-][\d:]+)$')
            THEN try_cast(item ->> 'LastModifiedDate' AS TIMESTAMPTZ) END AS last_modified
FROM taken WHERE last_modified IS NULL OR last_modified > mark"""
