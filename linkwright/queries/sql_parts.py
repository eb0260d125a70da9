"""Common table expressions shared by the DuckDB statements of several queries."""

MIN_WATERMARK = "TIMESTAMPTZ '2023-01-01 00:00:01+00'"
MID_YEAR = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
RUN_TIME = "TIMESTAMPTZ '2024-12-01 00:00:00+00'"
SYNCED_MODEL_FILTER = "model IN ('organisation', 'domain')"
NEWEST_FIRST = "last_modified DESC NULLS LAST, crm_id DESC NULLS LAST"
EPOCH_TEXT = (
    r"regexp_replace(rtrim((epoch_us(as_at) * 0.000001)::VARCHAR, '0'), '\.$', '.0')"
)

RECORDS = """records AS (
    SELECT 'organisation' AS model, 'organisation' AS entity, id AS crm_id, external_id__c AS id, name,
           last_modified
    FROM crm_accounts
    UNION ALL BY NAME
    SELECT 'domain' AS model, 'domainRelation' AS entity, id AS crm_id, external_id__c AS id, name,
           last_modified, organisation__c, parent_domain__c, public_suffix__c
    FROM crm_domains)"""

OBJECTS = """objects AS (
    SELECT 'organisation' AS model, * FROM app_organisations
    UNION ALL BY NAME SELECT 'domain' AS model, * FROM app_domains)"""

WATERMARKS = rf"""marks AS (
    SELECT entity, coalesce(
        CASE WHEN regexp_full_match(last_checked, '[\d-]{{10}}T[\d:]{{8}}(\.\d+)?(Z|[+-][\d:]+)')
             THEN try_cast(last_checked AS TIMESTAMPTZ) END, {MIN_WATERMARK}) AS mark
    FROM (VALUES ('organisation'), ('domainRelation'), ('orphanOrganisation')) entities(entity)
    LEFT JOIN sync_marks USING (entity))"""

INCREMENTAL_RECORDS = f"""{RECORDS}, {WATERMARKS}, taken AS (
    SELECT * FROM records JOIN marks USING (entity) WHERE last_modified > mark AND last_modified <= {RUN_TIME})"""

FULL_LOAD_RECORDS = (
    f"{RECORDS}, taken AS (SELECT * FROM records WHERE last_modified > {MIN_WATERMARK})"
)

CONTENT_TYPE_IDS = """types AS (
    SELECT model, min(id) AS listed_id, coalesce(min(id), 0) AS content_type_id
    FROM (VALUES ('organisation'), ('domain')) models(model) LEFT JOIN content_types USING (model)
    GROUP BY model),
first_links AS (
    SELECT content_type_id, object_id, min(id) AS link_id, first(crm_id ORDER BY id) AS link_crm_id, count(*) AS links
    FROM identity_links GROUP BY ALL),
own_links AS (SELECT l.*, model FROM identity_links l JOIN types ON listed_id = l.content_type_id)"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\n]*)'
FILES = rf"""texts AS (
    SELECT *, CASE WHEN ends_with(body, chr(10)) THEN body ELSE body || chr(10) END AS text FROM landed_files),
sheets AS (
    SELECT *, [
        [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
         FOR cell IN regexp_extract_all(line, '{_CSV_FIELD_PATTERN}[,\n]', 1)]
        FOR line IN regexp_extract_all(text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*\n')] AS lines
    FROM texts),
files AS (
    SELECT file_name, model, lines[1] AS header, lines[2:] AS lines,
        CASE WHEN model IS NULL THEN 'unlisted'
             WHEN body IS NULL THEN 'missing'
             WHEN NOT regexp_full_match(text, '({_CSV_FIELD_PATTERN}[,\n])*') THEN 'malformed'
             WHEN list_unique([len(line) FOR line IN lines]) > 1 THEN 'malformed'
             WHEN NOT list_has_all(lines[1], ['id', 'crm_id']) THEN 'bad_header'
             WHEN len(lines) = 1 THEN 'empty' ELSE 'ok' END AS status
    FROM sheets),
file_records AS (
    SELECT *, line[list_position(header, 'id')] AS id, line[list_position(header, 'crm_id')] AS crm_id
    FROM (SELECT file_name, model, header, unnest(lines) AS line FROM files WHERE status = 'ok')),
file_winners AS (
    SELECT DISTINCT ON (model, id) model, id, crm_id, file_name FROM file_records
    ORDER BY file_name DESC, crm_id DESC NULLS LAST)"""

PAGES = """answers AS (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS doc FROM result_pages),
paged AS (
    SELECT *, CASE WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_extract(doc, '$.records[*]') END AS items
    FROM answers),
page_records AS (SELECT entity, as_at, page_no, unnest(items) AS item FROM paged),
set_counts AS (
    SELECT entity, as_at, count(*) AS pages, count(*) - count(items) AS bad_pages,
           coalesce(sum(len(items)), 0)::BIGINT AS records,
           first(try_cast(doc ->> 'totalSize' AS BIGINT) ORDER BY page_no) FILTER (items IS NOT NULL) AS total_size,
           list(page_no ORDER BY page_no) AS numbers,
           last(doc ->> 'nextRecordsUrl' ORDER BY page_no) AS last_link
    FROM paged GROUP BY ALL),
sets AS (
    SELECT *, CASE WHEN bad_pages > 0 THEN 'bad_page'
                   WHEN numbers != range(1, pages + 1) OR last_link IS NOT NULL THEN 'missing_page'
                   WHEN total_size IS DISTINCT FROM records THEN 'count_mismatch'
                   ELSE 'complete' END AS status
    FROM set_counts),
complete_records AS (SELECT * FROM page_records JOIN sets USING (entity, as_at) WHERE status = 'complete')"""


def select_latest_per_key(source: str, key: str = "model, id") -> str:
    """Build a subquery that selects the latest row per key from `source`."""
    return f"(SELECT DISTINCT ON ({key}) * FROM {source} ORDER BY {NEWEST_FIRST})"


def staged(source: str) -> str:
    """Build the `staged` CTE: rows of `source` that pass the staging rules, with their content type."""
    return f"""{CONTENT_TYPE_IDS}, staged AS (
    SELECT *, id AS object_id FROM {source} JOIN types USING (model)
    WHERE length(id) <= 255 AND coalesce(length(crm_id), 0) <= 255)"""


def build_synced_links_cte(
    source: str, order_by: str = "crm_id DESC NULLS LAST"
) -> str:
    """Build the `synced_links` CTE: the identity table after upserting `source`. Inserted links have a null ID."""
    return f"""{staged(source)},
link_winners AS (
    SELECT DISTINCT ON (content_type_id, object_id) content_type_id, object_id, crm_id, link_id
    FROM staged LEFT JOIN first_links USING (content_type_id, object_id) ORDER BY {order_by}),
synced_links AS (
    SELECT l.id AS link_id, l.object_id, l.content_type_id,
           if(w.link_id IS NULL, l.crm_id, w.crm_id) AS crm_id, l.batch
    FROM identity_links l LEFT JOIN link_winners w ON w.link_id = l.id
    UNION ALL SELECT NULL, object_id, content_type_id, crm_id, NULL FROM link_winners WHERE link_id IS NULL)"""


def select_updated_objects(updates: str, *extra_columns: str) -> str:
    """Build a SELECT of the entity rows `o` after applying the deduplicated updates `w`, plus any extra columns."""
    columns = ", ".join(
        [
            "o.model",
            "o.id",
            "if(w.id IS NULL, o.crm_id, w.crm_id) AS crm_id",
            *extra_columns,
        ]
    )
    return f"SELECT {columns} FROM objects o LEFT JOIN {updates} w ON w.model = o.model AND w.id = o.id"


def select_all_targets(updates: str) -> str:
    """Build a union of `synced_links` and the updated entity rows in a common schema."""
    return f"""SELECT 'identity' AS target, object_id, content_type_id, link_id, crm_id FROM synced_links
UNION ALL SELECT model, id, NULL, NULL, crm_id FROM ({select_updated_objects(updates)})"""
