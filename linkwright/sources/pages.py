"""Parse and validate the CRM's paginated JSON responses.

Each page is a row of `file_name`, `entity`, `as_at`, `page_no` and `body`. The pages for one entity and run
time form a result set. A data page is a JSON object with a `records` array; anything else is rejected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkwright.entities import ALL_ENTITIES, EntitySpec
from linkwright.functions.expressions import let, mapped
from linkwright.functions.json_text import parse_json_strict
from linkwright.operators.frames import aggregate, explode_structs
from linkwright.storage.staging import Staging

RESULT_SET_KEY = ["entity", "as_at"]

_JSON_WHITESPACE = r"[ \t\r\n]*+"


def build_record_schema(fields: Sequence[str]) -> str:
    """The declared type of a record: all text, with fields such as `Organisation__r.Id` in a struct."""
    subfields_by_name: dict[str, list[str]] = {}
    for field in fields:
        name, _, subfield = field.partition(".")
        subfields_by_name.setdefault(name, []).extend([subfield] if subfield else [])
    field_defs = [
        f"{name}: {build_record_schema(subfields) if subfields else 'string'}"
        for name, subfields in subfields_by_name.items()
    ]
    return f"struct<{', '.join(field_defs)}>"


def parse_pages(pages_df: DataFrame, fields: Sequence[str] = ("Id",)) -> DataFrame:
    """Add `total_size` and, for data pages, `next_link`, `records` with the given fields and their count, `held`."""
    record_schema = build_record_schema(fields)
    envelope_template = (
        "struct<totalSize: string, nextRecordsUrl: string, records: array<{}>>"
    )
    # Fall back to parsing each element separately, so one malformed element does not drop the page's other records.
    fallback_expr = let(
        "page",
        parse_json_strict("body", envelope_template.format("string")),
        f"""struct(page.totalSize, page.nextRecordsUrl,
                   transform(page.records, element -> from_json(element, '{record_schema}')) AS records)""",
    )
    page_expr = f"coalesce({parse_json_strict('body', envelope_template.format(record_schema))}, {fallback_expr})"
    return pages_df.selectExpr("*", f"inline(array({page_expr}))").selectExpr(
        *pages_df.columns,
        "try_cast(totalSize AS bigint) AS total_size",
        "if(records IS NULL, NULL, nextRecordsUrl) AS next_link",
        "array_size(records) AS held",
        "records",
    )


def explode_page_records(
    parsed_df: DataFrame, spec: EntitySpec, fields: Sequence[str]
) -> DataFrame:
    """Return one row per record, with its page key, its model and `fields` renamed to the spec's column names."""
    page_key = [*RESULT_SET_KEY, "page_no"]
    model_expr = mapped(
        "entity",
        {
            entity_spec.entity: entity_spec.model
            for entity_spec in (*ALL_ENTITIES, spec)
        },
    )
    field_exprs = [f"{field} AS {spec.column(field)}" for field in fields]
    return explode_structs(parsed_df, "records", page_key).selectExpr(
        *page_key, f"{model_expr} AS model", *field_exprs
    )


def get_rejected_pages(parsed_df: DataFrame) -> DataFrame:
    """Return non-data pages with their raw bodies, classified as `error` (with code and message) or `unreadable`."""
    first_item_expr = f"get({parse_json_strict('body', 'array<string>')}, 0)"
    is_object_array = (
        rf"regexp_like(body, r'\A{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}\{{')"
    )
    error_expr = f"from_json(if({is_object_array}, {first_item_expr}, NULL), 'errorCode string, message string')"
    return (
        parsed_df.filter("records IS NULL")
        .selectExpr("*", f"{error_expr} AS error")
        .selectExpr(
            "file_name",
            *RESULT_SET_KEY,
            "page_no",
            "if(error.errorCode IS NULL, 'unreadable', 'error') AS reason",
            "error.errorCode AS error_code",
            "if(error.errorCode IS NULL, NULL, error.message) AS message",
            "body",
        )
    )


def summarize_result_sets(parsed_df: DataFrame) -> DataFrame:
    """Return one row per result set, with its page and record counts and its `status`.

    The status is the first match among `bad_page`, `missing_page` (page numbers are not contiguous from 1, or
    the last page has a next link), `count_mismatch` (the record count differs from the reported total) and
    `complete`.
    """
    return select_summary_columns(aggregate_page_stats(compute_page_stats(parsed_df)))


def compute_page_stats(parsed_df: DataFrame) -> DataFrame:
    """Convert each page to a fixed-size partial aggregate of its result set. These can be merged in any order."""
    return parsed_df.selectExpr(
        *RESULT_SET_KEY,
        "1L AS pages",
        "bigint(held IS NULL) AS bad_pages",
        "bigint(coalesce(held, 0)) AS records",
        "if(held IS NULL, NULL, struct(page_no, total_size)) AS opening",
        "struct(page_no, next_link IS NOT NULL AS has_next) AS ending",
        f"{_page_hash_expr('page_no - 1L')} ^ {_page_hash_expr('page_no')} AS chain",
    )


def aggregate_page_stats(stats_df: DataFrame, /, **extra_aggs: str) -> DataFrame:
    """Merge page statistics into one row per result set, adding its `status` and any `extra_aggs`."""
    sum_aggs = {name: f"sum({name})" for name in ("pages", "bad_pages", "records")}
    sequence_aggs = {
        "opening": "min(opening)",
        "ending": "max(ending)",
        "chain": "bit_xor(chain)",
    }
    # Hashes shared by adjacent pages cancel under XOR, so n pages leave hash(0) ^ hash(n) only if numbered 1 to n.
    is_contiguous = f"chain = {_page_hash_expr('0')} ^ {_page_hash_expr('pages')}"
    return aggregate(
        stats_df, RESULT_SET_KEY, **sum_aggs, **sequence_aggs, **extra_aggs
    ).selectExpr(
        "*",
        f"""CASE WHEN bad_pages > 0 THEN 'bad_page'
                 WHEN ending.has_next OR NOT ({is_contiguous}) THEN 'missing_page'
                 WHEN opening.total_size = records THEN 'complete'
                 ELSE 'count_mismatch' END AS status""",
    )


def select_summary_columns(stats_df: DataFrame) -> DataFrame:
    return stats_df.select(
        *RESULT_SET_KEY, "pages", "bad_pages", "opening.total_size", "records", "status"
    )


def validate_result_sets(pages_df: DataFrame, staging: Staging) -> DataFrame:
    """Return the output of `summarize_result_sets` plus a `distinct_ids` count that reveals duplicate records."""
    parsed_df = staging.keep(parse_pages(pages_df).drop("file_name", "body"))
    id_counts_df = aggregate(
        explode_structs(parsed_df, "records", RESULT_SET_KEY),
        RESULT_SET_KEY,
        ids="count(DISTINCT Id)",
    )
    return (
        summarize_result_sets(parsed_df)
        .join(id_counts_df, RESULT_SET_KEY, "left")
        .selectExpr(
            *RESULT_SET_KEY,
            "pages",
            "bad_pages",
            "total_size",
            "records",
            "coalesce(ids, 0) AS distinct_ids",
            "status",
        )
    )


def _page_hash_expr(page_no: str) -> str:
    return f"xxhash64(bigint({page_no}))"
