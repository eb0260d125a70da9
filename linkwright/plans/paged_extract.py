"""The extract step for consumers that need timestamped JSON pages in the CRM's response format."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from linkwright.entities import EntitySpec
from linkwright.functions.expressions import literal
from linkwright.functions.times import file_stamp
from linkwright.operators.frames import aggregate, union_all
from linkwright.operators.numbering import assign_row_numbers
from linkwright.plans.extract import Run, close_run, starting_marks
from linkwright.session import run_concurrently
from linkwright.sources.crm import Crm
from linkwright.storage.named_files import write_files
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Warehouse

PAGE_SIZE = 200
# The list of page files grows with the data, so this manifest is stored as a table.
PAGE_MANIFEST_TABLE = "page_manifest"


def run_paged_extract(
    crm: Crm, warehouse: Warehouse, output_dir: str, run: Run
) -> dict[str, int]:
    """Write one file per page, then commit the manifest, statistics and watermarks atomically.

    Returns the record count per entity. No page is written for an entity without records.
    """
    tx = warehouse.begin()
    watermarks = starting_marks(tx, run)
    with Staging(tx.spark) as staging:

        def paginate_entity(spec: EntitySpec) -> tuple[DataFrame, int]:
            fields = [*spec.own_fields, *([spec.parent.name] if spec.parent else [])]
            return paginate(
                run.records(crm, spec, watermarks), fields, spec, run.time, staging
            )

        results = run_concurrently(
            tx.spark,
            {spec.entity: partial(paginate_entity, spec) for spec in run.specs},
        )
        record_counts = {entity: total for entity, (_, total) in results.items()}
        tx.replace(
            PAGE_MANIFEST_TABLE,
            write_files(union_all(pages for pages, _ in results.values()), output_dir),
        )
    close_run(tx, "paged_extract", run.time, record_counts)
    return record_counts


def paginate(
    records: DataFrame,
    fields: Sequence[str],
    spec: EntitySpec,
    run_time: datetime,
    staging: Staging,
) -> tuple[DataFrame, int]:
    """Serialise the records' `fields` into JSON pages ordered by `Id`; return the pages and the record count."""
    attributes = f"struct({literal(spec.crm_object)} AS type) AS attributes"
    record_json = f"to_json(struct({attributes}, {', '.join(fields)}), map('ignoreNullFields', 'false'))"
    numbered, total = assign_row_numbers(records.select(*fields), ["Id"], staging)
    page_no = f"int((position - 1) div {PAGE_SIZE} + 1)"
    paged_records = numbered.selectExpr(
        f"{page_no} AS page_no", "position", f"{record_json} AS text"
    )
    pages = aggregate(
        paged_records,
        ["page_no"],
        listed="array_sort(collect_list(struct(position, text))).text",
    )

    result_set_id = f"{literal(spec.entity)} || '-' || {file_stamp(literal(run_time))}"
    next_offset = f"page_no * {PAGE_SIZE}L"
    pagination_fields = f"""if({next_offset} >= {total}, '"done":true',
                    '"done":false,"nextRecordsUrl":"/query/' || {result_set_id} || '-' || ({next_offset}) || '"')"""
    return (
        pages.selectExpr(
            f"format_string('changes-%s.%06d.json', {result_set_id}, page_no) AS file_name",
            f"{literal(spec.entity)} AS entity",
            f"{literal(run_time)} AS as_at",
            "page_no",
            f"""'{{"totalSize":{total},' || {pagination_fields} || ',"records":[' || array_join(listed, ',') || ']}}' AS body""",
        ),
        total,
    )
