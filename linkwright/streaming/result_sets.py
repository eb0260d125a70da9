"""Buffer the records of paginated results until their result set is complete.

Each page is parsed once and persisted in `received_pages`, so it survives restarts. `result_set_status` tracks
which sets are complete, and only their records are exposed. Each batch incrementally updates per-set statistics,
so no set is ever collected in one place and earlier pages are never reread. If a later page invalidates a set
that appeared complete, its records are retracted.
"""

from pyspark.sql import DataFrame

from linkwright.entities import ORGANISATION
from linkwright.operators.joins import lookup
from linkwright.session import run_concurrently
from linkwright.sources.pages import (
    RESULT_SET_KEY,
    aggregate_page_stats,
    explode_page_records,
    compute_page_stats,
    parse_pages,
    select_summary_columns,
)
from linkwright.sources.tables import Tables
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Transaction
from linkwright.streaming.runner import StreamJob

RECEIVED_PAGES = "received_pages"
SET_STATUS = "result_set_status"

# Record fields common to all entities.
_FIELDS = ORGANISATION.fields
_INCOMPLETE_FILTER = "status != 'complete'"


def complete_answers(pages: DataFrame) -> StreamJob:
    """Build a job that ingests pages in any order. Each commit reports the incomplete set count; sets never expire."""
    parsed_df = _parse_for_storage(pages)
    schemas = {
        RECEIVED_PAGES: parsed_df.schema,
        SET_STATUS: aggregate_page_stats(compute_page_stats(parsed_df)).schema,
    }
    return StreamJob("complete_answers", pages, [_ingest_pages], schemas)


def get_complete_set_records(tables: Tables) -> DataFrame:
    """Return the records of all result sets that are complete as of the last committed batch."""
    complete_keys_df = (
        tables[SET_STATUS].filter("status = 'complete'").select(*RESULT_SET_KEY)
    )
    return explode_page_records(
        lookup(tables[RECEIVED_PAGES], complete_keys_df, RESULT_SET_KEY, "left_semi"),
        ORGANISATION,
        _FIELDS,
    )


def waiting_sets(tables: Tables) -> DataFrame:
    """Return the incomplete result sets, with the reason in the `status` column."""
    return select_summary_columns(tables[SET_STATUS].filter(_INCOMPLETE_FILTER))


def _parse_for_storage(pages: DataFrame) -> DataFrame:
    return parse_pages(pages, _FIELDS).drop("body")


def _ingest_pages(tx: Transaction, batch: DataFrame) -> dict[str, int]:
    with Staging(tx.spark) as staging:
        pages = staging.keep(_parse_for_storage(batch))

        def merge_page_stats(existing_df: DataFrame) -> DataFrame:
            stats_df = existing_df.unionByName(
                compute_page_stats(pages), allowMissingColumns=True
            )
            merged_df = aggregate_page_stats(
                stats_df, waited=f"count_if({_INCOMPLETE_FILTER})"
            )
            return merged_df.selectExpr(
                *existing_df.columns,
                f"nullif(int({_INCOMPLETE_FILTER}) - waited, 0) AS _more_waiting",
            )

        jobs = {
            "pages": lambda: tx.append(RECEIVED_PAGES, pages),
            "sets": lambda: tx.update(
                SET_STATUS,
                pages.select(*RESULT_SET_KEY),
                merge_page_stats,
                more="sum(_more_waiting)",
            ),
        }
        results = run_concurrently(tx.spark, jobs)
    tx.state["waiting_sets"] = tx.state.get("waiting_sets", 0) + results["sets"]["more"]
    return {"pages": results["pages"], "waiting_sets": tx.state["waiting_sets"]}
