"""The apply step for an application that receives changes through its HTTP API instead of its database."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from linkwright.entities import SYNCED_ENTITIES, EntitySpec
from linkwright.operators.frames import union_all
from linkwright.plans.apply import build_batch_from_pages
from linkwright.session import run_concurrently
from linkwright.storage.app_service import AppService
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Warehouse

RECEIPTS_TABLE = "push_receipts"


def push_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    service: AppService,
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
) -> dict[str, int]:
    """Send each key's latest values from the complete result sets, and store a receipt for every request.

    Changes are deduplicated by key before sending, so the result does not depend on request order.
    """
    tx = warehouse.begin()
    with Staging(tx.spark) as staging:
        batch = build_batch_from_pages(pages, specs, staging)

        def build_requests(spec: EntitySpec) -> DataFrame:
            return service.requests(
                spec.model, batch.winners_for(spec), spec.match, staging
            )

        jobs = {spec.model: partial(build_requests, spec) for spec in specs}
        jobs |= batch.quarantine_jobs(tx)
        results = run_concurrently(tx.spark, jobs)
        receipts = service.send(union_all(results[spec.model] for spec in specs))
        report = tx.replace(RECEIPTS_TABLE, receipts, refused="count_if(status >= 400)")
    tx.commit("push_pages", report)
    return report
