"""Registry of the CLI's audit reports. Each takes the tables, the watermarks and a staging folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from linkwright.audits import (
    crm_quality,
    deliveries,
    estimates,
    hierarchy,
    previews,
    stored_values,
    targets,
)
from linkwright.marks import Marks, get_run_cutoff
from linkwright.sources.recorded_answers import RecordedPulls
from linkwright.sources.tables import Tables
from linkwright.storage.staging import Staging

Audit = Callable[[Tables, Marks, Staging], DataFrame]


def _make_table_audit(report_fn: Callable[[Tables], DataFrame]) -> Audit:
    return lambda tables, watermarks, staging: report_fn(tables)


def _make_feed_audit(report_fn: Callable[[DataFrame], DataFrame]) -> Audit:
    return lambda tables, watermarks, staging: report_fn(tables["change_feed"])


def _make_staged_audit(report_fn: Callable[..., DataFrame], *table_names: str) -> Audit:
    return lambda tables, watermarks, staging: report_fn(
        *[tables[name] for name in table_names], staging
    )


AUDITS: dict[str, Audit] = {
    "pending_changes": lambda tables, watermarks, staging: previews.preview_pending_changes(
        tables, watermarks, get_run_cutoff()
    ),
    "backlog": lambda tables, watermarks, staging: previews.summarize_backlog(
        tables, watermarks
    ),
    "update_balance": lambda tables, watermarks, staging: previews.entity_update_balance(
        tables, watermarks
    ),
    "competing_records": _make_table_audit(crm_quality.competing_records),
    "broken_references": _make_table_audit(crm_quality.broken_references),
    "mangled_ids": _make_table_audit(crm_quality.mangled_ids),
    "drift": _make_table_audit(targets.drift),
    "link_disagreements": _make_table_audit(targets.link_disagreements),
    "deleted_references": _make_table_audit(targets.deleted_references),
    "shared_ids": _make_table_audit(targets.shared_ids),
    "domain_coverage": _make_table_audit(targets.domain_coverage),
    "domains_in_app_ids": _make_table_audit(targets.domains_in_app_ids),
    "invalid_links": _make_table_audit(stored_values.invalid_links),
    "mangled_crm_ids": _make_table_audit(stored_values.mangled_crm_ids),
    "miscounted_runs": _make_table_audit(stored_values.miscounted_runs),
    "recorded_pulls": lambda tables, watermarks, staging: RecordedPulls(
        tables["crm_answers"], staging
    ).outcomes,
    "recorded_changes": lambda tables, watermarks, staging: RecordedPulls(
        tables["crm_answers"], staging
    ).changes(watermarks),
    "roots": _make_staged_audit(hierarchy.roots, "crm_domains"),
    "inherited_owners": _make_staged_audit(
        hierarchy.inherited_owners, "crm_domains", "crm_accounts"
    ),
    "run_quality": _make_staged_audit(deliveries.run_quality, "change_feed"),
    "tangles": _make_staged_audit(deliveries.tangles, "change_feed"),
    "link_periods": _make_feed_audit(deliveries.link_periods),
    "changed_records": _make_feed_audit(estimates.changed_records),
    "delivery_lag": _make_feed_audit(estimates.delivery_lag),
    "flooding_keys": _make_feed_audit(estimates.flooding_keys),
}
