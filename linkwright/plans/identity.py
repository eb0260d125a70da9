"""Sync the identity table with a lookup: update existing links and insert missing ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkwright.operators.frames import aggregate
from linkwright.operators.joins import lookup
from linkwright.operators.merge import MergeCounts, MergeRule
from linkwright.operators.numbering import assign_row_numbers, assign_unique_positions
from linkwright.plans.lookups import (
    CONTENT_TYPES_TABLE,
    LINK_KEY,
    LINKS_TABLE,
    REJECTED_LOOKUP_TABLE,
    ValidatedLookup,
    ContentTypes,
)
from linkwright.session import run_concurrently
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Transaction, Warehouse

# Updates every link of an object, whereas the regular sync updates only the link with the lowest id.
ALL_LINKS_RULE = MergeRule(match=LINK_KEY, update=("crm_id",), unique_target=False)


class CountMismatchError(RuntimeError):
    """Raised when a job's row counts differ from the expected counts. Nothing is committed."""


@dataclass(frozen=True)
class PhaseCounts:
    name: str
    actual: int
    expected: int


@dataclass(frozen=True)
class LinkReport:
    """Counts per phase. Too few typed rows indicate unknown models; too few updates or inserts indicate duplicate keys.

    All links with an id above `last_old_id` were inserted by this sync.
    """

    phases: Sequence[PhaseCounts]
    last_old_id: int

    def checked(self, strict: bool) -> "LinkReport":
        """Return this report. If `strict`, raise `CountMismatchError` when any phase has a count mismatch."""
        mismatches = [phase for phase in self.phases if phase.actual != phase.expected]
        if strict and mismatches:
            raise CountMismatchError(f"the identity sync does not add up: {mismatches}")
        return self


@dataclass(frozen=True)
class LinkPlan:
    """The links to upsert, one row per final `id`, with the row counts of the source lookup."""

    links: DataFrame
    order: Sequence[str]
    last_old_id: int
    staged: int
    typed: int
    existing: int

    def report(self, updated: int, inserted: int) -> LinkReport:
        phases = [
            PhaseCounts("content_type_updates", self.typed, self.staged),
            PhaseCounts("existing_updates", updated, self.existing),
            PhaseCounts("new_inserts", inserted, self.staged - self.existing),
        ]
        return LinkReport(phases, self.last_old_id)

    def write(self, tx: Transaction, versioned: bool = False) -> LinkReport:
        """Upsert the links in a single write, so updates and inserts are committed atomically."""
        update_columns = ("crm_id", *LINK_KEY)
        rule = MergeRule(
            ("id",),
            update_columns,
            self.order,
            insert=True,
            versioned=versioned,
            unique_source=True,
        )
        counts = tx.merge(LINKS_TABLE, self.links, rule)
        return self.report(counts.updated, counts.inserted)


def plan_links(
    checked: ValidatedLookup,
    links: DataFrame,
    staging: Staging,
    last_id: int | None = None,
) -> LinkPlan:
    """Resolve each staged key to a link id. New links get unused ids that remain stable after executor loss.

    If `links` is a subset of the identity table, `last_id` must be the maximum id of the full table.
    """
    metrics = {
        "staged": "sum(offered)",
        "typed": "sum(typed)",
        "existing": "sum(if(link_id IS NULL, 0, offered))",
    }
    jobs = {
        "resolved": lambda: assign_unique_positions(
            checked.resolve_keys(links), staging, **metrics
        )
    }
    if last_id is None:
        jobs["last_id"] = lambda: get_max_link_id(links)
    results = run_concurrently(staging.spark, jobs)
    (resolved, counts), last_id = results["resolved"], results.get("last_id", last_id)
    rows = resolved.selectExpr(
        f"coalesce(link_id, position + {last_id}) AS id",
        *LINK_KEY,
        "crm_id",
        *checked.order,
    )
    return LinkPlan(
        rows, checked.order, last_id, **{name: counts[name] for name in metrics}
    )


def get_max_link_id(links: DataFrame) -> int:
    return links.selectExpr("coalesce(max(id), 0)").collect()[0][0]


def sync_links(
    warehouse: Warehouse, lookup_rows: DataFrame, strict: bool = False
) -> LinkReport:
    """Apply a lookup and quarantine its rejected rows in one commit. If `strict`, a count mismatch aborts it."""
    tx = warehouse.begin()
    validated = ValidatedLookup(lookup_rows, ContentTypes.read(tx[CONTENT_TYPES_TABLE]))
    with Staging(tx.spark) as staging:
        jobs = {
            "links": lambda: plan_links(validated, tx[LINKS_TABLE], staging).write(tx),
            "rejected": lambda: tx.append_once(
                REJECTED_LOOKUP_TABLE, validated.rejected
            ),
        }
        report = run_concurrently(tx.spark, jobs)["links"].checked(strict)
    tx.commit("sync_links", report)
    return report


def add_missing_links(warehouse: Warehouse, lookup_rows: DataFrame) -> range:
    """Append links for the lookup's unlinked objects and return their ids.

    Ids are consecutive from the current maximum, ordered by content type and object, so retries are deterministic.
    """
    tx = warehouse.begin()
    validated = ValidatedLookup(lookup_rows, ContentTypes.read(tx[CONTENT_TYPES_TABLE]))
    links = tx[LINKS_TABLE]
    last_id = get_max_link_id(links)
    with Staging(tx.spark) as staging:
        missing_links = (
            validated.resolve_keys(links)
            .filter("link_id IS NULL")
            .select(*LINK_KEY, "crm_id")
        )
        numbered, added_count = assign_row_numbers(
            missing_links, ["content_type_id", "object_id"], staging
        )
        tx.append(
            LINKS_TABLE,
            numbered.selectExpr(f"position + {last_id} AS id", *LINK_KEY, "crm_id"),
        )
    tx.commit("add_missing_links", {"added": added_count})
    return range(last_id + 1, last_id + 1 + added_count)


def refresh_links(
    warehouse: Warehouse, lookup_rows: DataFrame, rule: MergeRule = ALL_LINKS_RULE
) -> MergeCounts:
    """Update links of any registered model from a lookup, using the rule's columns. No links are inserted."""
    tx = warehouse.begin()
    types = aggregate(tx[CONTENT_TYPES_TABLE], ["model"], content_type_id="min(id)")
    report = tx.merge(LINKS_TABLE, lookup(lookup_rows, types, ["model"], "inner"), rule)
    tx.commit("refresh_links", report)
    return report
