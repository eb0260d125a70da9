"""The apply step: update the application's tables from changes landed in any supported format."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from linkwright.entities import SYNCED_ENTITIES, VERSION_COLUMN, EntitySpec
from linkwright.functions.expressions import literal, is_in
from linkwright.functions.keys import is_non_empty
from linkwright.marks import Marks
from linkwright.operators.frames import union_all, max_per_key
from linkwright.operators.joins import lookup
from linkwright.operators.merge import MergeCounts, MergeRule, has_key
from linkwright.plans.identity import LinkReport, PhaseCounts, plan_links
from linkwright.plans.lookups import (
    CONTENT_TYPES_TABLE,
    LINKS_TABLE,
    REJECTED_LOOKUP_TABLE,
    ValidatedLookup,
    ContentTypes,
)
from linkwright.plans.quarantine import (
    INCOMPLETE_SETS_TABLE,
    KEYLESS_CHANGES_TABLE,
    SKIPPED_FILES_TABLE,
)
from linkwright.session import run_concurrently
from linkwright.sources.crm import union_crm_records
from linkwright.sources.csv_files import file_records, parse_files, skipped_files
from linkwright.sources.feed import filter_latest_run
from linkwright.sources.pages import (
    RESULT_SET_KEY,
    explode_page_records,
    parse_pages,
    summarize_result_sets,
)
from linkwright.sources.tables import Tables
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeBatch:
    """A batch of changes that is ready to be applied.

    `records` of each spec's model update its target table, deduplicated per key by the highest `order` values.
    `lookup` updates the identity table. `set_aside` maps quarantine tables to rejected rows. These replace any
    rows previously quarantined by the same `run`, unless the batch is `streamed` and therefore never replayed.
    """

    records: DataFrame
    order: Sequence[str] = (VERSION_COLUMN,)
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES
    set_aside: Mapping[str, DataFrame] = field(default_factory=dict)
    lookup: ValidatedLookup | None = None
    run: str | None = None
    streamed: bool = False

    def quarantine_jobs(self, tx: Transaction) -> dict[str, Callable[[], int]]:
        """Return one job per quarantine table that writes its rows and returns the row count."""
        append_rows = (
            tx.append if self.streamed else partial(tx.append_once, run=self.run)
        )
        return {
            table: partial(append_rows, table, rows)
            for table, rows in self.set_aside.items()
        }

    def changes_for(self, spec: EntitySpec) -> DataFrame:
        """Select one model's records, with the `order` columns and the spec's fields aliased to their target names."""
        column_pairs = zip(
            spec.applied_columns, (*spec.match, *spec.update), strict=True
        )
        model_records = self.records.filter(f"model = {literal(spec.model)}")
        return model_records.selectExpr(
            *[f"{source} AS {target}" for source, target in column_pairs], *self.order
        )

    def winners_for(self, spec: EntitySpec) -> DataFrame:
        """Return the latest change per key, for targets that do not deduplicate changes themselves."""
        keyed_changes = self.changes_for(spec).filter(has_key(spec.match))
        return max_per_key(keyed_changes, spec.match, [*self.order, *spec.update]).drop(
            *self.order
        )


@dataclass(frozen=True)
class ApplyReport:
    """Row counts by model, by quarantine table, and by phase of the identity sync."""

    entities: Mapping[str, MergeCounts]
    set_aside: Mapping[str, int]
    identity: LinkReport | None = None

    @classmethod
    def from_dict(cls, data: Mapping) -> "ApplyReport":
        identity = data["identity"]
        return cls(
            {
                model: MergeCounts(**counts)
                for model, counts in data["entities"].items()
            },
            data["set_aside"],
            identity
            and LinkReport(
                [PhaseCounts(**phase) for phase in identity["phases"]],
                identity["last_old_id"],
            ),
        )


def write_change_batch(
    tx: Transaction,
    batch: ChangeBatch,
    *,
    insert: bool = False,
    reset: bool = False,
    versioned: bool = False,
    after_entities: Callable[[], None] = lambda: None,
) -> ApplyReport:
    """Write the entity and quarantine tables concurrently, then the identity table, without committing.

    See `MergeRule` for the options.
    """

    def merge_entity(spec: EntitySpec) -> MergeCounts:
        reset_columns = spec.reset if reset else ()
        rule = MergeRule(
            spec.match, spec.update, batch.order, reset_columns, insert, versioned
        )
        return tx.merge(spec.target, batch.changes_for(spec), rule)

    jobs = {spec.target: partial(merge_entity, spec) for spec in batch.specs}
    jobs |= batch.quarantine_jobs(tx)
    with Staging(tx.spark) as staging:
        if batch.lookup:
            jobs[LINKS_TABLE] = partial(
                plan_links, batch.lookup, tx[LINKS_TABLE], staging
            )
        results = run_concurrently(tx.spark, jobs)
        after_entities()
        return ApplyReport(
            {spec.model: results[spec.target] for spec in batch.specs},
            {table: results[table] for table in batch.set_aside},
            results[LINKS_TABLE].write(tx, versioned) if batch.lookup else None,
        )


def build_batch_from_files(
    files: DataFrame,
    specs: Sequence[EntitySpec],
    staging: Staging,
    within_file: Sequence[str] = (),
) -> ChangeBatch:
    """Build a batch from the CSV files that the manifest lists for the specs' models.

    Records are ranked by file name, then by the `within_file` columns; the highest takes precedence.
    """
    columns = [
        *dict.fromkeys(name for spec in specs for name in spec.applied_columns),
        *within_file,
    ]
    # A file missing an update column would set that column to null, so each model has its own required columns.
    models_by_required_columns: dict[tuple[str, ...], list[str]] = {}
    for spec in specs:
        models_by_required_columns.setdefault(spec.applied_columns, []).append(
            spec.model
        )
    parsed = union_all(
        parse_files(files.filter(is_in("model", models)), columns, required_columns)
        for required_columns, models in models_by_required_columns.items()
    )
    parsed = staging.keep(parsed)
    return ChangeBatch(
        file_records(parsed),
        ("file_name", *within_file),
        specs,
        {SKIPPED_FILES_TABLE: skipped_files(parsed)},
    )


def apply_files(
    warehouse: Warehouse,
    files: DataFrame,
    lookup_rows: DataFrame | None = None,
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
) -> ApplyReport:
    """Apply the listed CSV files to the entity tables and any lookup to the identity table, in one commit."""
    tx = warehouse.begin()
    with Staging(tx.spark) as staging:
        batch = build_batch_from_files(files, specs, staging)
        if lookup_rows is not None:
            types = ContentTypes.read(
                tx[CONTENT_TYPES_TABLE], [spec.model for spec in specs]
            )
            validated = ValidatedLookup(lookup_rows, types)
            quarantined = {**batch.set_aside, REJECTED_LOOKUP_TABLE: validated.rejected}
            batch = replace(batch, lookup=validated, set_aside=quarantined)
        return _commit(tx, "apply_files", write_change_batch(tx, batch))


def build_batch_from_pages(
    pages: DataFrame, specs: Sequence[EntitySpec], staging: Staging
) -> ChangeBatch:
    """Build a batch from complete result sets, quarantining failed or partial ones. Later runs take precedence."""
    fields = list(dict.fromkeys(name for spec in specs for name in spec.applied_fields))
    entity_pages = pages.filter(is_in("entity", [spec.entity for spec in specs]))
    parsed = staging.keep(parse_pages(entity_pages, fields).drop("file_name", "body"))
    incomplete_sets = staging.keep(
        summarize_result_sets(parsed).filter("status != 'complete'")
    )
    complete_pages = lookup(
        parsed, incomplete_sets.select(*RESULT_SET_KEY), RESULT_SET_KEY, "left_anti"
    )
    records = union_all(
        explode_page_records(
            complete_pages.filter(f"entity = {literal(spec.entity)}"),
            spec,
            spec.applied_fields,
        )
        for spec in specs
    )
    return ChangeBatch(
        records, ("as_at",), specs, {INCOMPLETE_SETS_TABLE: incomplete_sets}
    )


def apply_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
) -> ApplyReport:
    """Update the entity tables from result pages. Rows are versioned by run, so older runs cannot overwrite them."""
    tx = warehouse.begin()
    with Staging(tx.spark) as staging:
        batch = build_batch_from_pages(pages, specs, staging)
        return _commit(tx, "apply_pages", write_change_batch(tx, batch, versioned=True))


def apply_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
    insert: bool = False,
) -> ApplyReport:
    """Apply the latest version of each id in a change feed.

    With `insert`, changes are upserted, and those with a null id are quarantined.
    """
    tx = warehouse.begin()
    keyless_changes = feed.filter(
        f"id IS NULL AND {is_in('model', [spec.model for spec in specs])}"
    )
    batch = ChangeBatch(
        feed,
        specs=specs,
        set_aside={KEYLESS_CHANGES_TABLE: keyless_changes} if insert else {},
    )
    return _commit(tx, "apply_feed", write_change_batch(tx, batch, insert=insert))


def apply_latest_run(
    warehouse: Warehouse, feed: DataFrame, specs: Sequence[EntitySpec] = SYNCED_ENTITIES
) -> ApplyReport:
    """Apply only the feed's latest run.

    Staging gives Spark accurate size statistics, so the run is broadcast and the tables are patched, not rewritten.
    """
    with Staging(warehouse.spark) as staging:
        return apply_feed(warehouse, staging.keep(filter_latest_run(feed)), specs)


def backfill(
    warehouse: Warehouse,
    crm_tables: Tables,
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
) -> ApplyReport:
    """Apply all records since the watermark floor, versioned so neither this nor a stream overwrites newer data."""
    tx = warehouse.begin()
    records = union_crm_records(crm_tables, Marks(), specs=specs).filter(
        is_non_empty("id")
    )
    return _commit(
        tx,
        "backfill",
        write_change_batch(tx, ChangeBatch(records, specs=specs), versioned=True),
    )


def mirror(
    warehouse: Warehouse,
    crm_tables: Tables,
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
) -> ApplyReport:
    """Clear the `reset` columns and repopulate them from all records since the watermark floor, removing stale ids.

    Both steps happen in one atomic write, so readers never see the cleared state.
    """
    for spec in specs:
        for column in sorted(set(spec.reset) - set(spec.update)):
            logger.warning("%s.%s is cleared but not refilled", spec.target, column)
    tx = warehouse.begin()
    records = union_crm_records(crm_tables, Marks(), specs=specs).filter(
        is_non_empty("id")
    )
    return _commit(
        tx,
        "mirror",
        write_change_batch(tx, ChangeBatch(records, specs=specs), reset=True),
    )


def _commit(tx: Transaction, job: str, report: ApplyReport) -> ApplyReport:
    tx.commit(job, report)
    return report
