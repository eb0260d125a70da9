"""Update or upsert by key in a single join, with optional column resets and protection against stale updates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from linkwright.functions.expressions import quoted
from linkwright.operators.frames import aggregate
from linkwright.operators.joins import lookup

# The column that records each row's merge action, and its possible values.
ACTION = "_action"
KEPT = "kept"
CONFIRMED = "confirmed"
CHANGED = "changed"
INSERTED = "inserted"
MATCHED = f"coalesce({ACTION} IN ('{CONFIRMED}', '{CHANGED}'), false)"

SOURCE_VERSION = "source_version"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging source rows into a target.

    match: join key columns; null keys never match.
    update: columns to overwrite in a matched row, nulls included, all from the same source row.
    order: source columns used to deduplicate each key. The greatest row is used; `update` breaks ties.
    reset: columns that are set to null unless they are updated.
    insert: whether to insert source keys that are missing from the target.
    versioned: whether to store the selected row's `order` values in the target as `source_version`, so that
        later merges cannot overwrite it with an older row. Once a target has versions, every merge into it is
        versioned, and a merge whose `order` is not comparable with them is rejected.
    beside_versions: whether the merge only sets columns that the target's versions do not track.
    unique_target: whether `match` is a unique key of the target. If not, hot target keys are salted.
    unique_source: whether `match` is a unique key of the source, so deduplication can be skipped.
    """

    match: Sequence[str]
    update: Sequence[str]
    order: Sequence[str] = ()
    reset: Sequence[str] = ()
    insert: bool = False
    versioned: bool = False
    beside_versions: bool = False
    unique_target: bool = True
    unique_source: bool = False

    def __post_init__(self) -> None:
        if not self.match or not self.update:
            raise ValueError("a merge needs columns to match and columns to update")
        if set(self.match) & {*self.update, *self.reset}:
            raise ValueError("a merge cannot change the columns that it matches")
        if set(self.order) & set(self.update):
            raise ValueError(
                "update columns already break ties; leave them out of the order"
            )
        if self.versioned and not self.order:
            raise ValueError("rows without an order cannot be ranked against versions")
        if self.insert and not self.unique_target:
            raise ValueError("inserts need match columns that identify target rows")


@dataclass(frozen=True)
class MergeCounts:
    """Counts of matched target rows, the subset whose values changed, and inserted rows."""

    updated: int
    changed: int
    inserted: int


MERGE_TOTALS = {
    "updated": f"count_if({MATCHED})",
    "changed": f"count_if({ACTION} = '{CHANGED}')",
    "inserted": f"count_if({ACTION} = '{INSERTED}')",
}


def has_key(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks that all key columns are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"


def merge(target_df: DataFrame, source_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge the source into the target and return the result with each row's `ACTION`.

    A matched row is `CHANGED`, or `CONFIRMED` if it already had the source values. The source is deduplicated
    by key before the join, so duplicate source keys cause neither row fan-out nor task skew.
    """
    if SOURCE_VERSION in target_df.columns and not rule.beside_versions:
        rule = replace(rule, versioned=True)
    valid_source_df = source_df.filter(has_key(rule.match))
    update_struct = f"struct({quoted(*rule.order, *rule.update)})"
    if rule.unique_source:
        updates_df = valid_source_df.selectExpr(
            *map(quoted, rule.match), f"{update_struct} AS _new"
        )
    else:
        updates_df = aggregate(
            valid_source_df, rule.match, _new=f"max({update_struct})"
        )
    if rule.versioned:
        target_df = _ensure_version_column(
            target_df, source_df.select(*rule.order).schema.simpleString()
        )

    existing_df = target_df.selectExpr("*", "true AS _stored")
    if rule.unique_target:
        joined_df = existing_df.join(
            updates_df, list(rule.match), "full" if rule.insert else "left"
        )
    else:
        joined_df = lookup(existing_df, updates_df, rule.match)
    tagged_df = joined_df.selectExpr("*", f"{_action(rule)} AS {ACTION}")
    return tagged_df.selectExpr(
        *[
            f"{_build_merged_value_expr(name, rule)} AS {quoted(name)}"
            for name in target_df.columns
        ],
        ACTION,
    )


def _ensure_version_column(target_df: DataFrame, version_type: str) -> DataFrame:
    existing_type = dict(target_df.dtypes).get(SOURCE_VERSION)
    if existing_type is None:
        return target_df.selectExpr(
            "*", f"CAST(NULL AS {version_type}) AS {SOURCE_VERSION}"
        )
    if existing_type != version_type:
        raise ValueError(
            f"the target's versions, {existing_type}, cannot be ranked against {version_type}"
        )
    return target_df


def _build_struct_fields_expr(struct_col: str, field_names: Sequence[str]) -> str:
    return ", ".join(f"{struct_col}.{quoted(name)}" for name in field_names)


def _action(rule: MergeRule) -> str:
    skip_update = "_new IS NULL"
    if rule.versioned:
        existing_struct = f"struct({_build_struct_fields_expr(SOURCE_VERSION, rule.order)}, {quoted(*rule.update)})"
        skip_update += (
            f" OR ({SOURCE_VERSION} IS NOT NULL AND _new <= {existing_struct})"
        )
    values_equal = " AND ".join(
        f"_new.{quoted(name)} <=> {quoted(name)}" for name in rule.update
    )
    return f"""CASE WHEN _stored IS NULL THEN '{INSERTED}'
                    WHEN {skip_update} THEN '{KEPT}'
                    WHEN {values_equal} THEN '{CONFIRMED}'
                    ELSE '{CHANGED}' END"""


def _build_merged_value_expr(column: str, rule: MergeRule) -> str:
    # Do not reset a target value that is newer than the incoming one.
    should_reset = "_new IS NULL" if column in rule.update else "true"
    fallback_expr = (
        f"if({should_reset}, NULL, {quoted(column)})"
        if column in rule.reset
        else quoted(column)
    )
    if column in rule.update:
        source_expr = f"_new.{quoted(column)}"
    elif column == SOURCE_VERSION and rule.versioned:
        source_expr = f"struct({_build_struct_fields_expr('_new', rule.order)})"
    else:
        return fallback_expr
    return f"if({ACTION} = '{KEPT}', {fallback_expr}, {source_expr})"
