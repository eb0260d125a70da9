"""Read changed records from the CRM's tables and map them to the landing schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from linkwright.entities import (
    SYNCED_ENTITIES,
    VERSION_COLUMN,
    EntitySpec,
    ParentRelation,
)
from linkwright.functions.expressions import literal, quoted
from linkwright.marks import Marks
from linkwright.operators.frames import union_all
from linkwright.operators.joins import lookup, prefilter_by_keys
from linkwright.sources.tables import Tables


class Crm(Protocol):
    """A source of CRM records for an extract."""

    def records(
        self, spec: EntitySpec, after: datetime | None, until: datetime | None
    ) -> DataFrame:
        """Return records modified in the time window, with the spec's own fields, parent struct and version."""


@dataclass(frozen=True)
class CrmTables:
    """A CRM source backed by stored tables. The time filter and projection are pushed down to the scans."""

    tables: Tables

    def records(
        self, spec: EntitySpec, after: datetime | None, until: datetime | None
    ) -> DataFrame:
        df = filter_modified_between(self.tables[spec.source], after, until)
        fields = dict.fromkeys(
            [*spec.own_fields, *([spec.parent.via] if spec.parent else [])]
        )
        # Alias each column to the CRM's casing, which is preserved in JSON pages.
        df = df.selectExpr(*[f"{field} AS {field}" for field in fields], VERSION_COLUMN)
        windowed = until is not None
        if spec.childless:
            # Unlike NOT IN, an anti join is unaffected by children with a null parent id.
            parent_ids_df = self.tables[spec.childless.source].selectExpr(
                f"{spec.childless.via} AS id"
            )
            df = df.join(
                prefilter_by_keys(parent_ids_df, df.select("id"), windowed).distinct(),
                "id",
                "left_anti",
            )
        if spec.parent:
            df = join_parent(
                df,
                self.tables[spec.parent.source],
                spec.parent,
                spec.parent_fields,
                windowed,
            )
        return df


def filter_modified_between(
    df: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Keep rows modified in the half-open interval (`after`, `until`], so that adjacent windows never overlap."""
    if after is not None:
        df = df.filter(f"{VERSION_COLUMN} > {literal(after)}")
    return df if until is None else df.filter(f"{VERSION_COLUMN} <= {literal(until)}")


def join_parent(
    df: DataFrame,
    parents_df: DataFrame,
    relation: ParentRelation,
    fields: Sequence[str],
    windowed: bool = False,
) -> DataFrame:
    """Add a struct column with the `fields` of each row's parent, or null if it has no parent.

    A `windowed` input may be a small subset of a large table. In that case only its matching parents are shuffled.
    """
    struct_fields = ", ".join(f"{field} AS {field}" for field in fields)
    lookup_df = parents_df.selectExpr(
        f"id AS {relation.via}", f"struct({struct_fields}) AS {relation.name}"
    )
    prefiltered_df = prefilter_by_keys(lookup_df, df.select(relation.via), windowed)
    return lookup(df, prefiltered_df, [relation.via]).selectExpr(
        *df.columns, relation.name
    )


def shape(
    records_df: DataFrame, spec: EntitySpec, *passthrough_columns: str
) -> DataFrame:
    """Flatten, lowercase and rename the fields, and add `model`. A single select applies all renames at once."""
    field_exprs = [f"{field} AS {quoted(spec.column(field))}" for field in spec.fields]
    return records_df.selectExpr(
        *passthrough_columns,
        *field_exprs,
        f"{literal(spec.model)} AS model",
        VERSION_COLUMN,
    )


def union_crm_records(
    tables: Tables,
    watermarks: Marks | None = None,
    until: datetime | None = None,
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
) -> DataFrame:
    """Union the records of several entities in the landing schema, excluding parent fields.

    If `watermarks` is given, include only records modified after their entity's watermark.
    """
    crm = CrmTables(tables)
    return union_all(
        shape(crm.records(spec, watermarks and watermarks.of(spec.entity), until), spec)
        for spec in map(EntitySpec.without_parent, specs)
    )
