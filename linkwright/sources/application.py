"""A unified view of the application's entity tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linkwright.entities import SYNCED_ENTITIES, EntitySpec
from linkwright.functions.expressions import literal
from linkwright.operators.frames import union_all
from linkwright.sources.tables import Tables


def union_entity_tables(
    tables: Tables, specs: Sequence[EntitySpec] = SYNCED_ENTITIES
) -> DataFrame:
    """Union the entities' target tables and add a `model` column. Rows are keyed by (`model`, `id`)."""
    return union_all(
        tables[spec.target].selectExpr(f"{literal(spec.model)} AS model", "*")
        for spec in specs
    )
