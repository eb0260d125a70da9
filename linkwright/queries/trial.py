"""Shared query helpers: a fixed run time for reproducible results, and isolated output locations."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linkwright.entities import SYNCED_ENTITIES
from linkwright.functions.expressions import literal
from linkwright.operators.frames import union_all
from linkwright.plans.lookups import LINKS_TABLE
from linkwright.plans.setup import initialise
from linkwright.sources.application import union_entity_tables
from linkwright.sources.tables import ParquetTables, Tables
from linkwright.storage.database import Database, embedded_database
from linkwright.storage.landing import Landing
from linkwright.storage.staging import new_staging_path
from linkwright.storage.warehouse import Warehouse

RUN_TIME = datetime(2024, 12, 1, tzinfo=UTC)
MID_YEAR = datetime(2024, 7, 1, tzinfo=UTC)

ENTITY_TABLES = ("app_organisations", "app_domains")
IDENTITY_TABLES = ("identity_links", "content_types")


class PlannedStop(Exception):
    """Raised to simulate a crash and show that a job can be resumed."""


def make_stop_listener(last_step: str | None) -> Callable[[str], None]:
    """Return a sync step listener that raises `PlannedStop` after `last_step`."""

    def on_step(step: str) -> None:
        if step == last_step:
            raise PlannedStop(step)

    return on_step


def set_up_trial(
    spark: SparkSession, data_dir: str, *cloned: str
) -> tuple[ParquetTables, Warehouse]:
    """Return the tables in `data_dir` and a new warehouse seeded with clones of those named in `cloned`."""
    tables = ParquetTables(spark, data_dir)
    warehouse = Warehouse(spark, new_staging_path(spark, "warehouse"))
    if cloned:
        initialise(warehouse, tables, cloned)
    return tables, warehouse


@contextmanager
def trial_database(tables: ParquetTables, *names: str) -> Iterator[Database]:
    """Yield an embedded database with copies of the named tables, visible only to this process."""
    with embedded_database(tables.spark) as database:
        for name in names:
            # Existing values may exceed the length limits that the sync enforces on new ones.
            type_overrides = dict.fromkeys(
                ("id", "crm_id") if name in ENTITY_TABLES else (), database.text_type()
            )
            column_types = {
                column: (
                    type_overrides.get(column, "CLOB") if dtype == "string" else dtype
                )
                for column, dtype in tables[name].dtypes
            }
            database.load(name, tables[name], column_types, index=["id"])
        yield database


def create_landing(spark: SparkSession) -> Landing:
    return Landing(spark, new_staging_path(spark, "landing"))


def read_committed_entities(warehouse: Warehouse) -> DataFrame:
    """Read both entity tables from the latest snapshot, including metadata about each row's last change."""
    snapshot = warehouse.snapshot()
    return union_entity_tables(
        {
            spec.target: snapshot.read(spec.target, notes=True)
            for spec in SYNCED_ENTITIES
        }
    )


def old_link_id_expr(last_old_id: int) -> str:
    """Return a SQL expression for a link's id, which is null for links inserted by the job."""
    return f"if(id <= {literal(last_old_id)}, id, NULL)"


def read_committed_links(warehouse: Warehouse, last_old_id: int) -> DataFrame:
    return warehouse.snapshot()[LINKS_TABLE].selectExpr(
        "id",
        f"{old_link_id_expr(last_old_id)} AS old_id",
        "object_id",
        "content_type_id",
        "crm_id",
        "batch",
    )


def read_committed_targets(warehouse: Warehouse, last_old_id: int) -> DataFrame:
    return union_targets(warehouse.snapshot(), last_old_id)


def union_targets(tables: Tables, last_old_id: int) -> DataFrame:
    """Union all three target tables into a common schema."""
    links_df = tables[LINKS_TABLE].selectExpr(
        "'identity' AS target",
        "object_id",
        "content_type_id",
        f"{old_link_id_expr(last_old_id)} AS link_id",
        "crm_id",
    )
    return union_all(
        [
            links_df,
            union_entity_tables(tables).selectExpr(
                "model AS target", "id AS object_id", "crm_id"
            ),
        ]
    )
