"""Initialise a warehouse from an application's existing tables."""

from collections.abc import Sequence

from linkwright.marks import Marks
from linkwright.sources.tables import ParquetTables
from linkwright.storage.warehouse import Warehouse

MARKS_TABLE = "sync_marks"


def initialise(
    warehouse: Warehouse, tables: ParquetTables, table_names: Sequence[str]
) -> None:
    """Shallow-clone the named tables into a warehouse that lacks them; `sync_marks` is loaded as its watermarks.

    A clone references the source files until it is rewritten, so they must stay in place. They are never modified.
    """
    tx = warehouse.begin()
    for name in table_names:
        if name in tx or (name == MARKS_TABLE and tx.marks.times):
            raise FileExistsError(f"{warehouse.folder} has {name} already")
        if name == MARKS_TABLE:
            tx.set_marks(Marks.from_table(tables[name]))
        else:
            tx.create(name, tables[name].schema, [tables.path(name)])
    tx.commit("initialise", list(table_names))
