"""Helpers for embedding identifiers and literals in Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from linkwright.marks import format_instant

LiteralValue = str | int | float | datetime | None


def quoted(*names: str) -> str:
    """Return the column names backtick-quoted and comma-separated."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def literal(value: LiteralValue) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{format_instant(value)}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def is_in(column: str, values: Iterable[LiteralValue]) -> str:
    """Build an IN predicate for a small set of configured values. A null column gives false, not null."""
    literals = ", ".join(map(literal, values))
    return (
        f"({column} IS NOT NULL AND {column} IN ({literals}))" if literals else "false"
    )


def mapped(
    column: str, mapping: Mapping[LiteralValue, LiteralValue], data_type: str = "string"
) -> str:
    """Build a CASE expression from a small configured mapping. Unmapped values become null."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CAST({f'CASE {column} {cases} END' if cases else 'NULL'} AS {data_type})"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to an expensive `value` within `body`, so the optimiser cannot inline it at each use."""
    return f"transform(array({value}), {name} -> {body})[0]"
