"""Build Spark SQL expressions from Python values and names."""

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | bool | int | float | dt.date | None


def aliased(**expressions: str) -> list[str]:
    """Alias each SQL expression with its keyword name, for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def named(**expressions: str) -> list[Column]:
    """Build one aliased Column per keyword argument, for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in aliased(**expressions)]


def columns(**expressions: str) -> dict[str, Column]:
    """Map each keyword name to a Column, for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def literal(value: Value) -> str:
    """Render the value as a safely escaped SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def array_of(values: Iterable[Value]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed: Iterable[Value]) -> str:
    in_list = ", ".join(map(literal, allowed))
    return f"({value} IN ({in_list}))" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def map_lookup(key: str, mapping: Mapping[Value, Value], default: Value = None) -> str:
    """Build a CASE expression that looks up ``key`` in a small, static mapping."""
    branches = " ".join(
        f"WHEN {literal(map_key)} THEN {literal(map_value)}"
        for map_key, map_value in mapping.items()
    )
    return (
        f"CASE {key} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )


def fingerprint(values: Iterable[str]) -> str:
    """Compute a 64-bit hash of the values. ``xxhash64`` skips nulls, so their positions are hashed too."""
    return f"xxhash64({', '.join(f'{value} IS NULL, {value}' for value in values)})"
