"""DataFrame utilities shared by the other operators."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from firmatlas.errors import CheckFailed
from firmatlas.functions.expressions import Value, literal, named


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, tagging each row with its ``table_name``."""
    return union_by_name(
        result.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, result in results.items()
    )


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with different columns and at most one row each into exactly one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*named(**{name: f"max({name})" for name in unioned.columns}))


def unpivot_expr(label_col: str, rows: Mapping[Value, Mapping[str, str]]) -> str:
    """Build a SQL generator that emits one row per entry: its key in ``label_col``, followed by its expressions."""
    return explode_rows_expr(
        {label_col: literal(key), **fields} for key, fields in rows.items()
    )


def explode_rows_expr(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into the given rows of named expressions."""
    structs = (
        ", ".join(f"{value} AS `{name}`" for name, value in fields.items())
        for fields in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence[Value]], **column_types: str
) -> DataFrame:
    """Create a small single-partition DataFrame from SQL literals, so that it needs no Python worker or shuffle."""
    row_literals = [f"({', '.join(map(literal, row))})" for row in rows]
    values = ", ".join(row_literals) or f"({', '.join('NULL' for _ in column_types)})"
    projection = ", ".join(
        f"cast(col{index} AS {dtype}) AS `{name}`"
        for index, (name, dtype) in enumerate(column_types.items(), 1)
    )
    return spark.sql(
        f"SELECT {projection} FROM VALUES {values} WHERE {bool(row_literals)}"
    ).coalesce(1)


def filter_latest_year(df: DataFrame, condition: str = "true") -> DataFrame:
    """Return all rows of the latest ``year`` in which at least one row satisfies ``condition``.

    The year is chosen table-wide, never per town, because figures from different years must not be compared.
    """
    return df.where(col("year") == df.where(condition).selectExpr("max(year)").scalar())


def with_assertion(df: DataFrame, condition: str, message: str) -> DataFrame:
    """Add a lazy row-level assertion that raises when the condition is false. It needs no extra pass over the data."""
    return df.where(
        f"CASE WHEN ({condition}) IS FALSE THEN raise_error({literal(message)}) ELSE true END"
    )


def with_stage_break(df: DataFrame) -> DataFrame:
    """Insert a barrier to whole-stage codegen and predicate pushdown, leaving rows and partitions unchanged.

    A codegen stage is one method. If it exceeds the JVM's compilation limit, every operator copies the rows instead.
    """
    return df.observe(f"break_{uuid.uuid4().hex}", count("*"))


def require_none(offenders: DataFrame, message: str) -> None:
    """Raise immediately if ``offenders`` is not empty. The error omits the rows, as they may contain personal data."""
    if not offenders.isEmpty():
        raise CheckFailed(message)
