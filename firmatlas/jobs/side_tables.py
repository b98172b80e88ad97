"""Store auxiliary sources: open-data tables, exported spreadsheets and sliced statistics.

Their schemas come from the files and may change, so each source is stored as one table per month, with all source
columns as strings. A rejected file only logs a warning: readers continue to see the latest published month.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firmatlas.functions.dates import NOW_IN_UTC
from firmatlas.functions.expressions import aliased
from firmatlas.operators.side_sources import URBAN_SURVEY_TABLE
from firmatlas.session import run_concurrently
from firmatlas.sources.schemas import build_string_schema
from firmatlas.sources.tables import create_empty_df
from firmatlas.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = {"arquivo_origem": "name", "ingerido_em": NOW_IN_UTC}
# In these tables the first of several rows takes precedence, and Parquet would not preserve row order.
ROW_ORDER = {URBAN_SURVEY_TABLE: {"id_linha": "record_id"}}
CELL_FIELDS = ("d1c", "d2c", "d3c", "d4c", "d5c", "d6c", "v")
CELL_SCHEMA = f"{build_string_schema(CELL_FIELDS)}, arquivo_origem string, ingerido_em timestamp_ntz"


def get_latest_version(
    warehouse: Warehouse, table: str, month: str | None = None
) -> str | None:
    """Return the latest published month of an auxiliary table, up to and including ``month`` if given."""
    name_parts = (name.rpartition("/") for name in warehouse.table_names())
    return max(
        (
            version
            for prefix, _, version in name_parts
            if prefix == f"side_{table}" and version <= (month or version)
        ),
        default=None,
    )


def read_side_table(
    warehouse: Warehouse, table: str, month: str | None = None
) -> DataFrame:
    """Read the latest version of an auxiliary table as of ``month``, or return an empty DataFrame if there is none."""
    latest_version = get_latest_version(warehouse, table, month)
    return (
        warehouse.read(f"side_{table}/{latest_version}")
        if latest_version
        else create_empty_df(warehouse.spark, CELL_SCHEMA)
    )


def publish_side_tables(
    warehouse: Warehouse,
    tables: Sequence[Row],
    get_content: Callable[[Row], tuple[DataFrame, list[str]]],
) -> None:
    """Publish the accepted tables with their source file name and load time, and log a warning for rejected ones.

    Each row in ``tables`` has ``month``, ``table_name``, ``status`` and ``column_names``. Given such a row,
    ``get_content`` returns the table's data, including the source file's ``name``, and one expression per column.
    """

    def stage_table(table: Row) -> Draft:
        source_df, column_exprs = get_content(table)
        metadata_columns = LINEAGE_COLUMNS | (
            ROW_ORDER.get(table.table_name, {})
            if "record_id" in source_df.columns
            else {}
        )
        projection = (
            dict(
                zip(
                    _make_unique_column_names(table.column_names, metadata_columns),
                    column_exprs,
                )
            )
            | metadata_columns
        )
        output_df = source_df.select(
            *(F.expr(expr).alias(name) for name, expr in projection.items())
        )
        return warehouse.draft(f"side_{table.table_name}/{table.month}", output_df)

    write_tasks = []
    for table in tables:
        if table.status == "published":
            write_tasks.append(partial(stage_table, table))
        else:
            log.warning(
                "%s of %s is refused as %s", table.table_name, table.month, table.status
            )
    warehouse.publish(*run_concurrently(warehouse.spark, write_tasks))


def null_unless_published(*columns: str) -> list[str]:
    """Return expressions that select the given report columns, or null for a rejected table."""
    return aliased(
        **{name: f"CASE WHEN status = 'published' THEN {name} END" for name in columns}
    )


def _make_unique_column_names(
    names: Sequence[str], reserved: Iterable[str]
) -> list[str]:
    """Append the column position to blank, duplicate or reserved names, since Parquet requires unique names."""
    seen, unique_names = {"", *reserved}, []
    for position, name in enumerate(names, 1):
        while name.lower() in seen:
            name = f"{name}_{position}"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
