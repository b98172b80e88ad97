"""Merge downloaded JSON slices into statistical tables."""

from pyspark.sql import DataFrame, Row

from firmatlas.functions.cleaning import SUPPRESSED_SYMBOL, clean, integer
from firmatlas.functions.expressions import aliased, columns, literal, matches, named
from firmatlas.jobs.side_tables import null_unless_published, publish_side_tables
from firmatlas.operators.joins import lookup
from firmatlas.operators.snapshots import get_latest_deliveries
from firmatlas.sources.deliveries import with_content, with_sha256
from firmatlas.sources.storage import materialize
from firmatlas.sources.warehouse import Warehouse

SLICE_NAME = r"(?s)^(.+)_([0-9]{1,9})_de_([0-9]{1,9})\.json\z"
PARSED_SLICES = "parsed_slices"
PARSED_SLICES_SCHEMA = "sha256 string, cell map<string,string>"


def load_statistic_slices(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Merge ``<table>_<k>_de_<n>.json`` files into a table if all are present, parseable and from the same period.

    Parsed slices are cached by digest, so only new ones are parsed after a restart or when the last slice arrives.
    """
    slices = with_sha256(
        with_content(
            get_latest_deliveries(deliveries.where(matches("name", SLICE_NAME)))
        )
    )
    _parse_new_slices(warehouse, slices)
    cells = lookup(
        warehouse.read(PARSED_SLICES),
        materialize(_build_slice_listing(slices)),
        "sha256",
        "inner",
    )
    table_stats = materialize(_aggregate_by_table(cells))

    def get_table_content(table: Row) -> tuple[DataFrame, list[str]]:
        df = cells.where(
            f"is_wanted AND month = {literal(table.month)} AND table_name = {literal(table.table_name)}"
        )
        return df, [_get_cell_field(name) for name in table.column_names]

    publish_side_tables(warehouse, table_stats.collect(), get_table_content)
    details = null_unless_published(
        "period", "column_names", "cells", "suppressed_cells", "value_sum"
    )
    return table_stats.selectExpr(
        "month", "table_name", "slices_expected", "slices_found", "status", *details
    )


def _parse_new_slices(warehouse: Warehouse, slices: DataFrame) -> None:
    """Parse new slices and append one row per cell, lowercasing field names. A malformed slice yields a null cell."""
    parsed_digests = (
        warehouse.read(PARSED_SLICES, PARSED_SLICES_SCHEMA).select("sha256").distinct()
    )
    new_slices = lookup(slices, parsed_digests, "sha256", "left_anti").dropDuplicates(
        ["sha256"]
    )
    # Spark stops parsing after the first JSON value, so append a sentinel value to detect trailing text.
    wrapped_json = "concat('[', try_validate_utf8(string(content)), ',[]]')"
    parsed_json = f"from_json({wrapped_json}, 'array<array<map<string,string>>>', map('allowSingleQuotes', 'false'))"
    lower_keys = "transform(map_keys(cell), key -> lower(key))"
    normalized = f"map_from_arrays({lower_keys}, map_values(cell))"
    cells = (
        new_slices.selectExpr("sha256", f"{parsed_json} AS parsed")
        .selectExpr(
            "sha256",
            "explode_outer(CASE WHEN array_size(parsed) = 2 THEN parsed[0] END) AS cell",
        )
        .selectExpr(
            "sha256",
            f"CASE WHEN array_distinct({lower_keys}) = {lower_keys} THEN {normalized} END AS cell",
        )
    )
    warehouse.publish(warehouse.draft(PARSED_SLICES, cells).appended())


def _build_slice_listing(slices: DataFrame) -> DataFrame:
    """List each slice with its table, the table's expected slice count and whether its number is in range."""
    table_name, number, total = (
        f"regexp_extract(name, {literal(SLICE_NAME)}, {group})" for group in (1, 2, 3)
    )
    expected = f"max(int({total})) OVER (PARTITION BY month, {table_name})"
    return slices.selectExpr(
        "month",
        "name",
        "sha256",
        *aliased(
            table_name=table_name, slice=f"int({number})", slices_expected=expected
        ),
    ).withColumns(columns(is_wanted="slice BETWEEN 1 AND slices_expected"))


def _aggregate_by_table(cells: DataFrame) -> DataFrame:
    status = (
        "CASE WHEN slices_found < slices_expected OR slices_found = 0 THEN 'incomplete' "
        "WHEN malformed THEN 'malformed' WHEN NOT one_period THEN 'mixed_period' ELSE 'published' END"
    )
    return (
        cells.withColumns(columns(cell="if(is_wanted, cell, NULL)"))
        .withColumns(
            columns(
                period=clean(_get_cell_field("d3c")), value=clean(_get_cell_field("v"))
            )
        )
        .groupBy("month", "table_name", "slices_expected")
        .agg(
            *named(
                slices_found="int(count(DISTINCT if(is_wanted, slice, NULL)))",
                malformed="bool_or(is_wanted AND cell IS NULL)",
                one_period="count(period) = count(cell) AND min(period) = max(period)",
                period="min(period)",
                column_names="sort_array(array_distinct(flatten(collect_set(map_keys(cell)))))",
                cells="count(cell)",
                suppressed_cells=f"count_if(value = '{SUPPRESSED_SYMBOL}')",
                value_sum=f"try_sum({integer('value', 'bigint')})",
            )
        )
        .withColumns(columns(status=status))
    )


def _get_cell_field(name: str) -> str:
    return f"try_element_at(cell, {literal(name)})"
