"""Incrementally load auxiliary files from a landing area, tracking processed files in a manifest."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Row

from firmatlas.functions.expressions import columns, literal, map_lookup, named, is_in
from firmatlas.jobs.load_csv_tables import (
    PORTAL_ENDING,
    SHEET_ENDING,
    load_portal_tables,
    load_sheet_exports,
)
from firmatlas.jobs.load_slices import SLICE_NAME, load_statistic_slices
from firmatlas.operators.frames import constant_rows
from firmatlas.operators.side_sources import (
    GZIP_TABLES,
    SPREADSHEET_TABLES,
    MULTI_FILE_TABLES,
    URBAN_SURVEY_TABLE,
)
from firmatlas.operators.snapshots import get_latest_deliveries
from firmatlas.session import run_concurrently
from firmatlas.sources.deliveries import with_sha256
from firmatlas.sources.warehouse import Warehouse

SIDE_MANIFEST = "side_manifest"
MANIFEST_TYPES = {
    "month": "string",
    "table_name": "string",
    "bytes": "bigint",
    "sha256": "string",
    "status": "string",
}

SHEETS = (*SPREADSHEET_TABLES, URBAN_SURVEY_TABLE)
LOADERS = {
    load_portal_tables: GZIP_TABLES,
    load_sheet_exports: SHEETS,
    load_statistic_slices: MULTI_FILE_TABLES,
}


def load_side_sources(warehouse: Warehouse, deliveries: DataFrame) -> list[DataFrame]:
    """Load all delivered open-data tables, spreadsheets and statistics, and return one report per source type."""
    return [loader(warehouse, deliveries) for loader in LOADERS]


def load_side_tables(
    warehouse: Warehouse, deliveries: DataFrame, table_names: Collection[str]
) -> list[Row]:
    """Load every delivered month of the given auxiliary tables and return their manifest entries.

    A table's month is skipped if its files match the manifest. One that fails to load only produces a warning.
    """
    files = deliveries.withColumns(
        columns(table_name=_resolve_side_table("name"))
    ).where(is_in("table_name", table_names))
    digest = "sha2(array_join(sort_array(collect_list(concat(name, sha256))), ''), 256)"
    grouped_files = with_sha256(get_latest_deliveries(files)).groupBy(
        "month", "table_name"
    )
    delivered = sorted(
        grouped_files.agg(*named(bytes="sum(bytes)", sha256=digest)).collect()
    )
    schema = ", ".join(map(" ".join, MANIFEST_TYPES.items()))
    manifest = {
        entry[:2]: entry for entry in warehouse.read(SIDE_MANIFEST, schema).collect()
    }
    pending = {
        entry[:2]: entry
        for entry in delivered
        if manifest.get(entry[:2], ())[:4] != entry
    }

    def run_loader(loader) -> list[Row]:
        keys = [
            f"{month}/{table}" for month, table in pending if table in LOADERS[loader]
        ]
        pending_files = files.where(is_in("concat(month, '/', table_name)", keys)).drop(
            "table_name"
        )
        return (
            loader(warehouse, pending_files)
            .select("month", "table_name", "status")
            .collect()
            if keys
            else []
        )

    if pending:
        for results in run_concurrently(
            warehouse.spark, (partial(run_loader, loader) for loader in LOADERS)
        ):
            manifest |= {
                row[:2]: Row(**pending[row[:2]].asDict(), status=row.status)
                for row in results
            }
        warehouse.write(
            SIDE_MANIFEST,
            constant_rows(warehouse.spark, manifest.values(), **MANIFEST_TYPES),
        )
    return [manifest[entry[:2]] for entry in delivered]


def _resolve_side_table(name_column: str) -> str:
    """Build a SQL expression mapping a file name to its auxiliary table, provided the file type matches the table."""
    table_by_file = {table + PORTAL_ENDING: table for table in GZIP_TABLES} | {
        t + SHEET_ENDING: t for t in SHEETS
    }
    slice_table = f"regexp_extract({name_column}, {literal(SLICE_NAME)}, 1)"
    return f"if({is_in(slice_table, MULTI_FILE_TABLES)}, {slice_table}, {map_lookup(name_column, table_by_file)})"
