"""Expose the output of the load jobs as source tables for the build and the reports."""

from dataclasses import replace

from pyspark.sql import DataFrame

from firmatlas.codes import CODE_WIDTHS
from firmatlas.functions.cleaning import clean
from firmatlas.functions.expressions import is_in
from firmatlas.jobs.side_tables import get_latest_version, read_side_table
from firmatlas.operators.frames import union_by_name
from firmatlas.operators.side_sources import (
    AUXILIARY_TABLES,
    MULTI_FILE_TABLES,
    TABLE_READERS,
    read_statistic_cells,
)
from firmatlas.operators.snapshots import LOAD_KEY, build_load_key
from firmatlas.sources.raw_tables import raw_table, with_raw_tables
from firmatlas.sources.schemas import MONTH_COLUMN, REGISTRY_TABLES
from firmatlas.sources.tables import Versions, SourceTables
from firmatlas.sources.warehouse import Warehouse


def resolve_table_versions(warehouse: Warehouse, month: str | None = None) -> Versions:
    """Map each loaded auxiliary table to the month of its latest version, optionally as of ``month``."""
    return {
        name: version
        for name in AUXILIARY_TABLES
        if (version := get_latest_version(warehouse, name, month))
    }


def get_build_sources(tables: SourceTables, warehouse: Warehouse) -> SourceTables:
    """Return the source tables used to build the stored marts. A rejected later month may have left newer versions."""
    return with_loaded_tables(
        tables, warehouse, warehouse.notes.get("built_editions", {})
    )


def with_loaded_tables(
    tables: SourceTables, warehouse: Warehouse, versions: Versions | None = None
) -> SourceTables:
    """Return the source tables, overriding those from the source folder with any loaded into the warehouse.

    Auxiliary tables are read at the given ``versions``, defaulting to the latest.
    """
    versions = resolve_table_versions(warehouse) if versions is None else versions
    loaded = set(warehouse.table_names())
    raw_drafts = {
        name: warehouse.current(raw_table(name))
        for name in REGISTRY_TABLES
        if raw_table(name) in loaded
    }
    tables = with_raw_tables(tables, warehouse, raw_drafts)
    overrides = {}
    if code_list_names := [name for name in CODE_WIDTHS if raw_table(name) in loaded]:
        overrides["dominios"] = _union_code_lists(tables, warehouse, code_list_names)

    def read_table(table: str, *column_names: str) -> DataFrame:
        df = read_side_table(warehouse, table, versions.get(table)).where(
            str(table in versions)
        )
        return df.selectExpr(
            *(
                name if name in df.columns else f"string(NULL) AS {name}"
                for name in column_names
            )
        )

    overrides |= {
        name: reader(read_table)
        for name, reader in TABLE_READERS.items()
        if name in versions
    }
    if sliced_tables := [name for name in MULTI_FILE_TABLES if name in versions]:
        other_cells = tables["celulas"].where(
            f"{is_in(clean('tabela'), sliced_tables)} IS NOT TRUE"
        )
        overrides["celulas"] = union_by_name(
            [
                other_cells,
                *(read_statistic_cells(read_table, name) for name in sliced_tables),
            ]
        )
    return replace(tables.replacing(**overrides), editions=versions)


def _union_code_lists(
    tables: SourceTables, warehouse: Warehouse, names: list[str]
) -> DataFrame:
    code_lists = [
        warehouse.read(raw_table(name)).selectExpr(f"'{name}' AS entidade", "*")
        for name in names
    ]
    if "dominios" in tables:
        loaded_keys = [
            build_load_key(month, name)
            for name in names
            for month in warehouse.partitions(raw_table(name))
        ]
        source_df = tables["dominios"].selectExpr(
            "*", f"{MONTH_COLUMN} AS month", f"{clean('entidade')} AS entity"
        )
        code_lists.append(source_df.where(f"NOT {is_in(LOAD_KEY, loaded_keys)}"))
    return union_by_name(code_lists).select(
        "entidade", "codigo", "descricao", MONTH_COLUMN
    )
