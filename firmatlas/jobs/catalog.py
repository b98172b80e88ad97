"""Publish warehouse tables to the Spark session catalog for use by dashboards."""

import re
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from firmatlas.functions.expressions import literal
from firmatlas.session import run_concurrently
from firmatlas.sources.declared import TABLE_SCHEMAS
from firmatlas.sources.warehouse import Draft, Warehouse

DATABASE_NAME = re.compile("[A-Za-z_][A-Za-z0-9_]*")
# A published view's comment is this prefix followed by the name of its backing table.
VIEW_COMMENT_PREFIX = "Published by firmatlas from "
# Marker view that records which warehouse owns the database.
OWNER_VIEW = "firmatlas_warehouse"


def publish_to_catalog(
    warehouse: Warehouse, database: str, tables: Sequence[str] | None = None
) -> list[str]:
    """Publish the current version of the selected tables (default: all) as ``database.<table>`` and return their names.

    Each is a view over an external table. All new tables are created under unique names before any view is
    swapped, and a failure rolls the views back. Views stay available throughout, and no data files are modified.
    A database is owned by the first warehouse that publishes to it; others are rejected so their tables never mix.
    """
    spark = warehouse.spark
    if not DATABASE_NAME.fullmatch(database):
        raise ValueError(f"{database!r} is not a valid database name")
    warehouse.require_finished()
    available = [name for name in warehouse.table_names() if name in TABLE_SCHEMAS]
    selected = available if tables is None else list(dict.fromkeys(tables))
    if unknown := sorted(set(selected) - set(available)):
        raise ValueError(
            f"cannot publish {', '.join(unknown)}; the warehouse offers {', '.join(available)}"
        )
    old_tables = {name: _get_backing_table(spark, database, name) for name in selected}
    _claim_database(warehouse, database)
    new_tables = {name: f"{name}_{uuid.uuid4().hex}" for name in selected}

    drafts = run_concurrently(
        spark,
        (
            partial(_stage_in_single_folder, warehouse, database, name)
            for name in selected
        ),
    )
    # Keep both the old and the new folders referenced until all views have been swapped.
    warehouse.publish(*(draft.appended() for draft in drafts))
    with ExitStack() as rollback:
        for name, draft in zip(selected, drafts):
            table, location = f"`{database}`.{new_tables[name]}", literal(
                str(warehouse.root / draft.folders[0])
            )
            spark.sql(
                f"CREATE TABLE {table} ({draft.schema.toDDL()}) USING parquet LOCATION {location}"
            )
            rollback.callback(spark.sql, f"DROP TABLE {table}")
        for name in selected:
            _replace_or_drop_view(spark, database, name, new_tables[name])
            rollback.callback(
                _replace_or_drop_view, spark, database, name, old_tables[name]
            )
        warehouse.publish(*drafts)
        rollback.pop_all()
    for table in filter(None, old_tables.values()):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.{table}")
    return selected


def _claim_database(warehouse: Warehouse, database: str) -> None:
    """Claim the database or raise. The owner view is created only once, so only one concurrent warehouse succeeds."""
    spark = warehouse.spark
    view = f"`{database}`.{OWNER_VIEW}"
    warehouse_uri = warehouse.root.uri()
    location = literal(str(warehouse.root / "catalog" / database))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view} COMMENT {literal(warehouse_uri)} AS SELECT {literal(warehouse_uri)} AS warehouse"
    )
    if (owner := spark.catalog.getTable(view).description) != warehouse_uri:
        raise ValueError(
            f"{database} shows the warehouse at {owner}; publish {warehouse_uri} in a database of its own"
        )


def _get_backing_table(spark: SparkSession, database: str, name: str) -> str | None:
    if not spark.catalog.tableExists(f"`{database}`.{name}"):
        return None
    comment = spark.catalog.getTable(f"`{database}`.{name}").description or ""
    if not (match := re.fullmatch(f"{VIEW_COMMENT_PREFIX}({name}_[0-9a-f]+)", comment)):
        raise ValueError(
            f"{name} in {database} was not published by this job and will not be replaced"
        )
    return match[1]


def _replace_or_drop_view(
    spark: SparkSession, database: str, name: str, table: str | None
) -> None:
    view = f"`{database}`.{name}"
    if table is None:
        spark.sql(f"DROP VIEW {view}")
    else:
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{VIEW_COMMENT_PREFIX}{table}' AS SELECT * FROM `{database}`.{table}"
        )


def _stage_in_single_folder(warehouse: Warehouse, database: str, name: str) -> Draft:
    """Stage a table under its catalog name to keep its files referenced. Copy it only if partitioned or multi-folder."""
    current = warehouse.current(name)
    catalog_name = f"catalog_{database}_{name}"
    if len(current.folders) == 1 and not warehouse.partitions(name):
        return replace(current, name=catalog_name)
    return warehouse.draft(catalog_name, warehouse.read(name))
