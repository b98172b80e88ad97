"""Tables maintained from a stream of raw establishment rows.

Months arrive in full and sometimes very late, so there is no watermark and late rows are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmatlas.functions.expressions import named
from firmatlas.operators.facts import with_directory_keys, with_status
from firmatlas.operators.history import STATE_KEYS, latest_states
from firmatlas.operators.staging import stage_sites
from firmatlas.registry import Directories
from firmatlas.sources.warehouse import Draft, Warehouse
from firmatlas.streaming.sink import start_warehouse_sink

MONTHLY_STOCK_TABLE = "monthly_stock"
MONTHLY_STOCK_SCHEMA = "month string, state string, section string, sites bigint, actives bigint, head_offices bigint"
LATEST_STATE_TABLE = "latest_site_state"
LATEST_STATE_SCHEMA = "site_id string, first_month string, last_month string, status_key int, town_key int, activity_key int"
MAX_STATE_FOLDERS = 16


def start_monthly_stock(
    warehouse: Warehouse,
    raw_sites: DataFrame,
    directories: Directories,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts per month, state and section. Streaming state is one small row per group at any input volume."""
    counts_df = (
        _stage_sites_with_keys(raw_sites, directories)
        .groupBy("month", "state", "section")
        .agg(
            *named(
                sites="count(*)",
                actives="count_if(is_active)",
                head_offices="count_if(is_head_office)",
            )
        )
    )
    return start_warehouse_sink(
        warehouse,
        MONTHLY_STOCK_TABLE,
        counts_df,
        lambda batch_df: [warehouse.draft(MONTHLY_STOCK_TABLE, batch_df)],
        every,
        "complete",
    )


def monthly_stock(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(MONTHLY_STOCK_TABLE, MONTHLY_STOCK_SCHEMA)


def start_latest_state(
    warehouse: Warehouse,
    raw_sites: DataFrame,
    directories: Directories,
    every: str | None = None,
    most_parts: int = MAX_STATE_FOLDERS,
) -> StreamingQuery:
    """Upsert each micro-batch into the table of every site's latest known state.

    No state is kept outside the table. Each batch appends its latest states as a new folder, so its cost depends only
    on its size, and ``latest_state`` merges on read. At ``most_parts`` folders, the next batch compacts them into one.
    """

    def upsert(batch_df: DataFrame) -> list[Draft]:
        if _count_state_folders(warehouse) < most_parts:
            return [
                warehouse.draft(LATEST_STATE_TABLE, latest_states(batch_df)).appended()
            ]
        return [
            warehouse.draft(
                LATEST_STATE_TABLE,
                latest_states(batch_df.unionByName(warehouse.read(LATEST_STATE_TABLE))),
            )
        ]

    sites_df = _stage_sites_with_keys(raw_sites, directories).where(
        "site_id IS NOT NULL"
    )
    observations_df = sites_df.selectExpr(
        "site_id", "month AS first_month", "month AS last_month", *STATE_KEYS
    )
    return start_warehouse_sink(
        warehouse, LATEST_STATE_TABLE, observations_df, upsert, every
    )


def latest_state(warehouse: Warehouse) -> DataFrame:
    """Return the latest known state of each site, one row per site."""
    stored_df = warehouse.read(LATEST_STATE_TABLE, LATEST_STATE_SCHEMA)
    return (
        latest_states(stored_df) if _count_state_folders(warehouse) > 1 else stored_df
    )


def _count_state_folders(warehouse: Warehouse) -> int:
    return (
        len(warehouse.current(LATEST_STATE_TABLE).folders)
        if LATEST_STATE_TABLE in warehouse.table_names()
        else 0
    )


def _stage_sites_with_keys(raw_sites: DataFrame, directories: Directories) -> DataFrame:
    return with_directory_keys(
        with_status(stage_sites(raw_sites)), directories.towns, directories.activities
    )
