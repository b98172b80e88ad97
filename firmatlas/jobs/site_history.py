"""Incrementally update the stored version history of each establishment."""

from pyspark.sql import DataFrame

from firmatlas.operators.history import merge_versions, with_version_numbers
from firmatlas.operators.source_quality import build_snapshot_calendar
from firmatlas.registry import EVERY_MONTH, Registry
from firmatlas.sources.schemas import SITES
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Warehouse

SITE_HISTORY = "site_history"


def merge_arrived_months(warehouse: Warehouse, tables: SourceTables) -> DataFrame:
    """Merge the months loaded or reloaded since the last run, including late-arriving ones, and return the history.

    Only those months are read from the raw table, so months already merged can be expired from it. Versions are
    partitioned by end month, and those that ended before the earliest new month are neither read nor rewritten.
    """
    calendar = build_snapshot_calendar(
        Registry(tables, EVERY_MONTH).raw(SITES)
    ).collect()
    load_signatures = {
        row.month: f"{row.row_count} rows loaded at {row.last_loaded}"
        for row in calendar
    }
    merged_months = warehouse.notes.get("history_months", {})
    changed_months = sorted(
        month
        for month, signature in load_signatures.items()
        if merged_months.get(month) != signature
    )
    if changed_months or SITE_HISTORY not in warehouse.table_names():
        affected_partitions = [
            valid_to
            for valid_to in warehouse.partitions(SITE_HISTORY)
            if valid_to >= changed_months[0]
        ]
        history_df = (
            warehouse.read(warehouse.current(SITE_HISTORY).only(affected_partitions))
            if affected_partitions
            else None
        )
        versions_df = merge_versions(
            history_df,
            merged_months,
            Registry(tables, changed_months).keyed_sites,
            changed_months,
        )
        draft = warehouse.draft(SITE_HISTORY, versions_df, "valid_to")
        warehouse.publish(
            draft.only([*affected_partitions, *draft.replaces]),
            history_months={**merged_months, **load_signatures},
        )
    return site_history(warehouse)


def site_history(warehouse: Warehouse) -> DataFrame:
    return with_version_numbers(warehouse.read(SITE_HISTORY))
