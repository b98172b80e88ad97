"""Maintain the monthly summary series: store summaries, backfill late-arriving months and add new ones."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from firmatlas import codes
from firmatlas.errors import CheckFailed
from firmatlas.functions.expressions import fingerprint, literal, named
from firmatlas.jobs.load_records import (
    ParsedRecords,
    get_entities_by_month,
    choose_bucket_layout,
)
from firmatlas.operators.checks import count_orphan_keys
from firmatlas.operators.facts import stock_sums
from firmatlas.operators.frames import constant_rows, union_by_name
from firmatlas.operators.records import REJECT_LIMIT, reject_rate
from firmatlas.operators.snapshots import build_load_key
from firmatlas.operators.source_quality import (
    RAW_RETENTION_MONTHS,
    count_cast_failures,
    build_snapshot_calendar,
)
from firmatlas.operators.staging import ROOT
from firmatlas.registry import EVERY_MONTH, SUMMARY_TABLE, Directories, Registry
from firmatlas.session import run_concurrently
from firmatlas.sources.raw_tables import (
    RootLayout,
    get_entity_draft,
    raw_table,
    with_raw_tables,
    write_raw,
)
from firmatlas.sources.schemas import (
    COMPANIES,
    ENTITY_FIELDS,
    MONTH_COLUMN,
    REGIME,
    REGISTRY_TABLES,
    SITES,
)
from firmatlas.sources.tables import SourceTables
from firmatlas.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)


def current_month(warehouse: Warehouse) -> str | None:
    """Return the latest fully processed month."""
    return warehouse.notes.get("current_month")


def count_summary_orphans(summary: DataFrame, directories: Directories) -> DataFrame:
    """Count total summary rows and those with no matching dimension member, per month and foreign key."""
    spark = summary.sparkSession

    def build_keys_with_unknown(*keys: int) -> DataFrame:
        return constant_rows(
            spark, [(key,) for key in (codes.UNKNOWN_KEY, *keys)], key="int"
        )

    dimension_keys = {
        "town_key": directories.towns.select("town_key").union(
            build_keys_with_unknown()
        ),
        "activity_key": directories.activities.select("activity_key").union(
            build_keys_with_unknown()
        ),
        "size_key": build_keys_with_unknown(*codes.SIZE_LABELS),
        "status_key": build_keys_with_unknown(*codes.STATUS_LABELS),
    }
    return count_orphan_keys(summary, dimension_keys, by=["month"])


def check_series_keys(
    warehouse: Warehouse, draft: Draft, directories: Directories
) -> None:
    """Check the series with the draft applied: raise on orphan keys in the draft's latest month, otherwise warn.

    Dimensions hold only the current state, so an older month may legitimately reference a town that no longer exists.
    """
    drafts = [draft]
    unchanged_months = set(warehouse.partitions(SUMMARY_TABLE)) - draft.replaces
    if unchanged_months:
        drafts.append(warehouse.current(SUMMARY_TABLE).only(unchanged_months))
    for month in _months_with_orphans(
        union_by_name(map(warehouse.read, drafts)), directories
    ):
        if month == max(draft.replaces, default=None):
            raise CheckFailed(
                f"the summary of {month} has keys that its dimensions lack"
            )
        log.warning("the summary of %s has keys that today's dimensions lack", month)


def store_summary(warehouse: Warehouse, registry: Registry) -> DataFrame:
    """Summarize the registry's months, overwrite only those partitions, and return the full series."""
    draft = warehouse.draft(SUMMARY_TABLE, registry.summary(), "month")
    check_series_keys(warehouse, draft, registry.directories)
    warehouse.publish(draft)
    return warehouse.read(SUMMARY_TABLE)


def compute_monthly_totals(summary: DataFrame) -> DataFrame:
    """Aggregate the summary series to one row per month."""
    mei_actives = "sum(if(in_mei, actives, 0))"
    return summary.groupBy("month").agg(
        *named(summary_rows="count(*)", mei_actives=mei_actives, **stock_sums())
    )


def process_arrivals(
    warehouse: Warehouse,
    tables: SourceTables,
    months: str | Sequence[str] = EVERY_MONTH,
) -> DataFrame:
    """Publish the monthly summaries in arrival order and report the outcome for each month.

    A month older than the current one is a backfill: it updates the series and changes nothing else.
    A month is rejected if it is missing from a table, too many start dates fail to parse, or its summary
    has orphan keys. All months are built in one pass, then published one at a time.
    """
    registry = Registry(tables, months)
    arrivals = _list_arrived_months(registry)
    candidates = Registry(
        tables, [arrival.month for arrival in arrivals if arrival.is_fit]
    )
    draft = warehouse.draft(SUMMARY_TABLE, candidates.summary(), "month")
    accepted = draft.replaces.difference(
        _months_with_orphans(warehouse.read(draft), registry.directories)
    )

    runs = []
    for run_order, arrival in enumerate(arrivals, 1):
        month = arrival.month
        latest_month = max(arrival.month, current_month(warehouse) or "")
        if month in accepted:
            warehouse.publish(draft.only([month]), current_month=latest_month)
        else:
            log.warning("%s failed its checks and is not published", month)
        mode = "current" if month == latest_month else "backfill"
        runs.append(
            (month, run_order, mode, month in accepted, current_month(warehouse))
        )
    warehouse.tidy()

    run_schema = {
        "month": "string",
        "run_order": "int",
        "mode": "string",
        "published": "boolean",
    }
    count_columns = ["summary_rows", "sites", "actives"]
    return (
        constant_rows(warehouse.spark, runs, **run_schema, current_month_after="string")
        .join(
            compute_monthly_totals(warehouse.read(SUMMARY_TABLE, draft.schema)),
            "month",
            "left",
        )
        .fillna(0, count_columns)
        .select(*run_schema, *count_columns, "current_month_after")
    )


def import_history(
    warehouse: Warehouse, tables: SourceTables, buckets: int | None = None
) -> None:
    """Bootstrap a warehouse from existing raw tables, storing raw rows and summaries for all months.

    Large tables are bucketed by root, using at least ``buckets`` buckets if specified.
    """
    df = union_by_name(
        tables[name].selectExpr("*", f"'{name}' AS entity") for name in REGISTRY_TABLES
    )
    layout = RootLayout.fitting(
        warehouse, df.selectExpr("entity", f"{ROOT} AS root"), buckets=buckets
    )
    combined_draft = write_raw(warehouse, layout.dealt(df, ROOT), layout)
    raw_drafts = {
        name: get_entity_draft(combined_draft, name) for name in REGISTRY_TABLES
    }
    registry = Registry(with_raw_tables(tables, warehouse, raw_drafts), EVERY_MONTH)
    summary = warehouse.draft(SUMMARY_TABLE, registry.summary(), "month")
    warehouse.publish(
        summary, *raw_drafts.values(), current_month=registry.month, root_layout=layout
    )


def refresh(
    warehouse: Warehouse,
    records: DataFrame,
    tables: SourceTables,
    reject_limit: float = REJECT_LIMIT,
    raw_retention_months: int = RAW_RETENTION_MONTHS,
) -> str | None:
    """Load and return the latest complete month in ``records`` if it is newer than the current month.

    Raw rows, the summary and the new current month are published atomically, so an interrupted run is safe
    to retry. Nothing is written if there is no newer month, or if it was already rejected with the same
    records and reject limit. ``tables`` supplies the reference data.
    """
    delivered = get_entities_by_month(records)
    month = max(
        (
            month
            for month, names in delivered.items()
            if names.issuperset(REGISTRY_TABLES)
        ),
        default=None,
    )
    if month is None or month <= (current_month(warehouse) or ""):
        return None

    entities = sorted(delivered[month])
    month_records = records.where(f"month = {literal(month)}")
    rejection = warehouse.notes.get("refused_delivery")
    if (
        rejection
        and rejection[:2] == [month, reject_limit]
        and rejection[2] == _compute_checksum(month_records)
    ):
        log.warning("%s stays refused until its records are delivered again", month)
        return None

    layout = choose_bucket_layout(warehouse, month_records)
    parsed = ParsedRecords.write(warehouse, month_records, layout)
    over_limit = (
        parsed.counts()
        .selectExpr("entity", f"{reject_rate()} AS rate")
        .where(f"rate > {reject_limit}")
    )
    quarantine, over_limit_rows = run_concurrently(
        warehouse.spark, [parsed.quarantine, over_limit.distinct().collect]
    )
    quarantine = quarantine.only(build_load_key(month, entity) for entity in entities)
    rejected = {row.entity for row in over_limit_rows}
    if not rejected.isdisjoint(REGISTRY_TABLES):
        log.warning(
            "%s is refused: too many malformed records in %s",
            month,
            ", ".join(sorted(rejected)),
        )
        warehouse.publish(
            quarantine,
            refused_delivery=[month, reject_limit, _compute_checksum(month_records)],
        )
        warehouse.tidy()
        return None

    raw_drafts = {
        entity: parsed.rows(entity, [month])
        for entity in entities
        if entity not in rejected
    }
    registry = Registry(
        with_raw_tables(
            tables, warehouse, {name: raw_drafts[name] for name in REGISTRY_TABLES}
        ),
        month,
    )
    summary = warehouse.draft(SUMMARY_TABLE, registry.summary(), "month")
    check_series_keys(warehouse, summary, registry.directories)
    warehouse.publish(
        quarantine,
        summary,
        *raw_drafts.values(),
        current_month=month,
        root_layout=layout,
    )
    expire_raw_months(warehouse, raw_retention_months)
    return month


def expire_raw_months(
    warehouse: Warehouse, kept: int = RAW_RETENTION_MONTHS, up_to: str | None = None
) -> list[str]:
    """Drop all but the latest ``kept`` raw months and return the dropped months. The summary series is unaffected.

    Months after ``up_to`` are not yet processed, so they neither expire nor count toward retention.
    Files written by this run are deleted. Folders from earlier runs are logged for manual deletion.
    """
    if kept < 1:
        raise ValueError("at least one raw month must be kept")
    table_names = [
        name
        for name in map(raw_table, ENTITY_FIELDS)
        if name in warehouse.table_names()
    ]
    stored_months = {
        month for name in table_names for month in warehouse.partitions(name)
    }
    expired = sorted(month for month in stored_months if month <= (up_to or month))[
        :-kept
    ]
    if expired:
        warehouse.publish(
            *(warehouse.current(name).emptied(expired) for name in table_names)
        )
    warehouse.tidy()
    suffixes = tuple(f"/{MONTH_COLUMN}={month}" for month in expired)
    if unused := [
        folder
        for folder in (warehouse.unused_folders() if expired else [])
        if folder.endswith(suffixes)
    ]:
        log.warning(
            "the raw months %s have expired; these folders can be deleted: %s",
            expired,
            " ".join(unused),
        )
    return expired


def _compute_checksum(records: DataFrame) -> str:
    """Compute an order-independent checksum that identifies a delivery."""
    row_hash = fingerprint(records.drop("loaded_at").columns)
    count, checksum = records.selectExpr(
        "count(*)", f"sum(cast({row_hash} AS decimal(38)))"
    ).first()
    return f"{count} records, checksum {checksum}"


def _list_arrived_months(registry: Registry) -> list[Row]:
    """List the sites table's months by first load time, with ``is_fit`` marking those eligible to be summarized."""
    sites = registry.raw(SITES)
    checks = union_by_name(
        [
            build_snapshot_calendar(sites).select("month", "first_loaded"),
            count_cast_failures(sites, {"dat_inicio_atividade": "date"}).selectExpr(
                "month", "status <> 'error' AS passed"
            ),
            *(
                registry.raw(name).selectExpr("month", "true AS passed").distinct()
                for name in (COMPANIES, REGIME)
            ),
        ]
    )
    months = checks.groupBy("month").agg(
        *named(first_loaded="min(first_loaded)", is_fit="count_if(passed) = 3")
    )
    return sorted(
        months.where("first_loaded IS NOT NULL").collect(),
        key=lambda row: (row.first_loaded, row.month),
    )


def _months_with_orphans(summary: DataFrame, directories: Directories) -> list[str]:
    orphan_counts = (
        count_summary_orphans(summary, directories).where("orphans > 0").collect()
    )
    return sorted({row.month for row in orphan_counts})
