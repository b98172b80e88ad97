"""Test the summary series and site history with out-of-order, duplicate and malformed monthly deliveries."""

import logging
import re
from collections import Counter
from pathlib import Path

import pytest

from firmatlas import Registry, SourceTables
from firmatlas.errors import CheckFailed
from firmatlas.jobs import series
from firmatlas.jobs.load_records import QUARANTINE
from firmatlas.jobs.site_history import merge_arrived_months
from firmatlas.registry import SUMMARY_TABLE, Directories
from firmatlas.sources.deliveries import read_stored_records
from firmatlas.sources.schemas import REGISTRY_TABLES, SOURCE_SCHEMAS
from tests.comparison import assert_matches_sql
from tests.small_market import AUGUST, SEPTEMBER, make_delivered_records
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    make_df,
    reopen_warehouse,
    crash_on_publish,
)

OCTOBER = "2026-10"


def build_stored_records(spark, *monthly_rows: list[dict]):
    return read_stored_records(
        make_df(
            spark,
            SOURCE_SCHEMAS["registros_csv"],
            [row.values() for rows in monthly_rows for row in rows],
        )
    )


def test_backfill_adds_month_without_rewriting_other_partitions(warehouse, market):
    series.process_arrivals(warehouse, market, [SEPTEMBER])
    september_folders = warehouse.current(SUMMARY_TABLE).folders
    [run] = series.process_arrivals(warehouse, market, [AUGUST]).collect()
    assert (
        run.mode,
        run.published,
        run.sites,
        run.actives,
        run.current_month_after,
    ) == ("backfill", True, 17, 10, SEPTEMBER)
    assert (
        warehouse.current(SUMMARY_TABLE).only([SEPTEMBER]).folders == september_folders
    )

    version = warehouse.version
    [rejected_run] = series.process_arrivals(
        warehouse, market.replacing(simples=market["simples"].limit(0)), [AUGUST]
    ).collect()
    assert (
        not rejected_run.published
        and rejected_run.sites == 17
        and warehouse.version == version
    )


def test_orphan_keys_fail_latest_month_and_warn_for_older_months(
    warehouse, market, caplog
):
    series.store_summary(warehouse, Registry(market, AUGUST))
    tables_without_serra = market.replacing(
        municipio=market["municipio"].where("nome <> 'Serra'")
    )
    draft_with_orphans = warehouse.draft(
        SUMMARY_TABLE, Registry(market).summary(), "month"
    )
    with pytest.raises(CheckFailed, match=SEPTEMBER):
        series.check_series_keys(
            warehouse, draft_with_orphans, Directories(tables_without_serra)
        )
    caplog.clear()
    with caplog.at_level(logging.WARNING, "firmatlas"):
        series.store_summary(warehouse, Registry(tables_without_serra))
    assert AUGUST in caplog.text and warehouse.partitions(SUMMARY_TABLE) == [
        AUGUST,
        SEPTEMBER,
    ]


def test_refresh_adds_only_valid_newer_month_and_is_idempotent(
    spark, warehouse, market
):
    series.import_history(warehouse, market)
    history_folders = warehouse.current(SUMMARY_TABLE).folders

    # Inject a synthetic record with too few fields.
    malformed_df = build_stored_records(
        spark, make_delivered_records(OCTOBER, ("simples", b'"1"'))
    )
    assert series.refresh(warehouse, malformed_df, market) is None
    assert (
        warehouse.read(QUARANTINE).count() == 1
        and series.current_month(warehouse) == SEPTEMBER
    )
    assert series.refresh(reopen_warehouse(warehouse), malformed_df, market) is None
    assert (
        reopen_warehouse(warehouse).version == warehouse.version
        and warehouse.unused_folders() == []
    )

    records_df = build_stored_records(
        spark, make_delivered_records(OCTOBER), make_delivered_records("2026-11")[:5]
    )
    with pytest.raises(SimulatedCrash):
        series.refresh(
            crash_on_publish(reopen_warehouse(warehouse), 1), records_df, market
        )
    assert series.refresh(warehouse, records_df, market) == OCTOBER
    totals = collect_multiset(
        series.compute_monthly_totals(warehouse.read(SUMMARY_TABLE)),
        "month",
        "sites",
        "actives",
    )
    assert totals == Counter([(AUGUST, 17, 10), (SEPTEMBER, 18, 11), (OCTOBER, 18, 11)])
    assert (
        warehouse.current(SUMMARY_TABLE).only([AUGUST, SEPTEMBER]).folders
        == history_folders
    )
    assert warehouse.partitions("raw_estabelecimentos") == [SEPTEMBER, OCTOBER]
    assert not any(AUGUST in folder for folder in warehouse.unused_folders())
    assert warehouse.read(QUARANTINE).count() == 0

    version = warehouse.version
    orphaned_folders = warehouse.unused_folders()
    assert series.refresh(warehouse, records_df, market) is None
    assert (warehouse.version, warehouse.unused_folders()) == (
        version,
        orphaned_folders,
    )


def test_site_history_is_independent_of_arrival_order(spark, warehouse, dirty_dir):
    tables = SourceTables(spark, dirty_dir)
    sites_df = tables["estabelecimentos"]

    def merge(condition: str):
        return merge_arrived_months(
            reopen_warehouse(warehouse),
            tables.replacing(estabelecimentos=sites_df.where(condition)),
        )

    merge(
        "mes_referencia = '2024-11' OR mes_referencia = '2025-01' AND situacao = '02'"
    )
    merge("mes_referencia IN ('2024-09', '2024-12')")
    assert_matches_sql(
        merge("mes_referencia = '2025-01'"), "site_history_merge", dirty_dir
    )
    version = reopen_warehouse(warehouse).version
    merge("true")
    assert reopen_warehouse(warehouse).version == version


def test_merging_new_month_does_not_rewrite_closed_versions(warehouse, market):
    merge_arrived_months(warehouse, market)
    closed_folders = warehouse.current("site_history").only([SEPTEMBER]).folders
    october_df = (
        market["estabelecimentos"]
        .where(f"mes_referencia = '{AUGUST}'")
        .replace(AUGUST, OCTOBER)
    )
    history_df = merge_arrived_months(
        warehouse, market.replacing(estabelecimentos=october_df)
    )
    assert (
        closed_folders
        and warehouse.current("site_history").only([SEPTEMBER]).folders
        == closed_folders
    )
    branch_df = history_df.where("startswith(site_id, '121212120002')")
    versions = collect_multiset(
        branch_df, "version", "valid_from", "valid_to", "status_key"
    )
    assert set(versions) == {
        (1, AUGUST, SEPTEMBER, 3),
        (2, SEPTEMBER, OCTOBER, 8),
        (3, OCTOBER, None, 3),
    }


def test_logs_expired_folders_from_previous_runs(warehouse, market, caplog):
    series.import_history(warehouse, market)
    with caplog.at_level(logging.WARNING, "firmatlas"):
        assert series.expire_raw_months(reopen_warehouse(warehouse), kept=1) == [AUGUST]
    [folder] = re.findall(rf"\S+/mes_referencia={AUGUST}", caplog.text)
    assert {entry.name for entry in Path(folder).iterdir()} == {
        f"entity={name}" for name in REGISTRY_TABLES
    }
