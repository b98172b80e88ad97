"""Tests for a warehouse built from the small market dataset: expected results, validation and downstream jobs."""

import datetime as dt
import logging
import shutil
from collections import Counter
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest

from firmatlas import Warehouse, cli
from firmatlas.errors import CheckFailed, WarehouseUnfinished
from firmatlas.jobs import catalog, quality, rule_audit
from firmatlas.jobs.build import build_warehouse, get_table_row_counts
from firmatlas.jobs.case_study import CaseStudy, resolve_case, write_case_study
from firmatlas.jobs.series import process_arrivals
from firmatlas.metric_batches import Request
from firmatlas.metric_requests import METRIC_NAMES, request_metrics
from firmatlas.operators import facts, suppliers
from firmatlas.operators.metrics import Slice
from firmatlas.registry import SUMMARY_TABLE, Directories, Registry, load_built_registry
from tests.small_market import (
    ARACRUZ,
    AUGUST,
    CASE,
    FUNDAO,
    LINHARES,
    SEPTEMBER,
    SERRA,
    VITORIA,
)
from tests.support import (
    SimulatedCrash,
    collect_multiset,
    make_df,
    collect_by_key,
    physical_plan,
    reopen_warehouse,
    stop,
    crash_on_publish,
)

PAINT_SHOP_FILTER = "activity_key = 4741500"


@pytest.fixture(scope="module")
def built(spark, market, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build_warehouse(warehouse, market, case=CASE)
    process_arrivals(warehouse, market, [AUGUST])
    return warehouse


@pytest.fixture(scope="module")
def ask(built, market):
    registry = load_built_registry(built, market)
    summary_df = built.read(SUMMARY_TABLE)
    return lambda names, **slice_kwargs: request_metrics(
        registry, names, Slice(**slice_kwargs), summary_df
    )


def command(built, market, *args: str) -> int:
    return cli.main([*args, "--tables", market.folder, "--warehouse", str(built.root)])


def test_fact_table_retains_sites_dropped_from_flat_table(built):
    row_counts = collect_by_key(get_table_row_counts(built), "table_name")
    assert len(row_counts) == 18 and row_counts["fact_establishments"][1:] == (
        SEPTEMBER,
        dt.date(2026, 9, 12),
        18,
    )
    assert row_counts["flat_establishments"].row_count == 15
    assert (
        row_counts[SUMMARY_TABLE].row_count
        == built.read(SUMMARY_TABLE).where(f"month = '{SEPTEMBER}'").count()
    )


def test_competitor_count_and_mean_age_for_town(built):
    competition_df = built.read("mart_competition").where(
        f"{PAINT_SHOP_FILTER} AND town_key = {FUNDAO}"
    )
    assert collect_multiset(
        competition_df, "actives", "inactives", "density", "state_rank"
    ) == {(1, 4, 0.5, 1): 1}
    active_df = built.read("flat_aggregate").where(
        "primary_code = '4741500' AND town_name = 'FUNDÃO' AND mean_age > 0"
    )
    assert collect_multiset(
        active_df, "status_label", "size_label", "sites", "mean_age"
    ) == {("ATIVA", "MICRO", 1, 3.9): 1}


def test_market_area_counts_neighbours_and_flags_unserved_towns(built):
    area_by_town = collect_by_key(
        built.read("mart_market_area").where(PAINT_SHOP_FILTER), "town_key"
    )
    fundao = area_by_town[FUNDAO]
    assert (fundao.neighbours, fundao.neighbour_actives, fundao.metro_actives) == (
        2,
        1,
        2,
    )
    assert (fundao.per_1000_households, fundao.area_per_1000_households) == (
        0.14892,
        0.009675,
    )
    assert {town for town, row in area_by_town.items() if not row.has_local} == {
        ARACRUZ,
        VITORIA,
    }


def test_finds_nearby_suppliers(built, market):
    suppliers_by_town = collect_by_key(built.read("mart_nearby_suppliers"), "town_key")
    assert {town: row.route for town, row in suppliers_by_town.items()} == {
        SERRA: "principal",
        ARACRUZ: "principal",
        LINHARES: "secundario",
    }
    assert (
        suppliers_by_town[SERRA].distance_km,
        suppliers_by_town[LINHARES].distance_km,
    ) == pytest.approx((18.66, 73.68), abs=0.02)
    assert suppliers_by_town[ARACRUZ].name == "Tintas P***.***.***-**"
    funnel_df = suppliers.supplier_funnel(
        built.read("flat_establishments"), Directories(market).towns, CASE
    )
    assert [row.suppliers for row in funnel_df.orderBy("search").collect()] == [
        0,
        1,
        1,
        0,
        1,
        1,
    ]


def test_missing_statistics_produce_null_columns(built):
    assert collect_multiset(
        built.read("town_profile"), "mean_income", "hub_key", "units"
    ) == {(None, None, None): 8}


def test_yearly_stock_uses_latest_month_instead_of_sum(ask):
    assert collect_multiset(ask(["actives", "sites"], grain="year")) == {
        (dt.date(2026, 1, 1), 11, 18): 1
    }


def test_latest_month_is_selected_after_filtering_and_shared_across_groups(ask):
    assert collect_multiset(
        ask(["sites"], where="state = 'PB' AND status_label = 'SUSPENSA'")
    ) == {(1,): 1}
    assert collect_multiset(
        ask(["sites"], by=["status_label"], where="state = 'PB'")
    ) == {("BAIXADA", 2): 1}


def test_time_filter_preserves_previous_month_metrics(ask):
    names = ["actives", "previous_actives", "change", "change_rate"]
    september_row = (dt.date(2026, 9, 1), 11, 10, 1, 0.1)
    assert collect_multiset(ask(names, grain="month")) == Counter(
        [(dt.date(2026, 8, 1), 10, None, None, None), september_row]
    )
    assert collect_multiset(
        ask(names, grain="month", where="metric_time = '2026-09-01'")
    ) == {september_row: 1}


def test_survival_rate_is_ratio_of_aggregated_counts(ask):
    names = [
        f"{measure}_{years}y"
        for years in (1, 3, 5)
        for measure in ("survivors", "eligible")
    ]
    assert collect_multiset(
        ask([*names, "rate_3y"], where="state = 'ES' AND subclass_code = '4741500'")
    ) == {(6, 6, 4, 5, 2, 4, 0.8): 1}


def test_all_metrics_can_be_requested_together(ask):
    state_row = collect_by_key(ask(METRIC_NAMES, by=["state"]), "state")["PB"]
    assert len(set(METRIC_NAMES)) == 29
    assert (
        state_row.sites,
        state_row.mei_actives,
        state_row.openings,
        state_row.closures,
        state_row.net,
        state_row.units,
    ) == (2, None, 1, 1, 0, None)


def test_request_joins_only_required_dimensions(ask):
    assert (
        physical_plan(ask(["actives"], by=["section_code"], grain="month")).count(
            "Join"
        )
        == 1
    )


@pytest.mark.parametrize(
    "names, cut",
    [
        (["profit"], {}),
        ([], {}),
        (["rate_1y"], {"by": ["town_name"]}),
        (["actives"], {"grain": "day"}),
        (["net"], {"grain": "era"}),
    ],
)
def test_rejects_invalid_metric_request(ask, names, cut):
    with pytest.raises(ValueError):
        ask(names, **cut)


@pytest.mark.parametrize(
    "fault, parts",
    [
        (None, (["actives", "rate_1y"], ["state"], "year")),
        ("no_metric", ([],)),
        ("unknown_metric", (["actives", None],)),
        ("repeated_dimension", (["net"], ["state", "state"])),
        ("foreign_dimension", (["actives"], [], None, [("form_key", "2062")])),
        ("wrong_grain", (["net", "rate_1y"], [], "month")),
        ("wrong_grain", (["change"],)),
    ],
)
def test_batch_request_reports_validation_error(fault, parts):
    assert Request(1, *parts).fault == fault


def test_registry_filter_applies_to_all_metric_families(built, market):
    filtered_registry = Registry(market).where("state = 'ES'")
    assert collect_multiset(
        request_metrics(filtered_registry, ["actives", "openings"])
    ) == {(8, 13): 1}
    with pytest.raises(ValueError, match="filter"):
        request_metrics(
            filtered_registry, ["actives"], summary=built.read(SUMMARY_TABLE)
        )


def test_audits_detect_corrupted_stored_tables(spark, built, market, tmp_path):
    corrupted = Warehouse(
        spark, str(shutil.copytree(str(built.root), tmp_path / "copy"))
    )
    assert command(corrupted, market, "audit") == 0
    corrupted, read = reopen_warehouse(corrupted), corrupted.read
    corrupted.write(
        "mart_dynamics",
        read("mart_dynamics").union(read("mart_dynamics").where("year = 2005")),
    )
    corrupted.write(
        "mart_market_area",
        read("mart_market_area").where(
            f"NOT ({PAINT_SHOP_FILTER} AND town_key = {VITORIA})"
        ),
    )
    corrupted.write("dim_town", read("dim_town").where(f"town_key <> {LINHARES}"))
    corrupted.write("dim_date", read("dim_date").where("date_key <> 20260801"))
    registry = load_built_registry(corrupted, market)

    duplicates_df = rule_audit.evaluate_rules(registry, [23]).where("violations > 0")
    assert collect_multiset(duplicates_df, "breakdown") == {("mart_dynamics",): 1}
    assert ("mart_dynamics",) in collect_multiset(
        quality.audit_stored_tables(corrupted).where("status = 'error'"), "table_name"
    )
    orphans_df = quality.count_stored_summary_orphans(corrupted.read).where(
        "orphans > 0"
    )
    expected = [(AUGUST, "month_key"), (AUGUST, "town_key"), (SEPTEMBER, "town_key")]
    assert collect_multiset(orphans_df, "month", "key_name") == Counter(expected)
    missing_df = quality.audit_market_area(corrupted, registry).where("missing > 0")
    assert collect_multiset(missing_df, "state", "reason", "missing") == {
        ("ES", "metro", 1): 1,
        ("ES", "neighbour", 1): 1,
    }
    assert collect_multiset(
        corrupted.read(quality.MISSING_MARKET_PAIRS), "activity_key", "town_key"
    ) == {(4741500, VITORIA): 1}
    assert corrupted.notes["market_area_verdict"] == "failed"


def test_case_study_reads_stored_marts_for_built_month(built, market):
    study = CaseStudy(load_built_registry(built, market), CASE)
    sections = study.market_area, study.survival, study.dynamics, study.state_ranking
    for name, section in zip(
        ("mart_market_area", "mart_survival", "mart_dynamics", "mart_competition"),
        sections,
    ):
        assert any(f"/{name}/" in file for file in section().inputFiles())


@pytest.mark.parametrize(
    "case",
    [CASE, replace(CASE, town_key=2500106, state="PB", radius_km=300)],
    ids=["ES", "PB"],
)
def test_pruning_out_of_range_sites_does_not_change_case_study(
    built, market, tmp_path, case
):
    registries = {
        "built.md": load_built_registry(built, market),
        "raw.md": Registry(market),
    }
    summaries = [
        write_case_study(registry, case, str(tmp_path / name)).collect()
        for name, registry in registries.items()
    ]
    assert summaries[0] == summaries[1] and summaries[0][0].suppliers > 0
    assert (tmp_path / "built.md").read_text() == (tmp_path / "raw.md").read_text()


def test_rule_audit_reports_known_violations(built, market, tmp_path):
    totals = collect_by_key(
        rule_audit.audit_rules(
            load_built_registry(built, market), str(tmp_path / "rules.md")
        ),
        "rule",
    )
    expected = """18/0 2/0 2/0 1/0 2/1 2/0 2/0 2/0 0/0 18/0 7/1 16/0 51/0 0/0 18/0 16/0 18/1 18/0 18/0 16/0
                  16/0 16/0 54/0 18/1 16/0 2/2 0/0 17/14 2/0 8/0""".split()
    assert [
        f"{row.evaluated}/{row.violations}" for _, row in sorted(totals.items())
    ] == expected
    assert (totals["RN-09"].rate, totals["RN-05"].worst_breakdown) == (
        None,
        "several_open",
    )
    report = (tmp_path / "rules.md").read_text()
    assert (
        "as of 2026-09-12" in report
        and "## RN-28" in report
        and "## RN-01" not in report
    )


def test_report_command_writes_case_study(built, market, tmp_path, capsys):
    assert (
        command(
            built,
            market,
            "report",
            "--town",
            "FUNDÃO",
            "es",
            "--output",
            str(tmp_path / "case.md"),
        )
        == 0
    )
    report = (tmp_path / "case.md").read_text()
    assert (
        report.count("\n## ") == 8
        and "Tintas P***.***.***-**" in report
        and "52998224725" not in report
    )
    assert "|2026-09|2026-09-12|1      |4        |0.5 " in capsys.readouterr().out


def test_town_name_must_match_exactly_one_town(market):
    towns_df = Directories(market).towns
    assert (
        resolve_case(towns_df, "4741500", "água branca", "pi", ["2071100"]).town_key
        == 2200202
    )
    with pytest.raises(ValueError, match="no town"):
        resolve_case(towns_df, "4741500", "Fundão", "PB", ["2071100"])
    with pytest.raises(ValueError, match="several towns"):
        resolve_case(
            towns_df.replace("AL", "PI"), "4741500", "Água Branca", "PI", ["2071100"]
        )


def test_build_of_empty_month_fails_before_modifying_warehouse(built, market):
    assert command(built, market, "build", "--month", "2026-01") == 1
    assert reopen_warehouse(built).notes["unfinished"] is False


def test_build_with_dropped_site_publishes_nothing_and_recovers_on_rerun(
    warehouse, market, monkeypatch, caplog
):
    process_arrivals(warehouse, market, [SEPTEMBER])
    with monkeypatch.context() as patch, pytest.raises(CheckFailed, match="fact_rows"):
        original_fact = facts.establishment_fact
        patch.setattr(
            facts,
            "establishment_fact",
            lambda sites_df: original_fact(sites_df).where("town_key <> -1"),
        )
        build_warehouse(warehouse, market)
    reopened = reopen_warehouse(warehouse)
    assert reopened.table_names() == [SUMMARY_TABLE]
    with pytest.raises(WarehouseUnfinished):
        load_built_registry(reopened, market)
    with pytest.raises(WarehouseUnfinished):
        catalog.publish_to_catalog(reopened, "refused")

    with caplog.at_level(logging.WARNING, "firmatlas"):
        build_warehouse(reopened, market, AUGUST, as_of=dt.date(2032, 10, 15))
    assert "later than 2026-08" in caplog.text
    assert (
        reopened.partitions(SUMMARY_TABLE) == [AUGUST, SEPTEMBER]
        and reopened.notes["current_month"] == SEPTEMBER
    )
    assert collect_multiset(
        load_built_registry(reopened, market)
        .fact()
        .where(f"{PAINT_SHOP_FILTER} AND is_active"),
        "age",
    ) == {(10.0,): 1}


def test_join_fanout_fails_build(warehouse, market, monkeypatch):
    original_members = facts.regime_members
    monkeypatch.setattr(
        facts,
        "regime_members",
        lambda df: original_members(df).union(original_members(df).limit(1)),
    )
    with pytest.raises(CheckFailed, match=r"'fact_rows': \(18, "):
        build_warehouse(warehouse, market)
    assert warehouse.table_names() == []


def test_publish_replaces_only_selected_catalog_tables(
    spark, built, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, shutil.copytree(str(built.root), tmp_path / "w"))
    selected_tables = ["dim_activity", "dim_town"]
    assert len(catalog.publish_to_catalog(warehouse, "dashboards")) == 18
    with pytest.raises(ValueError, match="shows the warehouse at"):
        catalog.publish_to_catalog(reopen_warehouse(built), "dashboards")
    assert (
        spark.table(f"dashboards.{SUMMARY_TABLE}").selectExpr("sum(sites)").first()[0]
        == 35
    )
    previous_files = spark.table("dashboards.dim_town").inputFiles()

    warehouse.write(
        "dim_activity", built.read("dim_activity").where("activity_key = -1")
    )
    warehouse.write("dim_town", make_df(spark, "town_key int", [(1,), (2,)]))
    for database, tables in (
        ("dashboards", ["dim_town", "nonsense"]),
        ("dash;boards", ["dim_town"]),
    ):
        with pytest.raises(ValueError):
            catalog.publish_to_catalog(warehouse, database, tables)
    tables_before = collect_multiset(spark.sql("SHOW TABLES IN dashboards"))
    original_sql = spark.sql
    # Crash at each of the six SQL statements (database, owner, two tables, two views), then at the warehouse commit.
    for crash_index in range(7):
        statement_counter = count()
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(
                spark,
                "sql",
                lambda query: (
                    stop()
                    if next(statement_counter) == crash_index < 6
                    else original_sql(query)
                ),
            )
            catalog.publish_to_catalog(
                crash_on_publish(reopen_warehouse(warehouse), 2),
                "dashboards",
                selected_tables,
            )
        assert [
            spark.table(f"dashboards.{name}").count()
            for name in ("dim_activity", "dim_town")
        ] == [8, 9]
        assert collect_multiset(spark.sql("SHOW TABLES IN dashboards")) == tables_before

    catalog.publish_to_catalog(
        reopen_warehouse(warehouse), "dashboards", selected_tables
    )
    table_names = ("dim_activity", "dim_town", "fact_establishments")
    assert [spark.table(f"dashboards.{name}").count() for name in table_names] == [
        1,
        2,
        18,
    ]
    assert all(Path(file.removeprefix("file:")).exists() for file in previous_files)
