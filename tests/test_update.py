"""Test the monthly update on a landing folder built from the small market dataset. Corrupt files are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from firmatlas import cli
from firmatlas.errors import CheckFailed, WarehouseUnfinished
from firmatlas.jobs import findings, update
from firmatlas.jobs.build import STATISTIC_TABLES, build_warehouse
from firmatlas.jobs.loaded_tables import get_build_sources
from firmatlas.operators import competition
from firmatlas.registry import SUMMARY_TABLE, Registry
from firmatlas.sources.declared import TABLE_SCHEMAS, validate_schema
from firmatlas.sources.schemas import REGISTRY_TABLES
from tests.landing import (
    LANDING_FOLDER,
    make_csv,
    make_month_archives,
    make_auxiliary_files,
)
from tests.small_market import CASE, FUNDAO, SEPTEMBER, SERRA, make_registry_rows
from tests.support import SimulatedCrash, collect_multiset, reopen_warehouse, stop

OCTOBER, NOVEMBER = "2026-10", "2026-11"
OPTIONS = update.UpdateOptions(CASE, database="monthly")


def folders(warehouse, table_names=TABLE_SCHEMAS):
    return [reopen_warehouse(warehouse).current(name).folders for name in table_names]


def get_open_findings(warehouse, month: str) -> dict[str, tuple]:
    """Return the month's non-passing findings, excluding load age, which depends on when the test wrote its files."""
    findings_df = findings.read_findings(reopen_warehouse(warehouse)).where(
        f"month = '{month}' AND status <> 'pass'"
    )
    return {
        row.check_name: row[2:]
        for row in findings_df.collect()
        if not row.check_name.startswith("load_age")
    }


def test_valid_months_publish_and_invalid_months_leave_tables_unchanged(
    spark, warehouse, land, market, tmp_path, monkeypatch
):
    def run_cli(command: str, *args: str) -> int:
        return cli.main([command, "--warehouse", str(warehouse.root), *args])

    def run_update(month: str, files: dict[str, bytes]) -> tuple[str, str]:
        [outcome] = update.update_from_deliveries(
            reopen_warehouse(warehouse), land(month, files), [month], OPTIONS
        )
        return outcome[1:]

    october, november = (
        make_month_archives(month, make_registry_rows(month))
        for month in (OCTOBER, NOVEMBER)
    )
    auxiliary_files = make_auxiliary_files(market.folder)
    assert (
        run_update(OCTOBER, {"Cnaes.zip": october["Cnaes.zip"]})[0] == "incomplete"
        and reopen_warehouse(warehouse).version == 0
    )
    land(
        "2026-09",
        {
            name: content
            for name, content in auxiliary_files.items()
            if name != "cnae_2.csv.gz"
        },
    )
    assert run_update(OCTOBER, october | {"Simples.zip": b""}) == (
        "refused",
        "it cannot be built without cnae_2, simples",
    )

    land(OCTOBER, october | {"cnae_2.csv.gz": auxiliary_files["cnae_2.csv.gz"]})
    update_args = (
        "--landing",
        str(tmp_path / LANDING_FOLDER),
        "--town",
        "Fundão",
        "ES",
        "--database",
        "monthly",
    )
    assert run_cli("update", *update_args, "--today", "2026-12-16") == 0
    built = reopen_warehouse(warehouse)
    assert (built.notes["processed_month"], built.notes["built_as_of"]) == (
        OCTOBER,
        "2026-10-11",
    )
    assert [
        spark.table(f"monthly.{name}_establishments").count()
        for name in ("fact", "flat")
    ] == [18, 15]
    [report] = Path(str(warehouse.root), "reports").glob("*.md")
    assert "| pass | 13 |\n| warn | 1 |\n| error | 0 |" in report.read_text()
    assert "| root_repeated | warn | 1 |" in report.read_text()
    assert (
        run_cli("update", *update_args) == 0
        and reopen_warehouse(warehouse).version == built.version
    )

    freshness_warnings = {
        f"extract_age_{name}": (66, "warn") for name in REGISTRY_TABLES
    }
    quality_warnings = {
        "flat_dropped": (3, "warn"),
        "flat_trimmed": (1, "warn"),
        "invalid_site_ids": (1, "warn"),
    }
    assert (
        get_open_findings(warehouse, OCTOBER) == freshness_warnings | quality_warnings
    )
    corrupted_df = (
        built.read("flat_establishments")
        .where("root <> '22222222'")
        .replace("EMPRESA C", "X")
    )
    built.write("flat_establishments", corrupted_df)
    assert run_cli("findings", "--today", "2026-12-15") == 0
    assert get_open_findings(warehouse, OCTOBER) == (
        october_findings := quality_warnings | {"flat_parity": (3, "error")}
    )
    diff_df = (
        reopen_warehouse(warehouse)
        .read(findings.FLAT_DIFFERENCES)
        .selectExpr("side", "left(site_id, 2)")
    )
    assert set(collect_multiset(diff_df)) == {
        ("audit_only", "22"),
        ("audit_only", "33"),
        ("flat_only", "33"),
    }

    invalid_rows = make_registry_rows(NOVEMBER)
    folders_before = folders(warehouse)
    invalid_rows["estabelecimentos"] = [
        site | {"dat_inicio_atividade": "01/02/2020"}
        for site in invalid_rows["estabelecimentos"]
    ]
    assert (
        run_update(
            NOVEMBER,
            make_month_archives(NOVEMBER, invalid_rows)
            | {"municipio_ano.csv.gz": b"cut"},
        )[0]
        == "refused"
    )
    population_gzip = gzip.compress(
        make_csv([{"id_municipio": FUNDAO, "ano": 2026, "populacao": 21_000}])
    )
    status, reason = run_update(NOVEMBER, {"municipio_ano.csv.gz": population_gzip})
    assert status == "failed_check" and "dat_inicio_atividade" in reason
    assert run_cli("build") == 1
    assert (
        folders(warehouse) == folders_before
        and reopen_warehouse(warehouse).notes["unfinished"] is False
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(update, "run_checks", stop)
        run_update(NOVEMBER, november)
    assert reopen_warehouse(warehouse).notes["processed_month"] == OCTOBER
    assert run_update(NOVEMBER, {}) == ("published", "")
    summary_df = spark.table(f"monthly.{SUMMARY_TABLE}")
    assert collect_multiset(summary_df.groupBy("month").sum("sites")) == {
        (OCTOBER, 18): 1,
        (NOVEMBER, 18): 1,
    }
    assert (
        spark.table("monthly.dim_town").selectExpr("sum(population)").first()[0]
        == 21_000
    )
    assert get_open_findings(
        warehouse, OCTOBER
    ) == october_findings and "flat_parity" not in get_open_findings(
        warehouse, NOVEMBER
    )
    assert collect_multiset(
        findings.read_findings(reopen_warehouse(warehouse)), "month"
    ) == {(OCTOBER,): 11, (NOVEMBER,): 11}


def test_gated_build_rejects_empty_source_and_missing_market_gap_rows(
    warehouse, market, monkeypatch
):
    with pytest.raises(CheckFailed, match="no rows in empresas"):
        build_warehouse(
            warehouse,
            market.replacing(empresas=market["empresas"].limit(0)),
            gated=True,
        )
    assert warehouse.version == 0
    original_market_area = competition.market_area
    monkeypatch.setattr(
        competition,
        "market_area",
        lambda *tables: original_market_area(*tables).where("has_local"),
    )
    with pytest.raises(CheckFailed, match="lacks a pair"):
        build_warehouse(warehouse, market, gated=True)
    assert warehouse.table_names() == []


def test_statistics_refresh_rebuilds_only_dependent_tables(
    warehouse, land, market, monkeypatch
):
    build_warehouse(warehouse, market, case=CASE)
    unaffected_tables = [name for name in TABLE_SCHEMAS if name not in STATISTIC_TABLES]
    unaffected_folders = folders(warehouse, unaffected_tables)
    all_folders = folders(warehouse)
    assert (
        update.refresh_statistics(
            warehouse, land(OCTOBER, {"renda_1_de_2.json": b"[{}]"}), market
        )
        == []
    )
    assert folders(warehouse) == all_folders

    cells = [
        {
            "D1C": str(FUNDAO),
            "D2C": "707",
            "D3C": "2024",
            "D4C": "9",
            "D4N": "47.41-5 Tintas",
            "V": "12",
        }
    ]
    cells.append(cells[0] | {"D2C": "706", "V": "ask 52998224725"})
    trips = [{"ID": 1, "Mun Origem": FUNDAO, "Mun Destino": SERRA, "Q2": 80}]
    files = {
        "cempre_1_de_1.json": json.dumps(cells).encode(),
        "regic_ligacoes.planilha.csv": make_csv(trips),
    }
    deliveries = land(
        OCTOBER, files | {"municipio.csv.gz": gzip.compress(b"id_municipio\n1234567\n")}
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(competition, "market_area", stop)
        update.refresh_statistics(warehouse, deliveries, market)
    with pytest.raises(WarehouseUnfinished):
        reopen_warehouse(warehouse).require_finished()

    assert update.refresh_statistics(warehouse, deliveries, market) == [
        "cempre",
        "regic_ligacoes",
    ]
    market_area_df = warehouse.read("mart_market_area").where(f"town_key = {FUNDAO}")
    employment_df = warehouse.read("mart_sector_employment").where(
        f"town_key = {FUNDAO}"
    )
    assert collect_multiset(
        market_area_df.where("activity_key = 4741500"), "hub_actives"
    ) == {(1,): 1}
    assert collect_multiset(employment_df.where("class_code = '47415'"), "staff") == {
        (12,): 1
    }
    expected_df = Registry(get_build_sources(market, warehouse)).market_area()
    assert collect_multiset(warehouse.read("mart_market_area")) == collect_multiset(
        validate_schema(expected_df, "mart_market_area")
    )
    assert (
        folders(warehouse, unaffected_tables) == unaffected_folders
        and warehouse.read("town_profile").count() == 8
    )
    assert get_open_findings(warehouse, SEPTEMBER) == {
        "unreadable_statistics": (1, "error")
    }
    unreadable_df = warehouse.read(findings.UNREADABLE_STATISTICS)
    assert collect_multiset(unreadable_df, "town_key", "value") == {
        (FUNDAO, "ask ***.***.***-**"): 1
    }

    version = warehouse.version
    assert update.refresh_statistics(warehouse, deliveries, market) == [
        "cempre",
        "regic_ligacoes",
    ]
    assert warehouse.version == version
