"""Tests for CLI commands not covered elsewhere, run in sequence as an operator would."""

import pyarrow.parquet as pq

from firmatlas import cli
from tests.small_market import ARACRUZ, SERRA
from tests.support import reopen_warehouse


def test_cli_initializes_refreshes_and_validates_warehouse(warehouse, market, capsys):
    def run_cli(*args: str) -> int:
        return cli.main(
            [*args, "--tables", market.folder, "--warehouse", str(warehouse.root)]
        )

    assert [run_cli("import-history"), run_cli("refresh"), run_cli("refresh")] == [
        0,
        0,
        0,
    ]
    assert capsys.readouterr().out.splitlines() == [
        "Added 2026-10.",
        "No month was added.",
    ]
    assert [run_cli("history"), run_cli("quality"), run_cli("stream", "stock")] == [
        0,
        0,
        0,
    ]
    assert [
        run_cli("freshness", "--today", day) for day in ("2026-10-20", "2999-01-01")
    ] == [0, 1]
    reopened = reopen_warehouse(warehouse)
    assert reopened.partitions("quality_history") == ["2026-10"]
    assert reopened.read("site_history").count() == 18
    assert reopened.read("monthly_stock").selectExpr("sum(sites)").first()[0] == 35


def test_query_command_builds_case_from_options(market, tmp_path):
    options = [
        "--town",
        "Fundão",
        "ES",
        "--radius",
        "50",
        "--output",
        str(tmp_path / "near"),
    ]
    assert (
        cli.main(
            ["query", "mart_nearby_suppliers", "--tables", market.folder, *options]
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "near")["town_key"].to_pylist()) == [
        ARACRUZ,
        SERRA,
    ]
