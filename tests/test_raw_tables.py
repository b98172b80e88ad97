"""Test that bucketing raw tables by root preserves results and avoids shuffles."""

import datetime as dt
import re
from collections import Counter

import pytest

from firmatlas import Registry, SourceTables, Warehouse
from firmatlas.jobs.load_archives import LoadOptions, load_archives
from firmatlas.jobs.load_records import load_records
from firmatlas.jobs.loaded_tables import with_loaded_tables
from firmatlas.jobs.series import import_history
from firmatlas.operators import joins
from firmatlas.registry import EVERY_MONTH, SUMMARY_TABLE
from firmatlas.sources import raw_tables
from firmatlas.sources.deliveries import read_stored_records
from firmatlas.sources.footers import get_row_counts
from firmatlas.sources.raw_tables import RootLayout, get_month_stats, raw_table
from firmatlas.sources.schemas import (
    ENTITY_FIELDS,
    MONTH_COLUMN,
    REGISTRY_TABLES,
    SITES,
    SOURCE_SCHEMAS,
)
from tests.comparison import assert_matches_sql
from tests.landing import make_month_archives
from tests.small_market import make_delivered_records, make_registry_rows
from tests.support import (
    collect_multiset,
    make_df,
    physical_plan,
    record,
    reopen_warehouse,
)

OCTOBER, CHAIN = "2026-10", "11111111"
ROOT_SHUFFLE_PATTERN = re.compile(r"Exchange hashpartitioning\((bucket_)?root")


@pytest.fixture(scope="module")
def imported(spark, dirty_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("imported") / "ware house")
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        import_history(warehouse, SourceTables(spark, dirty_dir), buckets=8)
    return reopen_warehouse(warehouse)


@pytest.fixture(scope="module")
def loaded(spark, dirty_dir, imported) -> SourceTables:
    return with_loaded_tables(SourceTables(spark, dirty_dir), imported)


def test_bucketing_preserves_raw_rows_and_query_results(
    spark, dirty_dir, imported, loaded
):
    sources = SourceTables(spark, dirty_dir)
    assert all(
        collect_multiset(loaded[name]) == collect_multiset(sources[name])
        for name in REGISTRY_TABLES
    )
    assert_matches_sql(Registry(loaded).fact(), "fact_establishments", dirty_dir)
    assert_matches_sql(
        Registry(loaded, EVERY_MONTH).companies, "stage_companies", dirty_dir
    )
    assert_matches_sql(imported.read(SUMMARY_TABLE), "fact_monthly_summary", dirty_dir)
    assert not spark.catalog.listTables("default", "firmatlas_*")


def test_bucketed_tables_join_without_shuffle(loaded, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(Registry(loaded).fact())
    assert (
        plan.count("SelectedBucketsCount: 8 out of 8") >= 3
        and plan.count("ShuffledHashJoin [root") >= 2
    )
    assert plan.count(
        "BroadcastHashJoin [root"
    ) == 2 and not ROOT_SHUFFLE_PATTERN.search(plan)


def test_month_stats_and_row_counts_are_read_from_parquet_footers(
    imported, loaded, setting
):
    tables = [imported.current(raw_table(name)) for name in REGISTRY_TABLES]
    plan = physical_plan(get_month_stats(imported, tables))
    assert "PushedAggregation: [COUNT(*), MAX(extract_day), MAX(load_day)]" in plan
    for name in REGISTRY_TABLES:
        aggregations = {"*": "count", "data_referencia": "max", "day": "max"}
        stats_df = (
            loaded[name]
            .selectExpr("*", "date(ingerido_em) AS day")
            .groupBy("mes_referencia")
            .agg(aggregations)
        )
        expected = stats_df.select(
            "mes_referencia", "count(1)", "max(data_referencia)", "max(day)"
        ).collect()
        assert loaded.storage.months(name) == {row[0]: row[1:] for row in expected}
    assert get_row_counts(imported, tables) == {
        raw_table(name): loaded[name].count() for name in REGISTRY_TABLES
    }


def test_hot_root_is_split_across_files_and_redelivery_reuses_layout(
    warehouse, land, market
):
    rows = make_registry_rows(OCTOBER)
    other_sites = [rows[SITES][1] | {"cnpj_raiz": str(i)} for i in range(4000)]
    rows[SITES] += [rows[SITES][0]] * 2000 + other_sites
    archives = make_month_archives(OCTOBER, rows)
    load_archives(
        warehouse,
        land(OCTOBER, archives),
        options=LoadOptions(buckets=4, block_bytes=2000),
    )
    assert reopen_warehouse(warehouse).notes["root_layout"] == [4, [CHAIN]]

    rows["simples"] = rows["simples"][1:]
    load_archives(warehouse, land(OCTOBER, make_month_archives(OCTOBER, rows)))
    tables = with_loaded_tables(market, warehouse)
    _, bucketed_tables, hot_key_tables = tables.storage.shares(OCTOBER)
    assert (
        collect_multiset(hot_key_tables[SITES], "cnpj_raiz") == {(CHAIN,): 2002}
        and len(hot_key_tables[SITES].inputFiles()) > 1
    )
    rows_per_file = collect_multiset(
        bucketed_tables[SITES].selectExpr("input_file_name()")
    )
    assert len(rows_per_file) == 4 and max(rows_per_file.values()) < 1100
    registry = Registry(tables)
    assert registry.as_of == dt.date(2026, 10, 11)
    match_counts = collect_multiset(registry.fact(), "has_company", "in_simples")
    assert match_counts == {(True, False): 2002, (True, True): 16, (False, False): 4000}


def test_mismatched_bucket_layouts_fall_back_to_regular_join(spark, warehouse, market):
    # These synthetic roots cannot be extracted until the record is parsed, so they initially go to the wrong partition.
    quoted_root_records = [
        (name, record(['1;"2', *[None] * (len(ENTITY_FIELDS[name]) - 1)]))
        for name in REGISTRY_TABLES
    ]
    rows = [
        row.values() for row in make_delivered_records(OCTOBER, *quoted_root_records)
    ]
    records_df = read_stored_records(
        make_df(spark, SOURCE_SCHEMAS["registros_csv"], rows)
    )

    def load_and_join(condition: str, num_buckets: int) -> tuple[bool, Counter]:
        load_records(warehouse, records_df.where(condition), buckets=num_buckets)
        tables = with_loaded_tables(market, warehouse)
        return tables.storage.shares(OCTOBER) is not None, collect_multiset(
            Registry(tables).fact(), "has_company"
        )

    assert load_and_join("true", 8) == (True, {(True,): 19})
    assert not ROOT_SHUFFLE_PATTERN.search(
        physical_plan(Registry(with_loaded_tables(market, warehouse)).fact())
    )
    assert load_and_join("entity = 'empresas'", 16) == (False, {(True,): 19})


@pytest.mark.parametrize(
    "months, is_sampled, files", [(1, False, 6), (12, False, 24), (3, True, 6)]
)
def test_large_bucket_is_split_across_tasks_with_bounded_file_count(
    spark, months, is_sampled, files
):
    month_expr = f"format_string('2026-%02d', 1 + id % {months}) AS {MONTH_COLUMN}"
    df = spark.range(2_100_000).selectExpr(
        "id", f"'{SITES}' AS entity", f"string(id div {months}) AS root", month_expr
    )
    sample_kwargs = {"sample": df.where("id % 100 = 0")} if is_sampled else {}
    repartitioned_df = RootLayout(2).dealt(df, "root", **sample_kwargs)
    assignments_df = repartitioned_df.selectExpr(
        "spark_partition_id() AS task", MONTH_COLUMN, "pmod(hash(root), 2) AS bucket"
    )
    rows_per_file = assignments_df.groupBy(*assignments_df.columns).count().collect()
    rows_per_task = Counter()
    for file_stats in rows_per_file:
        rows_per_task[file_stats.task] += file_stats["count"]
    assert rows_per_task.total() == 2_100_000 and max(rows_per_task.values()) < 400_000
    assert len(rows_per_file) == files


@pytest.mark.parametrize("sampled", ["false", "id = 0"])
def test_repartitioning_preserves_rows_for_months_missing_from_sample(spark, sampled):
    month_expr = f"get(array('2026-01', '2026-02'), int(id % 3)) AS {MONTH_COLUMN}"
    df = spark.range(30).selectExpr(
        "id", f"'{SITES}' AS entity", "string(nullif(id, 7)) AS root", month_expr
    )
    assert collect_multiset(
        RootLayout(2).dealt(df, "root", sample=df.where(sampled))
    ) == collect_multiset(df)


def test_multi_file_buckets_preserve_rows_and_summary(
    spark, dirty_dir, warehouse, monkeypatch
):
    sources = SourceTables(spark, dirty_dir)
    month = Registry(sources).month
    monkeypatch.setattr(
        raw_tables, "TASK_ROWS", Registry(sources).row_count("simples") // 4
    )
    import_history(warehouse, sources, buckets=2)
    tables = with_loaded_tables(sources, warehouse)
    assert all(
        len(df.inputFiles()) > 2
        for df in tables.storage.shares(month).bucketed.values()
    )
    assert all(
        collect_multiset(tables[name]) == collect_multiset(sources[name])
        for name in REGISTRY_TABLES
    )
    assert_matches_sql(warehouse.read(SUMMARY_TABLE), "fact_monthly_summary", dirty_dir)
