"""Tests for skewed joins, broadcast size limits, and partition and column pruning."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from firmatlas import Registry, SourceTables
from firmatlas.operators import joins, staging
from firmatlas.operators.bloom import bloom_filter, split_by_bloom_filter
from firmatlas.plans import exploration, marts, quality, star
from tests.comparison import assert_matches_sql
from tests.support import physical_plan

ROWS = 90_000


@pytest.fixture
def no_automatic_broadcast(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_skewed_join_balances_hot_and_null_keys_and_matches_left_join(
    spark, setting, no_automatic_broadcast
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    root_expr = "CASE id % 3 WHEN 0 THEN '4' WHEN 1 THEN string(id) END AS root"
    skewed_df = spark.range(0, ROWS, 1, 8).selectExpr(
        "id", root_expr, "string(id % 2) AS month"
    )
    details_df = spark.range(0, ROWS, 4).selectExpr(
        "string(id) AS root", "'0' AS month", "id AS detail"
    )
    assert set(joins.find_hot_keys(skewed_df, "root")) == {"4", None}

    joined = (
        joins.attach(skewed_df, [details_df])
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert joined.drop_columns("task").sort_by("id") == skewed_df.join(
        details_df, ["root", "month"], "left"
    ).toArrow().sort_by("id")
    rows_per_task = joined["task"].value_counts().field("counts").to_pylist()
    assert len(rows_per_task) >= 8 and max(rows_per_task) < 2 * ROWS / len(
        rows_per_task
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        joins.find_hot_keys(
            spark.range(ROWS).selectExpr("string(id % 40) AS root"), "root"
        )
        == []
    )


def test_sites_companies_and_regime_are_each_shuffled_once(
    spark, market_dir, no_automatic_broadcast
):
    plan = physical_plan(star.fact_establishments(spark, market_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(root", plan)) == 3
    assert not re.search(r"BroadcastHashJoin \[root#|Sort", plan)


@pytest.mark.parametrize(
    "limit", [joins.DIRECTORY_BYTES, 0], ids=["few repeats", "too many to broadcast"]
)
def test_deduplication_compares_only_duplicate_roots_and_matches_sql(
    spark, dirty_dir, monkeypatch, setting, limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("firmatlas.operators.staging.DIRECTORY_BYTES", limit)
    dedup_inputs = []
    deduplicate = staging.best_company_records
    monkeypatch.setattr(
        staging,
        "best_company_records",
        lambda raw, root: dedup_inputs.append(raw) or deduplicate(raw, root),
    )
    companies_df = Registry.every_month(spark, dirty_dir).companies
    assert_matches_sql(companies_df, "stage_companies", dirty_dir)
    [[duplicate_row_count]] = (
        companies_df.where("source_rows > 1").selectExpr("sum(source_rows)").collect()
    )
    assert [df.count() for df in dedup_inputs] == [
        duplicate_row_count
    ] and "Sort" not in physical_plan(companies_df)


@pytest.mark.parametrize(
    "words, most_errors", [(1000, 0.05), (1, 1)], ids=["eight keys a word", "overfull"]
)
def test_bloom_filter_has_no_false_negatives(spark, words, most_errors):
    df = spark.range(80_000).selectExpr(
        "id % 10 = 0 AS is_key", "xxhash64(id) AS key_hash"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, bloom_filter(df.where("is_key"), "key_hash", words), "key_hash", words
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(is_key)", "count_if(NOT is_key)"
    ).first()
    assert (
        true_positives == 8000
        and false_positives <= most_errors * 72_000
        and unmatched_df.count() == 72_000 - false_positives
    )


def test_lookup_table_over_size_limit_is_not_broadcast(
    spark, market_dir, monkeypatch, no_automatic_broadcast
):
    assert "BroadcastHashJoin" in physical_plan(marts.mart_dynamics(spark, market_dir))
    monkeypatch.setattr(joins, "DIRECTORY_BYTES", 10)
    assert "BroadcastHashJoin" not in physical_plan(
        marts.mart_dynamics(spark, market_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        star.fact_establishments,
        exploration.star_breakdown,
        quality.check_duplicate_keys,
    ],
    ids=lambda q: q.__name__,
)
def test_salting_hot_keys_preserves_results(
    spark, dirty_dir, monkeypatch, no_automatic_broadcast, query
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    result_df = query(spark, dirty_dir)
    assert re.search(
        r"ShuffledHashJoin \[(root|key_value)[^]]*salt", physical_plan(result_df)
    )
    assert_matches_sql(result_df, query.__name__, dirty_dir)


def test_selective_query_semi_joins_companies_before_deduplication(
    spark, data_root, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "100k")
    data_dir = str(data_root / "sf0.01")
    result_df = marts.mart_nearby_suppliers(spark, data_dir)
    plan = physical_plan(result_df)
    assert (
        re.search(r"partial_min\(record.*LeftSemi", plan, re.DOTALL)
        and "SortMergeJoin" not in plan
    )
    assert_matches_sql(result_df, "mart_nearby_suppliers", data_dir)


def test_mart_scan_prunes_partitions_and_columns(spark, market, tmp_path):
    market["estabelecimentos"].write.partitionBy("mes_referencia").parquet(
        str(tmp_path / "estabelecimentos.parquet")
    )
    partitioned_tables = market.replacing(
        estabelecimentos=SourceTables(spark, str(tmp_path))["estabelecimentos"]
    )
    plan = physical_plan(Registry(partitioned_tables).competition())
    assert re.search(r"PartitionFilters: \[[^]]*mes_referencia#\d+ = 2026-09", plan)
    assert (
        "ReadSchema: struct<situacao:string,cnae_principal:string,municipio:string>"
        in plan
    )
    assert "razao_social" not in plan
