"""Test that every query with a SQL equivalent matches DuckDB on both the provided and dirty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from firmatlas.plans.catalogue import discover_queries
from firmatlas.plans.statements import statement_files
from tests.comparison import assert_matches_sql
from tests.support import physical_plan

QUERIES = discover_queries()
QUERIES_WITH_STATEMENTS = sorted(QUERIES.keys() & statement_files().keys())
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, dirty_dir):
    """Yield futures for the selected comparisons, run concurrently because each uses only one core."""
    dataset_dirs = {"given": str(data_root / "sf0.01"), "dirty": dirty_dir}

    def compare(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, dataset_dirs[tables])
        plan = physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, name, dataset_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.where("activity_key <> -1"),
        lambda df: df.unionByName(df.limit(1)),
        lambda df: df.replace("G", "H"),
        lambda df: df.withColumn("activity_key", df.activity_key.cast("bigint")),
    ],
)
def test_comparison_detects_incorrect_result(spark, market_dir, spoil):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spoil(QUERIES["dim_activity"](spark, market_dir)),
            "dim_activity",
            market_dir,
        )
