"""Test that each data quality check detects an injected error. All IDs and names are synthetic."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from firmatlas import Registry
from firmatlas.errors import CheckFailed
from firmatlas.jobs import rule_audit
from firmatlas.jobs.quality import (
    FAILURES,
    UNREADABLE_VALUES,
    audit_statistic_values,
    record_run,
    run_checks,
)
from firmatlas.operators import checks, dimensions, privacy, source_quality, towns
from firmatlas.operators.frames import with_assertion
from firmatlas.operators.table_audit import audit_tables
from firmatlas.operators.table_diff import diff_tables
from firmatlas.sources.declared import validate_schema
from firmatlas.sources.schemas import SOURCE_SCHEMAS
from tests.small_market import AUGUST, SEPTEMBER
from tests.support import collect_multiset, make_df, collect_by_key, count_shuffled_rows


def test_check_status_depends_on_failure_count(spark):
    df = spark.range(200).selectExpr("'m' AS month", "id", "nullif(id, 199) AS value")
    suite = [
        checks.in_range("none", "value", 0, 500),
        checks.in_range("at the limit", "value", 100, 500, tolerated=100),
        checks.in_range("over the limit", "value", 101, 500, tolerated=100),
        checks.accepted_values(
            "never an error", "value", [1], tolerated=checks.WARN_ONLY
        ),
        checks.not_null("one null", "value"),
    ]
    summary_df = checks.summarize_checks(
        checks.failing_rows(df, suite, ["id"]), suite, ["m"]
    )
    assert {
        name: row[2:] for name, row in collect_by_key(summary_df, "check_name").items()
    } == {
        "none": (0, "pass"),
        "at the limit": (100, "warn"),
        "over the limit": (101, "error"),
        "never an error": (198, "warn"),
        "one null": (1, "error"),
    }


def test_quality_run_fails_only_on_errors_and_overwrites_only_its_own_history(
    warehouse, market
):
    def run_quality(month: str, replacements: dict[str, str]):
        registry = Registry(
            market.replacing(
                estabelecimentos=market["estabelecimentos"].replace(replacements)
            ),
            month,
        )
        result = run_checks(warehouse, registry)
        return result.failed, collect_by_key(
            record_run(warehouse, registry, result), "run_id"
        )

    failed, history = run_quality(AUGUST, {"5663": "52998224725"})
    assert failed and history[AUGUST].open_checks == ["root_repeated", "town_length"]
    assert ("town_length", "***.***.***-**") in collect_multiset(
        warehouse.read(FAILURES), "check_name", "value"
    )

    run_quality(SEPTEMBER, {"20221015": "20300101"})
    failed, history = run_quality(AUGUST, {"5663": "5643"})
    assert not failed and history[AUGUST][2:] == (13, 1, 0, 1, ["root_repeated"], False)
    assert history[SEPTEMBER].open_checks == [
        "age_range",
        "root_repeated",
        "start_future",
        "status_date_future",
    ]
    assert warehouse.read(FAILURES).where(f"month = '{AUGUST}'").count() == 1


@pytest.mark.parametrize(
    "bad, good, severity",
    [(100, 0, "warn"), (101, 100_899, "warn"), (101, 100_898, "error")],
)
def test_invalid_ids_are_errors_only_above_both_thresholds(spark, bad, good, severity):
    sites_df = spark.range(bad + good + 5000).selectExpr(
        f"CASE WHEN id < {bad} THEN 'x' WHEN id < {bad + good} THEN '11222333000181' END AS site_id"
    )
    assert collect_multiset(source_quality.invalid_site_ids(sites_df)) == {
        ("x", "format", bad, severity): 1
    }


def test_pii_check_rejects_contact_columns_and_unmasked_names(spark):
    with pytest.raises(CheckFailed, match="Tel1"):
        privacy.assert_no_pii(make_df(spark, "Tel1 string", []))
    with pytest.raises(PySparkException, match="unmasked personal id") as exc_info:
        privacy.assert_no_pii(
            make_df(spark, "name string", [("ANA 52998224725",)]), ["name"]
        ).collect()
    assert "52998224725" not in str(exc_info.value)


def test_assertion_allows_nulls_and_raises_on_false_condition(spark):
    df = make_df(spark, "rate double", [(0.5,), (None,), (1.5,)])
    assert with_assertion(df, "rate >= 0", "negative").count() == 3
    with pytest.raises(PySparkException, match="above one"):
        with_assertion(df, "rate <= 1", "above one").collect()


def test_schema_validation_rejects_type_mismatch(spark):
    with pytest.raises(CheckFailed):
        validate_schema(
            make_df(spark, "town_key int, neighbour_key bigint", []),
            "bridge_neighbours",
        )


def test_rejects_calendar_with_missing_dates(spark):
    as_of = dt.date(1900, 3, 1)
    calendar_df = dimensions.calendar_dimension(
        make_df(spark, "start_date date, status_date date", []), as_of
    )
    for missing_key, expected_error in (
        (19000101, "first_day"),
        (19000202, "no_gaps"),
        (19000301, "covers_as_of"),
    ):
        with pytest.raises(CheckFailed, match=expected_error):
            dimensions.verify_calendar(
                calendar_df.where(f"date_key <> {missing_key}"), as_of
            )


def test_detects_asymmetric_neighbour_pairs(spark):
    assert collect_multiset(
        towns.find_asymmetric_pairs(
            make_df(spark, "town_key int, neighbour_key int", [(1, 2), (2, 1), (2, 3)])
        )
    ) == {(2, 3): 1}


def test_diff_compares_multisets_with_null_safe_equality(spark):
    schema = "id string, a string, b string"
    left_df = make_df(
        spark, schema, [("1", "x", None), (None, None, None), *[("2", "x", "y")] * 3]
    )
    right_df = make_df(
        spark,
        schema,
        [("1", None, "x"), (None, None, None), (None, None, None), ("2", "x", "y")],
    )
    assert collect_multiset(diff_tables(left_df, right_df, ["id"])) == Counter(
        [
            ("1", "left_only", 1),
            ("1", "right_only", 1),
            (None, "right_only", 1),
            ("2", "left_only", 2),
        ]
    )


def test_diff_shuffles_only_checksums_and_rows_in_mismatched_buckets(spark):
    base_df = spark.range(0, 1_000_000, 1, 1).selectExpr("id", "id % 7 AS value")
    # Swapping values between two rows leaves every column sum unchanged.
    swapped_df = base_df.selectExpr(
        "id", "CASE id WHEN 1 THEN 2 WHEN 2 THEN 1 ELSE value END AS value"
    )
    corrupted_df = swapped_df.where("id <> 999999").union(base_df.where("id = 5"))
    injected_diffs = [
        (1, "left_only"),
        (1, "right_only"),
        (2, "left_only"),
        (2, "right_only"),
        (5, "right_only"),
    ]
    for other_df, expected in (
        (base_df, []),
        (corrupted_df, [*injected_diffs, (999_999, "left_only")]),
    ):
        actual = []
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: actual.extend(diff_tables(base_df, other_df, ["id"]).collect()),
        )
        assert sorted(actual) == [(*row, 1) for row in expected]
        assert shuffled_rows < 2 * 65536 + 300


def test_reports_all_unparseable_statistic_values(spark, warehouse):
    invalid_values = [f"n/a {number}" for number in range(25)]
    values = [
        *invalid_values,
        invalid_values[0],
        "x",
        "1.5",
        "X",
        "-",
        "..",
        "...",
        None,
        " ",
        "0",
        " 3",
    ]
    cells = [
        ("cempre", "1", "706", "2023", "9", None, None, None, value) for value in values
    ]
    cells.append(("renda", "1", "13431", "2022", "9", None, None, None, "1.5"))
    counts_df = audit_statistic_values(
        warehouse, make_df(spark, SOURCE_SCHEMAS["celulas"], cells)
    )
    expected = {
        ("706", "unreadable", value, 1 + (value == invalid_values[0]))
        for value in [*invalid_values, "x", "1.5"]
    }
    expected |= {("706", kind, "", 2) for kind in ("blank", "unavailable", "number")}
    expected |= {
        ("706", "suppressed", "", 1),
        ("706", "zero", "", 1),
        ("13431", "number", "", 1),
    }
    assert collect_multiset(counts_df.drop("table_name")) == Counter(expected)
    assert collect_multiset(warehouse.read(UNREADABLE_VALUES).drop("value")) == {
        ("cempre", 1, "706", 2023, "9"): 28
    }


@pytest.mark.parametrize(
    "row, complaint",
    [(("RN-01", "ATIVA", 1, 2), "between"), (("RN-08", "529.982.247-25", 1, 1), "id")],
)
def test_rejects_rule_results_with_invalid_counts_or_pii(spark, row, complaint):
    with pytest.raises(CheckFailed, match=complaint):
        rule_audit.verify_results(
            make_df(
                spark,
                "rule string, breakdown string, evaluated bigint, violations bigint",
                [row],
            )
        )


def test_missing_rule_result_fails_audit(spark):
    rows = [(f"RN-{number:02d}", None, 0, 0) for number in range(2, 31)]
    results_df = make_df(
        spark,
        "rule string, breakdown string, evaluated bigint, violations bigint",
        rows,
    )
    with pytest.raises(CheckFailed, match="no result for RN-01$"):
        rule_audit.verify_results(results_df)


def test_table_audit_detects_duplicates_orphans_and_invalid_rows(spark):
    schema = "year int, activity_key int, town_key int, openings bigint, closures bigint, net bigint"
    dynamics_df = make_df(
        spark,
        schema,
        [(2020, 1, 1, 2, 1, 1), (2020, 1, 1, 2, 1, 5), (2020, 1, 9, 1, 0, 1)],
    )
    dimension_df = make_df(spark, "town_key int, activity_key int", [(1, 1)])
    assert set(
        collect_multiset(
            audit_tables(
                {"mart_dynamics": dynamics_df}, dimension_df, dimension_df
            ).drop("table_name")
        )
    ) == {
        ("table_empty", 0, "pass"),
        ("key_repeated", 1, "error"),
        ("net_mismatch", 1, "error"),
        ("town_key_orphaned", 1, "error"),
        ("activity_key_orphaned", 0, "pass"),
    }
