"""Declarative data quality checks: define a failure condition to get the failing rows and a status."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmatlas import codes
from firmatlas.functions.dates import in_calendar
from firmatlas.functions.expressions import Value, columns, literal, named, is_in
from firmatlas.functions.identifiers import masked
from firmatlas.operators.facts import regime_members
from firmatlas.operators.frames import constant_rows, union_by_name, unpivot_expr
from firmatlas.operators.joins import attach, lookup
from firmatlas.sources.storage import materialize

WARN_ONLY = None
CHECK_STATUS_EXPR = "CASE WHEN failures = 0 THEN 'pass' WHEN failures > tolerated THEN 'error' ELSE 'warn' END"
MEI_WITHOUT_SIMPLES = "in_mei AND NOT in_simples"


@dataclass(frozen=True)
class Check:
    """A row-level check. Any row matching ``fails`` causes a warning; more than ``tolerated`` cause an error."""

    name: str
    fails: str
    shown: str = "NULL"
    tolerated: int | None = 0


def not_null(name: str, column: str, tolerated: int | None = 0) -> Check:
    return Check(name, f"{column} IS NULL", tolerated=tolerated)


def accepted_values(
    name: str, column: str, values: Iterable[Value], tolerated: int | None = 0
) -> Check:
    return Check(name, f"NOT {is_in(column, values)}", column, tolerated)


def in_range(
    name: str, column: str, low: Value, high: Value, tolerated: int | None = 0
) -> Check:
    return Check(
        name,
        f"{column} NOT BETWEEN {literal(low)} AND {literal(high)}",
        column,
        tolerated,
    )


def exact_length(
    name: str, column: str, length: int, tolerated: int | None = 0
) -> Check:
    return Check(name, f"length({column}) <> {length}", column, tolerated)


def not_in_future(name: str, column: str, tolerated: int | None = 0) -> Check:
    return Check(name, f"{column} > as_of", column, tolerated)


# Structural violations are errors. Implausible values only warn, as the source is known to contain some.
SITE_CHECKS = (
    not_null("id_missing", "site_id"),
    exact_length("id_length", "site_id", 14),
    accepted_values("status_unknown", "status", codes.STATUS_LABELS),
    exact_length("activity_length", "primary_code", 7),
    exact_length("town_length", "town_code", 4),
    in_range("age_range", "age", 0, 200, tolerated=100),
    Check(
        "start_before_1900", f"NOT {in_calendar('start_date')}", "start_date", WARN_ONLY
    ),
    not_in_future("start_future", "start_date", WARN_ONLY),
    not_in_future("status_date_future", "status_date", WARN_ONLY),
    Check("status_before_start", "status_date < start_date", "status_date", WARN_ONLY),
    Check("mei_without_simples", MEI_WITHOUT_SIMPLES, tolerated=WARN_ONLY),
)
ID_CHECKS = (Check("id_repeated", "site_id IS NOT NULL", "row_count"),)
COMPANY_CHECKS = (
    accepted_values("size_unknown", "size_code", codes.SIZE_LABELS),
    Check("root_repeated", "source_rows > 1", "source_rows", tolerated=100),
)
MONTHLY_CHECKS = (*SITE_CHECKS, *ID_CHECKS, *COMPANY_CHECKS)


def failing_rows(
    df: DataFrame, checks: Sequence[Check], keys: Sequence[str]
) -> DataFrame:
    """Return one row per failure, with ``check_name`` and the masked keys and offending ``value``.

    All checks run in a single pass, and only rows that fail at least one are unpivoted.
    """
    check_exprs = {
        check.name: {"failed": check.fails, "value": f"string({check.shown})"}
        for check in checks
    }
    return (
        df.where(" OR ".join(f"({check.fails})" for check in checks))
        .selectExpr("month", *keys, unpivot_expr("check_name", check_exprs))
        .where("failed")
        .selectExpr(
            "month",
            "check_name",
            *(f"{masked(f'string({name})')} AS {name}" for name in (*keys, "value")),
        )
    )


def monthly_failures(
    sites: DataFrame, companies: DataFrame, regime: DataFrame
) -> DataFrame:
    """Run all monthly checks and return the failing rows.

    Sites are joined only to the roots whose regime flags conflict, which are usually few enough to broadcast.
    """
    conflicts = materialize(regime_members(regime).where(MEI_WITHOUT_SIMPLES))
    return union_by_name(
        [
            failing_rows(attach(sites, [conflicts]), SITE_CHECKS, ["root", "site_id"]),
            failing_rows(
                find_duplicate_keys(sites, ["site_id", "month"]), ID_CHECKS, ["site_id"]
            ),
            failing_rows(companies, COMPANY_CHECKS, ["root"]),
        ]
    )


def summarize_checks(
    failures: DataFrame, checks: Sequence[Check], months: Iterable[str]
) -> DataFrame:
    """Return the number of ``failures`` and the ``status`` (pass, warn or error) per month and check."""
    zero_counts = constant_rows(
        failures.sparkSession,
        [
            (month, check.name, check.tolerated, 0)
            for month in months
            for check in checks
        ],
        month="string",
        check_name="string",
        tolerated="bigint",
        failed="bigint",
    )
    return (
        union_by_name(
            [zero_counts, failures.selectExpr("month", "check_name", "1L AS failed")]
        )
        .groupBy("month", "check_name")
        .agg(*named(failures="sum(failed)", tolerated="max(tolerated)"))
        .withColumns(columns(status=CHECK_STATUS_EXPR))
        .drop("tolerated")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return df.groupBy(*keys).agg(*named(row_count="count(*)")).where("row_count > 1")


def count_orphan_keys(
    df: DataFrame, parents: dict[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Per foreign key, count the rows checked and those with a non-null key missing from its single-column parent."""
    parent_keys = union_by_name(
        parent.toDF("key").selectExpr(
            f"{literal(name)} AS key_name", "key", "true AS known"
        )
        for name, parent in parents.items()
    )
    keys_expr = unpivot_expr("key_name", {name: {"key": name} for name in parents})
    key_counts = df.selectExpr(*by, keys_expr).groupBy(*by, "key_name", "key").count()
    return (
        lookup(key_counts, parent_keys.distinct(), ["key_name", "key"])
        .groupBy(*by, "key_name")
        .agg(
            *named(
                row_count="sum(count)",
                orphans="sum(if(known OR key IS NULL, 0, count))",
            )
        )
    )


def run_summaries(history: DataFrame) -> DataFrame:
    """Aggregate the per-check history into one row per data quality run."""
    latest_run_id = history.selectExpr(
        "max_by(run_id, struct(run_at, run_id))"
    ).scalar()
    runs = history.groupBy("run_id").agg(
        *named(
            run_date="cast(max(run_at) AS date)",
            passed="int(count_if(status = 'pass'))",
            warned="int(count_if(status = 'warn'))",
            failed="int(count_if(status = 'error'))",
            failures="sum(failures)",
            open_checks="sort_array(collect_set(check_name) FILTER (WHERE status <> 'pass'))",
        )
    )
    return runs.withColumn("is_latest", runs["run_id"] == latest_run_id)
