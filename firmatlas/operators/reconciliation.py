"""Source-to-target reconciliation, verifying that no site was dropped or duplicated in the built tables."""

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from firmatlas import codes
from firmatlas.functions.dates import CALENDAR_START, in_calendar
from firmatlas.functions.expressions import columns, literal, named, is_in
from firmatlas.operators.frames import union_by_name, unpivot_expr
from firmatlas.operators.joins import attach, lookup

AGE_TOLERANCE = 0.01

# Target-side equivalents of ``source_measures``, keyed by table.
BUILT_MEASURES = {
    "fact_establishments": {
        "fact_rows": "count(*)",
        **{
            f"unknown_{name}": f"count_if({name}_key = {codes.UNKNOWN_KEY})"
            for name in ("town", "activity", "form", "size", "status")
        },
        "start_missing": f"count_if(start_date_key = {codes.UNKNOWN_KEY})",
        "start_invalid": f"count_if(start_date_key = {codes.INVALID_DATE_KEY})",
    },
    "fact_monthly_summary": {
        col: f"sum({col})"
        for col in ("sites", "actives", "head_offices", "capital", "age_sum")
    },
    "flat_aggregate": {"flat_sites": "sum(sites)"},
}


def with_known_codes(
    sites: DataFrame, forms: DataFrame, towns: DataFrame, activities: DataFrame
) -> DataFrame:
    """Flag the codes that exist in their lookup tables, independently of the fact table's keys."""
    for column, known_codes in (
        ("town_code", towns.select("town_code")),
        ("primary_code", activities.select("subclass_code")),
        ("form_code", forms.select("code")),
    ):
        sites = lookup(
            sites,
            known_codes.toDF(column)
            .distinct()
            .selectExpr("*", f"true AS known_{column}"),
            column,
        )
    return sites


def source_measures(as_of: dt.date | None) -> dict[str, str]:
    """Return aggregate expressions for the totals that the target tables should match.

    They apply to staged sites joined to their company and flagged by ``with_known_codes``.
    """
    is_active = f"status = {codes.ACTIVE}"
    is_head_office = f"site_type = {codes.HEAD_OFFICE}"
    # Four years are 1461 days, so this is an age in tenths of a year.
    age_tenths = f"floor(datediff({literal(as_of)}, start_date) * 40 / 1461 + 0.5D)"
    return {
        "fact_rows": "count(*)",
        "unknown_town": "count_if(known_town_code IS NULL)",
        "unknown_activity": "count_if(known_primary_code IS NULL)",
        "unknown_form": "count_if(known_form_code IS NULL OR try_cast(form_code AS int) IS NULL)",
        "unknown_size": f"count(*) - count_if({is_in('size_code', codes.SIZE_LABELS)})",
        "unknown_status": f"count(*) - count_if({is_in('status', codes.STATUS_LABELS)})",
        "start_missing": "count_if(start_date IS NULL)",
        "start_invalid": f"count_if(year(start_date) < {CALENDAR_START.year})",
        "sites": "count(*)",
        "actives": f"count_if({is_active})",
        "head_offices": f"count_if({is_head_office})",
        "capital": f"sum(if({is_head_office}, capital, NULL))",
        "age_sum": f"sum(if({is_active}, {age_tenths}, NULL)) / 10",
        "flat_sites": "count_if(site_id IS NOT NULL AND known_form_code AND known_primary_code AND known_town_code)",
    }


def source_totals(
    sites: DataFrame,
    companies: DataFrame,
    forms: DataFrame,
    towns: DataFrame,
    activities: DataFrame,
    as_of: dt.date | None,
) -> DataFrame:
    """Compute ``source_measures`` from staged sites, independently of the fact table's logic, including its join."""
    joined = attach(
        sites, [companies.select("root", "month", "form_code", "size_code", "capital")]
    )
    return _totals(
        with_known_codes(joined, forms, towns, activities), source_measures(as_of)
    )


def built_totals(
    fact: DataFrame, summary: DataFrame, flat_aggregate: DataFrame
) -> DataFrame:
    """Compute the target-side measures from the fact table, one month of the summary and the flat aggregate."""
    return union_by_name(
        map(_totals, (fact, summary, flat_aggregate), BUILT_MEASURES.values())
    )


def find_mismatches(
    expected: Mapping[str, Any], actual: Mapping[str, Any]
) -> dict[str, tuple]:
    """Return the (expected, actual) values of each expected measure that differs. Null totals are treated as 0."""
    pairs = {name: (total or 0, actual[name] or 0) for name, total in expected.items()}
    return {
        name: (a, b)
        for name, (a, b) in pairs.items()
        if abs(a - b) > AGE_TOLERANCE * (name == "age_sum")
    }


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare the expected and actual value of every measure. A measure missing from either side is a mismatch."""
    totals = union_by_name(
        [
            expected.withColumnRenamed("value", "expected"),
            actual.withColumnRenamed("value", "found"),
        ]
    )
    return (
        totals.groupBy("measure")
        .agg(*named(expected="max(expected)", found="max(found)"))
        .withColumns(
            columns(
                agrees=f"(abs(expected - found) <= if(measure = 'age_sum', {AGE_TOLERANCE}, 0)) IS TRUE"
            )
        )
    )


def lookup_coverage(sites: DataFrame) -> DataFrame:
    """Count the sites per month that are unmatched in each lookup or have a missing or implausible date."""
    conditions = {
        "no_company": "NOT has_company",
        "no_form": "NOT has_form",
        **{
            f"no_{name}": f"{name}_key = {codes.UNKNOWN_KEY}"
            for name in ("town", "activity", "size", "status")
        },
        "no_start_date": "start_date IS NULL",
        "no_status_date": "status_date IS NULL",
        "implausible_start": f"NOT {in_calendar('start_date')} OR start_date > as_of",
    }
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    return sites.groupBy("month").agg(*named(sites="count(*)", **counts))


def _totals(frame: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    values = {
        name: {"value": f"cast(coalesce({expr}, 0) AS decimal(28,2))"}
        for name, expr in aggregates.items()
    }
    return frame.selectExpr(unpivot_expr("measure", values))
