"""Data quality checks for facts and marts: key uniqueness, referential integrity and column consistency."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmatlas.functions.expressions import columns, literal, named
from firmatlas.operators.checks import (
    CHECK_STATUS_EXPR,
    MEI_WITHOUT_SIMPLES,
    WARN_ONLY,
    Check,
    not_null,
)
from firmatlas.operators.facts import SUMMARY_GRAIN
from firmatlas.operators.frames import union_by_name, unpivot_expr
from firmatlas.operators.joins import lookup
from firmatlas.operators.lifecycle import HORIZONS


@dataclass(frozen=True)
class Expectations:
    """A table's grain and row-level checks. Source data issues are warnings; pipeline defects are errors."""

    grain: tuple[str, ...]
    checks: tuple[Check, ...]
    repeats_tolerated: int | None = 0


EXPECTATIONS = {
    "fact_establishments": Expectations(
        ("site_id",),
        (
            not_null("id_missing", "site_id", WARN_ONLY),
            Check("age_of_inactive", "age IS NOT NULL AND NOT is_active"),
            Check("mei_without_simples", MEI_WITHOUT_SIMPLES, tolerated=WARN_ONLY),
        ),
        repeats_tolerated=WARN_ONLY,
    ),
    "fact_monthly_summary": Expectations(
        SUMMARY_GRAIN,
        (Check("part_above_sites", "greatest(actives, head_offices) > sites"),),
    ),
    "mart_competition": Expectations(
        ("activity_key", "town_key"),
        (
            Check("density_negative", "density < 0", tolerated=WARN_ONLY),
            Check("rank_without_density", "(state_rank IS NULL) <> (density IS NULL)"),
        ),
    ),
    "mart_market_area": Expectations(
        ("activity_key", "town_key"),
        (Check("gap_with_sites", "has_local <> (actives + inactives > 0)"),),
    ),
    "mart_dynamics": Expectations(
        ("year", "activity_key", "town_key"),
        (Check("net_mismatch", "net <> openings - closures"),),
    ),
    "mart_survival": Expectations(
        ("cohort", "activity_key", "size_key", "state"),
        (
            Check(
                "cohort_split",
                " OR ".join(
                    f"eligible_{years}y NOT IN (0, sites)" for years in HORIZONS
                ),
            ),
        ),
    ),
    "mart_sector_employment": Expectations(
        ("town_key", "class_code"),
        (
            Check("suppressed_ratio", "suppressed AND staff_per_unit IS NOT NULL"),
            Check("salaried_above_staff", "salaried > staff", tolerated=WARN_ONLY),
        ),
    ),
}


def audit_tables(
    tables: Mapping[str, DataFrame], dim_town: DataFrame, dim_activity: DataFrame
) -> DataFrame:
    """Run each table's row-level checks, and check for empty tables, duplicate keys and orphaned foreign keys.

    Each table is read and shuffled once: row-level checks run in the same aggregation as the per-key count.
    """
    dimensions = {"town_key": dim_town, "activity_key": dim_activity}
    return union_by_name(
        _audit_table(name, table, EXPECTATIONS[name], dimensions)
        for name, table in tables.items()
    )


def _audit_table(
    name: str,
    table: DataFrame,
    expectations: Expectations,
    dimensions: Mapping[str, DataFrame],
) -> DataFrame:
    checks = list(expectations.checks)
    for key in (key for key in dimensions if key in table.columns):
        table = lookup(
            table, dimensions[key].selectExpr(key, f"true AS known_{key}"), key
        )
        checks.append(Check(f"{key}_orphaned", f"known_{key} IS NULL"))
    check_specs = {
        "table_empty": ("bigint(count(*) = 0)", WARN_ONLY),
        "key_repeated": ("count_if(row_count > 1)", expectations.repeats_tolerated),
        **{
            check.name: (f"coalesce(sum({check.name}), 0)", check.tolerated)
            for check in checks
        },
    }
    result_exprs = {
        check_name: {
            "failures": failures_expr,
            "tolerated": f"int({literal(threshold)})",
        }
        for check_name, (failures_expr, threshold) in check_specs.items()
    }
    return (
        table.groupBy(*expectations.grain)
        .agg(
            *named(
                row_count="count(*)",
                **{check.name: f"count_if({check.fails})" for check in checks},
            )
        )
        .selectExpr(f"'{name}' AS table_name", unpivot_expr("check_name", result_exprs))
        .withColumns(columns(status=CHECK_STATUS_EXPR))
        .drop("tolerated")
    )
