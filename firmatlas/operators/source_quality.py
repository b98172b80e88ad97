"""Profile and validate raw tables before cleaning masks their data quality issues."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firmatlas.functions import cleaning
from firmatlas.functions.arithmetic import ratio
from firmatlas.functions.expressions import (
    aliased,
    columns,
    fingerprint,
    literal,
    named,
    is_in,
)
from firmatlas.functions.identifiers import pack_id_half, site_id_error
from firmatlas.operators.frames import union_by_name, unpivot_expr
from firmatlas.operators.joins import attach, lookup, within_broadcast_limit
from firmatlas.sources.storage import materialize

# Town codes known to be missing from the directory: "abroad", and a town newer than the directory.
TOWN_CODE_EXCEPTIONS = ("9707", "1182")

LOSS_WARNS, LOSS_FAILS = 0.001, 0.05
TOLERATED_BAD_IDS = 100
TOLERATED_BAD_ID_SHARE = 0.001
LOAD_WARNS_DAYS, STALE_DAYS = 35, 65
RAW_RETENTION_MONTHS = 2


def compute_value_frequencies(raw: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Count value frequencies per ``month`` for each named expression.

    Rows are grouped by all expressions first, so only distinct value combinations are unpivoted.
    """
    return (
        raw.groupBy("month", *named(**exprs))
        .count()
        .selectExpr(
            "month",
            "count",
            unpivot_expr(
                "column_name", {name: {"value": f"string({name})"} for name in exprs}
            ),
        )
        .groupBy("month", "column_name", "value")
        .agg(*named(row_count="sum(count)"))
    )


def find_duplicate_keys(
    raw: DataFrame, key: str, key_columns: Sequence[str], all_columns: Sequence[str]
) -> DataFrame:
    """Return cleaned keys duplicated within a ``month``, with counts of distinct raw keys and row versions.

    A first pass over just the keys finds and materializes the duplicates. They are usually few enough to
    broadcast, in which case only the matching rows are hashed and shuffled for the distinct counts.
    """
    keys = ["key_value", "month"]
    keyed = raw.selectExpr("*", f"{key} AS key_value")
    duplicate_keys = materialize(
        keyed.groupBy(*keys)
        .agg(*named(row_count="count(key_value)"))
        .where("row_count > 1")
    )
    if within_broadcast_limit(duplicate_keys):
        keyed = keyed.join(duplicate_keys.hint("broadcast"), keys, "left_semi")
    hashed = keyed.selectExpr(
        *keys,
        *aliased(spelling=fingerprint(key_columns), version=fingerprint(all_columns)),
    )
    return (
        attach(hashed, [duplicate_keys], key="key_value")
        .where("row_count IS NOT NULL")
        .groupBy("month", "key_value", "row_count", "spelling")
        .agg(*named(versions="count(DISTINCT version)"))
        .groupBy("month", "key_value", "row_count")
        .agg(*named(spellings="count(*)", versions="sum(versions)"))
    )


def count_cast_failures(raw: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Count populated values and failed casts to 'integer', 'money' or 'date' per ``month`` and column."""
    parsers = {
        "integer": cleaning.integer,
        "money": cleaning.money,
        "date": cleaning.date,
    }
    agg_exprs = {}
    for name, target_type in target_types.items():
        placeholders = (
            ("", *cleaning.NULL_DATE_VALUES) if target_type == "date" else ("",)
        )
        agg_exprs[f"filled_{name}"] = (
            f"count_if(NOT {is_in(cleaning.trimmed(name), placeholders)})"
        )
        agg_exprs[f"read_{name}"] = f"count({parsers[target_type](name)})"
    metrics = {
        name: {"filled": f"filled_{name}", "lost": f"filled_{name} - read_{name}"}
        for name in target_types
    }
    status = f"if(loss_rate > {LOSS_FAILS}, 'error', if(loss_rate > {LOSS_WARNS}, 'warn', 'pass'))"
    return (
        raw.groupBy("month")
        .agg(*named(**agg_exprs))
        .selectExpr("month", unpivot_expr("column_name", metrics))
        .withColumns(columns(loss_rate=ratio("lost", "filled")))
        .withColumns(columns(status=status))
    )


def count_code_usage(df: DataFrame, code_exprs: Mapping[str, str]) -> DataFrame:
    """Count rows per non-null ``code`` and ``month`` for each named code expression."""
    return (
        df.selectExpr(
            "month",
            unpivot_expr(
                "relation", {name: {"code": expr} for name, expr in code_exprs.items()}
            ),
        )
        .where("code IS NOT NULL")
        .groupBy("relation", "month", "code")
        .agg(*named(row_count="count(*)"))
    )


def find_unlisted_codes(
    usage: DataFrame, code_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Return codes that are in use but missing from their relation's code list for the same month."""
    valid_codes = union_by_name(
        df.selectExpr(f"'{name}' AS relation", "month", "code")
        for name, df in code_lists.items()
    )
    return lookup(usage, valid_codes, ["relation", "month", "code"], "left_anti")


def find_reference_gaps(
    activity_entries: DataFrame,
    town_entries: DataFrame,
    activities: DataFrame,
    towns: DataFrame,
) -> DataFrame:
    """Return listed codes missing from the directories (excluding known exceptions) and any obsolete exceptions."""
    unknown_activities = lookup(
        activity_entries,
        activities.selectExpr("subclass_code AS code"),
        "code",
        "left_anti",
    )
    town_codes = towns.selectExpr("town_code AS code", "true AS known").distinct()
    is_exception = is_in("code", TOWN_CODE_EXCEPTIONS)
    town_checks = {
        "town_directory": f"CASE WHEN known IS NULL AND NOT {is_exception} THEN code END",
        "obsolete_exception": f"CASE WHEN known AND {is_exception} THEN code END",
    }
    return count_code_usage(
        unknown_activities, {"activity_directory": "code"}
    ).unionByName(
        count_code_usage(lookup(town_entries, town_codes, "code"), town_checks)
    )


def with_id_error(sites: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the site ID's validation error: 'format', 'digits', or null if valid or missing."""
    halves = {f"id_half_{half}": pack_id_half("site_id", half) for half in (0, 1)}
    return sites.withColumns(columns(**halves)).withColumns(
        columns(fault=site_id_error("site_id", tuple(halves)))
    )


def invalid_site_ids(sites: DataFrame) -> DataFrame:
    """Return each invalid ID with its validation error, its site count and the overall severity.

    Valid IDs are aggregated into a single group before the shuffle. That group supplies the total used
    to compute the severity, so the sites are validated only once.
    """
    id_counts = materialize(
        with_id_error(sites)
        .groupBy(
            *named(site_id="CASE WHEN fault IS NOT NULL THEN site_id END"), "fault"
        )
        .agg(*named(sites="count(site_id)"))
    )
    num_invalid = "sum(sites) FILTER (WHERE fault IS NOT NULL)"
    exceeds_threshold = f"{num_invalid} > {TOLERATED_BAD_IDS} AND {num_invalid} > {TOLERATED_BAD_ID_SHARE} * sum(sites)"
    severity = id_counts.selectExpr(
        f"if({exceeds_threshold}, 'error', 'warn')"
    ).scalar()
    return id_counts.where("fault IS NOT NULL").withColumn("severity", severity)


def build_snapshot_calendar(raw: DataFrame) -> DataFrame:
    """Return the row count, latest extract date and first and last load times for each ``month`` of a raw table."""
    return raw.groupBy("month").agg(
        *named(
            row_count="count(*)",
            extract_date="max(data_referencia)",
            first_loaded="min(ingerido_em)",
            last_loaded="max(ingerido_em)",
        )
    )


def freshness(calendar: DataFrame, today: dt.date) -> DataFrame:
    """Return a one-row freshness report: days since the last load and extract, and the months past retention."""
    sorted_months = "sort_array(collect_list(month))"
    load_status = (
        f"CASE WHEN load_age_days > {STALE_DAYS} THEN 'error' "
        f"WHEN load_age_days > {LOAD_WARNS_DAYS} THEN 'warn' ELSE 'pass' END"
    )
    return calendar.agg(
        *named(
            latest_month="max(month)",
            load_age_days=f"datediff({literal(today)}, cast(max(last_loaded) AS date))",
            extract_age_days=f"datediff({literal(today)}, max(extract_date))",
            expired_months=f"slice({sorted_months}, 1, int(greatest(count(*) - {RAW_RETENTION_MONTHS}, 0)))",
        )
    ).selectExpr(
        "latest_month",
        "load_age_days",
        f"{load_status} AS load_status",
        "extract_age_days",
        f"if(extract_age_days > {STALE_DAYS}, 'warn', 'pass') AS extract_status",
        "expired_months",
    )
