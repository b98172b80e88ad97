"""Denormalized (flat) establishment tables with readable labels, for querying without star schema joins.

Unlike the fact table, they contain only sites whose company, legal form, activity and town are all known.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmatlas import codes
from firmatlas.functions.arithmetic import ratio, sum_of_tenths
from firmatlas.functions.expressions import map_lookup, named
from firmatlas.operators.joins import lookup

FLAT_COLUMNS = """
    root site_id name form_name size_label primary_code activity_name group_name secondary_text
    town_name microregion mesoregion state status_label age
""".split()
STRATUM = """
    town_name microregion mesoregion state primary_code activity_name group_name form_name size_label status_label
""".split()
STRATUM_KEYS = ("town_key", "activity_key", "form_capitals", "size_key", "is_active")
PLACE_LABELS = ("town_name", "microregion", "mesoregion", "state")

ACTIVE_LABEL, INACTIVE_LABEL = "ATIVA", "INATIVA"
FULLY_MATCHED = f"has_form AND town_key <> {codes.UNKNOWN_KEY} AND activity_key <> {codes.UNKNOWN_KEY}"


def flat_sites(
    sites: DataFrame, towns: DataFrame, activities: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return one labelled row per fully matched site, with the extra columns named in ``also`` first."""
    matched_sites = sites.where(FULLY_MATCHED).selectExpr(
        *also,
        "root",
        "site_id",
        "upper(name) AS name",
        "secondary_text",
        "age",
        *STRATUM_KEYS,
    )
    return _with_labels(matched_sites, towns, activities).selectExpr(
        *also, *FLAT_COLUMNS
    )


def flat_strata(sites: DataFrame, towns: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the flat table's site count and mean age per combination of labels.

    Sites are pre-aggregated by their compact keys, so long labels are shuffled once per stratum
    rather than once per site. The second aggregation merges keys that have the same labels.
    """
    pre_aggregated = (
        sites.where(FULLY_MATCHED)
        .groupBy(*STRATUM_KEYS)
        .agg(
            *named(
                sites="count(site_id)", age_sum=sum_of_tenths("age"), ages="count(age)"
            )
        )
    )
    return (
        _with_labels(pre_aggregated, towns, activities)
        .groupBy(*STRATUM)
        .agg(
            *named(
                sites="sum(sites)",
                mean_age=ratio(sum_of_tenths("age_sum"), "sum(ages)"),
            )
        )
    )


def place_labels(towns: DataFrame) -> DataFrame:
    return towns.selectExpr(
        "town_key", *(f"upper({name}) AS {name}" for name in PLACE_LABELS)
    )


def _with_labels(df: DataFrame, towns: DataFrame, activities: DataFrame) -> DataFrame:
    activity_labels = activities.selectExpr(
        "activity_key",
        "subclass_code AS primary_code",
        "upper(subclass_name) AS activity_name",
        "upper(group_name) AS group_name",
    )
    labelled_df = df.selectExpr(
        "*",
        "form_capitals AS form_name",
        f"{map_lookup('size_key', codes.SIZE_LABELS)} AS size_label",
        f"if(is_active, '{ACTIVE_LABEL}', '{INACTIVE_LABEL}') AS status_label",
    )
    return lookup(
        lookup(labelled_df, place_labels(towns), "town_key"),
        activity_labels,
        "activity_key",
    )
