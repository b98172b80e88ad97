"""Establishment openings, closures and cohort survival rates."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from firmatlas.codes import CLOSED
from firmatlas.functions.arithmetic import ratio
from firmatlas.functions.dates import cohort_is_eligible, in_calendar, survived
from firmatlas.functions.expressions import columns, named
from firmatlas.operators.frames import with_assertion, explode_rows_expr

HORIZONS = (1, 3, 5)


def site_events(sites: DataFrame) -> DataFrame:
    """Explode each site into an opening event and, if inactive, a closure, with their ``event_date``, in one scan."""
    events_expr = explode_rows_expr(
        [
            {
                "event_date": "start_date",
                "is_opening": "true",
                "is_deregistration": "false",
            },
            {
                "event_date": "CASE WHEN NOT is_active THEN status_date END",
                "is_opening": "false",
                "is_deregistration": f"status_key = {CLOSED}",
            },
        ]
    )
    return sites.selectExpr("*", events_expr).where(in_calendar("event_date"))


def dynamics(sites: DataFrame) -> DataFrame:
    """Compute openings, closures and net change per year, activity and town."""
    return (
        site_events(sites)
        .groupBy(*named(year="year(event_date)"), "activity_key", "town_key")
        .agg(
            *named(openings="count_if(is_opening)", closures="count_if(NOT is_opening)")
        )
        .withColumns(columns(net="openings - closures"))
    )


def cohort_members(sites: DataFrame) -> DataFrame:
    """Return sites with a valid start date, adding ``cohort`` and 0/1 eligibility and survival flags per horizon."""
    flag_exprs = {}
    for years in HORIZONS:
        is_eligible = cohort_is_eligible("year(start_date)", years, "as_of")
        flag_exprs[f"eligible_{years}y"] = f"bigint({is_eligible})"
        flag_exprs[f"survivors_{years}y"] = (
            f"bigint({is_eligible} AND {survived(years)})"
        )
    return sites.where(in_calendar("start_date")).withColumns(
        columns(cohort="year(start_date)", **flag_exprs)
    )


def survival_sums() -> dict[str, str]:
    """Return aggregate expressions for cohort members or survival mart rows. Rates are ratios of sums."""
    aggregates = {}
    for years in HORIZONS:
        eligible_col = f"eligible_{years}y"
        survivors_col = f"survivors_{years}y"
        aggregates |= {
            eligible_col: f"sum({eligible_col})",
            survivors_col: f"sum({survivors_col})",
        }
        aggregates[f"rate_{years}y"] = ratio(
            aggregates[survivors_col], aggregates[eligible_col]
        )
    return aggregates


def pooled_survival(members: DataFrame, by: Sequence[str]) -> DataFrame:
    return members.groupBy(*by).agg(*named(**survival_sums()))


def survival(sites: DataFrame) -> DataFrame:
    """Compute survival rates per start year, activity, size and state.

    Eligibility applies to a whole cohort, so every horizon has the same members and rates cannot increase.
    """
    rates = ["1", *(f"rate_{years}y" for years in HORIZONS)]
    return with_assertion(
        cohort_members(sites)
        .groupBy("cohort", "activity_key", "size_key", "state")
        .agg(*named(sites="count(*)", **survival_sums())),
        " AND ".join(
            f"{rate} BETWEEN 0 AND {previous_rate}"
            for previous_rate, rate in pairwise(rates)
        ),
        "survival: a rate lies outside 0 to 1, or rises with the horizon",
    )
