"""Track changes to each establishment across monthly snapshots."""

from collections.abc import Collection, Sequence
from itertools import groupby, pairwise

from pyspark.sql import DataFrame

from firmatlas.functions.expressions import literal, map_lookup, named
from firmatlas.operators.frames import explode_rows_expr

STATE_KEYS = ("status_key", "town_key", "activity_key")
# Town and activity keys have seven digits or are -1, so each fits in one digit of this base.
KEY_BASE = 10**8
# Sentinel end month used when storing and comparing open-ended versions; it sorts after every real month.
OPEN_END = "9999-99"


def pack_state() -> str:
    """Pack the three state keys into one number that sorts like the tuple, so ``max`` stays a hash aggregate."""
    return f"((status_key + 1L) * {KEY_BASE} + town_key + 1) * {KEY_BASE} + activity_key + 1"


def unpack_state(packed: str) -> list[str]:
    return [
        f"cast({packed} div {KEY_BASE**power} % {KEY_BASE} - 1 AS int) AS {name}"
        for name, power in zip(STATE_KEYS, (2, 1, 0))
    ]


def status_transitions(sites: DataFrame, months: Sequence[str]) -> DataFrame:
    """Count site ids per status transition between consecutive ``months``, which must be in ascending order.

    A null status means that the id was absent. One shuffle pivots each id to a column per month,
    which avoids joining snapshots to each other.
    """
    statuses = {
        f"status_{i}": f"max(if(month = {literal(month)}, status_key, NULL))"
        for i, month in enumerate(months)
    }
    transition_rows = [
        {
            "month": literal(current_month),
            "from_status": f"status_{i}",
            "to_status": f"status_{i + 1}",
            "previous_month": literal(previous_month),
        }
        for i, (previous_month, current_month) in enumerate(pairwise(months))
    ]
    if transition_rows:
        transitions = (
            sites.where("site_id IS NOT NULL")
            .groupBy("site_id")
            .agg(*named(**statuses))
            .selectExpr(explode_rows_expr(transition_rows))
        )
    else:
        transitions = sites.limit(0).selectExpr(
            "month",
            "status_key AS from_status",
            "status_key AS to_status",
            "month AS previous_month",
        )
    return (
        transitions.where("from_status IS NOT NULL OR to_status IS NOT NULL")
        .groupBy("month", "from_status", "to_status", "previous_month")
        .agg(*named(site_ids="count(*)"))
    )


def merge_versions(
    history: DataFrame | None,
    stored_months: Collection[str],
    sites: DataFrame,
    new_months: Collection[str],
) -> DataFrame:
    """Merge the snapshots of ``new_months``, including late-arriving ones, into an SCD Type 2 history.

    Stored versions are split around each new month, that month's states are inserted, and adjacent
    intervals with the same state are merged. Earlier snapshots are not needed, and reprocessing a month
    overwrites it. An id has at most one interval per month, which bounds the window partition size.
    """
    months = sorted({*stored_months, *new_months})
    next_month = dict(pairwise([*months, OPEN_END]))
    intervals = (
        sites.where("site_id IS NOT NULL")
        .groupBy("site_id", *named(valid_from="month"))
        .agg(*named(state=f"max({pack_state()})"))
        .selectExpr("*", f"string({map_lookup('valid_from', next_month)}) AS valid_to")
    )
    unchanged_runs = [
        list(run)
        for is_new, run in groupby(months, lambda month: month in new_months)
        if not is_new
    ]
    if history is not None and unchanged_runs:
        ranges_expr = explode_rows_expr(
            {"since": literal(run[0]), "until": literal(next_month[run[-1]])}
            for run in unchanged_runs
        )
        clipped_versions = history.selectExpr("*", ranges_expr).selectExpr(
            "site_id",
            "greatest(valid_from, since) AS valid_from",
            f"{pack_state()} AS state",
            "least(valid_to, until) AS valid_to",
        )
        intervals = intervals.unionByName(
            clipped_versions.where("valid_from < valid_to")
        )
    site_window = "OVER (PARTITION BY site_id ORDER BY valid_from)"
    extends_previous = (
        f"lag(state) {site_window} = state AND lag(valid_to) {site_window} = valid_from"
    )
    return (
        intervals.selectExpr("*", f"{extends_previous} AS continues")
        .selectExpr(
            "*",
            f"cast(count_if(continues IS NOT TRUE) {site_window} AS int) AS version",
        )
        .groupBy("site_id", "version", "state")
        .agg(*named(valid_from="min(valid_from)", valid_to="max(valid_to)"))
        .selectExpr("site_id", "valid_from", "valid_to", *unpack_state("state"))
    )


def with_version_numbers(history: DataFrame) -> DataFrame:
    """Number each id's versions and set ``valid_to`` to null on current ones.

    Version numbers are not stored because a late-arriving month would shift them.
    """
    version = "row_number() OVER (PARTITION BY site_id ORDER BY valid_from) AS version"
    valid_to = f"nullif(valid_to, '{OPEN_END}') AS valid_to"
    return history.selectExpr("site_id", "valid_from", valid_to, version, *STATE_KEYS)


def latest_states(observations: DataFrame) -> DataFrame:
    """Return one row per ``site_id`` with its earliest ``first_month`` and its latest ``last_month`` and state keys.

    The output has the input's schema, and the aggregation is unaffected by order or duplicates, so it
    also works as an idempotent upsert of new observations into stored ones.
    """
    return (
        observations.groupBy("site_id")
        .agg(
            *named(
                first_month="min(first_month)",
                latest=f"max(struct(last_month, {pack_state()} AS state))",
            )
        )
        .selectExpr(
            "site_id", "first_month", "latest.last_month", *unpack_state("latest.state")
        )
    )
