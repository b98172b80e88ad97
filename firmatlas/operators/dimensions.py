"""Dimension tables of the star schema.

Keys derive from natural codes, so they are stable across builds. Each dimension has an
unknown member (-1) for unmatched facts.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from firmatlas import codes
from firmatlas.errors import CheckFailed
from firmatlas.functions.arithmetic import ratio, round_half_up
from firmatlas.functions.cleaning import integer
from firmatlas.functions.dates import CALENDAR_START, date_key
from firmatlas.functions.expressions import aliased, array_of, literal, named
from firmatlas.operators.frames import constant_rows, union_by_name

# Portuguese month and weekday names, starting from January and Monday.
MONTH_NAMES = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()
WEEKDAY_NAMES = "segunda-feira terça-feira quarta-feira quinta-feira sexta-feira sábado domingo".split()

TOWN_REGIONS = (
    "state_name",
    "region",
    "mesoregion",
    "microregion",
    "intermediate_region",
    "immediate_region",
)
LAST_SITE_DATE = "max(greatest(start_date, status_date))"


def town_dimension(towns: DataFrame) -> DataFrame:
    """Build the town dimension with geography, population, GDP, census figures and metro region."""
    members = towns.selectExpr(
        "town_key",
        "town_code",
        "town_name",
        "state",
        *TOWN_REGIONS,
        "longitude",
        "latitude",
        "population",
        "gdp",
        "census_population",
        "households",
        "area_km2",
        "literacy",
        "median_age",
        f"{round_half_up(ratio('census_population', 'area_km2'), 2)} AS people_per_km2",
        f"coalesce(metro_region, {literal(codes.NO_METRO_REGION)}) AS metro_region",
    )
    return _with_unknown_member(members, "town_key", state=codes.UNKNOWN_STATE)


def activity_dimension(activities: DataFrame) -> DataFrame:
    return _with_unknown_member(activities, "activity_key")


def code_dimensions(forms: DataFrame, reasons: DataFrame) -> DataFrame:
    """Combine legal form, status reason, size and status into one table, with ``dimension`` as the discriminator."""
    source_members = (
        union_by_name(
            df.selectExpr(
                f"'{dimension}' AS dimension",
                f"{integer('code')} AS member_key",
                "code",
                "label",
            )
            for dimension, df in (("form", forms), ("reason", reasons))
        )
        .where("member_key IS NOT NULL AND NOT startswith(code, '-')")
        .groupBy("dimension", "member_key")
        .agg(*named(code="min(code)", label="min(label)"))
    )
    static_labels = {
        "form": {},
        "reason": {},
        "size": codes.SIZE_LABELS,
        "status": codes.STATUS_LABELS,
    }
    static_members = [
        (dimension, key, str(key), label)
        for dimension, labels in static_labels.items()
        for key, label in {**labels, codes.UNKNOWN_KEY: codes.UNKNOWN_LABEL}.items()
    ]
    return source_members.unionByName(
        constant_rows(forms.sparkSession, static_members, **dict(source_members.dtypes))
    )


def calendar_dimension(sites: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Build the date dimension through ``as_of`` and the latest site date."""
    return calendar_through(
        sites.sparkSession, sites.selectExpr(LAST_SITE_DATE).first()[0], as_of
    )


def calendar_through(
    spark: SparkSession, observed: dt.date | None, as_of: dt.date | None
) -> DataFrame:
    """Build and validate a daily calendar from 1900 through the later of ``observed`` and ``as_of``.

    The members for missing and invalid dates use the two days before the calendar start, since BI
    tools require a date table without gaps or nulls.
    """
    last_day = max(day for day in (observed, as_of, CALENDAR_START) if day is not None)
    days = (
        spark.range((last_day - CALENDAR_START).days + 1)
        .selectExpr(
            f"date_add({literal(CALENDAR_START)}, cast(id AS int)) AS calendar_date"
        )
        .selectExpr(
            *aliased(
                date_key=date_key("calendar_date"),
                calendar_date="calendar_date",
                year="year(calendar_date)",
                half="if(month(calendar_date) <= 6, 1, 2)",
                quarter="quarter(calendar_date)",
                month_number="month(calendar_date)",
                month_name=f"element_at({array_of(MONTH_NAMES)}, month(calendar_date))",
                year_month="left(cast(calendar_date AS string), 7)",
                day="day(calendar_date)",
                weekday="weekday(calendar_date) + 1",
                weekday_name=f"{array_of(WEEKDAY_NAMES)}[weekday(calendar_date)]",
            )
        )
    )
    labels = {
        codes.UNKNOWN_KEY: codes.UNKNOWN_LABEL,
        codes.INVALID_DATE_KEY: codes.INVALID_DATE_LABEL,
    }
    special_members = constant_rows(
        spark,
        [
            (key, CALENDAR_START + dt.timedelta(days=key), label, label, label)
            for key, label in labels.items()
        ],
        date_key="int",
        calendar_date="date",
        month_name="string",
        year_month="string",
        weekday_name="string",
    )
    calendar = union_by_name([days, special_members]).coalesce(1)
    verify_calendar(calendar, as_of)
    return calendar


def verify_calendar(calendar: DataFrame, as_of: dt.date | None) -> None:
    """Raise unless the calendar starts on ``CALENDAR_START``, has each day exactly once and covers ``as_of``."""
    expected_days = "datediff(max(calendar_date), min(calendar_date)) + 1"
    check_results = calendar.agg(
        *named(
            first_day=f"min(calendar_date) FILTER (WHERE date_key > 0) = {literal(CALENDAR_START)}",
            no_gaps=f"count(DISTINCT calendar_date) = {expected_days} AND count(calendar_date) = {expected_days}",
            no_null_dates="count(calendar_date) = count(*)",
            covers_as_of=f"max(calendar_date) >= {literal(as_of or CALENDAR_START)}",
        )
    ).first()
    failed_checks = [
        name for name, passed in check_results.asDict().items() if not passed
    ]
    if failed_checks:
        raise CheckFailed(f"the calendar fails: {', '.join(failed_checks)}")


def _with_unknown_member(members: DataFrame, key: str, **overrides: str) -> DataFrame:
    """Add the unknown member (-1): '-1' in code columns, the unknown label in other string columns, null elsewhere."""
    string_values = {
        name: overrides.get(
            name, codes.UNKNOWN_CODE if name.endswith("_code") else codes.UNKNOWN_LABEL
        )
        for name, dtype in members.dtypes
        if dtype == "string"
    }
    schema = {key: "int", **dict.fromkeys(string_values, "string")}
    return union_by_name(
        [
            members,
            constant_rows(
                members.sparkSession,
                [(codes.UNKNOWN_KEY, *string_values.values())],
                **schema,
            ),
        ]
    )
