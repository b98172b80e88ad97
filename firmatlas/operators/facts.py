"""Build the fact tables from staged sites. No step here drops or duplicates a site."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from firmatlas import codes
from firmatlas.functions.arithmetic import sum_of_tenths
from firmatlas.functions.cleaning import integer
from firmatlas.functions.dates import age_in_years, date_key, first_day
from firmatlas.functions.expressions import aliased, columns, map_lookup, named, is_in
from firmatlas.functions.identifiers import masked
from firmatlas.operators.joins import JoinFunction, attach, lookup

SUMMARY_GRAIN = (
    "month",
    "town_key",
    "activity_key",
    "size_key",
    "status_key",
    "in_mei",
)


def with_status(sites: DataFrame) -> DataFrame:
    """Add ``status_key``, ``is_active`` and ``is_head_office``. A null status is treated as inactive."""
    return sites.withColumns(
        columns(
            status_key=f"if({is_in('status', codes.STATUS_LABELS)}, status, {codes.UNKNOWN_KEY})",
            is_active=f"status <=> {codes.ACTIVE}",
            is_head_office=f"site_type <=> {codes.HEAD_OFFICE}",
        )
    )


def with_directory_keys(
    sites: DataFrame, towns: DataFrame, activities: DataFrame
) -> DataFrame:
    """Add the town key and state, and the activity key with its class, division and section.

    Each directory is first deduplicated to one row per code. This prevents join fan-out, and
    lets Catalyst eliminate a lookup whose columns a query does not use.
    """
    town_by_code = towns.groupBy("town_code").agg(
        *named(town_key="min(town_key)", state="min_by(state, town_key)")
    )
    activity_by_code = activities.groupBy(*named(primary_code="subclass_code")).agg(
        *named(
            activity_key="min(activity_key)",
            class_code="min(class_code)",
            division="min(division_code)",
            section="min(section_code)",
        )
    )
    levels = ("class_code", "division", "section")
    return lookup(
        lookup(sites, town_by_code, "town_code"), activity_by_code, "primary_code"
    ).withColumns(
        columns(
            town_key=f"coalesce(town_key, {codes.UNKNOWN_KEY})",
            state=f"if(town_key IS NULL, '{codes.UNKNOWN_STATE}', state)",
            activity_key=f"coalesce(activity_key, {codes.UNKNOWN_KEY})",
            **{
                level: f"if(activity_key IS NULL, '{codes.UNKNOWN_CODE}', {level})"
                for level in levels
            },
        )
    )


def with_as_of(
    rows: DataFrame, as_of_by_month: Mapping[str, dt.date | None]
) -> DataFrame:
    return rows.withColumns(
        columns(as_of=f"cast({map_lookup('month', as_of_by_month)} AS date)")
    )


def with_age(
    sites: DataFrame, as_of_by_month: Mapping[str, dt.date | None]
) -> DataFrame:
    """Add each month's ``as_of`` date and, for active sites, the ``age`` on that date."""
    age_expr = f"CASE WHEN is_active THEN {age_in_years('start_date', 'as_of')} END"
    return with_as_of(sites, as_of_by_month).withColumns(columns(age=age_expr))


def regime_members(regime: DataFrame) -> DataFrame:
    """Deduplicate tax regime members by root and month. A flag is true if it is set on any of the root's rows."""
    flags = {name: f"bool_or({name} IS TRUE)" for name in ("in_simples", "in_mei")}
    return (
        regime.where("in_simples OR in_mei")
        .groupBy("root", "month")
        .agg(*named(**flags))
    )


def with_owner(
    sites: DataFrame,
    companies: DataFrame | None = None,
    regime: DataFrame | None = None,
    per_root: Sequence[DataFrame] = (),
    join: JoinFunction = attach,
) -> DataFrame:
    """Enrich sites with root-level attributes in one ``join``: company, tax regime and any ``per_root`` tables.

    Passing ``companies`` also adds ``name``: the trade name, falling back to the legal name, with personal ids masked.
    """
    root_tables, derived_cols = list(per_root), {}
    if companies is not None:
        company_cols = (
            "legal_name",
            "form_code",
            "capital",
            "size_code",
            "true AS has_company",
        )
        root_tables.append(companies.selectExpr("root", "month", *company_cols))
        derived_cols |= columns(
            has_company="has_company IS TRUE",
            size_key=f"if({is_in('size_code', codes.SIZE_LABELS)}, size_code, {codes.UNKNOWN_KEY})",
            name=masked("coalesce(trade_name, legal_name)"),
        )
    if regime is not None:
        root_tables.append(regime_members(regime))
        derived_cols |= columns(
            in_simples="in_simples IS TRUE", in_mei="in_mei IS TRUE"
        )
    return join(sites, root_tables).withColumns(derived_cols) if root_tables else sites


def with_form(sites: DataFrame, forms: DataFrame) -> DataFrame:
    """Add the legal form's key, name and uppercase name, and ``has_form``, from the same month's lookup table."""
    form_lookup = forms.selectExpr(
        "month",
        *aliased(
            form_code="code",
            form_key=integer("code"),
            form_name="label",
            form_capitals="upper(label)",
        ),
        "true AS has_form",
    )
    return lookup(sites, form_lookup, ["form_code", "month"]).withColumns(
        columns(
            form_key=f"coalesce(form_key, {codes.UNKNOWN_KEY})",
            has_form="has_form IS TRUE",
        )
    )


def establishment_fact(sites: DataFrame) -> DataFrame:
    """Build the site-level fact table: keys, measures and flags, without names or addresses."""
    return sites.selectExpr(
        "site_id",
        "town_key",
        "activity_key",
        "form_key",
        "size_key",
        "status_key",
        f"{date_key('start_date')} AS start_date_key",
        f"{date_key('status_date')} AS status_date_key",
        "age",
        "capital",
        "has_company",
        "in_simples",
        "in_mei",
        "is_head_office",
        "is_active",
    )


def stock_rows(sites: DataFrame) -> DataFrame:
    """Add the summary's additive measures to each site, so that metrics can skip the summary's shuffle.

    Capital is a company-level value repeated on every site, so it is kept only for head offices.
    """
    measures = columns(
        sites="1L", actives="bigint(is_active)", head_offices="bigint(is_head_office)"
    )
    if "age" in sites.columns:
        measures |= columns(age_sum="age")
    if "capital" in sites.columns:
        measures |= columns(capital="CASE WHEN is_head_office THEN capital END")
    return sites.withColumns(measures)


def stock_sums(rows: str = "true") -> dict[str, str]:
    """Return aggregate expressions that roll up the stock or summary rows matching the ``rows`` predicate."""
    return {
        "sites": f"sum(if({rows}, sites, NULL))",
        "actives": f"sum(if({rows}, actives, NULL))",
        "head_offices": f"sum(if({rows}, head_offices, NULL))",
        "age_sum": f"coalesce({sum_of_tenths(f'if({rows}, age_sum, NULL)')}, 0)",
        "capital": f"cast(coalesce(sum(if({rows}, capital, NULL)), 0) AS decimal(28,2))",
    }


def monthly_summary(sites: DataFrame) -> DataFrame:
    """Aggregate additive measures by month, town, activity, size, status and micro-entrepreneur flag."""
    month_key = date_key(first_day("month"))
    return (
        stock_rows(sites)
        .groupBy(*SUMMARY_GRAIN)
        .agg(*named(month_key=month_key, **stock_sums()))
    )


def secondary_activity_bridge(sites: DataFrame, activities: DataFrame) -> DataFrame:
    """Build the bridge table of distinct (site, secondary activity) pairs. Codes not in the directory get key -1."""
    pairs = sites.selectExpr("site_id", "explode(secondary_codes) AS code").distinct()
    activity_lookup = activities.selectExpr(
        "subclass_code AS code", "activity_key"
    ).distinct()
    return lookup(pairs, activity_lookup, "code").selectExpr(
        "site_id",
        "code",
        f"coalesce(activity_key, {codes.UNKNOWN_KEY}) AS activity_key",
    )
