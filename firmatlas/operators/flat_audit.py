"""Audit the flat table: rebuild it from raw data for reconciliation, and report dropped sites and trimmed names."""

from functools import partial

from pyspark.sql import DataFrame

from firmatlas import codes
from firmatlas.functions.cleaning import clean, code, date, integer, trimmed
from firmatlas.functions.dates import DAYS_PER_YEAR
from firmatlas.functions.expressions import (
    aliased,
    columns,
    literal,
    map_lookup,
    named,
    is_in,
)
from firmatlas.functions.identifiers import masked
from firmatlas.operators.facts import with_directory_keys, with_form
from firmatlas.operators.flat import ACTIVE_LABEL, INACTIVE_LABEL, PLACE_LABELS
from firmatlas.operators.joins import JoinFunction, attach, lookup
from firmatlas.operators.staging import (
    FORM_CODE,
    ROOT,
    SITE_ID,
    SIZE_CODE,
    STATUS,
    company_records,
    get_root_expr,
)
from firmatlas.session import run_concurrently
from firmatlas.sources.schemas import MONTH_COLUMN


def numeric_if_whole_column_is(raw: DataFrame, column: str) -> str:
    """Return an expression that emulates loading the column with schema inference.

    In a month where every value parses as an integer, leading zeros are lost; in any other month the
    raw text is kept. A single aggregation determines this for all months.
    """
    as_number = integer(column, "bigint")
    has_text = f"bool_or({clean(column)} IS NOT NULL AND {as_number} IS NULL)"
    month_flags = raw.groupBy(MONTH_COLUMN).agg(*named(has_text=has_text)).collect()
    text_months = [row[MONTH_COLUMN] for row in month_flags if row.has_text]
    return (
        f"if({is_in(MONTH_COLUMN, text_months)}, {column}, cast({as_number} AS string))"
    )


def flat_from_raw(
    raw_sites: DataFrame,
    raw_companies: DataFrame,
    forms: DataFrame,
    towns: DataFrame,
    activities: DataFrame,
    as_of_by_month: dict,
) -> DataFrame:
    """Build the flat table from raw data as an ad hoc query would, skipping staging and joining on numeric codes."""
    inference_tasks = (
        partial(numeric_if_whole_column_is, raw, "cnpj_raiz")
        for raw in (raw_sites, raw_companies)
    )
    site_root, company_root = run_concurrently(raw_sites.sparkSession, inference_tasks)
    is_active = f"{STATUS} = {codes.ACTIVE}"
    age_days = f"datediff(cast({map_lookup(MONTH_COLUMN, as_of_by_month)} AS date), {date('dat_inicio_atividade')})"
    sites = raw_sites.selectExpr(
        *aliased(
            month=MONTH_COLUMN,
            company=site_root,
            root=ROOT,
            site_id=SITE_ID,
            trade_name="nome_fantasia",
            primary_code=code("cnae_principal", 7),
            secondary_text="cnaes_secundarios",
            activity_key=integer("cnae_principal"),
            town_number=integer("municipio"),
            status_label=f"if({is_active}, '{ACTIVE_LABEL}', '{INACTIVE_LABEL}')",
            age=f"CASE WHEN {is_active} THEN round({age_days} / {literal(DAYS_PER_YEAR)}, 1) END",
        )
    )
    companies = company_records(raw_companies, company_root).selectExpr(
        "month",
        "root AS company",
        "razao_social",
        f"{integer('natureza_jur')} AS form_number",
        f"{SIZE_CODE} AS size_code",
    )
    form_names = forms.groupBy("month", *named(form_number=integer("code"))).agg(
        *named(form_name="upper(min(label))")
    )
    places = towns.groupBy(*named(town_number=integer("town_code"))).agg(
        *named(**{name: f"upper(min_by({name}, town_key))" for name in PLACE_LABELS})
    )
    activity_names = activities.selectExpr(
        "activity_key",
        "upper(subclass_name) AS activity_name",
        "upper(group_name) AS group_name",
    )
    joined = attach(sites, [companies], key="company")
    joined = lookup(joined, form_names, ["month", "form_number"], "inner")
    joined = lookup(
        lookup(joined, activity_names, "activity_key", "inner"),
        places,
        "town_number",
        "inner",
    )
    return joined.selectExpr(
        "month",
        "root",
        "site_id",
        f"upper({masked(clean('coalesce(trade_name, razao_social)'))}) AS name",
        "form_name",
        f"{map_lookup('size_code', codes.SIZE_LABELS)} AS size_label",
        "primary_code",
        "activity_name",
        "group_name",
        "secondary_text",
        *PLACE_LABELS,
        "status_label",
        "age",
    )


def flat_losses(
    raw_sites: DataFrame,
    records: DataFrame,
    forms: DataFrame,
    towns: DataFrame,
    activities: DataFrame,
    join: JoinFunction = attach,
) -> DataFrame:
    """Return the sites dropped from the flat table, with the reasons, and retained sites whose name is trimmed."""
    sites = raw_sites.selectExpr(
        *aliased(
            month=MONTH_COLUMN,
            root=get_root_expr(raw_sites),
            site_id=SITE_ID,
            nome_fantasia="nome_fantasia",
            primary_code=code("cnae_principal", 7),
            town_code=code("municipio", 4),
        )
    )
    companies = records.selectExpr(
        "month",
        "root",
        "razao_social",
        f"{FORM_CODE} AS form_code",
        "true AS has_company",
    )
    name_expr = "coalesce(nome_fantasia, razao_social)"
    drop_reasons = {
        "no_company": "has_company IS NULL",
        "no_form": "NOT has_form",
        "no_activity": f"activity_key = {codes.UNKNOWN_KEY}",
        "no_town": f"town_key = {codes.UNKNOWN_KEY}",
    }
    return (
        with_form(
            join(with_directory_keys(sites, towns, activities), [companies]), forms
        )
        .withColumns(
            columns(**drop_reasons, dropped=" OR ".join(drop_reasons.values()))
        )
        .where(f"dropped OR {name_expr} <> {trimmed(name_expr)}")
        .selectExpr(
            "site_id",
            "if(dropped, 'dropped', 'trimmed') AS finding",
            *drop_reasons,
            f"CASE WHEN NOT dropped THEN {masked(name_expr)} END AS raw_name",
        )
    )
