"""Clean and cast the town and activity reference tables and the town statistics."""

from pyspark.sql import DataFrame

from firmatlas.functions.cleaning import (
    NUMBER,
    SPACES,
    STATISTIC_SYMBOLS,
    SUPPRESSED_SYMBOL,
    ZERO_SYMBOL,
    clean,
    code,
    integer,
    number,
    statistic,
)
from firmatlas.functions.expressions import (
    aliased,
    columns,
    literal,
    matches,
    named,
    is_in,
)
from firmatlas.sources.schemas import TRIP_THEMES

CENTROID = rf"^[{SPACES}]*POINT\(({NUMBER}) ({NUMBER})\)[{SPACES}]*\z"
URBAN_CLUSTER = "Arranjo Populacional"

# Source column for each of the four value-added sectors.
SECTORS = {
    "farming": "va_agropecuaria",
    "industry": "va_industria",
    "services": "va_servicos",
    "public": "va_adespss",
}

# The statistics office's variable codes, with the SQL type of each value.
EMPLOYMENT_VARIABLES = {
    "units": ("706", "bigint"),
    "staff": ("707", "bigint"),
    "salaried": ("708", "bigint"),
    "wages": ("662", "decimal(18,3)"),
}
INCOME_VARIABLES = {
    "residents": ("13604", "bigint"),
    "mean_income": ("13431", "decimal(12,2)"),
    "median_income": ("13534", "decimal(12,2)"),
}
# Category codes for the totals: all activities, and the census population across all sexes, races and ages.
ALL_ACTIVITIES = "117897"
WHOLE_CENSUS_POPULATION = (
    "year = 2022 AND category = '6794' AND race = '95251' AND age_band = '95253'"
)

TOTAL_CELL = "TOTAL"
CLASS_HEADING = r"^[0-9]{2}\.[0-9]{2}-[0-9] "


def stage_towns(raw_df: DataFrame) -> DataFrame:
    """Return one typed row per town, with its regions, centroid, census figures, urban tier and metro region."""
    metro_type = clean("entry.tipo")
    metro_name = clean("entry.nome")
    sort_key = f"struct({metro_type} IS NULL, {metro_type} <> 'RM', {metro_name} IS NULL, {metro_name} AS name)"

    def extract_coordinate(group: int) -> str:
        return f"try_cast(regexp_extract(centroide, {literal(CENTROID)}, {group}) AS double)"

    return raw_df.selectExpr(
        *aliased(
            town_key=integer("id_municipio"),
            town_code=code("id_municipio_rf", 4),
            town_name=clean("nome"),
            state=clean("sigla_uf"),
            state_name=clean("nome_uf"),
            region=clean("nome_regiao"),
            mesoregion=clean("nome_mesorregiao"),
            microregion=clean("nome_microrregiao"),
            intermediate_region=clean("nome_regiao_intermediaria"),
            immediate_region=clean("nome_regiao_imediata"),
            longitude=extract_coordinate(1),
            latitude=extract_coordinate(2),
            census_population=integer("populacao_censo", "bigint"),
            households=integer("domicilios", "bigint"),
            area_km2=number("area"),
            literacy=number("taxa_alfabetizacao"),
            median_age=number("idade_mediana"),
            metro_region=f"array_min(transform(regioes_metropolitanas, entry -> {sort_key})).name",
            tier=f"nullif(regexp_extract({clean('hierarquia_3')}, '^[1-5][A-C]?', 0), '')",
            tier_name=clean(f"substring_index({clean('hierarquia_2')}, ' - ', 1)"),
            in_cluster=f"{clean('categoria')} <=> {literal(URBAN_CLUSTER)}",
            attraction=number("ia"),
        )
    )


def stage_activities(raw_df: DataFrame) -> DataFrame:
    """Return one row per activity subclass, with the code and name of each of its five hierarchy levels."""
    return raw_df.selectExpr(
        *aliased(
            activity_key=integer("subclasse"),
            subclass_code=code("subclasse", 7),
            subclass_name=clean("descricao_subclasse"),
            class_code=code("classe", 5),
            class_name=clean("descricao_classe"),
            group_code=code("grupo", 3),
            group_name=clean("descricao_grupo"),
            division_code=code("divisao", 2),
            division_name=clean("descricao_divisao"),
            section_code=clean("secao"),
            section_name=clean("descricao_secao"),
        )
    )


def stage_town_years(raw_df: DataFrame) -> DataFrame:
    """Return population, GDP and value added per town and year."""
    return raw_df.selectExpr(
        *aliased(
            town_key=integer("id_municipio"),
            year=integer("ano"),
            population=integer("populacao", "bigint"),
            gdp=number("pib"),
            net_taxes=number("impostos_liquidos"),
            value_added=number("va"),
            **{
                sector: number(source_column)
                for sector, source_column in SECTORS.items()
            },
        )
    )


def stage_borders(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        *aliased(
            year=integer("ano"),
            town_key=integer("id_municipio_1"),
            neighbour_key=integer("id_municipio_2"),
        )
    )


def stage_trips(raw_df: DataFrame) -> DataFrame:
    """Return the share of each origin's trips that go to each destination, per theme. Destination 0 means "others"."""
    return raw_df.selectExpr(
        *aliased(
            link_id=integer("id", "bigint"),
            origin_key=integer("mun_origem"),
            destination=integer("mun_destino"),
            is_others=f"{integer('mun_destino')} <=> 0",
            **{theme: number(theme) for theme in TRIP_THEMES},
        )
    )


def stage_published_values(
    raw_df: DataFrame, table_name: str | None = None
) -> DataFrame:
    """Return one cleaned row per published value, optionally filtered to a single statistical table."""
    return raw_df.where(
        f"{clean('tabela')} = {literal(table_name)}" if table_name else "true"
    ).selectExpr(
        *aliased(
            table_name=clean("tabela"),
            town_key=integer("d1c"),
            variable=clean("d2c"),
            year=integer("d3c"),
            category=clean("d4c"),
            heading=clean("d4n"),
            race=clean("d5c"),
            age_band=clean("d6c"),
            value=clean("v"),
        )
    )


def employment_cells(raw_df: DataFrame) -> DataFrame:
    """Return one row per town, year and activity class, plus the town total. Higher-level categories are excluded."""
    is_total = f"category <=> '{ALL_ACTIVITIES}'"
    return (
        stage_published_values(raw_df, "cempre")
        .where(f"{is_total} OR {matches('heading', CLASS_HEADING)}")
        .withColumns(
            columns(
                class_code=f"if({is_total}, '{TOTAL_CELL}', translate(left(heading, 7), '.-', ''))"
            )
        )
        .groupBy("town_key", "year", "class_code")
        .agg(
            *named(
                class_name=f"min({clean('substr(heading, 9)')}) FILTER (WHERE NOT {is_total})",
                **_pivot(EMPLOYMENT_VARIABLES),
                suppressed=f"bool_or(value <=> '{SUPPRESSED_SYMBOL}')",
                reports_units=f"bool_or(variable <=> '{EMPLOYMENT_VARIABLES['units'][0]}')",
            )
        )
    )


def classify_values(raw_df: DataFrame) -> DataFrame:
    """Label every published value with its ``kind``: number, zero, suppressed, unavailable, blank or unreadable."""
    variables = (*EMPLOYMENT_VARIABLES.values(), *INCOME_VARIABLES.values())
    is_count = is_in(
        "variable",
        [variable for variable, sql_type in variables if sql_type in ("int", "bigint")],
    )
    kind_expr = f"""CASE WHEN value IS NULL THEN 'blank'
        WHEN value = '{ZERO_SYMBOL}' THEN 'zero'
        WHEN value = '{SUPPRESSED_SYMBOL}' THEN 'suppressed'
        WHEN {is_in("value", STATISTIC_SYMBOLS)} THEN 'unavailable'
        WHEN if({is_count}, {integer("value", "bigint")} IS NULL, {number("value")} IS NULL) THEN 'unreadable'
        ELSE 'number' END"""
    return stage_published_values(raw_df).withColumns(columns(kind=kind_expr))


def town_incomes(raw_df: DataFrame) -> DataFrame:
    """Return the census resident count and mean and median income per town."""
    income_values = stage_published_values(raw_df, "renda").where(
        WHOLE_CENSUS_POPULATION
    )
    return income_values.groupBy("town_key").agg(*named(**_pivot(INCOME_VARIABLES)))


def _pivot(variables: dict[str, tuple[str, str]]) -> dict[str, str]:
    """Build one aggregate expression per variable. Duplicates resolve to the maximum value."""
    return {
        name: f"max(CASE WHEN variable = '{variable}' THEN {statistic('value', sql_type)} END)"
        for name, (variable, sql_type) in variables.items()
    }
