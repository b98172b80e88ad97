"""Stage and validate the urban network survey, and derive attraction rankings and city influence areas."""

from pyspark.sql import DataFrame

from firmatlas.functions.cleaning import clean, integer, number
from firmatlas.functions.expressions import aliased, columns, named
from firmatlas.operators.frames import unpivot_expr
from firmatlas.operators.joins import lookup
from firmatlas.sources.schemas import ATTRACTION_COLUMNS, INFLUENCE_COLUMNS, TRIP_THEMES

# The survey's names for its ten trip themes, in question order.
THEME_NAMES = """
    vestuario_calcados moveis_eletro saude_baixa_media_complexidade saude_alta_complexidade ensino_superior
    atividades_culturais atividades_esportivas aeroporto jornais transporte_coletivo
""".split()
# The survey's catch-all code for unlisted places.
OTHER_PLACES = 0


def stage_survey(raw_survey: DataFrame) -> DataFrame:
    """Clean and cast survey rows, with an ordered array of influencing ``cities`` and an attraction index per theme."""
    return raw_survey.selectExpr(
        *aliased(
            line_id="id_linha",
            town_key=integer("codmun"),
            cluster_name=clean("arranjo_populacional"),
            influence_region=clean("regiao_de_influencia"),
            cities=f"array({', '.join(map(clean, INFLUENCE_COLUMNS))})",
            **{
                theme: number(column)
                for theme, column in zip(TRIP_THEMES, ATTRACTION_COLUMNS)
            },
        )
    )


def join_survey_to_towns(entries: DataFrame, towns: DataFrame) -> DataFrame:
    """Left join each town's key and ``state`` to the survey, deduplicated to the row with the lowest ``line_id``."""
    first_entry_expr = (
        f"min_by(struct({', '.join(entries.drop('town_key').columns)}), line_id)"
    )
    deduplicated = (
        entries.groupBy("town_key")
        .agg(*named(entry=first_entry_expr))
        .select("town_key", "entry.*")
    )
    return lookup(towns.select("town_key", "state"), deduplicated, "town_key")


def find_invalid_entries(entries: DataFrame, towns: DataFrame) -> DataFrame:
    """Return rows with a null, unknown or duplicate town key, with the ``finding`` and an ``is_used`` flag."""
    entry_counts = entries.groupBy("town_key").agg(
        *named(times="count(*)", first_line="min(line_id)")
    )
    known_town_counts = lookup(
        entry_counts, towns.select("town_key"), "town_key", "left_semi"
    )
    finding_expr = """CASE WHEN town_key IS NULL THEN 'no_town' WHEN times IS NULL THEN 'unknown_town'
        WHEN times > 1 THEN 'repeated_town' END"""
    entries_with_counts = lookup(
        entries.where(f"town_key IS DISTINCT FROM {OTHER_PLACES}"),
        known_town_counts,
        "town_key",
    )
    findings = entries_with_counts.selectExpr(
        "line_id",
        "town_key",
        *aliased(finding=finding_expr, is_used="line_id <=> first_line"),
    )
    return findings.where("finding IS NOT NULL")


def rank_attraction_by_theme(survey: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the attraction index, state rank and number of distinct trip origins per town and theme."""

    def unpivot_themes(value_column: str) -> str:
        return unpivot_expr(
            "theme",
            {
                name: {value_column: column}
                for name, column in zip(THEME_NAMES, TRIP_THEMES)
            },
        )

    inbound_trips = trips.selectExpr(
        "destination AS town_key", "origin_key", unpivot_themes("share")
    ).where("share > 0")
    origin_counts = inbound_trips.groupBy("town_key", "theme").agg(
        *named(origins="count(DISTINCT origin_key)")
    )
    attraction_indices = survey.selectExpr(
        "town_key", "state", unpivot_themes("attraction")
    ).where("attraction IS NOT NULL")
    rank_expr = "rank() OVER (PARTITION BY theme, state ORDER BY attraction DESC)"
    return lookup(attraction_indices, origin_counts, ["town_key", "theme"]).selectExpr(
        "town_key",
        "theme",
        "state",
        "attraction",
        *aliased(state_rank=rank_expr, origins="coalesce(origins, 0)"),
    )


def build_influence_areas(
    survey: DataFrame, towns: DataFrame, active_site_counts: DataFrame
) -> DataFrame:
    """Build one row per town and influencing city, with the area's total towns, population and active sites.

    A town counts in full towards each of its cities. A town with no influencing city keeps one row with a null city.
    """
    town_city_pairs = (
        survey.selectExpr(
            "*", "explode_outer(array_distinct(array_compact(cities))) AS city"
        )
        .withColumns(columns(position="int(array_position(cities, city))"))
        .select("town_key", "city", "position", "cluster_name", "influence_region")
    )
    enriched_pairs = lookup(
        town_city_pairs, towns.select("town_key", "population"), "town_key"
    ).join(active_site_counts, "town_key", "left")
    agg_exprs = {
        "towns": "count(*)",
        "population": "sum(population)",
        "actives": "sum(coalesce(actives, 0))",
    }
    area_exprs = (
        f"if(city IS NULL, NULL, {expr} OVER (PARTITION BY city)) AS area_{name}"
        for name, expr in agg_exprs.items()
    )
    return enriched_pairs.selectExpr(*town_city_pairs.columns, *area_exprs)
