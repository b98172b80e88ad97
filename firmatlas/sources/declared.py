"""Declared schemas of the warehouse tables. Dashboards depend on them, so a schema mismatch fails the build."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmatlas.errors import CheckFailed

TABLE_SCHEMAS = {
    "dim_town": """
        town_key int, town_code string, town_name string, state string, state_name string, region string,
        mesoregion string, microregion string, intermediate_region string, immediate_region string,
        longitude double, latitude double, population bigint, gdp double, census_population bigint,
        households bigint, area_km2 double, literacy double, median_age double, people_per_km2 double,
        metro_region string""",
    "town_profile": """
        town_key int, residents bigint, mean_income decimal(12,2), median_income decimal(12,2),
        gdp_per_capita double, farming_pct double, industry_pct double, services_pct double, public_pct double,
        tier string, tier_name string, in_cluster boolean, attraction double, hub_key int, hub_name string,
        hub_share double, units bigint, staff bigint""",
    "dim_activity": """
        activity_key int, subclass_code string, subclass_name string, class_code string, class_name string,
        group_code string, group_name string, division_code string, division_name string, section_code string,
        section_name string""",
    "dim_code_lists": "dimension string, member_key int, code string, label string",
    "dim_date": """
        date_key int, calendar_date date, year int, half int, quarter int, month_number int, month_name string,
        year_month string, day int, weekday int, weekday_name string""",
    "fact_establishments": """
        site_id string, town_key int, activity_key int, form_key int, size_key int, status_key int,
        start_date_key int, status_date_key int, age double, capital decimal(18,2), has_company boolean,
        in_simples boolean, in_mei boolean, is_head_office boolean, is_active boolean""",
    "fact_monthly_summary": """
        month string, town_key int, activity_key int, size_key int, status_key int, in_mei boolean, month_key int,
        sites bigint, actives bigint, head_offices bigint, age_sum double, capital decimal(28,2)""",
    "bridge_secondary_activity": "site_id string, code string, activity_key int",
    "bridge_neighbours": "town_key int, neighbour_key int",
    "bridge_shopping": """
        link_id bigint, theme string, origin_key int, destination_key int, is_others boolean, share double,
        share_rank int""",
    "flat_establishments": """
        root string, site_id string, name string, form_name string, size_label string, primary_code string,
        activity_name string, group_name string, secondary_text string, town_name string, microregion string,
        mesoregion string, state string, status_label string, age double""",
    "flat_aggregate": """
        town_name string, microregion string, mesoregion string, state string, primary_code string,
        activity_name string, group_name string, form_name string, size_label string, status_label string,
        sites bigint, mean_age double""",
    "mart_competition": """
        activity_key int, town_key int, state string, population bigint, actives bigint, inactives bigint,
        density double, state_rank int""",
    "mart_market_area": """
        activity_key int, town_key int, has_local boolean, actives bigint, inactives bigint, neighbours int,
        neighbour_actives bigint, neighbour_inactives bigint, metro_actives bigint, metro_inactives bigint,
        hub_key int, hub_actives bigint, per_1000_households double, per_km2 double,
        area_per_1000_households double, area_per_km2 double""",
    "mart_dynamics": "year int, activity_key int, town_key int, openings bigint, closures bigint, net bigint",
    "mart_survival": """
        cohort int, activity_key int, size_key int, state string, sites bigint,
        eligible_1y bigint, survivors_1y bigint, rate_1y double,
        eligible_3y bigint, survivors_3y bigint, rate_3y double,
        eligible_5y bigint, survivors_5y bigint, rate_5y double""",
    "mart_nearby_suppliers": """
        site_id string, name string, supplier_code string, route string, town_key int, state string,
        distance_km double""",
    "mart_sector_employment": """
        town_key int, class_code string, class_name string, units bigint, staff bigint, salaried bigint,
        wages decimal(18,3), suppressed boolean, actives bigint, actives_without_mei bigint,
        staff_per_unit double, units_per_active double""",
}


def validate_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Check that column names, order and types match the declared schema, and return ``df`` unchanged."""
    expected = StructType.fromDDL(TABLE_SCHEMAS[table_name]).simpleString()
    if df.schema.simpleString() != expected:
        raise CheckFailed(
            f"{table_name} is declared as {expected}, but was built as {df.schema.simpleString()}"
        )
    return df
