"""Analyses of a single activity: a town case study and scenarios that compare all towns."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.case import PAINT_SHOP, Case
from firmatlas.jobs.case_study import (
    compare_with_hub_and_state,
    count_competitors_by_town,
    write_case_study,
)
from firmatlas.operators import scenarios, suppliers
from firmatlas.operators.lifecycle import cohort_members, pooled_survival
from firmatlas.operators.towns import rank_shopping_destinations
from firmatlas.registry import Registry
from firmatlas.sources.storage import materialize, create_scratch_folder


def case_study_report(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Write the case study, and return its competitor, survival, turnover, supplier and surrounding-area metrics."""
    return write_case_study(
        Registry.current(spark, data_dir),
        case,
        str(create_scratch_folder(spark) / "case_study.md"),
    )


def case_competitors_by_size(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Aggregate the activity's competitor counts and ages by town, status and size."""
    competitor_registry = Registry.current(spark, data_dir).where(
        scenarios.is_competitor(case)
    )
    return scenarios.aggregate_competitors_by_size(competitor_registry.strata(), case)


def case_supplier_funnel(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Find suppliers using six progressively wider searches, from the town to its state."""
    return suppliers.supplier_funnel(
        *_load_supplier_candidates(spark, data_dir, case), case
    )


def case_secondary_suppliers(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Find active sites in the town's state that list a supplier code as a secondary activity."""
    return suppliers.find_secondary_suppliers_in_state(
        *_load_supplier_candidates(spark, data_dir, case), case
    )


def case_town_hub_state(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Compare the town with its shopping hub and state on income, competitors and sector employment."""
    return compare_with_hub_and_state(Registry.current(spark, data_dir), case)


def case_neighbour_competitors(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Count the activity's active sites in each town's neighbouring towns."""
    registry = Registry.current(spark, data_dir)
    return scenarios.get_neighbour_competitors(
        registry.directories.neighbours, count_competitors_by_town(registry, case)
    )


def case_destination_competitors(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Count the activity's active sites in each town's ranked shopping destinations."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    destinations_df = rank_shopping_destinations(directories.trips, directories.towns)
    return scenarios.get_destination_competitors(
        destinations_df, directories.towns, count_competitors_by_town(registry, case)
    )


def activity_survival_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates per activity and state, pooled over cohorts and sizes."""
    return pooled_survival(
        cohort_members(Registry.current(spark, data_dir).facts()),
        ["activity_key", "state"],
    )


def scenario_underserved(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Return each state's higher-income towns, flagging those with few competitors in the activity."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    return scenarios.find_underserved_towns(
        directories.populated_towns,
        directories.incomes,
        count_competitors_by_town(registry, case),
    )


def scenario_demand_leakage(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Compare the activity's competitor counts in each town and in its shopping destination for durable goods."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    return scenarios.compute_demand_leakage(
        directories.towns,
        directories.hubs,
        directories.trips,
        count_competitors_by_town(registry, case),
    )


def scenario_dominant_sector(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Return each town's dominant economic sector and the activity's competitor density."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    return scenarios.find_dominant_sectors(
        directories.populated_towns,
        directories.sector_shares,
        count_competitors_by_town(registry, case),
    )


def scenario_urban_tiers(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Aggregate the activity's competitors by urban tier."""
    registry = Registry.current(spark, data_dir)
    return scenarios.aggregate_by_urban_tier(
        registry.directories.populated_towns, count_competitors_by_town(registry, case)
    )


def viability_all_towns(
    spark: SparkSession, data_dir: str, case: Case = PAINT_SHOP
) -> DataFrame:
    """Compute the activity's viability metrics for every town: competitors, nearby suppliers and survival rates."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    competitors_df = registry.facts().where(scenarios.is_competitor(case))
    return scenarios.compute_viability(
        directories.populated_towns,
        directories.neighbours,
        materialize(scenarios.count_active_sites_by_town(competitors_df)),
        suppliers.compute_supplier_proximity(
            registry.keyed_sites, directories.towns, case
        ),
        pooled_survival(cohort_members(competitors_df), ["state"]),
    ).withColumnRenamed("suppliers_in_radius", f"suppliers_{case.radius_km:.0f}km")


def _load_supplier_candidates(
    spark: SparkSession, data_dir: str, case: Case
) -> tuple[DataFrame, DataFrame]:
    """Return the denormalised rows of the case's candidate suppliers, and the town lookup table."""
    registry = Registry.current(spark, data_dir)
    return (
        registry.where(suppliers.build_supplier_prefilter(case)).flat(),
        registry.directories.towns,
    )
