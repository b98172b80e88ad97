"""Exploratory analysis of the registry: summaries, approximate aggregates and ML models."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.codes import CODE_WIDTHS
from firmatlas.operators import estimates, exploration, learning, towns
from firmatlas.operators.frames import union_with_table_name
from firmatlas.operators.scenarios import count_active_sites_by_town
from firmatlas.registry import Registry
from firmatlas.sources.storage import Scratch, materialize, create_scratch_folder

# Hold out about 20% of companies from training. Splitting by root keeps a company's sites in the same split.
HOLDOUT_FILTER = "right(root, 1) IN ('0', '1')"


def star_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site count, company count and mean age by activity, location, legal form, size, status and site type."""
    registry = Registry.current(spark, data_dir)
    sites = registry.facts(
        form=True, per_root=[exploration.multi_site_roots(registry.sites)]
    )
    return exploration.breakdown(sites, exploration.STAR_DIMENSIONS)


def branch_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by their number of head offices, branches and open sites."""
    registry = Registry.current(spark, data_dir)
    return exploration.branch_histogram(registry.sites, registry.regime)


def tax_regime_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sites per state, size and tax regime."""
    return exploration.regime_mix(
        Registry.current(spark, data_dir).facts(company=True, regime=True)
    )


def mei_opt_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly opt-ins to the micro-entrepreneur (MEI) regime, and how many ended in exclusion."""
    return exploration.mei_opt_ins(Registry.current(spark, data_dir).regime)


def capital_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean company capital by head office state."""
    return exploration.capital_by(
        Registry.current(spark, data_dir).facts(company=True), "state"
    )


def activity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active sites that list each activity as primary, secondary or either."""
    return exploration.activity_reach(Registry.current(spark, data_dir).sites)


def name_search(
    spark: SparkSession, data_dir: str, activity: str = "tinta", town: str = "valdourao"
) -> DataFrame:
    """Search activities and towns by name, ignoring case and accents, and return matches with their site counts."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    return exploration.search_names(
        registry.keyed_sites, directories.activities, directories.towns, activity, town
    )


def town_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's active site count, economic indicators, urban tier and published employment."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    return exploration.town_overview(
        directories.populated_towns,
        directories.town_profile,
        count_active_sites_by_town(registry.keyed_sites),
    )


def state_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's town count, population, mean income and active site count."""
    registry = Registry.current(spark, data_dir)
    directories = registry.directories
    return exploration.state_overview(
        directories.populated_towns,
        directories.incomes,
        count_active_sites_by_town(registry.keyed_sites),
    )


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies active in any month, per state and section, with all subtotals."""
    active_sites = Registry.every_month(spark, data_dir).keyed_sites.where("is_active")
    return estimates.company_counts(active_sites, ["state", "section"])


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of company capital per state and size."""
    return estimates.capital_quantiles(
        Registry.current(spark, data_dir).facts(company=True), ["state", "size_key"]
    )


def learn_survival_odds(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a three-year survival model, then score the holdout sites."""
    sites = (
        Registry.current(spark, data_dir).facts(form=True).where("site_id IS NOT NULL")
    )
    model_path = model_path or str(create_scratch_folder(spark) / "survival_model")
    with Scratch(spark) as scratch:
        labelled_sites = scratch.store(learning.survival_outcomes(sites))
        model = learning.fit_survival_model(
            labelled_sites.where(f"NOT {HOLDOUT_FILTER}"), model_path
        )
        predictions = learning.score_survival(
            model, labelled_sites.where(HOLDOUT_FILTER)
        )
        return materialize(predictions.select("site_id", "survived", "probability"))


def learn_peer_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towns into six clusters by business mix, and return each town's distance to its cluster centroid."""
    return learning.cluster_towns(Registry.current(spark, data_dir).keyed_sites)


def town_population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's yearly population, GDP and population growth as indicators of market growth."""
    directories = Registry.current(spark, data_dir).directories
    return towns.build_population_history(directories.towns, directories.town_years)


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes and labels from the registry's six code lists, per month."""
    registry = Registry.every_month(spark, data_dir)
    return union_with_table_name(
        {name: registry.code_list(name) for name in CODE_WIDTHS}
    )
