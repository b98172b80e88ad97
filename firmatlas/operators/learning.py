"""Spark ML models for predicting the survival of new sites and clustering similar towns."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from firmatlas.codes import UNKNOWN_KEY
from firmatlas.functions.expressions import array_of, columns, named
from firmatlas.operators.frames import constant_rows, union_by_name
from firmatlas.operators.lifecycle import cohort_members
from firmatlas.sources.storage import materialize

# Attributes known on a site's opening day. All features are categorical except the start-year trend.
SURVIVAL_INPUTS = (
    "section",
    "division",
    "state",
    "size_key",
    "form_key",
    "is_head_office",
    "start_date",
)
SURVIVAL_FEATURES = {
    "f_section": "section",
    "f_division": "division",
    "f_state": "state",
    "f_size": "string(size_key)",
    "f_form": "string(form_key)",
    "f_head_office": "is_head_office",
    "f_decades": "(year(start_date) - 2010) / 10",
}
NUM_HASH_FEATURES = 1 << 14
# Total L2 penalty, not per row: it shrinks rare categories towards the mean and weakens as the data grows.
L2_PENALTY = 10.0
MIN_PROBABILITY = 1e-6


def survival_outcomes(sites: DataFrame, years: int = 3) -> DataFrame:
    """Return the sites old enough for the given horizon, with their model inputs and ``survived`` label."""
    eligible_sites = cohort_members(sites).where(f"eligible_{years}y = 1")
    return eligible_sites.selectExpr(
        "site_id", "root", *SURVIVAL_INPUTS, f"survivors_{years}y = 1 AS survived"
    )


def fit_survival_model(outcomes: DataFrame, path: str) -> PipelineModel:
    """Fit an L2-regularised logistic regression, save it to a new directory, and return the reloaded model.

    Sites with identical features and label are aggregated into one weighted row, so the data read per
    iteration is bounded by feature cardinality. One positive and one negative row with null features
    act as a prior, which keeps the fit well-defined for any input.
    """
    weighted = outcomes.groupBy(
        *named(**SURVIVAL_FEATURES, label="double(survived)")
    ).agg(*named(weight="count(*)"))
    prior = constant_rows(
        outcomes.sparkSession, [(0.0, 1), (1.0, 1)], label="double", weight="bigint"
    )
    training = materialize(union_by_name([weighted, prior]))
    hasher = FeatureHasher(
        inputCols=list(SURVIVAL_FEATURES),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    total_weight = training.selectExpr("sum(weight)").first()[0]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=L2_PENALTY / total_weight,
        standardization=False,
        tol=1e-4,
        probabilityCol="odds",
    )
    PipelineModel([hasher, regression.fit(hasher.transform(training))]).save(path)
    # Reload because a freshly fitted model references the SparkSession, which can break task serialisation.
    return PipelineModel.load(path)


def score_survival(model: PipelineModel, sites: DataFrame) -> DataFrame:
    """Add each site's survival ``probability``. Categories unseen in training are treated as average."""
    scored = model.transform(
        sites.withColumns(columns(**SURVIVAL_FEATURES))
    ).withColumn("odds", vector_to_array("odds"))
    clipped_probability = (
        f"least(greatest(odds[1], {MIN_PROBABILITY}), 1 - {MIN_PROBABILITY})"
    )
    return scored.selectExpr(*sites.columns, f"{clipped_probability} AS probability")


def cluster_towns(
    sites: DataFrame, k: int = 6, min_active_sites: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster towns by the share of their active sites in each section, with k-means run to convergence."""
    town_counts = materialize(
        sites.where(
            f"is_active AND town_key <> {UNKNOWN_KEY} AND activity_key <> {UNKNOWN_KEY}"
        )
        .groupBy("town_key", *named(section="coalesce(section, '')"))
        .count()
        .groupBy("town_key")
        .agg(
            *named(
                actives="sum(count)",
                by_section="map_from_entries(collect_list(struct(section, count)))",
            )
        )
        .where(f"actives >= {min_active_sites}")
        .sortWithinPartitions("town_key")
    )
    sections = sorted(
        row[0]
        for row in town_counts.selectExpr("explode(map_keys(by_section))")
        .distinct()
        .collect()
    )
    if not sections:
        return town_counts.selectExpr(
            "town_key", "actives", "0 AS peer_group", "0D AS distance"
        )
    shares = f"transform({array_of(sections)}, section -> coalesce(try_element_at(by_section, section), 0) / actives)"
    features = town_counts.withColumns(columns(mix=shares)).withColumn(
        "features", array_to_vector("mix")
    )
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=100, tol=1e-9, solver="row", predictionCol="peer_group"
    ).fit(features)
    clustered = model.transform(features)
    centroid_expr = (
        f"array({', '.join(f'avg(mix[{index}])' for index in range(len(sections)))})"
    )
    centroids = clustered.groupBy("peer_group").agg(*named(mean_mix=centroid_expr))
    sq_diffs = "zip_with(mix, mean_mix, (own, mean) -> pow(own - mean, 2))"
    return clustered.join(centroids, "peer_group").selectExpr(
        "town_key",
        "actives",
        "peer_group",
        f"sqrt(aggregate({sq_diffs}, 0D, (total, x) -> total + x)) AS distance",
    )
