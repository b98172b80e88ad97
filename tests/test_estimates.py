"""Compare sketch-based estimates with exact results and evaluate fitted models on holdout data."""

import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from firmatlas import Registry
from firmatlas.operators import estimates, learning
from firmatlas.plans import exploration
from firmatlas.plans.statements import statement
from tests.comparison import run_sql
from tests.support import collect_multiset, make_df, collect_by_key


@pytest.fixture(scope="module")
def given(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", autouse=True)
def session_that_has_observed_a_query(spark):
    """Use an Observation, which makes the session non-serializable, to verify that model scoring still works."""
    spark.range(1).observe(Observation(), count("*")).collect()


def query_exact_rows(
    statement_name: str, columns: str, condition: str, data_dir: str
) -> list[tuple]:
    table = run_sql(
        f"SELECT {columns} FROM ({statement(statement_name)}) WHERE {condition}",
        data_dir,
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


@pytest.mark.parametrize("tables", ["large", "dirty"])
def test_approx_company_counts_are_within_tolerance_for_all_subtotals(
    spark, data_root, dirty_dir, tables
):
    data_dir = dirty_dir if tables == "dirty" else str(data_root / "sf0.1")
    roots_by_group = defaultdict(list)
    for state, section, root in query_exact_rows(
        "all_sites", "state, section, root", "is_active AND root NOTNULL", data_dir
    ):
        for group in (
            (state, section),
            (state, "ALL"),
            ("ALL", section),
            ("ALL", "ALL"),
        ):
            roots_by_group[group].append(root)
    actual = collect_by_key(
        exploration.approx_company_counts(spark, data_dir), "state", "section"
    )
    assert actual.keys() == roots_by_group.keys()
    for group, roots in roots_by_group.items():
        assert actual[group].site_months == len(roots)
        assert abs(actual[group].companies - len(set(roots))) <= max(
            2, 0.05 * len(set(roots))
        )


@pytest.mark.parametrize("tables", ["large", "dirty"])
def test_capital_quantiles_are_input_values_within_rank_tolerance(
    spark, data_root, dirty_dir, tables
):
    data_dir = dirty_dir if tables == "dirty" else str(data_root / "sf0.1")
    amounts_by_group = defaultdict(list)
    for *group, capital in query_exact_rows(
        "current_sites",
        "state, size_key, capital",
        "is_head_office AND capital NOTNULL",
        data_dir,
    ):
        amounts_by_group[tuple(group)].append(capital)
    actual = collect_by_key(
        exploration.approx_capital_quantiles(spark, data_dir), "state", "size_key"
    )
    assert actual.keys() == amounts_by_group.keys()
    for group, values in amounts_by_group.items():
        assert actual[group].head_offices == len(values)
        for name, quantile in estimates.QUANTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(sorted(values), 1)
                if value == actual[group][name]
            ]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.005 * len(values) + 1
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    large_amount = Decimal("1234567890123456.78")
    rows = [
        ("A", True, Decimal(1)),
        ("A", True, large_amount),
        (None, True, large_amount),
    ]
    sites_df = make_df(
        spark, "state string, is_head_office boolean, capital decimal(18,2)", rows
    )
    assert set(collect_multiset(estimates.capital_quantiles(sites_df, ["state"]))) == {
        ("A", 2, 1, large_amount, large_amount),
        (None, 1, large_amount, large_amount, large_amount),
    }


def test_survival_model_beats_section_baseline_and_can_be_reloaded(
    spark, given, market, tmp_path
):
    label_expr = (
        "coalesce(is_active OR status_date >= start_date + INTERVAL 3 YEAR, false)"
    )
    eligibility_filter = "site_id NOTNULL AND year(start_date) >= 1900 AND make_date(year(start_date) + 3, 12, 31) <= as_of"
    sites = query_exact_rows(
        "current_sites",
        f"site_id, {label_expr}, section, root[-1] IN ('0', '1')",
        eligibility_filter,
        given,
    )
    train_labels = defaultdict(list)
    for _, label, section, is_holdout in sites:
        if not is_holdout:
            train_labels[section].append(label)
    baseline = [
        (
            site_id,
            label,
            (sum(train_labels[section]) + 1) / (len(train_labels[section]) + 2),
        )
        for site_id, label, section, is_holdout in sites
        if is_holdout
    ]

    def log_loss(rows):
        return -sum(
            math.log(probability if label else 1 - probability)
            for _, label, probability in rows
        ) / len(rows)

    predictions = exploration.learn_survival_odds(
        spark, given, str(tmp_path / "model")
    ).collect()
    assert sorted(row[:2] for row in predictions) == sorted(row[:2] for row in baseline)
    assert log_loss(predictions) < log_loss(baseline) - 0.01

    unseen_predictions_df = learning.score_survival(
        PipelineModel.load(str(tmp_path / "model")), Registry(market).facts(form=True)
    )
    assert [
        0 < row.probability < 1
        for row in unseen_predictions_df.select("probability").collect()
    ] == [True] * 18


@pytest.mark.parametrize("kept", ["survived", "false"], ids=["one class", "no rows"])
def test_survival_model_fits_degenerate_input(market, tmp_path, kept):
    outcomes_df = learning.survival_outcomes(Registry(market).facts(form=True))
    model = learning.fit_survival_model(
        outcomes_df.where(kept), str(tmp_path / "model")
    )
    predictions = learning.score_survival(model, outcomes_df).collect()
    assert predictions and all(0.49 < row.probability < 1 for row in predictions)


@pytest.mark.parametrize("tables", ["given", "dirty"])
def test_peer_clustering_converges_and_reduces_within_cluster_variance(
    spark, given, dirty_dir, tables
):
    data_dir = dirty_dir if tables == "dirty" else given
    sections = defaultdict(list)
    for town, section in query_exact_rows(
        "current_sites",
        "town_key, section",
        "is_active AND -1 NOT IN (town_key, activity_key)",
        data_dir,
    ):
        sections[town].append(section)
    actual = collect_by_key(exploration.learn_peer_towns(spark, data_dir), "town_key")
    assert {town: row.actives for town, row in actual.items()} == {
        t: len(s) for t, s in sections.items() if len(s) >= 5
    }

    section_codes = sorted(set().union(*sections.values()))
    features = np.array(
        [
            [sections[town].count(code) / len(sections[town]) for code in section_codes]
            for town in actual
        ]
    )
    clusters = np.array([row.peer_group for row in actual.values()])
    centroids = {
        cluster: features[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assigned_distances = np.linalg.norm(
        features - [centroids[cluster] for cluster in clusters], axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(features - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert set(clusters) <= set(range(6))
    assert [row.distance for row in actual.values()] == pytest.approx(
        list(assigned_distances), abs=1e-9
    )
    assert np.all(assigned_distances <= min_distances + 1e-9)
    assert (assigned_distances**2).sum() <= 0.8 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("sections", ["A", "AAB"])
def test_one_cluster_per_distinct_feature_vector_when_fewer_than_k(spark, sections):
    rows = [(town, 1, section, True) for town, section in enumerate(sections)] * 5
    clusters_df = learning.cluster_towns(
        make_df(
            spark,
            "town_key int, activity_key int, section string, is_active boolean",
            rows,
        )
    )
    assert collect_multiset(clusters_df, "actives", "distance") == {
        (5, 0.0): len(sections)
    }
    assert len(collect_multiset(clusters_df, "peer_group")) == len(set(sections))


def test_no_peer_groups_when_all_towns_are_below_minimum_size(spark, market_dir):
    assert exploration.learn_peer_towns(spark, market_dir).collect() == []
