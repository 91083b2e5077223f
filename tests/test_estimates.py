"""Tests that randomized and approximate queries meet their guarantees."""

import numpy as np
import pytest

from bidwright.plans.features import estimate_supplier_cardinalities
from bidwright.plans.metrics import AUC_TOLERANCE, estimate_roc_auc
from bidwright.queries import candidates, cleaning, dashboard, features, metrics, splits
from bidwright.sources.tables import small_table
from tests.support import assert_no_rows, roc_auc, run_sql_as_pandas, to_sorted_tuples


def test_estimated_roc_auc_is_within_tolerance_when_all_scores_share_one_bin(spark):
    noise = np.random.default_rng(6).random(400)
    labels = (np.arange(400) % 2).tolist()
    scores = 0.7 + 1e-9 * (noise + 0.5 * np.array(labels))
    schema = {"model": "string", "label": "int", "score": "double"}
    scores_df = small_table(spark, [("m", *row) for row in zip(labels, scores)], schema)
    (row,) = estimate_roc_auc(scores_df, ["model"]).collect()
    assert row.roc_auc == pytest.approx(roc_auc(labels, scores), abs=AUC_TOLERANCE)


def test_price_density_error_is_below_one_percent_of_peak(spark, medium_dir):
    prices = run_sql_as_pandas(cleaning.CLEAN_PURCHASES_SQL, medium_dir).price
    log_prices = np.log10(prices[prices > 0].to_numpy())
    _, x, density = np.array(
        to_sorted_tuples(dashboard.approx_price_density(spark, medium_dir))
    ).T
    bandwidth = log_prices.std(ddof=1) * len(log_prices) ** -0.2
    exact_density = np.exp(-0.5 * ((x[:, None] - log_prices) / bandwidth) ** 2).mean(
        axis=1
    )
    exact_density /= bandwidth * np.sqrt(2 * np.pi)
    assert abs(density - exact_density).max() < 0.01 * exact_density.max()


def test_empty_tables_return_no_rows(spark, empty_dir):
    queries = [
        splits.sample_bids,
        splits.win_folds,
        candidates.recommender_folds,
        metrics.approx_roc_auc,
        features.approx_supplier_breadth,
        dashboard.approx_price_density,
    ]
    assert_no_rows(spark, queries, empty_dir)
