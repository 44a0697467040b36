"""Brute-force reference implementations of the library's distributed computations."""

import numpy as np
import pandas as pd

from candlemill.analytics.expected_sql import NUMBERED_BARS
from tests.compare import run_sql


def load_numbered_bars(data_dir: str) -> pd.DataFrame:
    """Load valid stored bars with ``bar_no`` and ``day_growth``, sorted by symbol and date."""
    return run_sql(f"{NUMBERED_BARS} ORDER BY symbol, trade_date", data_dir).to_pandas()


def standardised_returns(data_dir: str) -> tuple[list, list, np.ndarray]:
    """Return symbols, trading days and per-symbol return series with zero mean and unit norm."""
    returns = (
        load_numbered_bars(data_dir).pivot(index="symbol", columns="trade_date")[
            "day_growth"
        ]
        - 1
    )
    series = returns[returns.count(axis=1) >= 60].fillna(0)
    series = series[series.nunique(axis=1) > 1]
    centred = series.sub(series.mean(axis=1), axis=0).to_numpy()
    return (
        list(series.index),
        list(series),
        centred / np.linalg.norm(centred, axis=1)[:, None],
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC, the probability that a positive example ranks above a negative one."""
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_clustering_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 200
) -> float:
    """Return the lowest mean squared distance across random restarts of k-means."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).mean())
    return min(costs)
