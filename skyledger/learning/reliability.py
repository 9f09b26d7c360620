"""Estimate the probability that a cross-match is real, using only angular separations.

Separations are modelled as a mixture: real counterparts follow a circular Gaussian around the
source, while chance matches form a uniform background over the search circle. Spark aggregates the
separations into a fine-grained, fixed-size histogram, and the mixture is fitted to that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from skyledger.functions.sql_text import double_sql
from skyledger.operators.keys import aggregate
from skyledger.operators.sky import SEPARATION
from skyledger.operators.staging import checkpoint

SEARCH_RADIUS_ARCSEC = 2.0
SCATTER_RANGE_ARCSEC = (0.01, 0.5)
HISTOGRAM_BINS = 8_000

# Grid search sizes for the scatter: the full range, then two refinements around the best value.
_GRID_SIZES = (160, 17, 17)
_BISECTIONS = 30


@dataclass(frozen=True)
class MatchModel:
    """A mixture model defined by the fraction of real matches within a radius and their scatter."""

    real_share: float
    scatter_arcsec: float
    radius_arcsec: float

    @classmethod
    def fit(
        cls, matches_df: DataFrame, radius_arcsec: float = SEARCH_RADIUS_ARCSEC
    ) -> MatchModel:
        """Fit the model by maximum likelihood. All separations must be within the radius.

        The likelihood can be multimodal in the scatter, so the scatter is found by grid search.
        For a fixed scatter, the likelihood is unimodal in the mixture weight.
        """
        binned_df = matches_df.selectExpr(
            f"floor({SEPARATION} * {double_sql(HISTOGRAM_BINS / radius_arcsec)}) AS bin",
            f"pow({SEPARATION}, 2) AS square",
        )
        histogram = aggregate(
            binned_df, ["bin"], n="count(*)", square="avg(square)"
        ).collect()
        _, counts, mean_squares = (
            np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
        )
        background = 1 / (math.pi * radius_arcsec**2)

        low, high = SCATTER_RANGE_ARCSEC
        for size in _GRID_SIZES:
            scatters = np.geomspace(low, high, size)
            variances = scatters[:, None] ** 2
            excess = (
                np.exp(-mean_squares / (2 * variances)) / (2 * math.pi * variances)
                - background
            )
            weights = _fit_mixture_weights(excess, background, counts)
            best_idx = int(
                np.argmax(np.log(background + weights[:, None] * excess) @ counts)
            )
            low = scatters[max(best_idx - 1, 0)]
            high = scatters[min(best_idx + 1, size - 1)]
        return cls(float(weights[best_idx]), float(scatters[best_idx]), radius_arcsec)

    def predict(self, matches_df: DataFrame) -> DataFrame:
        """Add the posterior probability ``p_real`` and the fitted model parameters."""
        variance = self.scatter_arcsec**2
        peak = double_sql(self.real_share / (2 * math.pi * variance))
        signal = f"{peak} * exp(-pow({SEPARATION}, 2) / {double_sql(2 * variance)})"
        background = double_sql(
            (1 - self.real_share) / (math.pi * self.radius_arcsec**2)
        )
        return matches_df.selectExpr(
            "*",
            f"1 - {background} / ({signal} + {background}) AS p_real",
            f"{double_sql(self.real_share)} AS real_share",
            f"{double_sql(self.scatter_arcsec)} AS scatter_arcsec",
        )


def score_match_reliability(
    nearest_df: DataFrame, radius_arcsec: float = SEARCH_RADIUS_ARCSEC
) -> DataFrame:
    """Fit the model to the objects whose nearest source is within the radius, and score them."""
    within_radius = f"{SEPARATION} < {double_sql(radius_arcsec)}"
    matches_df = checkpoint(
        nearest_df.filter(within_radius).select("objid", "id_new", SEPARATION)
    )
    return MatchModel.fit(matches_df, radius_arcsec).predict(matches_df)


def _fit_mixture_weights(
    excess: np.ndarray, background: float, counts: np.ndarray
) -> np.ndarray:
    """Bisect for the maximum-likelihood weight of each row of signal-minus-background densities."""
    weights = np.full(len(excess), 0.5)
    for step in range(2, _BISECTIONS + 2):
        gradient = (excess / (background + weights[:, None] * excess)) @ counts
        weights += np.sign(gradient) * 0.5**step
    return weights
