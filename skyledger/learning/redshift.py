"""Photometric redshift estimation for sources without a spectrum.

Spectral breaks move through the filters as redshift increases, so the main features are colours:
the differences between adjacent magnitudes. A ridge regression on their polynomial expansion is
fitted from sufficient statistics in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from skyledger.functions.casts import is_finite_sql
from skyledger.functions.sql_text import double_sql, quoted
from skyledger.operators.staging import checkpoint, stage

POLYNOMIAL_DEGREE = 3
RIDGE_PENALTY = 0.001
# Polynomials extrapolate poorly, so each feature is clamped to within this many interquartile
# ranges of the training quartiles, and to the training minimum and maximum.
OUTLIER_FENCE_FACTOR = 3


@dataclass(frozen=True)
class InputFeature:
    """A colour or magnitude SQL expression, with its training median and clamping bounds."""

    value: str
    median: float
    low: float
    high: float

    @classmethod
    def of(cls, expr: str, quantiles: Sequence[float] | None) -> InputFeature:
        """Build a feature from its five-number summary, which is None if all values are null."""
        minimum, q1, median, q3, maximum = quantiles or [0.0] * 5
        margin = OUTLIER_FENCE_FACTOR * (q3 - q1)
        return cls(expr, median, max(minimum, q1 - margin), min(maximum, q3 + margin))


@dataclass(frozen=True)
class RedshiftModel:
    """Predicts redshift from ``mags`` (magnitudes, blue to red), clamped to the label range."""

    regression: PipelineModel | None
    inputs: Sequence[InputFeature]
    z_range: tuple[float, float]

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> RedshiftModel:
        """Fit the model on rows with a positive ``z_label``, using every filter in ``mags``."""
        train = stage(
            labelled_df.selectExpr("mags", "z_label", "log1p(z_label) AS label"),
            z_min="min(z_label)",
            z_max="max(z_label)",
            n_filters="greatest(max(size(mags)), 1)",
        )
        z_range = (train.metrics["z_min"] or 0.0, train.metrics["z_max"] or 0.0)
        if z_range[0] == z_range[1]:
            return cls(None, (), z_range)

        exprs = _features_sql(train.metrics["n_filters"])
        quantiles = (
            f"percentile_approx({expr}, array(0, 0.25, 0.5, 0.75, 1))" for expr in exprs
        )
        features = list(
            map(InputFeature.of, exprs, train.rows.selectExpr(*quantiles).first())
        )
        indices = range(len(features))
        stages = [
            VectorAssembler(
                inputCols=[f"_input_{i}" for i in indices], outputCol="inputs"
            ),
            PolynomialExpansion(
                degree=POLYNOMIAL_DEGREE, inputCol="inputs", outputCol="products"
            ),
            VectorAssembler(
                inputCols=["products", *(f"_lacks_{i}" for i in indices)],
                outputCol="features",
            ),
            LinearRegression(regParam=RIDGE_PENALTY),
        ]
        return cls(
            Pipeline(stages=stages).fit(_with_features(train.rows, features)),
            features,
            z_range,
        )

    def predict(self, sources_df: DataFrame) -> DataFrame:
        """Add ``z_estimate`` to every row, even if some or all magnitudes are missing."""
        if self.regression is None:
            return sources_df.selectExpr(
                "*", f"{double_sql(self.z_range[0])} AS z_estimate"
            )
        scored_df = self.regression.transform(_with_features(sources_df, self.inputs))
        estimate = _clamp_sql("expm1(prediction)", *self.z_range)
        return scored_df.selectExpr(
            *map(quoted, sources_df.columns), f"{estimate} AS z_estimate"
        )


def estimate_redshifts(prior_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Estimate every prior source's redshift, using the gold redshifts as labels.

    Labelled sources whose id ends in 0 or 5 are held out as a test set for evaluation.
    """
    split_expr = """CASE
        WHEN z_updated IS NULL THEN 'unlabelled'
        WHEN right(id_new, 1) IN ('0', '5') THEN 'test'
        ELSE 'train'
    END"""
    sources_df = checkpoint(
        prior_df.join(
            outcomes_df.select("id_new", "z_updated"), "id_new", "left"
        ).selectExpr(
            "id_new", "mags", "z_updated AS z_label", f"{split_expr} AS data_split"
        )
    )
    return (
        RedshiftModel.fit(sources_df.filter("data_split = 'train'"))
        .predict(sources_df)
        .drop("mags")
    )


def _features_sql(n_filters: int) -> list[str]:
    """Return expressions for the colours, followed by the reddest valid magnitude."""
    raw_mags = [f"get(mags, {i})" for i in range(n_filters)]
    mags = [f"IF({mag} >= 0 AND {is_finite_sql(mag)}, {mag}, NULL)" for mag in raw_mags]
    colours = [f"({blue} - {red})" for blue, red in zip(mags, mags[1:])]
    return [*colours, f"coalesce({', '.join(reversed(mags))})"]


def _with_features(df: DataFrame, features: Sequence[InputFeature]) -> DataFrame:
    """Add clamped, median-centred features with median imputation and missing-value indicators."""
    columns = []
    for i, feature in enumerate(features):
        centred = f"{_clamp_sql(feature.value, feature.low, feature.high)} - {double_sql(feature.median)}"
        columns += [
            f"IF({feature.value} IS NULL, 0, {centred}) AS _input_{i}",
            f"double({feature.value} IS NULL) AS _lacks_{i}",
        ]
    return df.selectExpr("*", *columns)


def _clamp_sql(value: str, low: float, high: float) -> str:
    return f"least(greatest({value}, {double_sql(low)}), {double_sql(high)})"
