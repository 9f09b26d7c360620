"""Predict the probability of a secure grade, to prioritise ungraded spectra for review."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalogue.spectra import SECURE_GRADE
from skyledger.functions.sql_text import double_sql, weighted_sum_sql
from skyledger.operators.schema import enforce_schema
from skyledger.operators.staging import stage

INPUT_TYPES = {"sn_median": "double", "effexptm": "double", "grating": "string"}

# asinh behaves like a logarithm for large values but is also defined for zero and negative values.
_NUMERIC_FEATURES = (
    "coalesce(asinh(sn_median), 0)",
    "coalesce(pow(asinh(sn_median), 2), 0)",
    "double(sn_median IS NULL)",
    "coalesce(asinh(effexptm / 1000), 0)",
    "double(effexptm IS NULL)",
)

GRATING_BUCKETS = 64


@dataclass(frozen=True)
class GradeModel:
    """A logistic regression on signal-to-noise ratio, exposure and grating."""

    intercept: float
    measure_weights: Sequence[float] = (0.0,) * len(_NUMERIC_FEATURES)
    grating_weights: Sequence[float] = (0.0,) * GRATING_BUCKETS

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, grating_buckets: int = GRATING_BUCKETS
    ) -> GradeModel:
        """Fit the model on rows with the input columns and a non-null ``is_secure`` label.

        Gratings are feature-hashed, which avoids collecting a vocabulary and handles unseen values.
        Colliding gratings share a weight, so increase ``grating_buckets`` if there are many.
        """
        train = stage(
            enforce_schema(labelled_df, INPUT_TYPES).select(*INPUT_TYPES, "is_secure"),
            n_secure="count_if(is_secure)",
        )
        n_secure = train.metrics["n_secure"]
        if n_secure in (0, train.n_rows):
            return cls(math.log((n_secure + 1) / (train.n_rows - n_secure + 1)))

        one_hot = (
            f"transform(sequence(0, {grating_buckets - 1}), _n -> double(_n = bucket))"
        )
        features = F.expr(f"concat(array({', '.join(_NUMERIC_FEATURES)}), {one_hot})")
        features_df = train.rows.withColumn(
            "bucket", F.expr(_grating_bucket_sql(grating_buckets))
        ).select(
            array_to_vector(features).alias("features"),
            F.expr("double(is_secure) AS label"),
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(features_df)
        weights = model.coefficients.toArray().tolist()
        return cls(
            model.intercept,
            weights[: len(_NUMERIC_FEATURES)],
            weights[len(_NUMERIC_FEATURES) :],
        )

    def predict(self, spectra_df: DataFrame) -> DataFrame:
        """Add ``p_secure`` to every row, including rows with missing inputs."""
        bucket = _grating_bucket_sql(len(self.grating_weights))
        grating_term = (
            f"array({', '.join(map(double_sql, self.grating_weights))})[{bucket}]"
        )
        numeric_term = weighted_sum_sql(
            self.intercept, self.measure_weights, _NUMERIC_FEATURES
        )
        log_odds = f"{numeric_term} + {grating_term}"
        typed_df = enforce_schema(spectra_df, INPUT_TYPES)
        return typed_df.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS p_secure")


def score_spectra(
    typed_df: DataFrame, grating_buckets: int = GRATING_BUCKETS
) -> DataFrame:
    """Score every spectrum with a model trained on graded spectra.

    Objects whose id is a multiple of five form the test set. Splitting by object avoids leakage,
    since spectra of the same object are correlated.
    """
    split_expr = """CASE
        WHEN grade IS NULL THEN 'unlabelled'
        WHEN objid % 5 = 0 THEN 'test'
        ELSE 'train'
    END"""
    spectra_df = typed_df.selectExpr(
        "objid",
        "file",
        f"grade = {SECURE_GRADE} AS is_secure",
        f"{split_expr} AS data_split",
        *INPUT_TYPES,
    )
    model = GradeModel.fit(spectra_df.filter("data_split = 'train'"), grating_buckets)
    return model.predict(spectra_df).drop(*INPUT_TYPES)


def _grating_bucket_sql(n_buckets: int) -> str:
    return f"int(pmod(xxhash64(grating), {n_buckets}))"
