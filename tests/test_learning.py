"""Evaluate the models on held-out data or against synthetic ground truth."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.catalogue.observations import flag_observations
from skyledger.catalogue.spectra import cast_spectra
from skyledger.learning.anomalies import score_anomalies
from skyledger.learning.grade import score_spectra
from skyledger.learning.redshift import estimate_redshifts
from skyledger.learning.reliability import score_match_reliability
from skyledger.operators.frames import create_literal_df
from skyledger.queries import estimates as queries
from tests.rows import INF, NAN, observations, spectra, collect_tuples


def test_redshift_estimates_beat_median_baseline_on_held_out_sources(
    spark, large_data_dir
):
    predictions_pdf = queries.learned_redshift_estimate(
        spark, large_data_dir
    ).toPandas()
    train, test = (
        predictions_pdf[predictions_pdf.data_split == split]
        for split in ("train", "test")
    )

    def median_error(estimate):
        return ((estimate - test.z_label).abs() / (1 + test.z_label)).median()

    assert len(test) > 500 and median_error(test.z_estimate) < 0.3 * median_error(
        train.z_label.median()
    )
    assert (
        predictions_pdf.id_new.is_unique
        and predictions_pdf.z_estimate.between(0, 20).all()
    )


def test_held_out_redshifts_do_not_leak_into_training(spark):
    rng = random.Random(1)
    edge_cases = [None, [], [NAN, INF, -99.0, None, 1e300, 0.0], [24.0] * 9]
    mags = [
        [rng.uniform(22, 26) for _ in range(6)] for _ in range(200)
    ] + edge_cases * 3
    prior_df = create_literal_df(
        spark,
        [(f"S{n}", m) for n, m in enumerate(mags)],
        "id_new string, mags array<double>",
    )

    def fit_predict(held_out_label):
        labels = [
            (f"S{n}", 1 + n / 100 if n % 5 else held_out_label)
            for n in range(len(mags))
        ]
        predictions_df = estimate_redshifts(
            prior_df,
            create_literal_df(spark, labels, "id_new string, z_updated double"),
        )
        return dict(collect_tuples(predictions_df, "id_new", "z_estimate"))

    estimates = fit_predict(0.5)
    assert estimates == pytest.approx(fit_predict(9.0)) and all(
        1 <= z <= 3.2 for z in estimates.values()
    )
    assert [estimates[f"S{n}"] for n in range(200, 204)] == [
        estimates[f"S{n}"] for n in range(204, 208)
    ]


def test_photometric_filters_and_ranges_are_derived_from_training_data(spark):
    colours = {f"S{n}": 5 + n / 50 for n in range(200)}
    rows = [
        (source_id, [40.0] * 6 + [40 + colour, 40.0])
        for source_id, colour in colours.items()
    ]
    predictions_df = estimate_redshifts(
        create_literal_df(spark, rows, "id_new string, mags array<double>"),
        create_literal_df(spark, colours.items(), "id_new string, z_updated double"),
    )
    assert dict(
        collect_tuples(predictions_df, "id_new", "z_estimate")
    ) == pytest.approx(colours, abs=0.1)


@pytest.mark.parametrize("labels", [[], [("S1", 2.0)], [("S1", 2.0), ("S2", 3.0)]])
def test_redshifts_are_estimated_with_few_or_no_labels(spark, labels):
    prior_df = create_literal_df(
        spark, [("S1", None), ("S2", None)], "id_new string, mags array<double>"
    )
    predictions_df = estimate_redshifts(
        prior_df, create_literal_df(spark, labels, "id_new string, z_updated double")
    )
    assert predictions_df.filter("z_estimate BETWEEN 0 AND 3").count() == 2


def test_grade_probabilities_beat_base_rate_on_held_out_objects(spark, large_data_dir):
    predictions_pdf = queries.learned_secure_grade(spark, large_data_dir).toPandas()
    train, test = (
        predictions_pdf[predictions_pdf.data_split == split]
        for split in ("train", "test")
    )

    def brier_score(probability):
        return ((probability - test.is_secure.astype(float)) ** 2).mean()

    assert len(test) > 2000 and brier_score(test.p_secure) < 0.75 * brier_score(
        train.is_secure.mean()
    )
    assert predictions_pdf.p_secure.between(0, 1).all()


@pytest.mark.parametrize("grades", [[], ["3"], ["3", "1"]])
def test_edge_case_spectra_are_scored_without_label_leakage(spark, grades):
    train_rows = [{"grade": grade, "sn_median": float(grade)} for grade in grades]
    edge_cases = [
        {"grade": "nan", "sn_median": v, "effexptm": v, "grating": None}
        for v in (None, NAN, INF, -1e300)
    ]
    first, second = (
        collect_tuples(
            score_spectra(
                cast_spectra(
                    spectra(
                        spark, *train_rows, *edge_cases, {"objid": 5, "grade": grade}
                    )
                )
            ),
            "p_secure",
        )
        for grade in "31"
    )
    assert (
        first == second
        and len(first) == len(grades) + 5
        and all(0 <= p <= 1 for (p,) in first)
    )


def compute_mixture_densities(separations, real_fraction, scatter):
    real_density = (
        real_fraction
        * np.exp(-(separations**2) / (2 * scatter**2))
        / (2 * np.pi * scatter**2)
    )
    return real_density, real_density + (1 - real_fraction) / (4 * np.pi)


def assert_best_fit(scored_df):
    pdf = scored_df.toPandas().sort_values("separation_arcsec")
    separations = pdf.separation_arcsec.to_numpy()
    real_density, total_density = compute_mixture_densities(
        separations, pdf.real_share.iloc[0], pdf.scatter_arcsec.iloc[0]
    )
    best_grid_log_likelihood = max(
        np.log(
            compute_mixture_densities(
                separations, np.linspace(0, 1 - 1e-9, 101)[:, None], scatter
            )[1]
        )
        .mean(axis=1)
        .max()
        for scatter in np.geomspace(0.01, 0.5, 200)
    )
    assert np.log(total_density).mean() > best_grid_log_likelihood - 1e-5
    assert (
        pdf.p_real.to_numpy() == pytest.approx(real_density / total_density, abs=1e-9)
        and pdf.p_real.is_monotonic_decreasing
    )


@pytest.mark.parametrize(
    ("n_real", "n_chance", "scatter"),
    [(700, 300, 0.12), (500, 0, 0.004), (0, 400, 1), (1, 0, 0.3)],
)
def test_match_model_converges_to_maximum_likelihood(spark, n_real, n_chance, scatter):
    rng = np.random.default_rng(2)
    separations = [
        *rng.rayleigh(scatter, n_real),
        *(2 * np.sqrt(rng.random(n_chance))),
        2.0,
        None,
    ]
    pairs_df = create_literal_df(
        spark,
        [(1, "A", s) for s in separations],
        "objid int, id_new string, separation_arcsec double",
    )
    assert_best_fit(score_match_reliability(pairs_df))


def test_match_model_fits_sample_tables(spark, data_dir):
    assert_best_fit(queries.learned_match_reliability(spark, data_dir))


def test_only_injected_anomalies_are_flagged(spark):
    rng = random.Random(3)

    def make_normal_row(projectid, noise):
        noise *= rng.uniform(0.8, 1.2)
        return {
            "projectid": projectid,
            "noise": noise,
            "sn": str(5 / noise),
            "eflux_aper": 2 * noise,
        }

    rows = [
        make_normal_row(*programme)
        for programme in (("deep", 0.01), ("wide", 1.0), (None, 1.0))
        for _ in range(60)
    ]
    rows += [
        make_normal_row("deep", 1.0) | {"srcid": 101},
        make_normal_row("tiny", 1.0) | {"srcid": 102, "beam_maj": 2.0},
        make_normal_row("wide", 1.0)
        | {"srcid": 103, "frequency": 2400.0, "ra_peak": -1.0},
        make_normal_row("wide", 1.0)
        | {
            "srcid": 104,
            "frequency": None,
            "flux_aper": "nan",
            "eflux_aper": 0.0,
        },
        make_normal_row("wide", 1.0) | {"srcid": 105, "band": "never seen before"},
    ]
    scored_df = score_anomalies(flag_observations(observations(spark, *rows)))
    assert scored_df.filter("anomaly_score >= 0").count() == len(rows) - 1
    suspicious_df = scored_df.filter("is_suspicious")
    assert collect_tuples(
        suspicious_df, "anomaly_rank", "srcid", "trait", "programme_weight"
    ) == [
        (1, 101, "log_noise", 61 / 64),
        (2, 102, "log_beam", 1 / 4),
    ]


def test_outliers_are_detected_without_masking_for_any_group_size(spark, either_size):
    rng = random.Random(4)
    outliers_by_group_size = {5: 1, 50: 1, 51: 1, 200: 6, 201: 60}
    rows = [
        {
            "band": f"of {size}",
            "srcid": int(n < n_outliers),
            "frequency": rng.uniform(230, 250) * (1000 if n < n_outliers else 1),
        }
        for size, n_outliers in outliers_by_group_size.items()
        for n in range(size)
    ]
    scored_df = score_anomalies(flag_observations(observations(spark, *rows)))
    confusion_counts = collect_tuples(
        scored_df.groupBy("srcid", "is_suspicious").count()
    )
    assert confusion_counts == [(0, False, 438), (1, True, 69)]


def test_valid_sample_observations_are_ranked_and_injected_errors_flagged(
    spark, large_data_dir
):
    raw_df = spark.read.parquet(f"{large_data_dir}/observations.parquet")
    is_injected = "srcid % 100 = 7"
    corrupted_df = raw_df.withColumn(
        "frequency", F.expr(f"IF({is_injected}, 250000, frequency)")
    )
    flagged_df = flag_observations(corrupted_df)
    scored_df = score_anomalies(flagged_df)

    ranks, scores = zip(*collect_tuples(scored_df, "anomaly_rank", "anomaly_score"))
    assert ranks == tuple(range(1, flagged_df.filter("qc_all_pass").count() + 1))
    assert list(scores) == sorted(scores, reverse=True)
    assert scored_df.filter(is_injected).count() > 500
    assert scored_df.filter(f"{is_injected} AND NOT is_suspicious").isEmpty()
    assert scored_df.filter(f"NOT {is_injected} AND is_suspicious").count() < 2_000
