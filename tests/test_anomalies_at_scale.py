"""The large-table code path computes the same baselines without shuffling individual values."""

from __future__ import annotations

import random

from skyledger.catalogue.observations import flag_observations
from skyledger.learning import anomalies
from skyledger.operators.staging import checkpoint
from tests.large_tables import count_shuffles, large_table_paths
from tests.rows import observations, collect_tuples


def test_large_table_path_gives_same_scores_without_shuffling_values(
    spark, monkeypatch
):
    rng = random.Random(5)
    rows = [
        {
            "id_new": rng.choice(["hot", "hot", None, f"S{n % 9}"]),
            "srcid": n,
            "band": rng.choice(["B6"] * 9 + [None]),
            "projectid": rng.choice(["wide", "wide", None, f"P{n % 5}"]),
            "flux_peak": rng.uniform(4.99, 5.01),
            "frequency": rng.choice([None, rng.uniform(230, 250)]),
        }
        for n in range(120)
    ]
    flagged_df = flag_observations(observations(spark, *rows))
    expected = collect_tuples(anomalies.score_anomalies(flagged_df))
    value_shuffles = []

    def checkpoint_spy(df):
        value_shuffles.append(count_shuffles(df, "value"))
        return checkpoint(df)

    monkeypatch.setattr(anomalies, "checkpoint", checkpoint_spy)
    with large_table_paths(spark):
        scores_df = anomalies.score_anomalies(flagged_df)
        assert sum(value_shuffles) == count_shuffles(scores_df, "anomaly_score") == 0
        assert collect_tuples(scores_df) == expected and len(expected) == len(rows)
