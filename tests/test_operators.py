"""Test the generic operators against pure Python reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.operators import assignment, graph
from skyledger.operators.assignment import greedy_assignment
from skyledger.operators.changes import (
    count_changes,
    diff_by_key,
    get_new_or_changed_rows,
    build_validity_ranges,
)
from skyledger.operators.clipping import sigma_clip
from skyledger.operators.frames import create_literal_df
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import exact_median, lag_within, rank_within
from skyledger.operators.sampling import stratified_sample
from tests.rows import collect_tuples


def make_skewed_rows(seed, n_rows):
    rng = random.Random(seed)
    return [
        (rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]), rng.randrange(50))
        for _ in range(n_rows)
    ]


def group_by_key(rows):
    groups = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    return groups


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_reference_join(spark, either_size, how):
    facts = make_skewed_rows(1, 600)
    lookup = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("k4", 4),
        ("unused", 5),
    ]
    lookup_by_key = group_by_key(lookup)
    expected = {
        "left": [
            (*fact, value)
            for fact in facts
            for value in lookup_by_key.get(fact[0], [None])
        ],
        "inner": [
            (*fact, value) for fact in facts for value in lookup_by_key.get(fact[0], [])
        ],
        "left_semi": [fact for fact in facts if fact[0] in lookup_by_key],
        "left_anti": [fact for fact in facts if fact[0] not in lookup_by_key],
    }
    facts_df = create_literal_df(spark, facts, "key string, value int")
    joined_df = lookup_join(
        facts_df,
        create_literal_df(spark, lookup, "key string, found int"),
        ["key"],
        how,
    )
    assert Counter(collect_tuples(joined_df)) == Counter(expected[how])


def test_rank_and_lag_are_correct_across_partitions(spark, either_size):
    rows = make_skewed_rows(2, 800) + [("copies", 7)] * 400
    df = create_literal_df(spark, rows, "key string, value int")
    groups = {key: sorted(values) for key, values in group_by_key(rows).items()}
    assert Counter(
        collect_tuples(rank_within(df, ["key"], ["value"], "rank", "size"))
    ) == Counter(
        (key, value, rank, len(values))
        for key, values in groups.items()
        for rank, value in enumerate(values, 1)
    )
    assert Counter(
        collect_tuples(lag_within(df, ["key"], ["value"], {"value": "before"}))
    ) == Counter(
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, [None, *values])
    )


def test_medians_are_exact(spark, as_if_large):
    rows = make_skewed_rows(3, 501)
    medians_df = exact_median(
        create_literal_df(spark, [*rows, ("hot", None)], "key string, v int"),
        ["key"],
        "v",
        "m",
    )
    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(values) for key, values in group_by_key(rows).items()
    }


def test_sigma_clip_matches_reference_implementation(spark, either_size):
    rng = random.Random(4)
    groups = {
        "heavy tails": [rng.gauss(0, 1) / (0.05 + rng.random()) for _ in range(500)],
        "ladder": [0.0, 0.1] * 20 + [4.0**n for n in range(6)],
        "equal": [0.1] * 30,
        "small": [0.0] * 9 + [1e9],
        "single": [2.0],
    }
    df = create_literal_df(
        spark, [(key, v) for key in groups for v in groups[key]], "key string, v double"
    )
    result = {row.key: row for row in sigma_clip(df, ["key"], "v").collect()}
    for key, values in groups.items():
        while len(set(values)) > 1:
            mean, limit = statistics.fmean(values), 3 * statistics.stdev(values)
            if len(
                inliers := [value for value in values if abs(value - mean) <= limit]
            ) == len(values):
                break
            values = inliers
        stddev = statistics.stdev(values) if len(values) > 1 else None
        assert result[key][1:] == pytest.approx(
            (len(groups[key]), len(values), statistics.fmean(values), stddev)
        )


@pytest.mark.parametrize(
    ("pairs_per_task", "chain_length"), [(assignment.PAIRS_PER_TASK, 2000), (9, 21)]
)
def test_greedy_assignment_matches_sequential_algorithm(
    spark, monkeypatch, pairs_per_task, chain_length
):
    monkeypatch.setattr(assignment, "PAIRS_PER_TASK", pairs_per_task)
    rng = random.Random(5)
    costs = {
        (rng.choice([None, *range(40)]), f"s{rng.randrange(30)}"): rng.randrange(6)
        for _ in range(150)
    }
    costs |= {(100 + n // 2, f"chain{(n + 1) // 2}"): n for n in range(chain_length)}
    costs |= {(-1 - a, f"copy{b}"): 0 for a in range(7) for b in range(6)}
    assigned, expected = set(), []
    for left, right in sorted(
        costs, key=lambda pair: (costs[pair], pair[0] is None, pair)
    ):
        if left not in assigned and right not in assigned:
            assigned |= {left, right}
            expected.append((left, right, costs[left, right]))
    pairs_df = create_literal_df(
        spark,
        [(*pair, cost) for pair, cost in costs.items()],
        "a int, b string, cost int",
    )
    assert Counter(
        collect_tuples(greedy_assignment(pairs_df, "a", "b", "cost"))
    ) == Counter(expected)


@pytest.mark.parametrize("edges_per_task", [graph.EDGES_PER_TASK, 60])
def test_connected_components_of_long_chains_with_random_ids(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    nodes = random.Random(6).sample(range(-500, 500), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges_df = create_literal_df(
        spark,
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "a bigint, b bigint",
    )
    assert collect_tuples(graph.connected_components(edges_df)) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_reachability_returns_minimum_depth_in_cycle_with_shortcut(spark):
    edges = [(n, (n + 1) % 40) for n in range(40)] + [(0, 30), (5, 5), (7, None)]
    expected = []
    for origin in range(40):
        depths, queue = {origin: 0}, [origin]
        for node in queue:
            for target in {
                dst for src, dst in edges if src == node and dst is not None
            } - set(depths):
                depths[target] = depths[node] + 1
                queue.append(target)
        expected += [
            (origin, target, depth) for target, depth in depths.items() if depth
        ]
    assert collect_tuples(
        graph.reachability(create_literal_df(spark, edges, "origin int, target int"))
    ) == sorted(expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    rows = make_skewed_rows(7, 500)
    first, second = (
        collect_tuples(
            stratified_sample(
                create_literal_df(spark, input_rows, "key string, v int").repartition(
                    n
                ),
                ["key"],
                5,
            )
        )
        for input_rows, n in ((rows, 2), (rows[::-1], 7))
    )
    assert first == second
    assert Counter(row[:2] for row in first) <= Counter(rows)
    assert {(key, n, size) for key, _, n, size in first} == {
        (key, n + 1, len(values))
        for key, values in group_by_key(rows).items()
        for n in range(min(5, len(values)))
    }


def test_stratified_sample_gives_duplicate_rows_equal_probability(spark):
    df = spark.range(120_000).selectExpr(
        "id DIV 60 AS stratum", "IF(id % 60 < 20, -1, id % 60) AS value"
    )
    duplicate_counts_df = (
        stratified_sample(df, ["stratum"], 6)
        .groupBy("stratum")
        .agg(F.expr("count_if(value < 0) AS n"))
    )
    mean, variance = duplicate_counts_df.agg(F.avg("n"), F.variance("n")).first()
    assert mean == pytest.approx(6 / 3, abs=0.1)
    assert variance == pytest.approx(6 * (1 / 3) * (2 / 3) * (54 / 59), abs=0.15)


def test_diffs_are_null_safe_for_keys_and_values(spark):
    old_df = create_literal_df(
        spark, [(None, 1), (1, None), (2, 5), (3, None)], "key int, v int"
    )
    new_df = create_literal_df(
        spark, [(None, 2), (1, None), (2, 5), (4, None)], "key int, v int"
    )
    diff_df = diff_by_key(old_df, new_df, ["key"], ["v"])
    assert collect_tuples(diff_df, "key", "change_type") == [
        (3, "removed"),
        (4, "added"),
        (None, "changed"),
    ]
    assert collect_tuples(count_changes(old_df, new_df.union(new_df), ["v"])) == [
        (1, 1, 0),
        (2, 0, 2),
        (5, 1, 2),
        (None, 2, 4),
    ]


def test_version_gap_or_value_change_starts_new_validity_range(spark):
    history = [
        ("A", 1, None),
        ("A", 2, None),
        ("A", 3, 7),
        ("A", 5, 7),
        ("A", 6, 7),
        ("B", 2, 7),
    ]
    history_df = create_literal_df(spark, history, "key string, version int, v int")
    assert collect_tuples(
        get_new_or_changed_rows(history_df, "key", "version"), "key", "version"
    ) == [
        ("A", 1),
        ("A", 5),
        ("B", 2),
    ]
    assert collect_tuples(
        build_validity_ranges(history_df, "key", "version", ["v"]),
        "key",
        "valid_from",
        "valid_to",
    ) == [
        ("A", 1, 2),
        ("A", 3, 3),
        ("A", 5, 6),
        ("B", 2, 2),
    ]
