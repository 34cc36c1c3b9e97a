"""Tests that targets match iterative redistribution and samples match per-source Pareto ranking."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, repeat, sqrt, when, xxhash64

from halfwave.llm import lookups, mixing, queries
from halfwave.llm.columns import row_key, uniform_draw
from halfwave.llm.mixing import plan_mix, repeat_copies
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    split_words,
)
from tests.support import assert_rows_equal, read_records


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def compute_inclusion_probabilities(sizes, remainder):
    is_certain = np.zeros(len(sizes), bool)
    while True:
        probabilities = (
            sizes
            * (remainder - sizes[is_certain].sum())
            / np.square(sizes[~is_certain]).sum()
        )
        if probabilities[~is_certain].max() < 1:
            return np.where(is_certain, 1, probabilities)
        is_certain |= probabilities >= 1


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def assert_targets_are_met(rows):
    groups = group_by_source(rows)
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    for source, target in compute_redistributed_targets(sizes).items():
        group = groups[source]
        assert {row.source_size for row in group} == {sizes[source]}
        assert all(
            row.target == pytest.approx(target) and 0 <= row.copies <= 2
            for row in group
        )
        full_epochs = group[0].target // max(sizes[source], 1)
        assert sum(
            (full_epochs + row.chance) * row.size for row in group
        ) == pytest.approx(target)
        count_error = sum(
            row.copies - full_epochs - row.chance for row in group if row.size
        )
        assert abs(count_error) < max(Counter(group).values())
        size_error = abs(sum(row.copies * row.size for row in group) - target)
        assert (
            size_error
            <= max(row.size * n for row, n in Counter(group).items())
            * len(group) ** 0.5
            / 2
        )


def test_mix_handles_edge_case_rows_and_sources(spark):
    sources = ["Z", "a", "é", "\uffff", "😀", ""]
    rows = make_edge_case_rows()
    rows += [(200 + i, "w " * (i % 97 * 20), None, sources[i % 6]) for i in range(400)]
    rows.append((999, None, None, "wordless"))
    docs_df = documents(spark, rows, "size TARGET terms key draw weight copy")
    plan_df = queries.plan_training_mix(docs_df)
    result = plan_df.collect()
    expected_sizes = [(row[0], len(split_words(row[1])), "extra") for row in rows]
    assert_rows_equal(
        [(row.doc_id, row.size, row.terms) for row in result], expected_sizes
    )
    assert_targets_are_met(result)
    expected_copies = [
        (row.doc_id, copy) for row in result for copy in range(row.copies) if row.size
    ]
    assert_rows_equal(repeat_copies(plan_df).select("doc_id", "copy"), expected_copies)


def test_sample_selects_rows_with_lowest_pareto_rank(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BINS_PER_UNIT", 2)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(0)
    sizes = [math.ceil(rng.lognormvariate(3, 1.4)) for _ in range(900)]
    rows = [(i, "w " * size, None, "aab-"[i % 4]) for i, size in enumerate(sizes)]
    weight = when(col("source") != "-", sqrt("source_size"))
    plan_df = plan_mix(documents(spark, rows), weight, budget=0.7, seed=5)
    keys = {"u": row_key(), "rounding": xxhash64("source")}
    draws = {name: uniform_draw(lit(5), key) for name, key in keys.items()}
    groups = group_by_source(plan_df.withColumns(draws).collect())

    assert not any(row.copies for row in groups.pop("-"))
    assert any(row.chance == 1 for row in groups["a"])
    for group in groups.values():
        full_epochs, remainder = divmod(group[0].target, group[0].source_size)
        probabilities = compute_inclusion_probabilities(
            np.array([row.size for row in group]), remainder
        )
        assert [row.chance for row in group] == pytest.approx(probabilities)
        ranked = sorted(
            group, key=lambda row: row.u / (1 - row.u) * (1 / row.chance - 1)
        )
        is_sampled = np.arange(len(group)) < math.floor(
            probabilities.sum() + group[0].rounding
        )
        assert [row.copies for row in ranked] == list(full_epochs + is_sampled)


def test_sampling_frequencies_match_inclusion_probabilities(spark):
    """Sample many identical sources independently to simulate one source with many seeds."""
    sizes = np.ceil(np.random.default_rng(0).pareto(1.1, 40) * 5).astype(int)
    n_sources = 2000
    text = repeat(lit("w "), lit(sizes.tolist())[col("id") % 40])
    docs_df = spark.range(40 * n_sources).select(
        "id", text, floor(col("id") / 40).cast("string")
    )
    plan_df = plan_mix(docs_df.toDF("doc_id", "text", "source"), lit(1), budget=0.8)
    copies = (
        plan_df.orderBy("doc_id")
        .select("copies")
        .toArrow()[0]
        .to_numpy()
        .reshape(-1, 40)
    )

    probabilities = compute_inclusion_probabilities(sizes, 0.8 * sizes.sum())
    assert 1 in probabilities and set(copies.sum(axis=1)) == {
        probabilities.sum() // 1,
        probabilities.sum() // 1 + 1,
    }
    np.testing.assert_allclose(copies.mean(axis=0), probabilities, atol=0.04)
    assert copies.mean(axis=0) @ sizes == pytest.approx(0.8 * sizes.sum(), rel=0.02)


def test_source_mix_query_meets_targets_deterministically_without_python_udfs(
    spark, small_dir, configure
):
    mix_df = queries.source_mix(spark, small_dir)
    assert not any(
        operator in get_physical_plan(mix_df)
        for operator in ("Python", "Arrow", "hashpartitioning")
    )
    result = mix_df.collect()
    assert len(result) == len(read_records(small_dir, "documents"))
    assert all(row.taken == row.copies * row.size for row in result)
    assert_targets_are_met(result)
    configure("spark.sql.shuffle.partitions", "3")
    assert_rows_equal(queries.source_mix(spark, small_dir), result)
