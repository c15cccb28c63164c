"""Test source mixing against hand-computed targets and sampling rates found by bisection."""

import math
import random
from collections import Counter

import pytest

from martwright.llm.mixing import mix_sources, plan_mix
from martwright.llm.queries import source_mix, assign_source_weights
from tests.comparing import assert_same_rows, rows
from tests.llm.building import DOCS_SCHEMA, INTERNAL_COLUMN_NAMES, with_clashing_columns

SOURCED = f"{DOCS_SCHEMA}, source string"
WEIGHTS = "source string, weight double"


def make_corpus(sizes_by_source):
    size_source_pairs = [
        (size, source) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (id_, "w\t" * size, source)
        for id_, (size, source) in enumerate(size_source_pairs)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(frame, at_any_scale):
    rng = random.Random(1)
    sizes = {
        "B": [10] * 5,
        "a": [1, 2, 97],
        "b": [rng.randrange(40) for _ in range(100)],
        "z": [0, 0],
        "é": [1] * 20 + [430],
        None: [7] * 200,
    }
    docs_df = frame(SOURCED, make_corpus(sizes))
    weights_df = assign_source_weights(docs_df)
    assert dict(rows(weights_df)) == {"B": 5, "a": 2, "b": 1, "z": 5, "é": 2, None: 1}
    uncapped_target = (sum(map(sum, sizes.values())) - 150 - 300 - 1_350) / 2
    targets = {
        "B": 150,
        "a": 300,
        "b": uncapped_target,
        "z": 0,
        "é": 1_350,
        None: uncapped_target,
    }
    sampled_words = Counter()
    for _, source, size, source_size, target, num_words, copies in rows(
        plan_mix(docs_df, weights_df)
    ):
        assert (source_size, target) == (
            sum(sizes[source]),
            pytest.approx(targets[source]),
        )
        assert num_words == size * copies and 0 <= copies <= 3
        sampled_words[source] += num_words
    assert all(
        abs(sampled_words[name] - targets[name]) <= max(sizes[name]) / 2
        for name in sizes
    )


def test_short_documents_fill_remaining_word_budget(frame):
    sizes = [round(1.15**power) for power in range(60)]
    targets = {
        f"times {factor}": factor * sum(sizes)
        for factor in (0.3, 0.6, 0.9, 1.2, 1.7, 2.3)
    }
    docs_df = frame(SOURCED, make_corpus(dict.fromkeys(targets, sizes)))
    plan_df = plan_mix(docs_df, frame(WEIGHTS, targets.items()), sum(targets.values()))
    assert dict(rows(plan_df.groupBy("source").sum("taken"))) == pytest.approx(
        targets, rel=0.001
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_corpus_meets_targets(spark, data_dir, record_property, scale):
    totals_df = (
        source_mix(spark, f"{data_dir}/{scale}")
        .groupBy("source", "target")
        .sum("taken")
    )
    max_relative_error = max(
        abs(sampled_words / target - 1) for _, target, sampled_words in rows(totals_df)
    )
    record_property("worst_miss", max_relative_error)
    assert max_relative_error < 0.005


def reference_sampling_rates(counts_by_size, target_words):
    def compute_rates(tilt):
        return {size: min(3, math.exp(min(tilt * size, 9))) for size in counts_by_size}

    low, high = -9.0, 9.0
    for _ in range(80):
        mid = (low + high) / 2
        expected_words = sum(
            rate * size * counts_by_size[size]
            for size, rate in compute_rates(mid).items()
        )
        low, high = (mid, high) if expected_words < target_words else (low, mid)
    return compute_rates(low)


def test_copy_counts_match_tilted_rates_regardless_of_partitioning(frame):
    counts_by_size = {1: 600, 5: 600, 20: 600, 400: 2}
    sizes = list(Counter(counts_by_size).elements())
    targets = {
        f"times {factor}": factor * sum(sizes) for factor in (0.02, 0.5, 1.7, 2.98)
    }
    docs_df = frame(SOURCED, make_corpus(dict.fromkeys(targets, sizes)))
    weights_df = frame(WEIGHTS, targets.items())
    plan = rows(plan_mix(docs_df, weights_df, total_words=sum(targets.values())))
    for source, target in targets.items():
        source_plan = [(row[2], row[-1]) for row in plan if row[1] == source]
        assert abs(sum(size * copies for size, copies in source_plan) - target) <= 200
        for doc_size, rate in list(
            reference_sampling_rates(counts_by_size, target).items()
        )[:3]:
            copies = [copies for size, copies in source_plan if size == doc_size]
            assert set(copies) <= {math.floor(rate), math.ceil(rate)}
            assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.07)
    assert_same_rows(
        plan_mix(docs_df.repartition(5), weights_df, sum(targets.values())), plan
    )


def test_mix_upsamples_rows_and_handles_edge_cases(frame):
    docs = [
        *[(1, "a b", "x")] * 2,
        (None, "c d", "x"),
        (2, None, "x"),
        (3, "w " * 50_000, "unweighted"),
        (1, "a b", None),
    ]
    weights_df = frame(
        WEIGHTS, [("x", 6.0), (None, 1.0), ("absent", 9.0), ("unweighted", None)]
    )
    mixed_df = mix_sources(
        with_clashing_columns(frame(SOURCED, docs)), weights_df, total_words=14
    )
    expected = [*((doc, copy) for doc in docs[:3] for copy in (1, 2)), (docs[-1], 1)]
    assert_same_rows(
        mixed_df, [(*doc, *INTERNAL_COLUMN_NAMES, copy) for doc, copy in expected]
    )
