"""Test source mixing: targets against a reference allocation, rates against optimality conditions, and rounding."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from ledgerloom.llm.mixing import TOLERANCE, compute_document_stats, plan_mix
from ledgerloom.llm.queries import plan_standard_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    table,
)
from tests.support.tables import collect_sorted_tuples


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if weights[source] * budget_per_weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped
        }


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    counts = {
        "": 900,
        "B": 1500,
        "a": 500,
        "a10": 700,
        "a9": 1,
        "\uff5e": 400,
        "\U0001f600": 600,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w w\t" * math.ceil(rng.lognormvariate(3, 1)), None, source)
        for n, source in enumerate(sources)
    ]
    return documents(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            (-1, " ", None, "blank"),
            (-2, "long " * 100_000, None, ""),
        ],
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_standard_mix(compute_document_stats(docs))


@pytest.fixture(scope="module")
def by_source(docs, mix):
    rows = defaultdict(list)
    for row in mix.assign(compute_document_stats(docs)).collect():
        rows[row.source].append(row)
    return rows


def test_source_sizes_and_targets_match_reference(docs, by_source):
    sizes = Counter()
    for row in docs.select("source", "text").collect():
        sizes[row.source] += len((row.text or "").encode().split())
    assert sum(map(len, by_source.values())) == docs.count()
    assert {source: rows[0].source_size for source, rows in by_source.items()} == dict(
        sizes
    )
    assert {
        source: rows[0].target for source, rows in by_source.items()
    } == pytest.approx(compute_reference_targets(sizes))


def test_sampling_rates_are_exponential_in_size_and_meet_targets(by_source):
    num_tilted_sources = 0
    for rows in by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1.01 * TOLERANCE
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        num_tilted_sources += bool(tilts)
    assert num_tilted_sources >= 2


def test_copy_counts_are_rounded_rates_within_half_a_document_of_target(by_source):
    for rows in by_source.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        max_rounded_doc_size = max(
            (row.size for row in rows if 1e-6 < row.rate % 1), default=0
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max_rounded_doc_size / 2 + 1e-6
        )


def test_short_documents_offset_rounding_error_of_long_documents(spark):
    sizes = [*range(1, 41), 600, 700]
    rows = [
        (100 * source_idx + n, "w " * size, None, f"s{source_idx}")
        for source_idx in range(12)
        for n, size in enumerate(sizes)
    ]
    stats_df = compute_document_stats(documents(spark, [*rows, rows[5], rows[-1]]))
    weights_df = table(
        spark,
        [(f"s{source_idx}", 10.0 + source_idx) for source_idx in range(12)],
        "source string, weight double",
    )
    assignments = plan_mix(stats_df, weights_df, budget=0.7).assign(stats_df).collect()
    sampled_sizes = Counter()
    for row in assignments:
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
        sampled_sizes[row.source] += row.copies * row.size
    assert sampled_sizes == pytest.approx(
        {row.source: row.target for row in assignments}, abs=0.5
    )


@pytest.mark.usefixtures("as_if_large")
def test_mixed_corpus_matches_copy_counts_after_repartitioning_and_salting(
    docs, by_source
):
    repartitioned_df = docs.repartition(7)
    mixed_df = plan_standard_mix(compute_document_stats(repartitioned_df)).documents(
        repartitioned_df
    )
    expected = Counter(
        (row.doc_id, n + 1)
        for rows in by_source.values()
        for row in rows
        for n in range(row.copies)
    )
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "copy_no")) == expected
    assert_columns_pass_through(mixed_df.drop("copy_no"), docs)


def test_excludes_unweighted_sources_and_caps_copies_when_budget_is_infeasible(
    spark, docs
):
    stats_df = compute_document_stats(docs)
    weights_df = table(spark, [("a", 1.0), ("B", 0.0)], "source string, weight double")
    assignments_df = plan_mix(stats_df, weights_df, budget=5, max_copies=3).assign(
        stats_df
    )
    assert all(
        copies == (3 if source == "a" else 0)
        for source, copies in collect_sorted_tuples(assignments_df, "source", "copies")
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        plan_standard_mix(compute_document_stats(empty_df))
        .documents(empty_df)
        .isEmpty()
    )
