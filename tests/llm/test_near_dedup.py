"""Test SuperMinHash against a reference implementation, and near-duplicate groups against an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from ledgerloom.llm import frames, near_dedup
from ledgerloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgerloom.llm.superminhash import ShingleSets, compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    sort_nulls_first,
    words,
)
from tests.support.tables import collect_sorted_tuples


def splitmix64(state):
    while True:
        value = state = (state + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        yield value ^ value >> 31


def compute_reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature without early stopping, permuting all slots for every element."""
    signature = [2**64 - 1] * num_slots
    for element in elements:
        order = list(range(num_slots))
        for rank, random_bits in zip(range(num_slots), splitmix64(element)):
            swap_idx = rank + ((random_bits >> 40) * (num_slots - rank) >> 24)
            order[rank], order[swap_idx] = order[swap_idx], order[rank]
            signature[order[rank]] = min(
                signature[order[rank]], rank << 40 | random_bits % 2**40
            )
    return signature


def brute_force_near_dedup(rows):
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    groups = [{n} for n in range(len(rows))]
    for (n, left), (m, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            left
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
            and groups[n] is not groups[m]
        ):
            merged = groups[n] | groups[m]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    return sort_nulls_first(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.getrandbits(40)}"
    return tokens


def numbered(texts):
    return list(
        enumerate(" ".join(text) for text in Random(0).sample(texts, len(texts)))
    )


def test_early_stopping_does_not_affect_signatures():
    sizes = np.array([0, 1, 2, 7, 40, 400, 3])
    elements = np.random.default_rng(0).integers(2**63, size=sizes.sum())
    expected = [
        compute_reference_signature(shingles.tolist(), 24)
        for shingles in np.split(elements, sizes.cumsum()[:-1])
    ]
    assert compute_signatures(ShingleSets(elements, sizes), 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**63, size=(1000, 40))
    pairs = np.hstack([unions[:, :30], unions[:, 10:]])
    signatures = compute_signatures(ShingleSets(pairs.ravel(), np.full(2000, 30)), 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=12, rows=1)],
    ids=["default", "crowded buckets"],
)
def test_groups_match_brute_force(spark, similarity):
    rng = Random(0)
    base_text = words(rng, 140)
    passage = words(rng, 60)
    chain = [words(rng, 100)]
    boundary_text = words(rng, 44)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(2, 4)) for _ in range(300)]
        + chain
        + [chain[5]] * 30
    )
    texts += [passage + words(rng, rng.randint(4, 30)) for _ in range(150)]
    texts += [boundary_text, boundary_text[:34], boundary_text[11:]]
    texts += [
        ["Short", "ONE"],
        ["short\t\none"],
        ["short"],
        ["À"],
        ["à"],
        ["x"] * 5,
        ["x"] * 9,
    ]
    rows = [*numbered(texts), *EDGE_CASE_ROWS, (9900, "A row without any id at all")]
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), similarity)
    ) == brute_force_near_dedup(rows)


def test_compares_long_texts_in_full_and_keeps_one_row_per_group(spark):
    rng = Random(0)
    long_text = words(rng, 200_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[:100_000] + words(rng, 100_000),
    ]
    docs = documents(spark, [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS])
    deduped_df = drop_near_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        None,
        0,
        2,
        9001,
        9002,
        9003,
        9004,
        9005,
        9005,
    ]
    assert_columns_pass_through(deduped_df, docs)


def test_saturated_bitmask_filter_does_not_lose_or_duplicate_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_WORDS", 1)
    rng = Random(0)
    texts = [words(rng, 100) for _ in range(80)]
    rows = numbered(texts + [apply_random_edits(rng, text, 1) for text in texts[:40]])
    deduped_df = drop_near_duplicates(documents(spark, rows + rows[:10]))
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (doc_id,) for doc_id, _, _, is_kept in brute_force_near_dedup(rows) if is_kept
    ]


def test_large_clusters_and_shared_passages_need_few_comparisons(spark, calls_to):
    rng = Random(0)
    base_a, passage = words(rng, 300), words(rng, 100)
    base_b = base_a[:245] + words(rng, 55)
    texts = [
        apply_random_edits(rng, base_text, 1)
        for base_text in (base_a, base_b)
        for _ in range(1000)
    ]
    texts += [passage + words(rng, 25) for _ in range(1000)]
    verify_calls = calls_to(near_dedup, "_verified")
    assert (
        find_near_duplicate_groups(documents(spark, numbered(texts)))
        .filter("kept")
        .count()
        == 1002
    )
    assert sum(pairs.count() for (pairs, *_), _ in verify_calls) < 6 * len(texts)


def test_cluster_just_below_threshold_avoids_all_pairs_comparison(spark, calls_to):
    rng = Random(0)
    verify_calls = calls_to(near_dedup, "_verified")
    base_text = words(rng, 200)
    rows = numbered([apply_random_edits(rng, base_text, 5) for _ in range(600)])
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows))
    ) == brute_force_near_dedup(rows)
    assert sum(pairs.count() for (pairs, *_), _ in verify_calls) < 20 * len(rows)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
