"""Test boosted trees and the quality classifier on held-out data."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.boosting import fit_forest
from ledgerloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.tables import read_rows, collect_sorted_tuples


def generate_low_quality_text(rng: Random) -> str:
    """Generate low-quality text: all caps, pipe-delimited like a menu, or a single repeated sentence."""
    tokens = words(rng, 60)
    return rng.choice(
        [
            "!! ".join(tokens).upper(),
            " | ".join(tokens),
            " ".join([generate_prose(rng, 1)] * 6),
        ]
    )


def labels(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, quality int"))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    docs = documents(
        spark,
        [
            *(
                (n, generate_prose(rng, 6) if n % 2 else generate_low_quality_text(rng))
                for n in range(400)
            ),
            *EDGE_CASE_ROWS,
        ],
    )
    edge_case_labels = [
        (1, 1),
        (2, None),
        (None, 1),
        (9004, 1),
        (9004, 0),
        *((unmatched_id, 0) for unmatched_id in range(1000, 9000)),
    ]
    return fit_quality_model(
        docs,
        labels(spark, [*((n, n % 2) for n in range(400)), *edge_case_labels]),
        max_examples=200,
    )


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).normal(size=(3000, 3))
    targets = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)
    forest = fit_forest(
        features[:2000], targets[:2000].astype(float), trees=20, depth=3
    )
    scores = forest.probabilities(features[2000:])
    assert np.mean((scores >= 0.5) == targets[2000:]) > 0.97

    features_df = table(spark, features[2000:].tolist(), "a double, b double, c double")
    assert [
        row[0] for row in features_df.select(forest.probability_column("abc")).collect()
    ] == pytest.approx(scores)


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(
        [text or "" for _, text in EDGE_CASE_ROWS]
        + ["a b a b\na b a b", generate_low_quality_text(Random(0))],
        pa.large_string(),
    )
    unbatched_features = np.concatenate(
        [extract_text_features(texts[n : n + 1]) for n in range(len(texts))]
    )
    assert np.array_equal(extract_text_features(texts), unbatched_features)
    assert not unbatched_features[0].any()


def test_drops_unseen_low_quality_text_and_keeps_prose(spark, model):
    rng = Random(1)
    docs = documents(
        spark,
        [
            (n, generate_prose(rng, 6) if n < 50 else generate_low_quality_text(rng))
            for n in range(100)
        ],
    )
    filtered_df = drop_low_quality(docs, model)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(n,) for n in range(50)]
    assert_columns_pass_through(filtered_df, docs)


def test_long_text_is_scored_in_full(spark, model):
    text = (
        generate_prose(Random(2), 100) + "!! ".join(words(Random(3), 200_000)).upper()
    )
    assert drop_low_quality(documents(spark, [(1, text)]), model).isEmpty()


def test_every_edge_case_row_gets_a_score(spark, model):
    scored = collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS).select(
            "doc_id", quality_score(model).alias("score")
        )
    )
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert dict(scored)[9001] == dict(scored)[9002]


def test_model_without_labels_drops_no_rows(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert drop_low_quality(documents(spark, EDGE_CASE_ROWS), model).count() == len(
        EDGE_CASE_ROWS
    )
    assert drop_low_quality(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored.items()
    )
    held_out = [
        label
        for label in read_rows(sample_dir, "labels")
        if scored[label["doc_id"]].held_out
    ]
    for quality, min_recall in ((0, 0.85), (1, 0.98)):
        is_correct = [
            scored[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall
