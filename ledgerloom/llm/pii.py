"""PII detection and redaction using regex candidates, gradient-boosted trees and per-kind thresholds.

The trees are evaluated as a Spark expression, so detection needs no Python on the executors, and only candidates
are shuffled. Base spans, which pass strict format validation, are always kept. The model adds candidates that
meet the threshold for their kind, unless a selected span already contains them.

Null or empty texts have no spans and are left unchanged. Every row gets a result, including duplicates and rows
with a null id, and empty input gives empty output. For spans with identical offsets, a base span takes precedence,
then the higher score. Long texts are not truncated, and other columns pass through regardless of their names.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.boosting import Forest, fit_forest
from ledgerloom.llm.frames import (
    bounded_sample,
    pack_documents,
    row_key,
    staged,
    unpack_documents,
)
from ledgerloom.llm.pii_candidates import KINDS, features, generate_candidates
from ledgerloom.llm.spans import collect_spans, mask_spans, spans_or_empty


@dataclass(frozen=True)
class PiiModel:
    forest: Forest
    thresholds: Mapping[str, float]


def fit_pii_model(
    annotated_df: DataFrame,
    false_negative_cost: float = 2.0,
    max_examples: int = 50_000,
) -> PiiModel:
    """Train a PII model on texts annotated with ground-truth ``spans``.

    A candidate is labelled positive if it exactly matches an annotated span. Two thirds of the texts are used
    to train the trees; the remaining third is held out to calibrate one threshold per kind.

    Args:
        false_negative_cost: cost of a missed span relative to an unnecessary redaction.
        max_examples: maximum number of candidates to collect for training and calibration, sampled by hash.
    """
    texts = annotated_df.select(F.xxhash64("text").alias("key"), "text", "spans")
    ground_truth = texts.select(
        "key", F.inline("spans"), F.lit(1).alias("label")
    ).distinct()
    join_keys = ["key", "kind", "start", "end"]
    kind_id_col = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    examples = bounded_sample(
        generate_candidates(texts).join(ground_truth, join_keys, "left"),
        max_examples,
        join_keys,
    )
    examples = examples.select(
        F.pmod("key", 3), kind_id_col, F.zeroifnull("label"), *features()
    )
    dataset = np.array(examples.collect(), np.float64).reshape(
        -1, len(examples.columns)
    )
    (folds, kind_ids, labels), feature_matrix = dataset[:, :3].T, dataset[:, 3:]

    forest = fit_forest(
        feature_matrix[folds > 0], labels[folds > 0], trees=40, depth=5, rate=0.4
    )
    scores = forest.probabilities(feature_matrix)
    thresholds = {}
    for kind_id, kind in enumerate(KINDS, start=1):
        holdout_mask = (folds == 0) & (kind_ids == kind_id)
        thresholds[kind] = find_min_cost_threshold(
            scores[holdout_mask], labels[holdout_mask], false_negative_cost
        )
    return PiiModel(forest, thresholds)


def find_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the median of the thresholds with the lowest misclassification cost (just over 0.5 for empty input)."""
    thresholds = np.linspace(0.005, 0.995, 100)
    predictions = scores >= thresholds[:, None]
    costs = false_negative_cost * (~predictions @ labels) + predictions @ (1 - labels)
    best_thresholds = thresholds[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id``, ``base_spans`` and all ``spans`` per row. Spans are sorted by start, then ``KINDS`` order."""
    return _add_pii_spans(docs, model).select(
        "key.doc_id",
        spans_or_empty("base_spans").alias("base_spans"),
        spans_or_empty("spans").alias("spans"),
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, marker: str = "[REDACTED]"
) -> DataFrame:
    """Return all rows with each contiguous range of PII replaced by ``marker``."""
    return unpack_documents(
        _add_pii_spans(docs, model),
        mask_spans(F.col("doc.text"), F.col("spans"), marker),
    )


def _add_pii_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    threshold = F.map_from_arrays(
        F.lit(list(model.thresholds)), F.lit(list(model.thresholds.values()))
    )[F.col("kind")]
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("is_base"), F.desc("score"), "kind"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        generate_candidates(docs.select(row_key(), "text"))
        .withColumn(
            "score",
            F.explode(F.array(model.forest.probability_column(list(features())))),
        )
        .filter(F.col("is_base") | (F.col("score") >= threshold))
        .withColumn("reach", F.zeroifnull(max_prev_end))
        .filter(F.col("is_base") | (F.col("end") > F.col("reach")))
        .groupBy("key")
        .agg(
            collect_spans(KINDS, only=F.col("is_base")).alias("base_spans"),
            collect_spans(KINDS).alias("spans"),
        )
    )
    return pack_documents(docs).join(staged(spans, "personal-data"), "key", "left")
