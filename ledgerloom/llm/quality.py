"""Text quality classification using gradient-boosted trees over document-level features.

The features use no word lists, so one model works for every language. Scoring needs no shuffle: each task
extracts features from its texts and evaluates the flattened trees on them in batches.

Null text is scored as an empty string, whose features are all 0. Duplicate rows are each scored, and empty
input gives empty output. The threshold is inclusive. Long texts are not truncated, and other columns pass
through regardless of their names.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    counts_to_segment_ids,
    run_start_mask,
    split_words,
    iter_text_slices,
    utf8_bytes,
)
from ledgerloom.llm.boosting import Forest, fit_forest
from ledgerloom.llm.frames import bounded_sample

QUALITY_THRESHOLD = 0.5

# The fraction of a text's bytes in each group is a feature. Unlisted bytes form one additional group.
BYTE_GROUPS = {
    "lower case or beyond ASCII": string.ascii_lowercase.encode()
    + bytes(range(0x80, 0x100)),
    "upper case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "line end": b"\n",
    "full stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "quote or bracket": b"\"'()-",
    "markup": b"<>[]{}|/\\=_",
    "symbol": b"#$%&*+@^`~",
}


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> Forest:
    """Train a quality classifier on the documents that appear in ``labels`` (doc_id, quality 0 or 1).

    Null labels and labels without a matching document are ignored; multiple labels for a document are averaged.
    With no training examples, the model scores every text 0.5.

    Args:
        max_examples: maximum number of training documents, sampled by a hash of their id. This bounds both
            the broadcast labels and the feature rows collected to the driver.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = bounded_sample(doc_labels, max_examples, ["doc_id"])

    @F.arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for batch in iter_text_slices(texts)
                for row in extract_text_features(batch)
            ],
            pa.binary(),
        )

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", extract_packed_features("text").alias("statistics")
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
    )
    examples = sorted(examples.collect())
    feature_matrix = np.array(
        [np.frombuffer(example.statistics) for example in examples]
    )
    return fit_forest(
        feature_matrix,
        np.array([example.quality for example in examples]),
        feature_share=0.3,
    )


def quality_score(model: Forest, text: Column | str = "text") -> Column:
    """Return the predicted probability, from 0 to 1, that the text is high quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(model.probabilities(extract_text_features(batch)))
                for batch in iter_text_slices(texts)
            ]
        )

    return score(text)


def drop_low_quality(
    docs: DataFrame, model: Forest, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(quality_score(model) >= min_score)


def extract_text_features(texts: pa.LargeStringArray) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    return np.column_stack(
        [
            *_extract_byte_features(texts),
            *_extract_word_features(texts),
            *_extract_line_features(texts),
        ]
    )


def _extract_byte_features(texts: pa.LargeStringArray) -> list[np.ndarray]:
    byte_to_group = np.zeros(256, np.uint8)
    for group_id, group_bytes in enumerate(BYTE_GROUPS.values(), start=1):
        byte_to_group[list(group_bytes)] = group_id
    data, sizes = utf8_bytes(texts)
    n_groups = len(BYTE_GROUPS) + 1
    bin_ids = np.repeat(np.arange(len(texts)) * n_groups, sizes) + byte_to_group.take(
        data
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * n_groups).reshape(-1, n_groups)
    return [np.log1p(sizes), *(counts.T / np.maximum(sizes, 1))]


def _extract_word_features(texts: pa.LargeStringArray) -> list[np.ndarray]:
    word_ids, counts, vocabulary = split_words(pc.ascii_lower(texts))
    segment_ids = counts_to_segment_ids(counts)
    lengths = pc.binary_length(vocabulary).to_numpy()[word_ids]
    is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)[word_ids]
    is_same_text = segment_ids[1:] == segment_ids[:-1]
    bigram_ids = np.unique(
        (word_ids[:-1] * len(vocabulary) + word_ids[1:])[is_same_text],
        return_inverse=True,
    )[1]
    return [
        np.log1p(counts),
        *(
            _compute_segment_means(values, segment_ids, counts)
            for values in (lengths, lengths == 1, lengths > 14, is_alpha)
        ),
        _compute_segment_means(is_alpha & (lengths <= 3), segment_ids, counts),
        *_compute_repetition_ratios(word_ids, segment_ids, counts),
        *_compute_repetition_ratios(bigram_ids, segment_ids[1:][is_same_text], counts),
    ]


def _extract_line_features(texts: pa.LargeStringArray) -> list[np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    is_non_empty = pc.greater(pc.binary_length(lines), 0)
    lines = lines.filter(is_non_empty)
    segment_ids = lines_per_text.value_parent_indices().filter(is_non_empty).to_numpy()
    counts = np.bincount(segment_ids, minlength=len(texts))
    data, lengths = utf8_bytes(lines)
    ends_sentence = np.isin(data[np.cumsum(lengths) - 1], list(b'.?"'))
    return [
        *(
            _compute_segment_means(values, segment_ids, counts)
            for values in (lengths, lengths < 30, ends_sentence)
        ),
        *_compute_repetition_ratios(
            lines.dictionary_encode().indices.to_numpy(), segment_ids, counts
        ),
    ]


def _compute_segment_means(
    values: np.ndarray, segment_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.bincount(segment_ids, values, len(counts)) / np.maximum(counts, 1)


def _compute_repetition_ratios(
    item_ids: np.ndarray, segment_ids: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return, per text, the fraction of items that repeat an earlier item and the fraction that repeat the most frequent."""
    keys = np.sort(segment_ids.astype(np.int64) << 32 | item_ids)
    run_starts = np.flatnonzero(run_start_mask(keys))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    run_segment_ids = keys[run_starts] >> 32
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, run_segment_ids, repeats)
    return [
        _compute_segment_means(repeats, run_segment_ids, counts),
        max_repeats / np.maximum(counts, 1),
    ]
