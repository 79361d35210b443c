"""Language identification with a byte-level bidirectional recurrent network.

The network classifies every byte of a text, and document probabilities are mean-pooled over its bytes.
Only training uses a sample. Inference needs no shuffle, and each task processes texts of any length
in fixed-size chunks.

Null texts and texts without letters are labelled ``und`` with score 0, as is every text if the training set
was empty. Ties go to the first language in code point order. Duplicate rows each get a result, and empty
input produces empty output. Other columns are ignored regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import gru
from ledgerloom.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    run_start_mask,
    iter_text_slices,
    utf8_bytes,
)
from ledgerloom.llm.frames import uniform
from ledgerloom.llm.text import null_to_empty
from ledgerloom.operators.joins import broadcast_if_small

UNDETERMINED = "und"
INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: gru.Weights

    def pooled(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return probabilities averaged over each text's bytes, with shape (texts, languages)."""
        data, sizes = utf8_bytes(pc.ascii_lower(texts))
        sequences, sequence_counts = gru.build_padded_sequences(data, sizes)
        sequence_sums = np.concatenate(
            [batch.sum(axis=0).T for batch in self._probabilities(sequences)],
            dtype=np.float64,
        )
        sums = np.add.reduceat(sequence_sums, counts_to_offsets(sequence_counts)[:-1])
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def spans(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        data, sizes = utf8_bytes(pc.ascii_lower(texts))
        sequences, _ = gru.build_padded_sequences(data, sizes)
        labels = np.concatenate(
            [batch.argmax(axis=1).T for batch in self._probabilities(sequences)]
        )[sequences.T != gru.PAD]
        text_ids = counts_to_segment_ids(sizes)
        starts = np.flatnonzero(run_start_mask(labels) | run_start_mask(text_ids))
        ends = starts + np.diff(starts, append=len(labels))
        text_offsets = counts_to_offsets(sizes)[text_ids[starts]]
        runs = [
            pa.array(self.languages).take(labels[starts]),
            starts - text_offsets,
            ends - text_offsets,
        ]
        runs = pa.StructArray.from_arrays(runs, ["lang", "start", "end"])
        return to_list_array(runs, np.bincount(text_ids[starts], minlength=len(texts)))

    def _probabilities(self, sequences: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, sequences.shape[1], INFERENCE_BATCH_SIZE):
            yield gru.predict_position_probabilities(
                self.weights, sequences[:, start : start + INFERENCE_BATCH_SIZE]
            )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8192,
    excerpt_chars: int = 512,
    hidden_size: int = 8,
    steps: int = 300,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Args:
        max_examples: maximum number of training documents. They are sampled by text hash, roughly balanced
            across languages. Duplicate texts count as one document.
        excerpt_chars: maximum number of characters to use per document, starting at a random offset.
        hidden_size: hidden state size per direction. Increase it, along with ``steps``, for dozens of languages.
    """
    labelled = docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    frequencies = broadcast_if_small(
        labelled.groupBy("lang").agg(
            F.count_distinct(F.xxhash64("text")).alias("count")
        )
    )
    start = F.floor(
        uniform(F.lit("place"), "text")
        * F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    # With a limit alone, every task would send its own top rows, so first downsample to about twice the limit.
    quota = 2 * max_examples / max(frequencies.count(), 1)
    examples = (
        labelled.join(frequencies, "lang")
        .withColumn("turn", uniform("text") * F.col("count"))
        .filter(F.col("turn") < quota)
        .select(
            "turn",
            "lang",
            F.substring("text", start + 1, excerpt_chars).alias("excerpt"),
        )
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(max_examples)
        .collect()
    )
    examples = sorted({(example.lang, example.excerpt) for example in examples})
    if not examples:
        return LanguageModel(
            (UNDETERMINED,), gru.init_weights(1, hidden_size, np.random.default_rng(0))
        )

    labels, excerpts = zip(*examples)
    languages = tuple(sorted(set(labels)))
    sequences, sequence_counts = gru.build_padded_sequences(
        *utf8_bytes(pc.ascii_lower(pa.array(excerpts, pa.large_string())))
    )
    classes = np.repeat([languages.index(label) for label in labels], sequence_counts)
    return LanguageModel(
        languages, gru.train(sequences, classes, len(languages), hidden_size, steps)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, its ``score`` and all ``probabilities``."""

    @F.arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            [model.pooled(chunk) for chunk in iter_text_slices(texts)]
        )
        return to_list_array(
            probabilities.ravel(), np.full(len(probabilities), len(model.languages))
        )

    languages = F.lit(list(model.languages))
    top_score = F.array_max("pooled")
    top_language = F.element_at(
        languages, F.array_position("pooled", top_score).cast("int")
    )
    language = F.when(_has_letter(), top_language).otherwise(UNDETERMINED)
    return docs.select(
        "doc_id", "text", predict_probabilities("text").alias("pooled")
    ).select(
        "doc_id",
        language.alias("lang_pred"),
        F.when(language != UNDETERMINED, top_score).otherwise(0.0).alias("score"),
        F.map_from_arrays(languages, "pooled").alias("probabilities"),
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Segment mixed-language texts, returning ``doc_id`` and ``spans`` (lang, start, end) covering all UTF-8 bytes."""

    @F.arrow_udf("array<struct<lang string, start bigint, end bigint>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.spans(chunk) for chunk in iter_text_slices(texts)]
        )

    return docs.select("doc_id", predict_spans("text").alias("spans"))


def _has_letter() -> Column:
    return null_to_empty("text").rlike(r"\p{L}")
