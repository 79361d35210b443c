"""Test that each pipeline stage removes its injected defects and leaves clean documents unchanged."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from ledgerloom.llm.frames import staged
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    generate_prose,
    words,
    write_table,
)
from tests.support.tables import collect_sorted_tuples

LEAKED_BENCHMARK_TEXT = generate_prose(Random(1), 3)


@pytest.fixture
def side_tables(spark, tmp_path):
    write_table(
        tmp_path,
        "labels",
        [(n, int(n < 100)) for n in range(140)],
        "doc_id bigint, quality int",
    )
    return write_table(
        tmp_path,
        "benchmark",
        [(1, LEAKED_BENCHMARK_TEXT)],
        "item_id bigint, text string",
    )


def test_each_stage_produces_expected_output(spark, side_tables):
    rng = Random(0)
    clean = {n: generate_prose(rng, 12) for n in range(100)}
    # Deliberately low-quality documents that the classifier should reject.
    low_quality = {n: " | ".join(words(rng, 100)) for n in range(100, 140)}
    unique_line = generate_prose(rng, 12)
    injected = {
        201: f"{unique_line}\n{clean[1]}",
        202: f"{clean[2]} Lomi.",
        203: f"{generate_prose(rng, 9)} {LEAKED_BENCHMARK_TEXT}",
    }
    docs = documents(
        spark,
        [
            (n, text, "xx", f"source {n % 3}")
            for n, text in (clean | low_quality | injected).items()
        ],
    )

    after_line_dedup = clean | injected | {201: unique_line}
    after_near_dedup = {n: text for n, text in after_line_dedup.items() if n != 202}
    after_decontamination = clean | {201: unique_line}
    *filter_stages, (_, mix_stage) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), expected in zip(
        filter_stages,
        [clean | injected, after_line_dedup, after_near_dedup, after_decontamination],
        strict=True,
    ):
        input_docs = docs
        docs = staged(stage(spark, docs, side_tables), name)
        assert collect_sorted_tuples(docs, "doc_id", "text") == sorted(
            expected.items()
        ), name
        assert_columns_pass_through(docs, input_docs)

    word_counts = Counter()
    for source, text in collect_sorted_tuples(
        mix_stage(spark, docs, side_tables), "source", "text"
    ):
        word_counts[source] += len(text.split())
    assert word_counts.total() == pytest.approx(
        1.5 * len(" ".join(after_decontamination.values()).split()), rel=0.02
    )
    assert word_counts["source 2"] == pytest.approx(
        2 * word_counts["source 1"], rel=0.06
    )


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES]
)
def test_stage_output_is_subset_of_edge_case_input(spark, side_tables, stage):
    assert set(
        collect_sorted_tuples(
            stage(spark, documents(spark, EDGE_CASE_ROWS), side_tables),
            "doc_id",
            "text",
        )
    ) <= set(EDGE_CASE_ROWS)


def test_empty_corpus_passes_through_all_stages(spark, side_tables, tmp_path):
    write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    mixed_df = corpus_pipeline.run(spark, side_tables)
    assert (mixed_df.columns, mixed_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "copy_no"],
        0,
    )
