"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
from random import Random

import pytest

from ledgerloom.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from ledgerloom.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    sort_nulls_first,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.tables import collect_sorted_tuples

QUESTION = "Which of the 12 moons is closest to the grand planet Émile today?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    *[(9, QUESTION)] * 2,
    (3, "Same row"),
    (4, "ÀÉ"),
    (5, "?!"),
    (6, None),
    (None, "any id"),
]


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id bigint, text string"))


def tokenize(text):
    return [
        word.encode().lower()
        for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_contamination(text, items):
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngrams = {
            tuple(item_tokens[start : start + 10])
            for start in range(max(len(item_tokens) - 9, bool(item_tokens)))
        }
        ngram_size = min(len(item_tokens), 10)
        for start in range(len(doc_tokens)):
            if tuple(doc_tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(doc_tokens),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force_at_varying_offsets(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)
    texts = [
        " ".join([*words(rng, offset), QUESTION, *words(rng, offset % 3)])
        for offset in [0, *range(112, 132)]
    ]
    texts += [
        QUESTION.replace(" ", " ,\n_").replace("moons", "MOONS"),
        QUESTION.lower(),
        QUESTION[:44],
        "same",
        "ÀÉ",
    ]
    rows = [*enumerate(texts), (0, QUESTION), *EDGE_CASE_ROWS]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(result) == sort_nulls_first(
        (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in rows
    )


def test_splits_tokens_only_on_non_alphanumeric_ascii(spark):
    characters = [*map(chr, range(0x180)), "\u2028", "\u3000", "\U0001f600"]
    rows = [
        (ord(separator), f"{separator}same{separator * 2}row{separator}")
        for separator in characters
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(result) == sort_nulls_first(
        (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in rows
    )


def test_finds_contamination_at_end_of_long_document(spark):
    text = " ".join([*["same row"] * 20_000, *words(Random(0), 200_000), QUESTION])
    result = find_contamination(
        documents(spark, [(1, text)]), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(result) == [
        (1, *brute_force_contamination(text, BENCHMARK_ITEMS))
    ]


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(
        spark, [(1, f"  Quiz: {QUESTION.upper()}\nAnswer below."), *EDGE_CASE_ROWS]
    )
    filtered_docs, redacted_docs = (
        decontaminate(docs, benchmark(spark, BENCHMARK_ITEMS[:1]))
        for decontaminate in (drop_contaminated, cut_contaminated_spans)
    )
    assert collect_sorted_tuples(filtered_docs, "doc_id", "text") == sort_nulls_first(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_tuples(redacted_docs, "doc_id", "text") == sort_nulls_first(
        [(1, "  Quiz: Answer below."), *EDGE_CASE_ROWS]
    )
    assert_columns_pass_through(filtered_docs, docs)
    assert_columns_pass_through(redacted_docs, docs)


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert collect_sorted_tuples(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, [], [])]
