"""Test full and incremental line deduplication against an in-memory reference implementation."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    sort_nulls_first,
    table,
)
from tests.support.tables import collect_sorted_tuples

LINES = [
    *(
        "Shared by most",
        " \tshared BY most\r",
        " shared by most",
        "nine char",
        "ten chars!",
        "",
    ),
    *(
        "École normale",
        "école normale",
        "\U0001f600" * 9,
        "\U0001f600" * 10,
        "a row without any id at all",
    ),
    *(f"line number {n}" for n in range(60)),
]


def generate_random_rows(count):
    rng = Random(0)
    return [
        (n - 5, "\n".join(rng.choices(LINES, [30, *[1] * 70], k=rng.randint(1, 6))))
        for n in range(count)
    ]


def brute_force_line_dedup(rows):
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


@pytest.mark.parametrize("batches", [1, 4])
def test_keeps_each_line_in_document_with_smallest_id(spark, batches):
    rows = [
        *reversed(generate_random_rows(150)),
        *EDGE_CASE_ROWS,
        (2**62, "huge ids differ"),
        (2**62 + 1, "huge ids differ"),
    ]
    docs = documents(spark, rows)
    result = dedup_lines(docs, batches=batches)
    assert collect_sorted_tuples(result.report) == sort_nulls_first(
        brute_force_line_dedup(rows)
    )
    assert collect_sorted_tuples(
        result.documents, "doc_id", "text"
    ) == collect_sorted_tuples(result.report, "doc_id", "text")
    assert_columns_pass_through(result.documents, docs)


def test_very_long_texts(spark):
    rows = [
        (step, "\n".join(f"line number {n}" for n in range(0, 150_000, step)))
        for step in (2, 3)
    ]
    assert collect_sorted_tuples(
        dedup_lines(documents(spark, rows), batches=2).report
    ) == sort_nulls_first(brute_force_line_dedup(rows))


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).documents.isEmpty()


def test_incremental_dedup_handles_restarts_replays_and_compaction(spark, output):
    rows = generate_random_rows(70)
    actual = []
    levels = []
    batches = [documents(spark, rows[start : start + 10]) for start in range(0, 70, 10)]
    for batch_no, batch in enumerate(batches):
        index = LineIndex(spark, output, buckets=2 + batch_no, fanout=2)
        actual += collect_sorted_tuples(index.dedup_batch(batch, batch_no).report)
        levels.append([run.level for run in index.runs])
    assert actual == sort_nulls_first(brute_force_line_dedup(rows))
    assert levels == [[0], [1], [1, 0], [2], [2, 0], [2, 1], [2, 1, 0]]
    assert (
        collect_sorted_tuples(index.dedup_batch(batches[1], 1).report) == actual[10:20]
    )

    files = list(Path(output, index.runs[0].folder).glob("*.parquet"))
    assert len(files) == 2
    assert all(
        hashes == sorted(hashes)
        for hashes in (pq.read_table(file)["line_hash"].to_pylist() for file in files)
    )
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if catalog_table.name.startswith("line_run")
    ]


def test_sort_merge_join_does_not_shuffle_stored_runs(spark, output, calls_to, capsys):
    index = LineIndex(spark, output, fanout=4)
    write_calls = calls_to(LineIndex, "_write")
    for batch_no in range(3):
        index.admit(
            table(
                spark,
                [(bytes([batch_no]), batch_no)],
                "line_hash binary, doc_id bigint",
            ),
            batch_no,
        )
    (_, new_lines_df, _), _ = write_calls[-1]
    new_lines_df.explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"SortMergeJoin .* LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert plan.count("Exchange") <= 2
