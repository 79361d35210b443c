"""Test top-k search against brute-force scoring of every row for every query."""

import math
from random import Random

import pytest

from ledgerloom.llm import queries, top_k
from tests.llm.corpus import table, with_conflicting_columns, write_table
from tests.support.tables import collect_sorted_tuples


def run_top_k(spark, rows, query_rows, k, **options):
    vectors_df = with_conflicting_columns(
        table(spark, rows, "vec_id bigint, vector array<bigint>")
    )
    queries_df = with_conflicting_columns(
        table(spark, query_rows, "query_id bigint, vector array<bigint>")
    )
    return collect_sorted_tuples(top_k.top_k(vectors_df, queries_df, k, **options))


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in sorted(query_rows):
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("parts", "head", "spread"), [(2, 64, 100), (3, 1, 2), (2, 1, 2**28)]
)
def test_results_match_brute_force_across_blocks(
    spark, monkeypatch, parts, head, spread
):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 100)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 25)
    rng = Random(0)
    vectors = [[rng.randint(-spread, spread) for _ in range(7)] for _ in range(250)]
    vectors += [vectors[0]] * 120 + [[0] * 7, [], [spread], [-spread] * 9] * 7
    rows = list(enumerate(vectors, start=-10))
    assert run_top_k(spark, rows, rows[::7], 5, parts=parts, head=head) == list(
        brute_force_top_k(rows, rows[::7], 5)
    )


def test_ties_at_score_threshold_are_not_collected(spark, calls_to):
    phase_calls = calls_to(top_k._ScoreLists, "ask_all")
    assert run_top_k(spark, [(n, [n, -n]) for n in range(3000)], [(1, [0, 0])], 2) == [
        (1, 1, 0, 0),
        (1, 2, 2, 0),
    ]
    _, candidates_df = phase_calls[-1]
    assert candidates_df.count() == 4


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1]),
        (2, [-3]),
        (2, [-3]),
        (2, [-9]),
        (3, None),
        (4, [1, None]),
        (None, [7]),
        (5, [2**63 - 1]),
    ]
    assert run_top_k(spark, rows, [(1, [2]), (1, [2]), (3, None)], 5) == [
        (1, 1, 5, 2**61),
        (1, 2, 2, -6),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1])]], ids=["no rows", "only the query"])
def test_no_candidates(spark, rows):
    assert run_top_k(spark, rows, rows, 5) == []


def test_floors_embeddings_and_excludes_invalid_ones(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [math.nan]),
        (3, [-math.inf]),
        (4, [None]),
        (50, None),
        (100, [math.inf]),
    ]
    data_dir = write_table(
        tmp_path, "embeddings", rows, "vec_id bigint, embedding array<float>"
    )
    assert collect_sorted_tuples(queries.exact_top_k(spark, data_dir)) == [
        (0, 1, 1, -256)
    ]
