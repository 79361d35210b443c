"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

Vector components are split round-robin into ``parts``, so each score is a sum of partial scores. A task processes
one part of one row block against one query block, producing a local score list for each query.

1. Fetch each list's top entries and score them exactly. Each query's k-th best score is its threshold (``bar``).
2. Send the threshold to all lists and fetch the entries scoring at least ``bar / parts``. A row below this
   cutoff in every part cannot reach the threshold.
3. Look up the missing partial scores of those candidates and rank the exact sums.

Queries are partitioned into blocks like the rows and are never broadcast, so their number is not limited.

Rows with a null id, vector or component are dropped. Duplicate ids keep the greatest vector. Shorter vectors are
zero-padded, and partial scores are clamped to a magnitude of ``2**62 / parts``. Ties go to the smaller id. A query
with no candidates returns no rows, so an empty table gives an empty result. Other columns are ignored.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import counts_to_segment_ids
from ledgerloom.llm.frames import staged
from ledgerloom.operators.ordering import top_n_per_group

# Approximate maximum dimensions of a task's score matrix (32 MB).
BLOCK_QUERIES = 512
BLOCK_ROWS = 8192

_LIST = ["query_block", "block", "part"]
_EXCLUDED = np.iinfo(np.int64).min


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or not finite."""
    embedding = F.transform(embedding, lambda x: x.cast("double"))
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(embedding, lambda x: F.floor(x * scale)))


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, parts: int = 2, head: int = 64
) -> DataFrame:
    """Return each query's top ``k`` matches as ``(query_id, rank, vec_id, score)``, excluding its own id.

    Args:
        vectors: ``vec_id`` and ``vector``, an array of integers.
        queries: ``query_id`` and ``vector``.
        head: number of top entries per part used to compute the threshold. Larger values tighten the threshold
            without changing the result.
    """
    # Identical vectors tie, so only their k smallest ids can qualify. Keep one extra in case one is the query's id.
    rows = top_n_per_group(
        _deduplicate_vectors(vectors, "vec_id"),
        k + 1,
        "copy_no",
        ["vector"],
        ["vec_id"],
    ).drop("copy_no")
    score_lists = _ScoreLists.of(
        staged(rows, "vectors"),
        staged(_deduplicate_vectors(queries, "query_id"), "queries"),
        parts,
    )

    top_entries = score_lists.ask_all(
        partial(
            _find_local_top_scores, depth=max(k, math.ceil(head / score_lists.blocks))
        )
    )
    top_entries = top_n_per_group(
        top_entries,
        max(k, head),
        "place",
        ["query_id", "part"],
        [F.desc("partial"), "vec_id"],
    )
    thresholds = _select_top_scores(
        score_lists.resolve(top_entries.drop("place")), k
    ).groupBy("query_id")
    thresholds = thresholds.agg(
        F.min("score").alias("bar"), F.max_by("vec_id", "rank").alias("bar_id")
    )

    return _select_top_scores(
        score_lists.resolve(score_lists.ask_all(_find_scores_above_cutoff, thresholds)),
        k,
    ).select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame, name: str) -> DataFrame:
    valid_vectors = vectors.select(
        F.col(name).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_vectors = valid_vectors.filter(
        F.isnotnull(name) & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy(name).agg(F.max("vector").alias("vector"))


def _select_top_scores(scores: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(scores, k, "rank", ["query_id"], [F.desc("score"), "vec_id"])


@dataclass(frozen=True)
class _Tile:
    """Input to one task: the requests of a query block and one part of a row block, sorted by id."""

    requests: pa.Table
    queries: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    parts: int

    def column(self, name: str) -> np.ndarray:
        return self.requests[name].to_numpy()[:, None]

    def scores(self) -> np.ndarray:
        scores = self.products(np.matmul, self.queries, self.rows.T)
        scores[self.column("query_id") == self.ids] = _EXCLUDED
        return scores

    def products(
        self, multiply: Callable, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute exact products, using faster float64 arithmetic if every sum fits in 53 bits and integers if not."""
        float_operands = left.astype(np.float64), right.astype(np.float64)
        estimates = multiply(*float_operands)
        if (
            math.prod(np.abs(operand).max(initial=0) for operand in float_operands)
            * left.shape[-1]
            < 2**53
        ):
            return estimates.astype(np.int64)
        limit = 2**62 // self.parts
        saturated = np.sign(estimates).astype(np.int64) * limit
        return np.where(
            np.abs(estimates) < limit,
            multiply(left, right).clip(-limit, limit),
            saturated,
        )


# Selects entries from a tile and returns their query indexes, row indexes and partial scores.
_TileScorer = Callable[[_Tile], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _find_local_top_scores(
    cell: _Tile, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = cell.scores()
    cutoff_index = max(len(cell.ids) - depth, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
    above = scores > cutoff
    tied = (scores == cutoff) & (cutoff != _EXCLUDED)
    selected = above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= depth - above.sum(axis=1, keepdims=True)
    )
    return *selected.nonzero(), scores[selected]


def _find_scores_above_cutoff(cell: _Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select entries that reach the cutoff. Ids above ``bar_id`` must exceed it, which avoids shuffling many ties."""
    scores = cell.scores()
    threshold = cell.column("bar")
    selected = scores > np.where(
        cell.ids > cell.column("bar_id"),
        threshold // cell.parts,
        (threshold - 1) // cell.parts,
    )
    return *selected.nonzero(), scores[selected]


def _look_up_partial_scores(cell: _Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_indexes = [
        cell.ids.searchsorted(ids) for ids in cell.requests["wanted"].to_numpy()
    ]
    partial_scores = [
        cell.products(np.matmul, cell.rows[indexes], query)
        for indexes, query in zip(row_indexes, cell.queries)
    ]
    return (
        counts_to_segment_ids(np.array([len(indexes) for indexes in row_indexes])),
        np.concatenate(row_indexes),
        np.concatenate(partial_scores),
    )


@dataclass(frozen=True)
class _ScoreLists:
    rows: DataFrame
    queries: DataFrame
    parts: int
    blocks: int
    query_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, queries: DataFrame, parts: int) -> "_ScoreLists":
        return cls(
            rows,
            queries,
            parts,
            rows.count() // BLOCK_ROWS + 1,
            queries.count() // BLOCK_QUERIES + 1,
        )

    def ask_all(
        self, scorer: _TileScorer, query_params: DataFrame | None = None
    ) -> DataFrame:
        """Run ``scorer`` on every list for every query, joined with ``query_params`` if given."""
        queries = (
            self.queries
            if query_params is None
            else self.queries.join(query_params, "query_id")
        )
        return self._ask(
            self._in_parts(queries).withColumn("block", _explode_range(self.blocks)),
            scorer,
        )

    def resolve(self, entries: DataFrame) -> DataFrame:
        """Return ``(query_id, vec_id, score)`` for the pairs in ``entries``, looking up missing partial scores."""
        entries = staged(entries, "entries")
        requests = (
            entries.groupBy("query_id", "vec_id")
            .agg(F.bit_or(F.expr("shiftleft(1L, part)")).alias("seen"))
            .withColumn("part", _explode_range(self.parts))
            .filter(F.getbit("seen", "part") == 0)
            .groupBy(
                "query_id", "part", _hash_block_id("vec_id", self.blocks).alias("block")
            )
            .agg(F.collect_list("vec_id").alias("wanted"))
        )
        fetched_entries = self._ask(
            requests.join(self._in_parts(self.queries), ["query_id", "part"]),
            _look_up_partial_scores,
        )
        return (
            entries.unionByName(fetched_entries)
            .groupBy("query_id", "vec_id")
            .agg(F.sum("partial").alias("score"))
        )

    def _in_parts(self, vectors: DataFrame) -> DataFrame:
        subvector = F.filter(
            "vector", lambda _, index: index % self.parts == F.col("part")
        )
        return vectors.withColumn("part", _explode_range(self.parts)).withColumn(
            "vector", subvector
        )

    def _ask(self, requests: DataFrame, scorer: _TileScorer) -> DataFrame:
        parts = self.parts

        def score_tile(
            key: tuple[pa.Scalar, ...], request_table: pa.Table, vector_table: pa.Table
        ) -> pa.Table:
            if not request_table.num_rows or not vector_table.num_rows:
                return pa.table({})
            vector_table = vector_table.sort_by("vec_id")
            queries = _to_matrix(request_table["vector"])
            rows = _to_matrix(vector_table["vector"])
            width = min(queries.shape[1], rows.shape[1])
            tile = _Tile(
                request_table,
                queries[:, :width],
                vector_table["vec_id"].to_numpy(),
                rows[:, :width],
                parts,
            )
            query_indexes, row_indexes, partial_scores = scorer(tile)
            pairs = {
                "query_id": request_table["query_id"].take(query_indexes),
                "vec_id": tile.ids[row_indexes],
            }
            return pa.table(
                {
                    **pairs,
                    "part": pa.repeat(key[-1], len(partial_scores)),
                    "partial": partial_scores,
                }
            )

        requests = requests.withColumn(
            "query_block", _hash_block_id("query_id", self.query_blocks)
        )
        row_blocks = self._in_parts(self.rows).withColumn(
            "block", _hash_block_id("vec_id", self.blocks)
        )
        row_blocks = row_blocks.withColumn(
            "query_block", _explode_range(self.query_blocks)
        )
        cogrouped = requests.groupBy(*_LIST).cogroup(row_blocks.groupBy(*_LIST))
        return cogrouped.applyInArrow(
            score_tile, "query_id bigint, vec_id bigint, part int, partial bigint"
        )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _hash_block_id(name: str, count: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(count)).cast("int")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
