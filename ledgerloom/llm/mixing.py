"""Mix sources to target weights by entropy balancing (Hainmueller, Political Analysis 2012).

Among all sampling rates that meet each source's target word count, entropy balancing picks those closest to
one copy per document. The rates are ``min(max_copies, exp(tilt * size))``, with one tilt per source that minimises
the convex dual. Newton's method solves for the tilts; each step aggregates gradient and curvature on the cluster.

Rates are rounded to copy counts by Pareto sampling (Rosén 1997): each document gets the integer part of its rate,
and extra copies are assigned in a priority order sampled from the fractional parts until the source's target is
met. This can miss the target by half a long document, so a few rounding decisions near the cutoff are then
flipped to let short documents close the gap. No per-document or per-source data is collected to the driver.

A null source is treated as a separate source. Null or blank texts have size 0 and are never sampled. Rows with the
same id and text count separately but are rounded identically. Results are deterministic, and empty input produces
an empty mix. Texts are never truncated, and other columns pass through regardless of their names.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import staged, uniform
from ledgerloom.llm.text import word_count
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ordering import top_n_per_group, with_row_number

MAX_NEWTON_STEPS = 60
# Relative tolerance. Rounding brings each source to its target, so the rates need not be more precise than this.
TOLERANCE = 1e-3
# Number of documents nearest each source's cutoff whose rounding may be flipped to meet its target.
BOUNDARY_DOCUMENTS = 64

_DIGIT_BITS = 12
_NUM_DIGITS = 3


@dataclass(frozen=True)
class MixPlan:
    """Sampling parameters, one row per source, from which each document's copy count is computed independently."""

    sources: DataFrame
    max_copies: int

    def assign(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and ``copies`` to the output of ``compute_document_stats``."""
        rate = _rate(self.max_copies)
        rounds_up = _is_sampled(rate) != F.array_contains("reversed", F.col("draw"))
        copies = (F.floor(rate) + rounds_up.cast("int")).cast("int")
        rows = _join_sources(doc_stats, self.sources).withColumns(
            {"rate": rate, "copies": copies}
        )
        return rows.drop("documents", "tilt", "cutoff", "reversed")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with one row per copy, adding or overwriting the 1-based ``copy_no`` column."""
        sampled = self.assign(
            docs.select(F.struct("*").alias("doc"), *_document_stat_columns())
        ).filter(F.col("copies") > 0)
        copies = sampled.select(
            "doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
        )
        return copies.select(
            F.col("doc").withField("copy_no", F.col("copy_no")).alias("doc")
        ).select("doc.*")


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id``, ``source``, ``size`` in words, and sampling ``stratum`` and ``draw``."""
    return staged(docs.select("doc_id", "source", *_document_stat_columns()), "sizes")


def assign_cyclic_weights(doc_stats: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = doc_stats.select("source", F.isnull("source").alias("is_null")).distinct()
    numbered = with_row_number(
        staged(sources, "sources"), "turn", ["is_null", "source"], start=0
    )
    return numbered.select(
        "source", F.lit(list(cycle))[F.col("turn") % len(cycle)].alias("weight")
    )


def plan_mix(
    doc_stats: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> MixPlan:
    """Allocate ``budget`` times the total word count across sources by weight, and solve for the sampling rates.

    Each source is capped at ``max_copies`` times its size; the excess is redistributed to the others by weight.

    Args:
        weights: ``(source, weight)``. Sources without a positive weight are excluded from the mix.
    """
    size_counts = staged(doc_stats.groupBy("stratum", "size").count(), "size-counts")
    size_counts = size_counts.withColumn("words", F.col("count") * F.col("size"))
    with_tilts = _solve_dual(
        size_counts,
        _compute_targets(size_counts, weights, budget, max_copies),
        max_copies,
    )
    with_cutoffs = _add_cutoffs(doc_stats, with_tilts, max_copies)
    return MixPlan(_add_rounding_flips(doc_stats, with_cutoffs, max_copies), max_copies)


def _document_stat_columns() -> list[Column]:
    return [
        _stratum(),
        word_count("text").alias("size"),
        uniform("doc_id", "text").alias("draw"),
    ]


def _stratum() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source").alias("stratum")


def _join_sources(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on ``stratum``, broadcasting ``sources`` if it is small and salting the skewed keys otherwise."""
    return skew_safe_join(doc_stats, sources, ["stratum"], "documents", ["draw"])


def _rate(max_copies: int) -> Column:
    return F.when(
        F.col("size") > 0,
        F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(max_copies)),
    ).otherwise(0.0)


def _sampling_priority(rate: Column) -> Column:
    """Return a document's priority for an extra copy (lowest first), or null if its rate is an integer."""
    fraction, draw = rate % 1, F.col("draw")
    odds_numerator = draw * (1 - fraction)
    odds_denominator = fraction * (1 - draw)
    return F.when(
        fraction > 0,
        F.floor(
            odds_numerator
            / (odds_numerator + odds_denominator)
            * (2 ** (_DIGIT_BITS * _NUM_DIGITS) - 1)
        ),
    )


def _is_sampled(rate: Column) -> Column:
    return F.coalesce(_sampling_priority(rate) < F.col("cutoff"), F.lit(False))


def _compute_targets(
    size_counts: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute target word counts by water-filling, redistributing the excess of capped sources to uncapped ones."""
    weights = weights.groupBy(_stratum()).agg(F.sum("weight").alias("weight"))
    sizes = size_counts.groupBy("stratum").agg(
        F.sum("count").alias("documents"), F.sum("words").alias("source_size")
    )
    sources = sizes.join(weights, "stratum", "left")
    sources = staged(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "source-sizes"
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * max_copies

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                *sizes.columns,
                F.least(weight * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _solve_dual(
    size_counts: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for ``tilt``. Sources share no documents, so the Hessian is diagonal and all tilts update in parallel.

    The rate cap makes the gradient non-smooth, so a Newton step that would leave its bracket falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    gradient = F.col("gradient")
    # At these tilts, every rate saturates at the cap or at 0, respectively.
    max_tilt = math.log(max_copies) + 1
    min_tilt = -1000.0
    state = targets.withColumns(
        {
            "tilt": F.when(target <= 0, min_tilt)
            .when(target >= F.col("source_size") * max_copies, max_tilt)
            .otherwise(0),
            "low": F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)),
            "high": F.lit(max_tilt),
        }
    )
    expected_words = F.col("words") * _rate(max_copies)
    is_uncapped = tilt * F.col("size") <= math.log(max_copies)
    has_converged = F.abs(gradient) <= TOLERANCE * target
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "curvature")
    next_tilt = (
        F.when(has_converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    columns = state.columns
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = (
            size_counts.join(state, "stratum")
            .groupBy(*columns)
            .agg(
                (F.sum(expected_words) - target).alias("gradient"),
                F.sum(F.when(is_uncapped, expected_words * F.col("size"))).alias(
                    "curvature"
                ),
            )
        )
        # Round to single precision so that summation order does not affect the result across reruns.
        update = {
            "tilt": next_tilt.cast("float").cast("double"),
            "low": low,
            "high": high,
            "is_solved": has_converged,
        }
        state = staged(derivatives.withColumns(update), "tilts")
        if state.filter(~F.col("is_solved")).isEmpty():
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(
        f"entropy balancing did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _add_cutoffs(
    doc_stats: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``cutoff``, the priority value below which documents get an extra copy.

    Uses radix selection over bounded-size histograms, so no source is ever sorted or shuffled to a single task.
    """
    columns = sources.columns
    rate = _rate(max_copies)
    size = F.col("size")
    source_window = Window.partitionBy("stratum")
    preceding_window = source_window.orderBy("digit").rowsBetween(
        Window.unboundedPreceding, -1
    )

    sources = sources.withColumn("cutoff", F.lit(0).cast("bigint"))
    for position in reversed(range(_NUM_DIGITS)):
        unit = 2 ** (_DIGIT_BITS * position)
        digit = F.floor((_sampling_priority(rate) - F.col("cutoff")) / unit)
        in_range = digit.between(0, 2**_DIGIT_BITS - 1)
        shortfall = (
            F.col("target")
            - F.sum("settled").over(source_window)
            - F.zeroifnull(F.sum("open").over(preceding_window))
        )
        sources = (
            _join_sources(doc_stats, sources)
            .groupBy(
                *columns, "cutoff", F.when(in_range, digit).otherwise(0).alias("digit")
            )
            .agg(
                F.sum(size * (F.floor(rate) + F.when(digit < 0, 1).otherwise(0))).alias(
                    "settled"
                ),
                F.sum(F.when(in_range, size).otherwise(0)).alias("open"),
            )
            .withColumn("lacking", shortfall)
            .groupBy(*columns)
            .agg(
                (F.max("cutoff") + unit * _cutoff_digit(is_last=position == 0)).alias(
                    "cutoff"
                )
            )
        )
    return sources


def _cutoff_digit(is_last: bool) -> Column:
    """Return the digit at which the target is reached. The final document is included if at least half of it fits."""
    if is_last:
        return F.zeroifnull(
            F.max(F.when(2 * F.col("lacking") >= F.col("open"), F.col("digit") + 1))
        )
    return F.zeroifnull(F.max(F.when(F.col("lacking") >= 0, F.col("digit"))))


def _add_rounding_flips(
    doc_stats: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``reversed``, the ``draw`` values of the documents near the cutoff whose rounding is flipped."""
    rate = _rate(max_copies)
    words = F.col("words")
    is_sampled = F.col("is_drawn")
    documents = staged(
        _join_sources(
            doc_stats.groupBy("stratum", "draw", "size").agg(
                F.sum("size").alias("words")
            ),
            sources,
        )
        .withColumn("is_drawn", _is_sampled(rate))
        .withColumn("distance", F.abs(_sampling_priority(rate) - F.col("cutoff"))),
        "drawn",
    )
    sampled_words = F.sum(words * (F.floor(rate) + is_sampled.cast("int")))
    gaps = documents.groupBy(*sources.columns).agg(
        (F.col("target") - sampled_words).alias("gap")
    )
    nearest = top_n_per_group(
        documents.filter(F.isnotnull("distance")),
        BOUNDARY_DOCUMENTS,
        "place",
        ["stratum"],
        ["distance", "draw"],
    )
    boundary_docs = nearest.groupBy("stratum").agg(
        F.sort_array(
            F.collect_list(F.struct("words", "draw", "is_drawn")), asc=False
        ).alias("border"),
        F.sum(F.when(is_sampled, words).otherwise(0)).alias("drawn_words"),
        F.sum(words).alias("all_words"),
    )
    flips = _select_rounding_flips(
        F.col("border"), F.col("gap") + F.col("drawn_words"), F.col("all_words")
    )
    rows = gaps.join(boundary_docs, "stratum", "left")
    return staged(
        rows.select(*sources.columns, F.coalesce(flips, F.array()).alias("reversed")),
        "mix",
    )


def _select_rounding_flips(
    docs_longest_first: Column, target_words: Column, total_words: Column
) -> Column:
    """Greedily flip a document's rounding only if that lets the remaining, shorter ones get closer to the target.

    The final error is at most half the largest amount by which a document exceeds all shorter ones combined.
    """

    def make_state(needed: Column, remaining: Column, draws: Column) -> Column:
        return F.struct(needed, remaining, draws).cast(
            "struct<wanted double, rest bigint, draws array<double>>"
        )

    def update_state(acc: Column, document: Column) -> Column:
        remaining = acc.rest - document.words
        needed_if_sampled = acc.wanted - document.words

        def min_error(needed: Column) -> Column:
            return F.greatest(needed - remaining, -needed, F.lit(0.0))

        needed_if_unchanged = F.when(document.is_drawn, needed_if_sampled).otherwise(
            acc.wanted
        )
        needed_if_flipped = F.when(document.is_drawn, acc.wanted).otherwise(
            needed_if_sampled
        )
        return F.when(
            min_error(needed_if_flipped) < min_error(needed_if_unchanged),
            make_state(
                needed_if_flipped, remaining, F.array_append(acc.draws, document.draw)
            ),
        ).otherwise(make_state(needed_if_unchanged, remaining, acc.draws))

    return F.aggregate(
        docs_longest_first,
        make_state(target_words, total_words, F.array()),
        update_state,
    )["draws"]
