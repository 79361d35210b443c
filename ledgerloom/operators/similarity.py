"""Link near-duplicate sets by Jaccard similarity, with no all-pairs comparison and no false negatives.

Two sets match if and only if they share a large enough subset, called a *core*. Only connectivity is
needed, so all sets with the same core are linked to one representative, with one edge per set.
Enumerating every core of every set would be too expensive, so the algorithm has four steps:

1. Generate the cores obtained by dropping each set's rarest tokens. This connects most near-duplicates.
2. Group the remaining candidates into *blocks* using prefix and positional filtering (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", WWW 2008).
3. In each oversized block, drop the tokens common to all its sets, then split it on the next tokens
   that a pair shares. Larger blocks are split on more tokens.
4. If a block is still oversized, enumerate all cores of each set that has fewer cores than candidates.
   Only the remaining sets are compared pairwise, and only against sets in other components.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.session import materialize, spread

CROWDED_BLOCK = 100


def find_similarity_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``set_id`` pairs that yield the same connected components as all pairs at or above ``threshold``.

    Args:
        sets: ``set_id`` and ``tokens``, an array without duplicates. All sets must be distinct.
        threshold: minimum Jaccard similarity for two sets to match. Must be greater than 1/2.
    """
    ordered = materialize(_order_tokens_by_frequency(sets, threshold))
    components = materialize(
        connected_components(
            _link_by_core(_extract_frequent_cores(ordered, threshold), threshold)
        )
    )

    # Sets in one component that differ only in globally unique tokens are interchangeable, so keep one of them.
    representatives = materialize(
        ordered.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .groupBy(
            F.coalesce("component", "set_id").alias("component"), "set_size", "shared"
        )
        .agg(F.min("set_id").alias("set_id"))
    )
    entries = _filter_candidate_blocks(
        _build_block_entries(spread(representatives), threshold)
    )
    edges = components
    to_compare = entries.filter(~_is_oversized_block()).withColumn(
        "lists_cores", F.lit(False)
    )
    if not entries.filter(_is_oversized_block()).isEmpty():
        refined = _split_blocks(
            _with_distinguishing_tokens(
                entries.filter(_is_oversized_block()), representatives
            )
        )
        use_cores = _is_oversized_block() & (
            _combination_count(_required_overlap(), F.col("slack")) <= F.col("entries")
        )
        refined = refined.withColumn("lists_cores", use_cores)
        cores = _choose_next(
            refined.filter("lists_cores"), _required_overlap()
        ).withColumn("core", F.struct("block", "chosen"))
        edges = edges.union(_link_by_core(cores, threshold))
        to_compare = to_compare.unionByName(refined, allowMissingColumns=True)
    return edges.union(_verified(_candidates(to_compare), representatives, threshold))


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return F.ceil(
        (size + other_size)
        * threshold.numerator
        / (threshold.numerator + threshold.denominator)
    )


def _min_candidate_size(size: Column, threshold: Fraction) -> Column:
    return F.ceil(size * threshold.numerator / threshold.denominator).cast("int")


def _order_tokens_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's size and ``shared``: the IDs of its tokens that occur in other sets, rarest first."""
    tokens = sets.select(
        "set_id", F.size("tokens").alias("set_size"), F.explode("tokens").alias("token")
    )
    token_counts = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    # The join materializes these IDs before using them, so a task retry cannot change them.
    token_counts = token_counts.withColumn("token_no", F.monotonically_increasing_id())
    return (
        skew_safe_join(tokens, token_counts, ["token"], "uses", ["set_id"])
        .groupBy("set_id", "set_size")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "token_no")))[
                "token_no"
            ].alias("shared")
        )
        .filter(F.size("shared") >= _min_candidate_size(F.col("set_size"), threshold))
    )


def _extract_frequent_cores(ordered: DataFrame, threshold: Fraction) -> DataFrame:
    core_sizes = F.sequence(
        _min_candidate_size(F.col("set_size"), threshold), F.size("shared")
    )
    core = F.slice("shared", -F.col("core_size"), F.col("core_size"))
    return ordered.withColumn("core_size", F.explode(core_sizes)).withColumn(
        "core", core
    )


def _link_by_core(cores: DataFrame, threshold: Fraction) -> DataFrame:
    """Link sets to the smallest set with the same ``core``. It needs the least overlap, so no match is missed."""
    digests = {f"digest_{seed}": F.xxhash64(F.lit(seed), "core") for seed in (1, 2)}
    cores = cores.withColumns(digests).select(
        "set_id", "set_size", "core_size", *digests
    )
    hubs = cores.groupBy(*digests).agg(
        F.min(F.struct("set_size", "set_id")).alias("hub"), F.count("*").alias("sets")
    )
    return (
        skew_safe_join(
            cores, hubs.filter(F.col("sets") > 1), list(digests), "sets", ["set_id"]
        )
        .filter(
            F.col("core_size")
            >= _min_overlap(F.col("set_size"), F.col("hub.set_size"), threshold)
        )
        .select("set_id", F.col("hub.set_id").alias("hub_id"))
    )


def _build_block_entries(representatives: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate each set's blocking keys. A key hashes a pair's set sizes and its two rarest common tokens.

    The candidate's size limits how many of a set's shared tokens the candidate may lack. Tokens skipped
    before ``second`` count toward that limit, and ``slack`` is the number of skips remaining.
    """
    size = F.col("set_size")
    candidate_size = F.col("partner_size")
    max_candidate_size = F.floor(
        size * threshold.denominator / threshold.numerator
    ).cast("int")
    candidate_sizes = F.sequence(
        _min_candidate_size(size, threshold), max_candidate_size
    )
    core_size = _min_overlap(size, candidate_size, threshold)
    max_skips = (F.size("shared") - core_size).cast("int")
    prefix_tokens = [F.get("shared", "first"), F.get("shared", "second")]
    return (
        representatives.withColumn("partner_size", F.explode(candidate_sizes))
        .filter(max_skips >= 0)
        .withColumn("second", F.explode(F.sequence(F.lit(1), max_skips + 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.col("second") - 1)))
        .select(
            F.xxhash64(
                F.least(size, candidate_size),
                F.greatest(size, candidate_size),
                *prefix_tokens,
            ).alias("block"),
            (size <= candidate_size).alias("is_small"),
            (size >= candidate_size).alias("is_large"),
            (max_skips + 1 - F.col("second")).alias("slack"),
            core_size.alias("core_size"),
            *("component", "set_id", "set_size", "second"),
        )
    )


def _filter_candidate_blocks(entries: DataFrame) -> DataFrame:
    """Keep the entries of blocks that could produce a new edge, and add the block size as ``entries``."""
    has_candidates = (
        F.bool_or("is_small")
        & F.bool_or("is_large")
        & (F.min("component") != F.max("component"))
    )
    blocks = entries.groupBy("block").agg(
        F.count("*").alias("entries"), has_candidates.alias("is_contested")
    )
    candidate_entries = skew_safe_join(
        entries, blocks.filter("is_contested"), ["block"], "entries", ["set_id"]
    )
    return materialize(candidate_entries.drop("is_contested"))


def _is_oversized_block() -> Column:
    return F.col("entries") > CROWDED_BLOCK


def _required_overlap() -> Column:
    """Return the number of additional tokens a pair must share. This is constant within a block."""
    return F.greatest(F.size("rest") - F.col("slack"), F.lit(0))


def _with_distinguishing_tokens(
    entries: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Add ``rest``: the tokens after an entry's two blocking tokens, excluding those common to the whole block."""
    suffix = F.slice("shared", F.col("second") + 2, F.size("shared"))
    entries = spread(
        entries.join(representatives.select("set_id", "shared"), "set_id")
    ).withColumn("rest", suffix)
    common_tokens = (
        entries.select("block", "entries", F.explode("rest").alias("token"))
        .groupBy("block", "entries", "token")
        .count()
        .filter(F.col("count") == F.col("entries"))
        .groupBy("block", "count")
        .agg(F.collect_list("token").alias("universal"))
    )
    entries = skew_safe_join(
        entries, common_tokens, ["block"], "count", ["set_id"], "left"
    )
    remaining_tokens = F.coalesce(F.array_except("rest", "universal"), "rest")
    return materialize(
        entries.withColumn("rest", remaining_tokens).drop(
            "shared", "universal", "count"
        )
    )


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Split each block into one sub-block per combination of next tokens, if that more than halves its pair count."""
    size = F.count("*")
    depths = F.sequence(
        F.lit(0),
        F.least(F.min(_required_overlap()), F.floor(F.log2(size)).cast("int") - 1),
    )
    plans = entries.groupBy("block").agg(
        size.alias("size"), F.max("slack").alias("slack"), depths.alias("depths")
    )
    feasible_depths = F.filter(
        "depths",
        lambda depth: _combination_count(depth, F.col("slack")) <= F.col("size"),
    )
    plans = plans.select("block", "size", F.array_max(feasible_depths).alias("depth"))
    children = _choose_next(
        skew_safe_join(entries, plans, ["block"], "size", ["set_id"]), F.col("depth")
    )
    children = children.withColumns(
        {"parent": F.col("block"), "block": F.xxhash64("block", "chosen")}
    )
    children = materialize(children.select("parent", *entries.columns))

    child_sizes = children.groupBy(
        "parent", F.col("entries").alias("size"), "block"
    ).count()
    should_split = 2 * F.sum(F.pow("count", 2)) < F.pow("size", 2)
    decisions = materialize(
        child_sizes.groupBy("parent", "size").agg(should_split.alias("is_split"))
    )
    parents = entries.withColumns({"parent": F.col("block"), "is_split": F.lit(False)})
    combined = parents.unionByName(children.withColumn("is_split", F.lit(True)))
    return _filter_candidate_blocks(
        skew_safe_join(
            combined, decisions, ["parent", "is_split"], "size", ["set_id"]
        ).drop("entries")
    )


def _combination_count(depth: Column, slack: Column) -> Column:
    """Count the ways to choose the next ``depth`` tokens while skipping at most ``slack`` tokens."""
    count = F.aggregate(
        F.sequence(F.lit(1), slack),
        F.lit(1.0),
        lambda acc, skips: acc * (depth + skips) / skips,
    )
    return F.when(slack > 0, count).otherwise(1.0)


def _choose_next(entries: DataFrame, depth: Column) -> DataFrame:
    """Return one row per combination of the next ``depth`` tokens (``chosen``), updating ``rest`` and ``slack``."""

    def add_skip(acc: Column, skips: Column) -> Column:
        def extend(skipped: Column) -> Column:
            positions = F.sequence(
                F.coalesce(F.array_max(skipped) + 1, F.lit(0)), depth - 1 + skips
            )
            return F.transform(positions, lambda pos: F.array_append(skipped, pos))

        return F.concat(
            acc,
            F.flatten(
                F.transform(
                    F.filter(acc, lambda skipped: F.size(skipped) == skips), extend
                )
            ),
        )

    no_skip = F.array(F.array()).cast("array<array<int>>")
    slack = F.col("slack")
    skip_patterns = F.when(
        (slack > 0) & (depth > 0),
        F.aggregate(F.sequence(F.lit(0), slack - 1), no_skip, add_skip),
    )
    consumed = depth + F.size("skipped")
    return entries.withColumn(
        "skipped", F.explode(skip_patterns.otherwise(no_skip))
    ).withColumns(
        {
            "chosen": F.filter(
                F.slice("rest", 1, consumed),
                lambda _, pos: ~F.array_contains("skipped", pos),
            ),
            "rest": F.slice("rest", consumed + 1, F.size("rest")),
            "slack": slack - F.size("skipped"),
        }
    )


def _candidates(entries: DataFrame) -> DataFrame:
    """Return pairs that share a block, unless both sets are in one component or both have their cores enumerated."""
    join_keys = ["block", "lists_cores"]
    small = entries.filter("is_small").select(
        *join_keys, "component", F.col("set_id").alias("small_id")
    )
    large = entries.filter("is_large").select(
        "block",
        F.explode(
            F.when(F.col("lists_cores"), F.lit([False])).otherwise(F.lit([False, True]))
        ).alias("lists_cores"),
        F.col("component").alias("large_component"),
        F.col("set_id").alias("large_id"),
    )
    return (
        large.join(small.select(*join_keys, "component").distinct(), join_keys)
        .filter(F.col("component") != F.col("large_component"))
        .join(small, [*join_keys, "component"])
        .select("small_id", "large_id")
        .distinct()
    )


def _verified(
    candidate_pairs: DataFrame, representatives: DataFrame, threshold: Fraction
) -> DataFrame:
    def select_side(name: str) -> DataFrame:
        return representatives.select(
            F.col("set_id").alias(f"{name}_id"),
            F.struct("set_size", "shared").alias(name),
        )

    overlap = F.size(F.array_intersect("small.shared", "large.shared"))
    return (
        candidate_pairs.join(select_side("small"), "small_id")
        .join(select_side("large"), "large_id")
        .filter(
            overlap
            >= _min_overlap(F.col("small.set_size"), F.col("large.set_size"), threshold)
        )
        .select("small_id", "large_id")
    )
