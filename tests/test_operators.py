"""Tests that the skew-safe operators match naive, single-task implementations."""

import statistics
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import joins, similarity
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.ordering import (
    SLICE,
    assign_range_slices,
    with_previous_row,
    with_row_number,
    with_prefix_sums,
)
from ledgerloom.operators.quantiles import lower_medians
from ledgerloom.operators.similarity import find_similarity_edges
from tests.support.tables import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows in one group, about half of which share the same name."""
    random = Random(0)
    names = ["", "9", "10", 'a"b\\', "\uff5e", "\U0001f600", *["same"] * 6]
    rows = [
        (
            n,
            "hot" if n % 2 else f"g{n % 90}",
            random.choice(names),
            random.randrange(400),
        )
        for n in range(3000)
    ]
    return spark.createDataFrame(rows, "id long, team string, name string, value long")


def max_partition_fraction(df, partition_col) -> float:
    counts = [count for _, count in df.groupBy(partition_col).count().collect()]
    return max(counts) / sum(counts)


def find_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize(
    "group_by",
    [[], ["team"], ["value"]],
    ids=["one sequence", "a hot group", "small groups"],
)
def test_ordering_operators_match_native_window_functions(skewed, group_by):
    order_by, value = ["name", "id"], F.col("value")
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    cases = [
        (with_row_number(skewed, "n", order_by, group_by), F.row_number().over(window)),
        (
            with_prefix_sums(skewed, group_by, order_by, n=value),
            F.sum(value).over(window) - value,
        ),
        (
            with_previous_row(skewed, group_by, order_by),
            F.lag(F.struct(*order_by)).over(window),
        ),
    ]
    for actual_df, window_expr in cases:
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
            skewed.withColumn("n", window_expr)
        )


def test_range_slices_are_balanced_under_skew(skewed):
    sliced = assign_range_slices(skewed, ["team"], ["name", "id"])
    assert sliced.cuts_groups
    assert max_partition_fraction(sliced.rows, SLICE) < 1.4 / sliced.slices


def test_row_number_handles_empty_sample(skewed):
    subset_df = skewed.filter("id IN (11, 1201)")
    assert collect_sorted_tuples(
        with_row_number(subset_df, "n", ["id"], superset=skewed.union(skewed)),
        "id",
        "n",
    ) == [(11, 1), (1201, 2)]
    assert with_row_number(skewed.limit(0), "n", ["id"], superset=skewed).isEmpty()


def test_medians_are_exact(skewed):
    rows = skewed.collect()
    values_by_team = {
        team: [row.value for row in rows if row.team == team]
        for team in {row.team for row in rows}
    }
    expected = sorted(
        (team, len(values), statistics.median_low(values))
        for team, values in values_by_team.items()
    )
    assert collect_sorted_tuples(lower_medians(skewed, ["team"], "value")) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_salted_join_matches_unsalted_join(skewed, monkeypatch, how, max_hot_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    team_counts = skewed.groupBy("team").count().filter("team != 'g2'")
    salted = joins.skew_safe_join(skewed, team_counts, ["team"], "count", ["id"], how)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        skewed.join(team_counts, "team", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined = joins.skew_safe_join(
        skewed, skewed.groupBy("team").count(), ["team"], "count", ["id"]
    )
    assert max_partition_fraction(joined, F.spark_partition_id()) < 0.3


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    random = Random(0)
    chain = random.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 700)),
        (900, 900),
    ]
    edges += [
        (random.randrange(1000, 1200), random.randrange(1000, 1200)) for _ in range(80)
    ]
    components = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    members = {
        frozenset(node for node, label in components if label == component_id)
        for _, component_id in components
    }
    assert members == find_connected_components(edges)
    assert len(components) == sum(map(len, members))


def drifting_sets(random: Random) -> set[frozenset]:
    """Generate token sets of varying sizes, each by adding or removing a few tokens from an earlier set."""
    sets = [frozenset(range(size)) for size in (1, 2, 19, 20, 39, 40, 60, 91)]
    for _ in range(300):
        parent = random.choice(sets)
        dropped = random.sample(
            sorted(parent), min(len(parent) - 1, random.randrange(4))
        )
        sets.append(
            parent.difference(dropped).union(
                random.sample(range(100, 130), random.randrange(4))
            )
        )
    return set(sets)


def crowded_sets(random: Random) -> set[frozenset]:
    """Generate variants of a base set (itself excluded), with most pairs just below the similarity threshold."""
    mutations = [
        [*random.sample(range(50), random.randint(2, 3)), random.randrange(50, 54)]
        for _ in range(120)
    ]
    return {
        frozenset(range(50)).symmetric_difference(mutation) for mutation in mutations
    }


def reworded_sets(
    random: Random, count: int = 200, reworded: int = 15
) -> set[frozenset]:
    """Generate token sets for 91-column headers whose first `reworded` columns each have one of two names."""
    fixed_tokens = frozenset(range(reworded, 91))
    return {
        fixed_tokens
        | {column_no + random.choice([0, 100]) for column_no in range(reworded)}
        for _ in range(count)
    }


def make_token_sets_df(spark, sets):
    return spark.createDataFrame(
        [(i, sorted(tokens)) for i, tokens in sets], "set_id long, tokens array<int>"
    )


@pytest.mark.parametrize(
    ("make_sets", "threshold"),
    [
        *product([drifting_sets, crowded_sets, reworded_sets], [Fraction(95, 100)]),
        (drifting_sets, Fraction(4, 5)),
    ],
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, make_sets, threshold
):
    sets = list(enumerate(make_sets(Random(0))))
    brute_force_edges = [
        (i, j)
        for (i, a), (j, b) in combinations(sets, 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert len(find_connected_components(brute_force_edges)) > 3
    assert find_connected_components(
        find_similarity_edges(make_token_sets_df(spark, sets), threshold).collect()
    ) == find_connected_components(brute_force_edges)


def test_similarity_search_scales_near_linearly_on_reworded_headers(
    spark, monkeypatch, calls_to
):
    monkeypatch.undo()

    def count_intermediate_rows(count):
        candidate_calls = calls_to(similarity, "_candidates")
        choose_next_calls = calls_to(similarity, "_choose_next")
        find_similarity_edges(
            make_token_sets_df(
                spark, enumerate(reworded_sets(Random(0), count, reworded=20))
            ),
            Fraction(95, 100),
        )
        return sum(df.count() for _, df in candidate_calls + choose_next_calls)

    small_cost = count_intermediate_rows(2_000)
    large_cost = count_intermediate_rows(8_000)
    assert small_cost < 0.2 * 2_000**2 / 2 and large_cost < 2.3**2 * small_cost
