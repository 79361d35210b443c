"""Connected components by randomized contraction.

In each pass every node merges into its leader: the node with the smallest hash among itself and its
neighbours. That removes a constant fraction of the nodes regardless of topology, so even one long
chain needs only a logarithmic number of passes (Boegeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Once few edges remain, a single task runs union-find on them.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.session import materialize

MAX_LINKS_IN_ONE_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another in the two-column edge list.

    The component ID is an arbitrary node in the component.
    """
    return _compute_components(edges, pass_no=0)


def label_groups(members: DataFrame, edges: DataFrame, member_key: str) -> DataFrame:
    """Add ``group_id``, the smallest ``member_key`` in a member's component, and ``group_size``.

    ``members`` has a column ``node``, which several members may share.
    """
    node_stats = members.groupBy("node").agg(
        F.min(member_key).alias("smallest"), F.count("*").alias("members")
    )
    nodes = materialize(_with_component(node_stats, connected_components(edges)))
    groups = nodes.groupBy("component").agg(
        F.min("smallest").alias("group_id"), F.sum("members").alias("group_size")
    )
    labels = skew_safe_join(nodes, groups, ["component"], "group_size", ["node"]).drop(
        "component", "smallest"
    )
    return skew_safe_join(members, labels, ["node"], "members", [member_key]).drop(
        "members"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_components(raw_edges: DataFrame, pass_no: int) -> DataFrame:
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        F.least(*endpoint_cols).alias("node"), F.greatest(*endpoint_cols).alias("other")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("other")).distinct())
    if edges.count() <= MAX_LINKS_IN_ONE_TASK:
        return edges.coalesce(1).mapInArrow(
            _union_find, edges.toDF("node", "component").schema
        )

    def rank_by_hash(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(pass_no), node).alias("rank"), F.col(node).alias("node")
        )

    def relabel_and_swap(current_edges: DataFrame) -> DataFrame:
        with_leaders = skew_safe_join(
            current_edges, leaders, ["node"], "degree", ["other"]
        )
        return with_leaders.select(
            F.col("other").alias("node"), F.col("leader").alias("other")
        ).distinct()

    leader = F.least(F.min(rank_by_hash("other")), rank_by_hash("node"))["node"]
    symmetric_edges = edges.union(edges.select("other", "node"))
    leaders = materialize(
        symmetric_edges.groupBy("node").agg(
            leader.alias("leader"), F.count("*").alias("degree")
        )
    )
    contracted_components = _compute_components(
        relabel_and_swap(relabel_and_swap(edges)), pass_no + 1
    )

    follower_counts = leaders.groupBy(F.col("leader").alias("node")).agg(
        F.count("*").alias("followers")
    )
    leader_components = _with_component(
        follower_counts, contracted_components
    ).withColumnRenamed("node", "leader")
    return skew_safe_join(
        leaders, leader_components, ["leader"], "followers", ["node"]
    ).select("node", "component")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find(node):
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent_node
        return node

    node_type = None
    for batch in batches:
        node_type = batch.schema.field("node").type
        for node, neighbour in zip(
            batch["node"].to_pylist(), batch["other"].to_pylist()
        ):
            parent[find(neighbour)] = find(node)
    if parent:
        nodes = list(parent)
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "component": pa.array(map(find, nodes), node_type),
            }
        )
