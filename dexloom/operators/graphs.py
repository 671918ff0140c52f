"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to shared storage, which truncates lineage and lets a job survive
executor loss. Neighbours are aggregated, never collected, so high-degree nodes need no special
handling.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from dexloom.operators.frames import join_skewed, union_all
from dexloom.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

LINKS_PER_SHARD = 100_000


def breadth_first_search(
    start: DataFrame, node: str, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of `start` and of every node reachable from it in an undirected graph.

    `step` returns one row per neighbour of a frontier. An already visited neighbour can only be in
    the current or previous frontier, so no iteration reads the older ones.
    """
    frontiers, frontier_size = [start], 1
    while frontier_size:
        unvisited = step(frontiers[-1]).join(
            union_all(frontiers[-2:]), node, "left_anti"
        )
        frontier, frontier_size = materialize_with_count(unvisited)
        frontiers.append(frontier)
    return union_all(frontiers)


def with_root_and_depth(nodes: DataFrame) -> DataFrame:
    """Add the `root` and `depth` of each `node` in a forest defined by `parent`.

    A root has a null parent and depth 0. Pointer jumping doubles the distance covered by unresolved
    nodes in each iteration, so a chain of n nodes takes about log2(n) iterations.
    """
    is_unresolved = col("_is_open")
    current = nodes.selectExpr(
        "*",
        "coalesce(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NOT NULL AS _is_open",
    )
    resolved = []
    while True:
        current, metrics = materialize_with_metrics(
            current, unfinished=count_if(is_unresolved)
        )
        if not metrics["unfinished"]:
            return union_all([*resolved, current]).drop("_is_open")
        ancestors = union_all([*resolved, current]).filter("parent IS NOT NULL")
        jumps = ancestors.selectExpr(
            "node AS root", "struct(root, depth, _is_open) AS jump"
        )
        resolved.append(current.filter(~is_unresolved))
        current = (
            current.filter(is_unresolved)
            .join(jumps, "root", "left")
            .selectExpr(
                *nodes.columns,
                "coalesce(jump.root, root) AS root",
                "depth + coalesce(jump.depth, 0) AS depth",
                "jump._is_open IS TRUE AS _is_open",
            )
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the undirected `links` (a, b) with the minimum node in its component.

    Returns (node, component), excluding the minimum nodes themselves. Alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which never add edges and converge in a number of iterations polylogarithmic in the node count.
    """
    # Each step moves edge endpoints to smaller nodes, until every component is a star graph.
    fingerprint_aggs = {"size": count("*"), "digest": bit_xor(xxhash64("high", "low"))}
    edges = links.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    checkpointer = IterationCheckpointer()
    previous_fingerprint = None
    edges, fingerprint = checkpointer.advance(edges.distinct(), **fingerprint_aggs)
    while fingerprint != previous_fingerprint:
        previous_fingerprint = fingerprint
        edges, fingerprint = checkpointer.advance(
            _small_star(_large_star(edges)), **fingerprint_aggs
        )
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_skewed(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    return (
        join_skewed(edges, _find_min_neighbours(edges), "high")
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` in directed `links` (src, dst, weight).

    Dangling nodes distribute their score across all nodes. Edges are indexed, partitioned and
    cached once, so each iteration shuffles only scores. The outgoing edges of a high-degree node
    are sharded, and its score is replicated to each shard.
    """
    edges = materialize(
        links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    endpoints = union_all(
        [edges.selectExpr("src AS node", "weight"), edges.selectExpr("dst AS node")]
    )
    nodes, node_count = materialize_with_count(
        endpoints.groupBy("node")
        .agg(
            F.sum("weight").alias("sent"),
            (floor(count("weight") / LINKS_PER_SHARD) + 1).alias("shards"),
        )
        .withColumn("number", monotonically_increasing_id())
    )
    if not node_count:
        return nodes.selectExpr("node", "double(NULL) AS score")

    transitions = (
        edges.join(nodes.selectExpr("node AS src", "struct(*) AS sender"), "src")
        .join(nodes.selectExpr("node AS dst", "number", "shards"), "dst")
        .selectExpr(
            "sender.number AS source",
            "pmod(xxhash64(number), sender.shards) AS shard",
            "number",
            "shards",
            "weight / sender.sent AS share",
        )
    )
    # Zero-weight self-loops keep every node in the result of each iteration.
    self_loops = nodes.selectExpr(
        "number AS source", "0L AS shard", "number", "shards", "0D AS share"
    )
    transitions = (
        transitions.unionByName(self_loops).repartition("source", "shard").persist()
    )
    try:
        scores = nodes.select("number", "shards", lit(1 / node_count).alias("score"))
        checkpointer = IterationCheckpointer()
        for _ in range(iterations):
            shard_scores = scores.selectExpr(
                "number AS source", "explode(sequence(0, shards - 1)) AS shard", "score"
            )
            contributions, metrics = checkpointer.advance(
                transitions.join(shard_scores.hint("shuffle_hash"), ["source", "shard"])
                .groupBy("number", "shards")
                .agg(expr("sum(score * share) AS received")),
                passed_on=F.sum("received"),
            )
            base_score = (1 - damping * metrics["passed_on"]) / node_count
            scores = contributions.withColumn(
                "score", base_score + damping * col("received")
            )
    finally:
        transitions.unpersist()
    return nodes.join(scores, "number").select("node", "score")
