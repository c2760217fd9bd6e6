"""Iterative graph algorithms built on joins and aggregations, with reliable checkpointing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from cartlake.sources.workspace import truncate_lineage

ITERATIONS_PER_CHECKPOINT = 5
HUB_NODE = "hub"
HUB_FLOWS_PER_SALT = 10_000
NODE_PREFIX = "node:"


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges `(a, b)` with its connected `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node merges into the
    neighbour with the smallest hash, which shrinks the graph by a constant factor per iteration
    even if it is one long chain. Fully contracted components drop out of later iterations. Nodes
    that only have self-loops are not returned.
    """
    contractions: list[DataFrame] = []
    edges = truncate_lineage(_normalise_edges(raw_edges))
    while not edges.isEmpty():
        representatives = truncate_lineage(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = truncate_lineage(
            _normalise_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", representatives), "b", representatives
                )
            )
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "leader")
    for representatives in reversed(contractions):
        labels = _relabel_nodes(representatives, "leader", labels)
    return labels.select("node", col("leader").alias("component"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("holder")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_priority("a"), hash_priority("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["holder"].alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = df.join(
        representatives.select("node", "leader").toDF(column, "_new"), column, "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each string `node` over a fixed number of iterations.

    `edges` has one row per `source` and `target`, with a positive `weight`. A dangling node (no
    outgoing edges) distributes its score evenly to all nodes. Both inputs are read more than once.
    The virtual hub node links to every node, so its join key is salted. That also lets Spark split
    other skewed source keys.
    """
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = truncate_lineage(nodes.select("node").join(out_weights, "node", "left"))
    dangling_fraction = nodes.filter(isnull("outgoing")).count() / num_nodes
    num_salts = when(
        col("source") == HUB_NODE, 1 + num_nodes // HUB_FLOWS_PER_SALT
    ).otherwise(1)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    transitions = _build_transition_table(
        nodes, edges, num_nodes, dangling_fraction, damping
    )
    transitions = truncate_lineage(
        transitions.withColumn("salt", pmod(F.hash("target"), num_salts))
    )

    initial_score = when(col("target") == HUB_NODE, dangling_fraction).otherwise(
        1 / num_nodes
    )
    scores = (
        transitions.filter(col("source") == HUB_NODE)
        .select("target", initial_score)
        .toDF("source", "score")
    )
    for iteration in range(1, iterations + 1):
        next_score = F.sum(col("score") * col("share") + col("base"))
        contributions = transitions.join(
            scores.withColumn("salt", exploded_salts), ["source", "salt"]
        )
        scores = contributions.groupBy("target").agg(next_score).toDF("source", "score")
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = truncate_lineage(scores)
    node_id = substr("source", lit(len(NODE_PREFIX) + 1))
    return scores.filter(col("source") != HUB_NODE).select(
        node_id.alias("node"), "score"
    )


def _build_transition_table(
    nodes: DataFrame,
    edges: DataFrame,
    count: int,
    dangling_fraction: float,
    damping: float,
) -> DataFrame:
    """Build the transition table, where a target's next score is the sum of `score * share + base`.

    A virtual hub node tracks the total score of the dangling nodes. It receives the same
    contributions as they do and distributes its score to all nodes, which avoids a separate
    aggregation for that total in each iteration.
    """

    def add_prefix(column: str) -> Column:
        return concat(lit(NODE_PREFIX), column)

    hub, zero_base = lit(HUB_NODE), lit(0.0)
    edge_transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    dangling_nodes = nodes.filter(isnull("outgoing")).select(
        col("node").alias("target")
    )
    dangling_inflow = (
        edge_transitions.join(dangling_nodes, "target", "left_semi")
        .groupBy("source")
        .sum("share")
    )

    def build_hub_transitions(
        df: DataFrame, target: Column, fraction: float
    ) -> DataFrame:
        return df.select(
            hub, target, lit(damping * fraction), lit((1 - damping) * fraction)
        )

    return (
        edge_transitions.select(
            add_prefix("source"), add_prefix("target"), "share", zero_base
        )
        .union(
            dangling_inflow.select(add_prefix("source"), hub, "sum(share)", zero_base)
        )
        .union(build_hub_transitions(nodes, add_prefix("node"), 1 / count))
        .union(
            build_hub_transitions(
                nodes.sparkSession.range(1, numPartitions=1), hub, dangling_fraction
            )
        )
        .toDF("source", "target", "share", "base")
    )
