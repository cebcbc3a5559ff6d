"""Connected components and PageRank over undirected edges with columns ``a`` and ``b``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    xxhash64,
)

from comptoir.operators.joins import (
    get_broadcast_threshold,
    find_skewed_keys,
    join_lookup,
    salted_join,
)
from comptoir.sources.scratch import stage

SCORE_ROW_BYTES = 24
CHECKPOINT_INTERVAL = 5


def _symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", *columns)


def _random_sort_key(node_col: str, seed: int) -> Column:
    """Wrap a node's ``id`` in a struct that sorts in a pseudorandom order determined by ``seed``."""
    return struct(xxhash64(lit(seed), node_col), col(node_col).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the unique ID of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    node with the lowest hash in its neighbourhood. The graph shrinks by a constant factor per
    iteration, so even a long chain takes a logarithmic number of iterations.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        sort_keys = [
            _random_sort_key(column, seed=len(mappings))
            for column in ("node", "neighbour")
        ]
        representative = F.min(least(*sort_keys))["id"].alias("component")
        mapping = stage(_symmetrize_edges(edges).groupBy("node").agg(representative))
        mappings.append(mapping)
        contracted = join_lookup(edges.select("a", "b"), mapping.toDF("a", "x"), "a")
        contracted = join_lookup(
            contracted, mapping.toDF("b", "y"), "b", keys_from=edges
        ).filter("x != y")
        edges = stage(
            contracted.selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = join_lookup(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``node`` from edges with a ``weight``."""
    spark = edges.sparkSession
    directed_edges = _symmetrize_edges(edges, "weight")
    nodes = stage(
        directed_edges.groupBy("node").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    # Sort by destination node so that partial aggregation leaves each task few rows to shuffle.
    links = stage(
        join_lookup(directed_edges, nodes, "node")
        .selectExpr("node", "neighbour", "weight / strength AS share")
        .orderBy("neighbour", "node")
    )
    n_nodes = max(nodes.count(), 1)
    can_broadcast = n_nodes * SCORE_ROW_BYTES <= get_broadcast_threshold(spark)
    skewed_keys = {} if can_broadcast else find_skewed_keys(links, ["node"])

    updated_score = (1 - damping) / n_nodes + damping * F.sum(
        col("score") * col("share")
    )
    scores = nodes.select("node", lit(1 / n_nodes).alias("score"))
    for iteration in range(1, iterations + 1):
        if can_broadcast:
            contributions = links.join(broadcast(scores), "node")
        else:
            contributions = salted_join(links, scores, ["node"], skewed_keys)
        scores = (
            contributions.groupBy("neighbour").agg(updated_score).toDF("node", "score")
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = stage(scores)
    return nodes.join(scores, "node").select("node", "degree", "score")
