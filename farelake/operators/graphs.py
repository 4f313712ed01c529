"""Graph algorithms implemented as iterative joins. Nodes have an ``id``; edges run from ``src`` to ``dst``.

Each algorithm runs to convergence, with no fixed iteration count, and checkpoints to truncate lineage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from farelake.operators.joins import broadcast_if_small
from farelake.session import checkpoint_dataframe

_STEPS_PER_CHECKPOINT = 8


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build random-walk transitions with their probability in ``chance``. Teleports go through a null-id hub.

    The hub avoids an edge between every pair of nodes. Its self-loop of probability 0.5 prevents
    oscillation without changing the nodes' relative scores.
    """
    hub = lit(None).cast(nodes.schema["id"].dataType)
    probability = (
        damping * col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    )
    direct_edges = edges.select("src", "dst", probability.alias("chance"))
    to_hub = nodes.join(
        edges.select(col("src").alias("id"), "src").distinct(), "id", "left"
    ).select("id", hub, when(col("src").isNull(), 1.0).otherwise(1 - damping))
    from_hub = nodes.select(hub, "id", 0.5 / nodes.select(count("*")).scalar())
    hub_self_loop = nodes.limit(1).select(hub, hub, lit(0.5))
    return direct_edges.union(to_hub).union(from_hub).union(hub_self_loop)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each node's PageRank ``score``, with edges weighted by ``weight``.

    The walk teleports to a random node with probability ``1 - damping``, and always from a dangling node.
    Iteration stops when no score's relative change in one step exceeds ``tolerance``.
    """
    transitions = checkpoint_dataframe(
        _build_transition_edges(nodes, checkpoint_dataframe(edges), damping)
    )
    scores = transitions.filter(col("src").isNull()).select(
        col("dst").alias("id"), col("chance").alias("score")
    )
    transitions = broadcast_if_small(
        transitions.union(scores.select("id", "id", lit(0.0)))
    )
    score = col("score")
    prev_score = col("before")
    join_condition = col("id").eqNullSafe(col("src"))
    is_self_loop = col("src").eqNullSafe(col("dst"))
    aggregations = [
        F.sum(score * col("chance")).alias("score"),
        F.max(when(is_self_loop, score)).alias("before"),
    ]
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = (
                scores.join(transitions, join_condition)
                .groupBy(col("dst").alias("id"))
                .agg(*aggregations)
            )
        scores = checkpoint_dataframe(scores)
        if scores.filter(F.abs(score - prev_score) > tolerance * score).isEmpty():
            scores = scores.filter(col("id").isNotNull())
            return scores.select(
                "id", (score / scores.select(F.sum(score)).scalar()).alias("score")
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` for each connected pair of distinct nodes, breaking ties by fewest ``hops``.

    Costs must be positive. Each iteration doubles the maximum path length: a shortest path of more than ``n``
    hops starts with a shortest path of exactly ``n`` hops, so only those are extended.
    """
    pair_keys = ["src", "dst"]
    length = struct("cost", "hops")
    paths = checkpoint_dataframe(edges.select(*pair_keys, "cost", lit(1).alias("hops")))
    max_hops = 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        known_paths = broadcast_if_small(paths)
        improved_paths = (
            frontier.select(
                "src", col("dst").alias("via"), col("cost").alias("cost_to_via")
            )
            .join(known_paths.withColumnRenamed("src", "via"), "via")
            .filter(col("src") != col("dst"))
            .withColumns(
                {
                    "cost": col("cost_to_via") + col("cost"),
                    "hops": max_hops + col("hops"),
                }
            )
            .join(
                known_paths.select(*pair_keys, length.alias("known")), pair_keys, "left"
            )
            .filter(col("known").isNull() | (length < col("known")))
        )
        candidates = paths.unionByName(improved_paths.select(*paths.columns))
        paths = checkpoint_dataframe(
            candidates.groupBy(*pair_keys)
            .agg(F.min(length).alias("best"))
            .select(*pair_keys, "best.*")
        )
        max_hops *= 2
    return paths


def find_roots(forest: DataFrame) -> DataFrame:
    """Find each node's ``root`` by pointer jumping, halving the depth per iteration. A root is its own ``parent``."""
    ancestors = checkpoint_dataframe(
        forest.select("id", "parent", lit(True).alias("moved"))
    )
    while not ancestors.filter("moved").isEmpty():
        grandparents = ancestors.select(
            col("id").alias("parent"), col("parent").alias("grandparent")
        )
        parent_changed = (col("grandparent") != col("parent")).alias("moved")
        ancestors = checkpoint_dataframe(
            ancestors.join(grandparents, "parent").select(
                "id", col("grandparent").alias("parent"), parent_changed
            )
        )
    return ancestors.select("id", col("parent").alias("root"))
