"""Distributed connected components using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from farelake.llm.frames import store, store_summary
from farelake.operators.joins import broadcast_if_small

_EDGE_BYTES = 16


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a ``src``/``dst`` edge list to its ``component_id``, the smallest reachable ID.

    The smallest ID in each component has no output row. Each iteration makes every node's smallest
    neighbour its parent, redirects its other edges there and applies one step of pointer jumping, until
    every component is a star graph. The number of iterations is logarithmic in the longest path length.
    """
    ordered_ids = [
        greatest("src", "dst").alias("node"),
        least("src", "dst").alias("below"),
    ]
    edges = store(
        input_edges.select(*ordered_ids, lit(True).alias("moved")).filter(
            "node > below"
        ),
        "edges",
    )
    node = col("node")
    neighbour = col("below")
    parent = col("hook")
    while True:
        num_edges, num_changed = edges.select(count("*"), count_if("moved")).first()
        if not num_changed:
            return edges.select(node.alias("doc_id"), neighbour.alias("component_id"))
        parents = store_summary(
            edges.groupBy("node").agg(F.min(neighbour).alias("hook")), "hooks"
        )
        parents = broadcast_if_small(parents, num_edges * _EDGE_BYTES)
        new_parent = coalesce("further", parent)
        edges = store(
            edges.join(parents, "node")
            .join(parents.toDF("hook", "further"), "hook", "left")
            .groupBy(
                when(neighbour == parent, node).otherwise(neighbour).alias("node"),
                new_parent.alias("below"),
            )
            .agg(bool_or(new_parent != neighbour).alias("moved")),
            "edges",
        )
