"""Assign documents to evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start in random shards. Each pass proposes a move for every document with more neighbours in
another shard. Moves between two shards are accepted, highest gain first, up to a quota that keeps both within
capacity. Unlinked documents do not affect the edge cut, so they are assigned last to balance the shards.
See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from farelake.llm.frames import (
    join_summary,
    deduplicate_by_key,
    with_random_order_running_totals,
    store,
    store_summary,
)
from farelake.operators.joins import broadcast_if_small

_ASSIGNMENT_COLUMNS = ("doc_id", "size", "shard")
_ROW_BYTES = 64


def build_star_edges(df: DataFrame, key: str) -> DataFrame:
    """Build ``src`` to ``dst`` edges from each ``doc_id`` to the smallest one with the same non-null ``key``."""
    hubs = (
        df.groupBy(key)
        .agg(F.min("doc_id").alias("dst"), count("*").alias("members"))
        .filter("members > 1")
    )
    members = df.select(key, col("doc_id").alias("src"))
    return join_summary(members, hubs, key).filter("src != dst").select("src", "dst")


def _compute_remaining_capacity(
    assignments: DataFrame, shards: int, capacity: float
) -> list[float]:
    """Return each shard's remaining capacity, which is negative if the shard is over capacity."""
    loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [capacity - loads.get(shard, 0) for shard in range(shards)]


def _propose_moves(
    assignments: DataFrame,
    edges: DataFrame,
    remaining_capacity: list[float],
    estimated_bytes: int,
) -> DataFrame:
    """Return documents with more neighbours in a ``target`` shard than in their own; ``gain`` is the difference."""
    neighbours = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    neighbour_counts = (
        edges.join(broadcast_if_small(neighbours, estimated_bytes), "neighbour")
        .groupBy("doc_id", "target")
        .count()
    )
    candidate = struct(
        "count", lit(remaining_capacity)[col("target")].alias("room"), "target"
    )
    current_shard_count = F.sum(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    return (
        neighbour_counts.join(
            broadcast_if_small(assignments, estimated_bytes), "doc_id"
        )
        .groupBy(*_ASSIGNMENT_COLUMNS)
        .agg(
            F.max(candidate).alias("best"),
            (F.max("count") - current_shard_count).alias("gain"),
        )
        .filter("gain > 0")
        .select(*_ASSIGNMENT_COLUMNS, "best.target", "best.room", "gain")
    )


def _resolve_move_conflicts(
    proposals: DataFrame, edges: DataFrame, estimated_bytes: int
) -> DataFrame:
    """Drop the lower-priority move when a document would leave the shard that its neighbour would enter."""
    priority = struct(
        col("size") <= col("room"),
        "gain",
        xxhash64("doc_id"),
        "doc_id",
        "shard",
        "target",
    )
    priorities = broadcast_if_small(
        proposals.select("doc_id", priority.alias("claim")), estimated_bytes
    )
    rejected = (
        edges.join(priorities, "doc_id")
        .join(priorities.toDF("neighbour", "rival"), "neighbour")
        .filter(
            "rival > claim AND (rival.shard = claim.target OR rival.target = claim.shard)"
        )
    )
    return proposals.join(
        broadcast_if_small(rejected.select("doc_id"), estimated_bytes),
        "doc_id",
        "left_anti",
    )


def _apply_move_quotas(proposals: DataFrame, seed: int) -> DataFrame:
    """Keep the moves within each shard pair's quota: the reverse flow plus a share of the target's free capacity."""
    shard_pair = ["shard", "target"]
    demand = col("demand")
    swap = col("swap")
    pair_window = Window.partitionBy(least(*shard_pair), greatest(*shard_pair))
    inflow = F.sum(demand - swap).over(Window.partitionBy("target"))
    accepted_fraction = least(lit(1.0), try_divide(greatest("room", lit(0.0)), inflow))
    quotas = (
        proposals.groupBy(*shard_pair, "room")
        .agg(F.sum("size").alias("demand"))
        .withColumn("swap", least(demand, F.sum(demand).over(pair_window) - demand))
        .select(
            *shard_pair, (swap + (demand - swap) * accepted_fraction).alias("quota")
        )
    )
    cumulative = with_random_order_running_totals(
        proposals, shard_pair, {"through": col("size")}, seed, first=[-col("gain")]
    )
    return cumulative.join(quotas, shard_pair).filter("through <= quota")


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    passes: int,
    seed: int,
) -> DataFrame:
    """Move documents to their neighbours' shards for up to ``passes`` iterations. Every move reduces the edge cut."""
    estimated_bytes = edges.count() * _ROW_BYTES
    for _ in range(passes):
        proposals = store_summary(
            _propose_moves(
                assignments,
                edges,
                _compute_remaining_capacity(assignments, shards, capacity),
                estimated_bytes,
            ),
            "wishes",
        )
        if proposals.isEmpty():
            break
        moves = _resolve_move_conflicts(proposals, edges, estimated_bytes)
        demands = moves.groupBy("target", "room").agg(F.sum("size").alias("demand"))
        if not demands.filter("demand > room").isEmpty():
            moves = store(_apply_move_quotas(store(moves, "moves"), seed), "moves")
            if moves.isEmpty():
                break
        with_targets = assignments.join(
            broadcast_if_small(moves.select("doc_id", "target"), estimated_bytes),
            "doc_id",
            "left",
        )
        assignments = store(
            with_targets.select(
                "doc_id", "size", coalesce("target", "shard").alias("shard")
            ),
            "placed",
        )
    return assignments


def _count_below(value: Column, bounds: list[float]) -> Column:
    """Count how many of the ascending ``bounds`` are below ``value``, using binary search."""
    if not bounds:
        return lit(0)
    middle = len(bounds) // 2
    count_if_above = middle + 1 + _count_below(value, bounds[middle + 1 :])
    return when(value > bounds[middle], count_if_above).otherwise(
        _count_below(value, bounds[:middle])
    )


def _assign_by_capacity(
    unassigned: DataFrame, remaining_capacity: list[float], seed: int
) -> DataFrame:
    """Order documents randomly and split them by cumulative size, in proportion to each shard's remaining capacity."""
    total_size = unassigned.select(F.sum("size")).first()[0] or 0
    *bounds, total_remaining = accumulate(
        max(remaining, 0) for remaining in remaining_capacity
    )
    midpoint = col("through") - col("size") / 2
    shard = _count_below(
        midpoint, [bound * total_size / (total_remaining or 1) for bound in bounds]
    )
    return with_random_order_running_totals(
        unassigned, [], {"through": col("size")}, seed
    ).select("doc_id", "size", shard.alias("shard"))


def assign_balanced_shards(
    nodes: DataFrame, links: DataFrame, shards: int, passes: int = 8, seed: int = 0
) -> DataFrame:
    """Return each ``doc_id`` and ``size`` with a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Few ``links`` (``src`` to ``dst``) cross shards, and each shard's size is within one document of an even share.
    Groups larger than a shard are split. Propagation runs for at most ``passes`` iterations. A size that is null
    or below 1 counts as 1, and ids are deduplicated with ``deduplicate_by_key``. Duplicate links, self-loops and
    links with a null or unknown id have no effect. Other columns are ignored, and the result is deterministic.
    """
    nodes = nodes.select(
        "doc_id", greatest(col("size").cast("long"), lit(1)).alias("size")
    )
    nodes = deduplicate_by_key(nodes, content="size")
    total_size, mean_size = nodes.select(F.sum("size"), avg("size")).first()
    capacity = (total_size or 0) / shards
    symmetric_links = links.filter("src != dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (doc_id, neighbour)"
    )
    edges = store_summary(symmetric_links.distinct(), "edges")
    linked_nodes = nodes.join(edges.select("doc_id").distinct(), "doc_id")
    random_shard = pmod(xxhash64("doc_id", lit(seed)), lit(shards)).cast("int")
    assignments = store(linked_nodes.withColumn("shard", random_shard), "placed")
    assignments = _propagate_labels(assignments, edges, shards, capacity, passes, seed)
    if min(_compute_remaining_capacity(assignments, shards, capacity)) < 0:
        cumulative = with_random_order_running_totals(
            assignments, ["shard"], {"through": col("size")}, seed
        )
        assignments = store(
            cumulative.filter(col("through") <= capacity).select(*_ASSIGNMENT_COLUMNS),
            "placed",
        )
    unassigned = store(nodes.join(assignments, "doc_id", "left_anti"), "unplaced")
    # Assign large documents first so that the small ones can even out the remaining imbalance.
    for size_filter in (col("size") > lit(mean_size), col("size") <= lit(mean_size)):
        assignments = assignments.union(
            store(
                _assign_by_capacity(
                    unassigned.filter(size_filter),
                    _compute_remaining_capacity(assignments, shards, capacity),
                    seed + 1,
                ),
                "placed",
            )
        )
    numbered = with_random_order_running_totals(
        assignments, ["shard"], {"number": lit(1)}, seed + 2
    )
    return numbered.select(*_ASSIGNMENT_COLUMNS, (col("number") - 1).alias("slot"))
