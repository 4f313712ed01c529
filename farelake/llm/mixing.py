"""Mix sources according to target weights, producing shards that are each a representative sample of the mixture.

Each source's documents are put in a seeded random order, repeated for multiple epochs if the target exceeds
the source size, and split into blocks. This gives each source an exact block quota. A binary tree over the
shards splits the quotas with one multivariate hypergeometric draw per node, matching the distribution of a
global shuffle of the blocks. Each shard then takes its own range of every source's permuted blocks and is
shuffled locally. Only built-in Spark functions are used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from farelake.llm.frames import (
    let,
    deduplicate_by_key,
    with_random_order_running_totals,
    store,
    text_or_empty,
    word_count,
)
from farelake.llm.hypergeometric import multivariate_hypergeometric
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.operators.sequences import full_partition_window, preceding_rows_window

# Primes larger than any block count, so that striding by one of them visits every block exactly once.
_STRIDE_PRIMES = (
    2305843009213693951,
    1000000000000000003,
    999999999999999989,
    4611686018427387847,
)
_LEVELS_PER_STAGE = 4


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and return each document's ``doc_id``, ``source`` and ``size`` in words (0 for null text)."""
    docs = deduplicate_by_key(docs.select("doc_id", "text", "source"))
    return store(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size")),
        "sizes",
    )


def assign_cyclic_weights(
    sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordered by source name with nulls last."""
    cycle_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(cycle)
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", array(*map(lit, cycle))[cycle_index])
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``, its weighted share of ``scale`` times the corpus size.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Null
    is treated as a regular source. Duplicate weights are summed; a source with no positive weight gets target 0.
    """
    weight = col("weight")
    cap = max_epochs * col("source_size")
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")

    def sum_all(amount: Column) -> Column:
        return F.sum(amount).over(full_partition_window(cap_window))

    def sum_preceding(amount: Column) -> Column:
        return coalesce(F.sum(amount).over(preceding_rows_window(cap_window)), lit(0))

    # Water-filling: words per unit of weight if only the preceding sources are capped. The true level is the maximum.
    remaining_words = scale * sum_all(col("source_size")) - sum_preceding(cap)
    level = when(
        weight > 0,
        remaining_words / greatest(sum_all(weight) - sum_preceding(weight), weight),
    )
    target = when(
        weight > 0,
        least(cap, weight * F.max("level").over(full_partition_window(cap_window))),
    ).otherwise(0.0)
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter(weight > 0)
        .groupBy("source")
        .agg(F.sum(weight).cast("double").alias("weight"))
    )
    levels = join_null_safe(source_sizes, weights, ["source"], "left").withColumn(
        "level", level
    )
    return store(
        levels.select("source", "source_size", target.alias("target")), "targets"
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each source's ``quota`` of zero-based slots across shards whose sizes differ by at most one.

    Returns the ``first`` slot and the slot ``count`` for every ``shard`` and ``source`` pair with an allocation.
    """
    root_range = struct(
        "source",
        lit(0).cast("long").alias("first"),
        col("quota").cast("long").alias("count"),
    )
    nodes = quotas.select(
        F.sum("quota").alias("total"),
        lit(0).alias("low"),
        lit(num_shards).alias("high"),
        sort_array(collect_list(root_range)).alias("holdings"),
    )
    low = col("low")
    high = col("high")
    ranges = col("holdings")
    middle = shiftright(low + high, 1)
    left_size = expr(
        f"(total * shiftright(low + high, 1)) div {num_shards} - (total * low) div {num_shards}"
    )

    def take_slots(slots: Column, count: Column) -> Column:
        return slots.withField("count", count)

    def drop_slots(slots: Column, count: Column) -> Column:
        return slots.withField("first", slots["first"] + count).withField(
            "count", slots["count"] - count
        )

    def build_children(left_counts: Column) -> Column:
        return array(
            struct(
                low,
                middle.alias("high"),
                zip_with(ranges, left_counts, take_slots).alias("holdings"),
            ),
            struct(
                middle.alias("low"),
                high,
                zip_with(ranges, left_counts, drop_slots).alias("holdings"),
            ),
        )

    children = let(
        multivariate_hypergeometric(
            ranges["count"], left_size, xxhash64(lit(seed), low, high)
        ),
        build_children,
    )
    for depth in range((num_shards - 1).bit_length()):
        if depth and depth % _LEVELS_PER_STAGE == 0:
            nodes = store(nodes.repartition("low"), "tree")
        nodes = nodes.select("total", inline(children)).filter(low < high)
        nodes = nodes.withColumn(
            "holdings", F.filter(ranges, lambda slots: slots["count"] > 0)
        )
    return nodes.select(low.alias("shard"), inline("holdings"))


def _permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through an affine permutation of ``[0, count)``, with stride and offset derived from ``key``."""
    stride = array(*map(lit, _STRIDE_PRIMES))[
        pmod(key, lit(len(_STRIDE_PRIMES))).cast("int")
    ]
    return pmod(index.cast("decimal(18, 0)") * stride + key, count).cast("long")


def sample_mixture(
    sizes: DataFrame,
    targets: DataFrame,
    block_documents: int = 8,
    shard_blocks: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Sample the mixture, returning ``doc_id, source, size, epoch, shard, position`` per document occurrence.

    Documents are never split, so a source misses its target by at most half a document. No document repeats
    until its source completes an epoch, and documents without words are skipped. A shard holds at most
    ``shard_blocks`` blocks of at most ``block_documents`` documents. The result is deterministic for a given
    ``seed``, regardless of row order or partitioning. Empty input returns no rows.
    """
    size = col("size")
    source_size = col("source_size")
    epoch = col("epoch")
    ordered_docs = with_random_order_running_totals(
        sizes.filter(size > 0), ["source"], {"through": size, "number": lit(1)}, seed
    )
    # Sample a document in every epoch where its midpoint's cumulative offset is below the source's target.
    num_epochs = ceil((col("target") - col("through") + size / 2) / source_size).cast(
        "int"
    )
    samples = store(
        join_null_safe(ordered_docs, broadcast_if_small(targets), ["source"])
        .select(
            "*",
            explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1))).alias(
                "epoch"
            ),
        )
        .selectExpr(
            "doc_id",
            "source",
            "size",
            "epoch",
            f"(number - 1) div {block_documents} AS block",
        ),
        "taken",
    )
    block_offset = F.sum("blocks").over(
        preceding_rows_window(Window.partitionBy("source").orderBy(epoch))
    )
    epochs = store(
        samples.groupBy("source", "epoch")
        .agg((F.max("block") + 1).alias("blocks"))
        .withColumn("earlier", coalesce(block_offset, lit(0))),
        "epochs",
    )
    num_shards = math.ceil(
        (epochs.select(F.sum("blocks")).first()[0] or 1) / shard_blocks
    )
    shard_slots = split_quotas(
        epochs.groupBy("source").agg(F.sum("blocks").alias("quota")), num_shards, seed
    ).selectExpr(
        "source", "explode(sequence(first, first + count - 1)) AS ticket", "shard"
    )
    slot = col("earlier") + _permute_index(
        col("block"), col("blocks"), xxhash64(lit(seed), "source", epoch)
    )
    sample_slots = join_null_safe(
        samples, broadcast_if_small(epochs), ["source", "epoch"]
    ).withColumn("ticket", slot)
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), epoch, "doc_id"), "doc_id", epoch
    )
    return join_null_safe(sample_slots, shard_slots, ["source", "ticket"]).select(
        "doc_id",
        "source",
        "size",
        "epoch",
        "shard",
        (row_number().over(shard_window) - 1).alias("position"),
    )


def join_mixture_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Return the full document row for each occurrence in ``mixture``, partitioned by shard and sorted by position."""
    positions = store(mixture.select("doc_id", "shard", "position"), "mix")
    return (
        deduplicate_by_key(docs)
        .select("doc_id", struct("*").alias("doc"))
        .join(broadcast_if_small(positions), "doc_id")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("doc.*")
    )
