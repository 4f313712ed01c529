"""Exact, interpolated percentiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory, which does not
scale to a busy zone or the largest licensee. This module sorts each group instead, which can spill to
disk, and first runs a cheap count to detect skewed groups that are too large even to sort.

A skewed group is never shuffled in full. A histogram with narrow bins identifies the few bins that
contain a target rank, and only their distinct values are fetched. Every other bin collapses to one
row with the bin's total weight, which preserves the target ranks. If a fetched bin is still too large,
the step repeats with finer bins. Large inputs usually have oversized groups, so they skip the initial
count and bin every group. In both cases the input files are scanned at most twice.

Between these steps, ``values`` always has the key columns plus ``_measure``, ``_value`` and ``_weight``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    floor,
    grouping,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from farelake.functions.hashing import FINGERPRINT, fingerprint
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.operators.sequences import full_partition_window, cumulative_window
from farelake.session import MAX_GROUP_ROWS, checkpoint_dataframe, get_size_limit
from farelake.store.folder import file_sizes

# Number of largest groups checked for skew. If all of them are skewed, every group is treated as skewed.
_MAX_LISTED_GROUPS = 1000

# An input is large if its file size exceeds this many bytes times the group row limit: 10 GB by default.
_LARGE_INPUT_BYTES_PER_GROUP_ROW = 100_000

# Bins per factor of e in each pass. In the last pass a bin spans at most about ten thousand distinct doubles.
_RESOLUTIONS = (2.0**6, 2.0**15, 2.0**27, 2.0**39)

# Pooled groups use coarser bins, because each part needs its own count per bin.
_POOLING_RESOLUTION = 2.0**4

# Offset that makes the logarithm of even the smallest positive double positive.
_LOG_OFFSET = 746.0


@dataclass(frozen=True)
class PercentileSpec:
    """The percentiles to compute for one numeric column, ignoring nulls.

    ``fractions`` maps each output column to its fraction, such as 0.5 for the median. ``count`` names an
    optional output column for the number of non-null values.
    """

    column: str
    fractions: Mapping[str, float]
    count: str | None = None


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    *wanted: PercentileSpec,
    weight: str | None = None,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``keys`` and compute the ``wanted`` percentiles, plus any aggregates in ``totals``.

    Each percentile is linearly interpolated at position ``fraction * (n - 1)`` of the sorted values,
    and is null if there are no values. ``weight`` optionally names a column of frequency weights.
    Group sizes are computed eagerly, and ``rows`` is read more than once, so it must
    be deterministic.
    """
    values = _unpivot_measures(rows, keys, wanted, weight)
    files = rows.inputFiles()
    if _is_large_input(rows.sparkSession, files):
        bins, groups = _compute_bins_and_totals(
            _unpivot_measures(rows, rows.columns, wanted, weight), keys, totals
        )
        result = _directly(_compress_values(values, keys, wanted, bins), keys, wanted)
    else:
        groups = (
            checkpoint_dataframe(
                rows.groupBy(*keys).agg(F.count("*").alias("_rows"), *totals)
            )
            if totals
            else None
        )
        is_skewed = (
            _detect_skewed_groups(groups, keys, col("_rows"))
            if totals
            else _detect_skewed_groups(rows, keys)
        )
        if is_skewed is not None and files:
            values = checkpoint_dataframe(values)
        result = _percentiles_from_values(values, keys, wanted, is_skewed)
    return join_null_safe(result, groups.drop("_rows"), keys) if totals else result


def bounded_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    *wanted: PercentileSpec,
    weight: str | None = None,
    group_rows: int,
) -> DataFrame:
    """Compute ``exact_percentiles`` for groups known to have at most ``group_rows`` rows, reading ``rows`` once."""
    if group_rows > get_size_limit(rows.sparkSession, MAX_GROUP_ROWS):
        return percentiles_from_counts(rows, keys, *wanted, weight=weight)
    return _directly(_unpivot_measures(rows, keys, wanted, weight), keys, wanted)


def percentiles_from_counts(
    rows: DataFrame,
    keys: Sequence[str],
    *wanted: PercentileSpec,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``exact_percentiles`` for low-cardinality values, such as wait times.

    ``rows`` is read once to count each distinct value, and later steps use only those counts.
    """
    counts = checkpoint_dataframe(
        _sum_weights_by_value(_unpivot_measures(rows, keys, wanted, weight), keys)
    )
    return _percentiles_from_values(
        counts, keys, wanted, _detect_skewed_groups(counts, keys)
    )


def duration_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    *wanted: PercentileSpec,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``exact_percentiles`` for trip durations in whole seconds, as a lazy plan that reads ``rows`` once.

    After counting by value, a group has at most one row per second between its minimum and maximum
    duration, regardless of its trip count, so skew detection is unnecessary.
    """
    return _directly(
        _sum_weights_by_value(_unpivot_measures(rows, keys, wanted, weight), keys),
        keys,
        wanted,
    )


def pooled_percentiles(
    rows: DataFrame,
    membership: DataFrame,
    keys: Sequence[str],
    *wanted: PercentileSpec,
    weight: str | None = None,
    part: Sequence[str] = (),
) -> DataFrame:
    """Compute ``exact_percentiles`` for overlapping groups, such as a zone, its borough and the whole city.

    ``membership`` has one row for each group of ``keys`` and each part of ``rows`` it contains. ``part``
    defaults to the non-key columns of ``membership``. Bins are counted once per part and merged per group,
    so a row is replicated only to the groups that have a target rank in its bin.
    """
    part = part or [column for column in membership.columns if column not in keys]
    membership = broadcast_if_small(membership)
    binned_df = _unpivot_measures(rows, part, wanted, weight).withColumn(
        "_band", _band(_POOLING_RESOLUTION)
    )
    part_bins = join_null_safe(
        _aggregate_bins(_values_to_bins(binned_df), part), membership, part
    )
    bins = checkpoint_dataframe(
        _flag_bins_to_refine(_aggregate_bins(part_bins, keys), keys, wanted)
    )
    bins_to_refine = checkpoint_dataframe(
        join_null_safe(_select_bins_to_refine(bins, keys), membership, keys)
    )
    candidates = join_null_safe(
        binned_df, broadcast_if_small(bins_to_refine), [*part, "_measure", "_band"]
    )
    values = checkpoint_dataframe(
        _sum_weights_by_value(candidates, keys).unionByName(
            _collapse_resolved_bins(bins, keys)
        )
    )
    return _percentiles_from_values(
        values, keys, wanted, _detect_skewed_groups(values, keys)
    )


def _unpivot_measures(
    rows: DataFrame,
    keys: Sequence[str],
    wanted: Sequence[PercentileSpec],
    weight: str | None = None,
) -> DataFrame:
    """Unpivot the ``wanted`` columns into rows of ``_measure`` (the spec's index), ``_value`` and ``_weight``."""
    values = [col(spec.column).cast("double") for spec in wanted]
    if len(values) == 1:
        measure_cols = [lit(0).alias("_measure"), values[0].alias("_value")]
    else:
        measure_cols = [posexplode(array(*values)).alias("_measure", "_value")]
    row_weight = col(weight) if weight else lit(1)
    return rows.select(*keys, *measure_cols, row_weight.alias("_weight")).withColumn(
        "_weight", when(col("_value").isNotNull(), col("_weight")).otherwise(0)
    )


def _sum_weights_by_value(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "_measure", "_value").agg(
        F.sum("_weight").alias("_weight")
    )


def _is_large_input(spark: SparkSession, files: Sequence[str]) -> bool:
    limit = _LARGE_INPUT_BYTES_PER_GROUP_ROW * get_size_limit(spark, MAX_GROUP_ROWS)
    return any(total > limit for total in accumulate(file_sizes(spark, files)))


def _compute_bins_and_totals(
    unpivoted_df: DataFrame, keys: Sequence[str], totals: Sequence[Column]
) -> tuple[DataFrame, DataFrame | None]:
    """Compute the coarsest bin counts and each group's ``totals`` in one scan of full-width unpivoted rows."""
    binned_df = _values_to_bins(
        unpivoted_df.withColumn("_band", _band(_RESOLUTIONS[0]))
    )
    if not totals:
        return _aggregate_bins(binned_df, keys), None
    group_cols = [*keys, "_measure"]
    grouped = binned_df.groupingSets(
        [[*group_cols, "_band"], group_cols], *group_cols, "_band"
    )
    is_group_total = grouping("_band").alias("_whole")
    agg_df = checkpoint_dataframe(
        grouped.agg(
            is_group_total, struct(*totals).alias("_totals"), *_bin_aggregations()
        )
    )
    return agg_df.filter("_whole = 0"), agg_df.filter(
        "_whole = 1 AND _measure = 0"
    ).select(*keys, "_totals.*")


def _detect_skewed_groups(
    rows: DataFrame, keys: Sequence[str], row_weight: Column | int = 1
) -> Column | None:
    """Return a predicate covering every group too large for one task to sort, or None if there are none."""
    limit = get_size_limit(rows.sparkSession, MAX_GROUP_ROWS)
    sizes = rows.groupBy(F.hash(*keys)).agg(F.sum(lit(row_weight)).alias("size"))
    largest_groups = sizes.orderBy(desc("size")).take(_MAX_LISTED_GROUPS)
    skewed_hashes = [key_hash for key_hash, size in largest_groups if size > limit]
    if not skewed_hashes:
        return None
    # Processing small groups separately costs an extra scan, which is only worthwhile if there are many.
    has_long_tail = len(skewed_hashes) < len(largest_groups) == _MAX_LISTED_GROUPS
    return F.hash(*keys).isin(skewed_hashes) if has_long_tail else lit(True)


def _percentiles_from_values(
    values: DataFrame,
    keys: Sequence[str],
    wanted: Sequence[PercentileSpec],
    is_skewed: Column | None,
) -> DataFrame:
    if is_skewed is not None:
        values = values.filter(~is_skewed).unionByName(
            _compress_values(values.filter(is_skewed), keys, wanted)
        )
    return _directly(values, keys, wanted)


def _add_cumulative_weights(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add the inclusive cumulative weight (``_through``) and total weight (``_size``) per group and measure.

    Partitions by the fingerprint of the keys, which sorts several times faster than strings.
    """
    window = Window.partitionBy(*FINGERPRINT, "_measure").orderBy(order)
    weight = F.sum("_weight")
    return (
        rows.withColumns(fingerprint(keys))
        .repartition(*FINGERPRINT)
        .withColumns(
            {
                "_through": weight.over(cumulative_window(window)),
                "_size": weight.over(full_partition_window(window)),
            }
        )
    )


def _percentile_position_sql(fraction: float) -> str:
    """Build SQL for a percentile's zero-based position in a group's sorted values."""
    return f"(double({fraction}) * (_size - 1))"


def _reaches_lower_rank_sql(number: int, fraction: float) -> str:
    """Build a SQL predicate for rows at or beyond the lower interpolation rank of a measure's percentile."""
    return f"(_measure = {number} AND _through > {_percentile_position_sql(fraction)})"


def _covers_rank_sql(number: int, fraction: float) -> str:
    """Build a SQL predicate for rows covering either interpolation rank of a measure's percentile."""
    return f"({_reaches_lower_rank_sql(number, fraction)} AND _through - _weight <= ceil({_percentile_position_sql(fraction)}))"


def _percentile_targets(wanted: Sequence[PercentileSpec]) -> list[tuple[int, float]]:
    return [
        (number, fraction)
        for number, spec in enumerate(wanted)
        for fraction in spec.fractions.values()
    ]


def _covers_any_rank_sql(wanted: Sequence[PercentileSpec]) -> str:
    return " OR ".join(
        _covers_rank_sql(*target) for target in _percentile_targets(wanted)
    )


def _interpolate_percentile(number: int, fraction: float) -> Column:
    """Build the aggregate expression that interpolates one percentile from a group's ranked values."""
    rank_filter = f"FILTER (WHERE {_covers_rank_sql(number, fraction)})"
    lower = f"min(_value) {rank_filter}"
    upper = f"max(_value) {rank_filter}"
    offset = f"max({_percentile_position_sql(fraction)} % 1) {rank_filter}"
    return expr(
        f"IF({lower} = {upper}, {lower}, (1 - {offset}) * {lower} + {offset} * {upper})"
    )


def _directly(
    values: DataFrame, keys: Sequence[str], wanted: Sequence[PercentileSpec]
) -> DataFrame:
    """Compute percentiles for groups that are each small enough for one task to sort."""
    aggregations = []
    for number, spec in enumerate(wanted):
        aggregations += [
            _interpolate_percentile(number, fraction).alias(name)
            for name, fraction in spec.fractions.items()
        ]
        if spec.count:
            aggregations.append(
                expr(f"max(IF(_measure = {number}, _size, 0))").alias(spec.count)
            )
    target_rows = _add_cumulative_weights(values, keys, "_value").filter(
        f"_size = 0 OR {_covers_any_rank_sql(wanted)}"
    )
    return (
        target_rows.groupBy(*FINGERPRINT, *keys).agg(*aggregations).drop(*FINGERPRINT)
    )


def _compress_values(
    values: DataFrame,
    keys: Sequence[str],
    wanted: Sequence[PercentileSpec],
    initial_bins: DataFrame | None = None,
) -> DataFrame:
    """Compress weighted values, preserving the ``wanted`` percentiles. The first pass uses any ``initial_bins``."""
    limit = get_size_limit(values.sparkSession, MAX_GROUP_ROWS)
    for resolution in _RESOLUTIONS:
        binned_df = values.withColumn("_band", _band(resolution))
        is_precomputed = initial_bins is not None and resolution == _RESOLUTIONS[0]
        bins = checkpoint_dataframe(
            _flag_bins_to_refine(
                (
                    initial_bins
                    if is_precomputed
                    else _aggregate_bins(_values_to_bins(binned_df), keys)
                ),
                keys,
                wanted,
            )
        )
        bins_to_refine = broadcast_if_small(_select_bins_to_refine(bins, keys))
        # Spark pushes a broadcast semi-join below this aggregate; a shuffle join receives only distinct values.
        candidates = join_null_safe(
            _sum_weights_by_value(binned_df, [*keys, "_band"]),
            bins_to_refine,
            bins_to_refine.columns,
            "left_semi",
        )
        values = candidates.drop("_band").unionByName(
            _collapse_resolved_bins(bins, keys)
        )
        if bins.filter(col("_needed") & (col("_rows") > limit)).isEmpty():
            break
        values = checkpoint_dataframe(values)
    return values


def log_bin_index(value: Column, resolution: float) -> Column:
    """Return an order-preserving logarithmic bin index, with ``resolution`` bins per factor of e."""
    bin_index = floor((log(F.abs(value)) + _LOG_OFFSET) * resolution)
    return when(value > 0, bin_index).when(value < 0, -bin_index).when(value == 0, 0)


def _band(resolution: float) -> Column:
    return log_bin_index(col("_value"), resolution)


def _bin_aggregations() -> list[Column]:
    agg_funcs = {"_weight": F.sum, "_rows": F.sum, "_low": F.min, "_high": F.max}
    return [agg_func(column).alias(column) for column, agg_func in agg_funcs.items()]


def _values_to_bins(binned_df: DataFrame) -> DataFrame:
    return binned_df.withColumns(
        {"_rows": lit(1), "_low": col("_value"), "_high": col("_value")}
    )


def _aggregate_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the total weight, row count, minimum and maximum per group, measure and bin."""
    return bins.groupBy(*keys, "_measure", "_band").agg(*_bin_aggregations())


def _flag_bins_to_refine(
    bins: DataFrame, keys: Sequence[str], wanted: Sequence[PercentileSpec]
) -> DataFrame:
    """Flag bins as ``_needed`` if they cover a target rank and contain more than one distinct value.

    Consecutive bins between two target ranks are merged, leaving only a few rows per group.
    """
    ranks_reached = " + ".join(
        f"int({_reaches_lower_rank_sql(*target)})"
        for target in _percentile_targets(wanted)
    )
    runs = _add_cumulative_weights(bins, keys, "_band").withColumns(
        {
            "_run": expr(ranks_reached),
            "_band": expr(f"IF({_covers_any_rank_sql(wanted)}, _band, NULL)"),
        }
    )
    needs_refinement = col("_band").isNotNull() & (col("_low") < col("_high"))
    merged_bins = _aggregate_bins(runs, [*FINGERPRINT, *keys, "_run"])
    return merged_bins.withColumn("_needed", needs_refinement).drop(
        *FINGERPRINT, "_run"
    )


def _select_bins_to_refine(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bins.filter("_needed").select(*keys, "_measure", "_band")


def _collapse_resolved_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse each bin that needs no refinement into a single weighted value."""
    return bins.filter(~col("_needed")).select(
        *keys, "_measure", col("_low").alias("_value"), "_weight"
    )
