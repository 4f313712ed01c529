"""Shared pre-aggregate logic. Aggregates are computed per file, so each month can be overwritten independently."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.versions import list_file_months
from farelake.session import run_concurrently
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Snapshot, Table, Transaction, Warehouse


@dataclass(frozen=True)
class Aggregate(Table):
    """A month-partitioned table and the ``plan`` that computes it from trips and the zone lookup.

    For a table sub-partitioned with ``split_by``, ``group`` lists the grouping keys of its percentile queries.
    The maximum group size is recorded at write time, so queries do not have to scan for skewed groups.
    """

    plan: Callable[[DataFrame, DataFrame], DataFrame] = field(kw_only=True)
    group: tuple[str, ...] = ()


def _record_max_group_sizes(
    txn: Transaction, aggregate: Aggregate, months: Sequence[str]
) -> None:
    group_sizes = (
        txn.read(aggregate, months)
        .groupBy("month", aggregate.split_by, *aggregate.group)
        .count()
    )
    max_sizes = {month: {} for month in months}
    for month, split, row_count in (
        group_sizes.groupBy("month", aggregate.split_by).max("count").collect()
    ):
        max_sizes[month][split] = row_count
    txn.largest_groups.setdefault(aggregate.name, {}).update(max_sizes)


def get_max_group_rows(
    snapshot: Snapshot, aggregate: Aggregate, splits: Sequence[str]
) -> int:
    """Return an upper bound on rows per ``group`` in these sub-partitions across all months. Runs no Spark job."""
    sizes_by_month = snapshot.largest_groups.get(aggregate.name, {})
    return sum(
        max_sizes.get(split, 0)
        for max_sizes in sizes_by_month.values()
        for split in splits
    )


def write_aggregates(
    txn: Transaction,
    aggregates: Iterable[Aggregate],
    trips: DataFrame,
    zones: DataFrame,
    months: Sequence[str],
) -> None:
    """Overwrite ``months`` of each aggregate from ``trips``, which must contain those months' complete files.

    The plans run concurrently. Each scans only the few columns it needs, which is cheaper than
    sharing one cache of all columns.
    """

    def write_aggregate(aggregate: Aggregate) -> None:
        txn.replace_months(aggregate, aggregate.plan(trips, zones), months)
        if aggregate.group:
            _record_max_group_sizes(txn, aggregate, months or txn.months(aggregate))

    run_concurrently(txn.spark, write_aggregate, aggregates)


def refresh_aggregates(
    warehouse: Warehouse,
    aggregates: Sequence[Aggregate],
    trips: DataFrame,
    zones: DataFrame,
) -> None:
    """Recompute the aggregates for the files in ``trips``, overwriting those files' existing rows."""
    with warehouse.update() as txn:
        # Months with no output rows only matter when there are existing rows or other tables.
        is_initial_single_table = txn.commit_no == 0 and len(aggregates) == 1
        write_aggregates(
            txn,
            aggregates,
            trips,
            zones,
            [] if is_initial_single_table else list_file_months(trips),
        )


def build_state(spark: SparkSession, data_dir: str, *aggregates: Aggregate) -> Snapshot:
    """Materialize ``aggregates`` from the originally published trips in a new warehouse and return its snapshot."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, aggregates[0].name)
    refresh_aggregates(warehouse, aggregates, tables.trips, tables.zone_lookup)
    return warehouse.snapshot()
