"""Run streaming queries that write each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake import schemas
from farelake.operators.joins import join_null_safe
from farelake.operators.versions import with_month
from farelake.session import checkpoint_dataframe
from farelake.store.warehouse import Table, Transaction, Warehouse


def read_file_stream(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or match a glob pattern."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def read_trip_stream(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream archived trips, adding the source file's ``month``."""
    return with_month(
        read_file_stream(
            spark, path, schemas.ARCHIVED_TRIPS_SCHEMA, max_bytes_per_batch
        )
    )


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that runs every ``trigger_interval`` or, if None, until input is exhausted.

    The checkpoint is stored in the warehouse under ``name``, so a restarted query resumes where it stopped.
    Spark allows only one active query per checkpoint location in a session.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class LiveTable:
    """A target table, its stream of ``changes``, and the ``apply`` callback that writes each micro-batch."""

    table: Table
    changes: DataFrame
    output_mode: str
    apply: Callable[[Transaction, DataFrame], None]

    def start(
        self, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that keeps the table up to date.

        The batch ID is committed atomically with the batch's rows, which makes writes idempotent: a batch
        that Spark replays after a crash is detected and not applied twice.
        """
        name = self.table.name

        def apply_once(batch: DataFrame, batch_id: int) -> None:
            if batch_id == warehouse.snapshot().stream_batches.get(name):
                # Write to the noop sink, since Spark's aggregation state only advances if the batch is computed.
                batch.write.format("noop").mode("append").save()
                return
            with warehouse.update() as txn:
                self.apply(txn, batch)
                txn.stream_batches[name] = batch_id

        return start_stream(
            self.changes,
            warehouse,
            name,
            apply_once,
            self.output_mode,
            trigger_interval,
        )

    def run_to_end(self, warehouse: Warehouse | None = None) -> DataFrame:
        """Process all available input and return the table. Defaults to a new scratch warehouse."""
        warehouse = warehouse or Warehouse.in_scratch(
            self.changes.sparkSession, self.table.name
        )
        self.start(warehouse).awaitTermination()
        return warehouse.read(self.table)


def get_affected_months(df: DataFrame) -> list[str]:
    """Return the distinct values of ``month``."""
    return [row.month for row in df.select("month").distinct().collect()]


def upsert(
    txn: Transaction, table: Table, updates: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``updates`` into the table on ``keys``, rewriting only the affected month partitions."""
    if txn.months(table):
        updates = checkpoint_dataframe(updates)
        unchanged_rows = join_null_safe(
            txn.read(table, get_affected_months(updates)), updates, keys, "left_anti"
        )
        updates = unchanged_rows.unionByName(updates)
    txn.replace_months(table, updates)
