"""Export warehouse tables to a relational database for SQL dashboards.

Executors write staging tables in parallel. A single database transaction then replaces the changed months
and their ledger entries, so a partially applied correction is never visible.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.functions.files import is_monthly_trip_file
from farelake.ingest.load import ingest_newest
from farelake.operators.versions import list_file_months, with_month
from farelake.plans.monthly import FARE_MEDIANS, MONTHLY_AGGREGATES, WAIT_VALUES
from farelake.plans.wait_cache import WAIT_CACHE, compute_wait_percentiles
from farelake.session import checkpoint_dataframe, empty_dataframe, run_concurrently
from farelake.sources.tables import InputTables
from farelake.store.ledger import LEDGER
from farelake.store.warehouse import Snapshot, Warehouse

# Spark config key for the JDBC URL of the serving database.
SERVING_URL = "spark.farelake.servingUrl"

_ROWS_PER_BATCH = 10_000
_STAGING_ATTEMPTS = 3
_EXPORTED_TABLES = (*MONTHLY_AGGREGATES, FARE_MEDIANS)

# Some databases cannot compare or index the unbounded text type that Spark uses by default.
_KEY_TYPES = {
    "filename": "VARCHAR(255)",
    "month": "VARCHAR(7)",
    "end_month": "VARCHAR(7)",
}


@dataclass(frozen=True)
class ServingDatabase:
    """JDBC client for the serving database. ``properties`` holds connection properties such as user and password.

    ``connections`` caps the concurrent write connections per table; set it to match the database's capacity.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    def read(self, table: str) -> DataFrame:
        """Read a table or a parenthesised subquery with an alias."""
        reader = self.spark.read.option("preferTimestampNTZ", True)
        return reader.jdbc(self.url, table, properties=dict(self.properties))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        writer = df.write.options(
            numPartitions=self.connections, batchsize=_ROWS_PER_BATCH
        )
        if key_types := [
            f"{column} {sql_type}"
            for column, sql_type in _KEY_TYPES.items()
            if column in df.columns
        ]:
            writer = writer.option("createTableColumnTypes", ", ".join(key_types))
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    @contextmanager
    def connect(self) -> Iterator:
        """Open a JDBC connection for statements that Spark's writer cannot issue."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def quoted(self, column: str) -> str:
        """Quote a column name using the database's identifier quote string."""
        with self.connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return f"{quote}{column}{quote}"

    def has(self, table: str) -> bool:
        """Return whether a table with this unquoted name exists."""
        with self.connect() as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), table_name, None)
            ) as result_set:
                return result_set.next()

    def count_by(self, table: str, column: str) -> DataFrame:
        """Return the ``row_count`` for each value of ``column``, pushing the aggregation down to the database."""
        key = self.quoted(column)
        counts = self.read(
            f"(SELECT {key}, COUNT(*) AS row_count FROM {table} GROUP BY {key}) counted"
        )
        return counts.select(column, col("row_count").cast("long").alias("row_count"))

    def transact(self, statements: Sequence[str]) -> None:
        """Execute the statements in a single transaction."""
        with self.connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()


def _write_staging_table(
    database: ServingDatabase, df: DataFrame, staging_tables: list[str]
) -> str:
    """Write ``df`` to a new staging table and return its name, recording each table created in ``staging_tables``.

    A task that fails just after committing is retried and inserts duplicates. A row count check detects
    this, and the write is retried with a new staging table.
    """
    expected_count = df.count()
    for _ in range(_STAGING_ATTEMPTS):
        staging_table = f"staging_{uuid.uuid4().hex[:20]}"
        database.append(staging_table, df.limit(0))
        staging_tables.append(staging_table)
        database.append(staging_table, df)
        if (
            database.read(
                f"(SELECT COUNT(*) AS row_count FROM {staging_table}) counted"
            ).first()[0]
            == expected_count
        ):
            return staging_table
    raise RuntimeError(
        f"No exact copy of {expected_count} rows after {_STAGING_ATTEMPTS} attempts"
    )


def _serving_rows(state: Snapshot, months: Sequence[str]) -> dict[str, DataFrame]:
    """Return the rows to export for ``months``, keyed by target table name."""
    waits = compute_wait_percentiles(
        state.read(WAIT_VALUES, months), ["pickup_zone", "hour_of_day", "month"]
    )
    return {
        **{table.name: state.read(table, months) for table in _EXPORTED_TABLES},
        "wait_percentiles": checkpoint_dataframe(waits),
        WAIT_CACHE.name: state.read(WAIT_CACHE),
        LEDGER.name: with_month(state.read(LEDGER)).filter(col("month").isin(months)),
    }


def export(state: Snapshot, database: ServingDatabase) -> list[str]:
    """Export files whose ledger entry is missing or stale in the database, and return the loaded table names.

    Exports all five pre-aggregates, so any months can be rolled up in SQL, plus the precomputed fare medians,
    wait percentiles and wait cache. The ledger is keyed by filename. A missing table triggers a full reload.
    """
    pending_files = state.read(LEDGER).filter(is_monthly_trip_file(col("filename")))
    if not database.has(LEDGER.name):
        database.append(LEDGER.name, with_month(pending_files).limit(0))
        database.transact(
            [
                f"CREATE UNIQUE INDEX ledger_key ON {LEDGER.name} ({database.quoted('filename')})"
            ]
        )
    if all(database.has(table.name) for table in _EXPORTED_TABLES):
        pending_files = pending_files.join(
            database.read(LEDGER.name), pending_files.columns, "left_anti"
        )
    months = list_file_months(pending_files)
    if not months:
        return []
    tables = _serving_rows(state, months)
    month_predicate = f"{database.quoted('month')} IN ({', '.join(map(repr, months))})"
    staging_tables: list[str] = []

    def prepare_swap(table_name: str) -> list[str]:
        df = tables[table_name]
        database.append(table_name, df.limit(0))
        staging_table = _write_staging_table(database, df, staging_tables)
        delete_target = (
            f"{table_name} WHERE {month_predicate}"
            if "month" in df.columns
            else table_name
        )
        return [
            f"DELETE FROM {delete_target}",
            f"INSERT INTO {table_name} SELECT * FROM {staging_table}",
        ]

    try:
        swaps = run_concurrently(state.spark, prepare_swap, tables)
        database.transact([statement for swap in swaps for statement in swap])
    finally:
        database.transact(
            [f"DROP TABLE {staging_table}" for staging_table in staging_tables]
        )
    return list(tables)


def export_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest file versions, load the serving database, and return row counts per table and month.

    ``spark.farelake.servingUrl`` sets the target database. If it is unset, this is a dry run against
    an in-memory Derby database, which is only accessible in a single-process session.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "state")
    ingest_newest(warehouse, tables.all_versions, tables.zone_lookup)
    dry_run_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    database = ServingDatabase(spark, spark.conf.get(SERVING_URL, dry_run_url))

    def count_rows_by_month(table_name: str) -> DataFrame:
        counts = database.count_by(
            table_name, "end_month" if table_name == WAIT_CACHE.name else "month"
        )
        return counts.toDF("month", "row_count").withColumn(
            "table_name", lit(table_name)
        )

    empty_df = empty_dataframe(
        spark, "table_name string, month string, row_count bigint"
    )
    return reduce(
        DataFrame.unionByName,
        map(count_rows_by_month, export(warehouse.snapshot(), database)),
        empty_df,
    )
