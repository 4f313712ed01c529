"""Helpers for comparing results with each other and with their reference SQL."""

import io
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.builders import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture ``rows_read``, ``rows_shuffled`` and query ``plans`` for the block's jobs, available after it exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    sql_status_store = spark._jsparkSession.sharedState().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = list(
        map(
            sc._jsc.sc().statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
    )
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    queries = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        sql_status_store.executionsList()
    )
    metrics.plans = "\n".join(
        query.physicalPlanDescription()
        for query in queries
        if query.description() == job_group
    )


def _sort_key(row: tuple) -> tuple:
    exact_key = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact_key, [
        (index, float(f"{value:.7g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Sequence[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 tolerance for doubles."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, Sequence) else collect_tuples(expected),
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, not {len(expected_rows)}"


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"got {_columns(actual)}, expected {_columns(expected)}"
    assert_same_rows(actual, expected)
