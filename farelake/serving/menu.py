"""Serving entry point: look up a question by number and answer it from stored state."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from farelake.ingest.cycle import ingest_latest_versions, get_last_seen_versions
from farelake.ingest.load import unfilled_months
from farelake.operators.versions import filter_to_latest_versions
from farelake.periods import REPORTING_WINDOW, Period
from farelake.plans.aggregate import Aggregate, refresh_aggregates
from farelake.plans.daily import (
    DAILY_RUSH_TIMES,
    DAILY_SHARED_COUNTS,
    DAILY_WAITS,
    MONTHLY_RUSH_TIMES,
)
from farelake.plans.monthly import FARE_MEDIANS, PAY_TOTALS
from farelake.serving import as_of, questions
from farelake.serving.answer import Answer
from farelake.session import run_concurrently
from farelake.sources.buckets import ArchiveBucket
from farelake.sources.tables import InputTables
from farelake.store.warehouse import Snapshot, Table, Warehouse


@dataclass(frozen=True)
class Question:
    """A registry entry: the latest-data query, the as-of query, and the tables that the as-of query reads."""

    name: str
    newest: Callable[[Snapshot], Answer]
    by_clock: Callable[[Snapshot, date, Period], Answer]
    clock_tables: tuple[Aggregate, ...]


QUESTION_REGISTRY = {
    "1": Question(
        "fares",
        questions.dearest_cells,
        lambda state, as_of_date, _window: as_of.rank_fare_cells_as_of(
            state, as_of_date
        ),
        (FARE_MEDIANS,),
    ),
    "2": Question(
        "waits",
        questions.longest_waits,
        lambda state, as_of_date, _window: as_of.rank_waits_as_of(state, as_of_date),
        (DAILY_WAITS,),
    ),
    "3": Question(
        "shared_rides",
        questions.best_matching_pairs,
        lambda state, as_of_date, _window: as_of.rank_match_rates_as_of(
            state, as_of_date
        ),
        (DAILY_SHARED_COUNTS,),
    ),
    "4": Question(
        "driver_pay",
        questions.pay_shares,
        lambda state, _as_of_date, window: questions.pay_shares(state, window),
        (PAY_TOTALS,),
    ),
    "5": Question(
        "rush_hour",
        questions.biggest_rush_shifts,
        lambda state, _as_of_date, window: as_of.rank_rush_shifts(state, window),
        (DAILY_RUSH_TIMES, MONTHLY_RUSH_TIMES),
    ),
}


class UnknownQuestionError(ValueError):
    """Raised when the question number is missing or not in the registry."""


def ask(
    state: Snapshot,
    question_id: str | int | None,
    as_of_date: date | None = None,
    window: Period = REPORTING_WINDOW,
) -> Answer:
    """Answer one of questions 1 to 5 from stored pre-aggregates.

    Without ``as_of_date``, the answer covers the latest complete months ingested. With it, questions 1 to 3
    look back from that date, and 4 and 5 cover ``window``. Pass a new snapshot for each request so that
    corrections are visible as soon as they are ingested. Raises ``LookupError`` if a table needed for an
    as-of query is missing data for any ingested file.
    """
    question = QUESTION_REGISTRY.get(str(question_id))
    if question is None:
        choices = ", ".join(
            f"{key} ({entry.name})" for key, entry in QUESTION_REGISTRY.items()
        )
        reason = (
            "No question was given"
            if question_id is None
            else f"There is no question {question_id!r}"
        )
        raise UnknownQuestionError(f"{reason}; choose one of {choices}")
    if as_of_date is None:
        return question.newest(state)
    if missing_months := unfilled_months(state, question.clock_tables):
        table_names = " or ".join(table.name for table in question.clock_tables)
        raise LookupError(
            f"The files of {', '.join(missing_months)} are missing from {table_names}; a sync adds them"
        )
    return question.by_clock(state, as_of_date, window)


def _with_month_range(answer: Answer) -> DataFrame:
    """Return the answer's numbered rows with the ``start_month`` and ``end_month`` of its period."""
    period = answer.period
    return answer.numbered().select(
        "row_no",
        lit(period and period.first_month).cast("string").alias("start_month"),
        lit(period and period.last_month).cast("string").alias("end_month"),
        *answer.rows.columns,
    )


def publish_answers(warehouse: Warehouse) -> dict[str, Table]:
    """Write each question's current answer from a single snapshot, and return the tables by question number."""
    with warehouse.update() as update:

        def publish(question_id: str) -> Table:
            df = _with_month_range(ask(update, question_id))
            table = Table(
                f"answer_{QUESTION_REGISTRY[question_id].name}",
                df.schema.toNullable().toDDL(),
                monthly=False,
            )
            update.replace_table(table, df)
            return table

        return dict(
            zip(
                QUESTION_REGISTRY,
                run_concurrently(warehouse.spark, publish, QUESTION_REGISTRY),
            )
        )


def answer_question(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the default view: the top ``limit`` rows of question 1 with their month, after all corrections."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "state")
    refresh_aggregates(
        warehouse,
        [FARE_MEDIANS],
        filter_to_latest_versions(tables.all_versions),
        tables.zone_lookup,
    )
    top_rows = _with_month_range(ask(warehouse.snapshot(), "1")).filter(
        col("row_no") <= limit
    )
    return top_rows.drop("start_month").withColumnRenamed("end_month", "month")


def serve_all_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: ingest the first listed file versions, apply corrections and publish answers.

    Returns the union of all five answers, keyed by ``question`` and ``row_no``. Columns that do not
    apply to a question are null.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, "state")
    all_listings = tables.bucket_listings
    first_listings = all_listings.groupBy("filename").agg(
        F.min(struct("listed_at", "etag")).alias("first")
    )
    for listings in (first_listings.select("filename", "first.*"), all_listings):
        ingest_latest_versions(
            warehouse, ArchiveBucket(tables), get_last_seen_versions(listings)
        )
    answers = [
        warehouse.read(table).select(lit(question_id).alias("question"), "*")
        for question_id, table in publish_answers(warehouse).items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), answers
    )
