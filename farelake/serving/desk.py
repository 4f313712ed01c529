"""Caching query service for a long-running process, where most requests are repeats."""

from dataclasses import dataclass
from datetime import date
from functools import lru_cache

from pyspark.sql import Row

from farelake.periods import REPORTING_WINDOW, Period, date_of
from farelake.serving.menu import ask
from farelake.store.warehouse import Warehouse


@dataclass(frozen=True)
class QueryResponse:
    """A collected query result: its ordered rows and the period they cover (None before the first ingest)."""

    period: Period | None
    rows: tuple[Row, ...]


class QueryService:
    """Serves the five questions, keeping up to ``capacity`` responses in an LRU cache.

    A response depends only on the question, the date, the window and the warehouse's latest commit. That
    commit is looked up on every request, so corrections are visible immediately.
    """

    def __init__(self, warehouse: Warehouse, capacity: int = 1024):
        self._warehouse = warehouse
        self._remembered = lru_cache(capacity)(self._fetch)

    def reply(
        self,
        question_id: str | int | None,
        as_of: date | None = None,
        window: Period = REPORTING_WINDOW,
    ) -> QueryResponse:
        """Return the result of ``ask`` on the latest snapshot. A cache hit runs no Spark job."""
        return self._remembered(
            self._warehouse.newest_commit(),
            question_id,
            as_of and date_of(as_of),
            window,
        )

    def _fetch(
        self,
        _commit_no: int,
        question_id: str | int | None,
        as_of: date | None,
        window: Period,
    ) -> QueryResponse:
        answer = ask(self._warehouse.snapshot(), question_id, as_of, window)
        return QueryResponse(answer.period, tuple(answer.rows.collect()))
