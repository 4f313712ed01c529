"""The query result type: ordered rows and the period they cover."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from farelake.operators.ranking import top_k
from farelake.periods import Period


@dataclass(frozen=True)
class Answer:
    """A query result: ``rows`` sorted by ``order``, covering ``period`` (None before the first ingest)."""

    period: Period | None
    rows: DataFrame
    order: Sequence[Column]

    @classmethod
    def top(
        cls,
        period: Period | None,
        candidates: DataFrame,
        order: Sequence[Column],
        k: int,
    ) -> "Answer":
        """Build a result from the top ``k`` candidates by ``order``."""
        return cls(period, top_k(candidates, order, k), order)

    def numbered(self) -> DataFrame:
        """Prepend a 1-based ``row_no`` column to preserve the row order when stored or passed downstream."""
        sorted_df = self.rows.coalesce(1).sortWithinPartitions(*self.order)
        return sorted_df.select(
            (monotonically_increasing_id() + 1).cast("int").alias("row_no"), "*"
        )
