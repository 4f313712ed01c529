"""Ridge regression on trip features, fitted by backfitting, stored as an effects table and applied with joins.

Similar examples are first grouped into weighted cells, so the trips are aggregated only once. Each iteration
then refits every factor in turn on its partial residuals, using one aggregation of the cells per factor.
Every level gets an effect regardless of cardinality, and factor effects are never collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnull,
    lit,
    percentile,
    rint,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.operators.joins import broadcast_if_small
from farelake.session import checkpoint_dataframe

# Fitted model schema: one row per factor level, plus a null-level row for each slope and for the intercept.
EFFECT_COLUMNS = "term string, level string, level_id bigint, effect double"
_INTERCEPT = "intercept"
_LOOKUP_ROW_BYTES = 16

# Ridge penalty as a pseudo-count of trips. Shrinking effects towards zero stabilises rare levels.
_PRIOR_TRIP_COUNT = 5.0

# Fitting stops once an iteration reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 0.01


def log_percentile(examples: DataFrame, log_value: Column, fraction: float) -> float:
    """Return a percentile of a log-scale column, with values rounded to four decimals to limit cardinality."""
    counts = examples.groupBy(rint(log_value * 10_000).alias("step")).count()
    return counts.select(percentile("step", fraction, col("count"))).first()[0] / 10_000


@dataclass(frozen=True)
class Regression:
    """Additive model of ``label`` with one effect per factor level and one slope per ``numeric`` column.

    ``factors`` maps each factor to the columns whose combined values, including nulls, define its levels. List
    coarse factors before those nested in them, so that an unseen level can fall back to the coarser effect.
    The model predicts the mean label, or the given ``quantile`` of the label if one is set.
    """

    factors: Mapping[str, Sequence[str]]
    numeric: Sequence[str] = ()
    quantile: float | None = None

    def fit(self, examples: DataFrame) -> DataFrame:
        """Fit the model and return its effects. Requires at least one example."""
        columns = sorted(
            {column for factor in self.factors.values() for column in factor}
        )
        bins = [rint(col(name) * 10) for name in self.numeric]
        means = [avg(name).alias(name) for name in ("label", *self.numeric)]
        cells = checkpoint_dataframe(
            examples.groupBy(*columns, *bins).agg(count("*").alias("trips"), *means)
        )
        coefs, error = self._fit_constants(self._add_up({}, {}, cells))
        levels, lookups, prev_error = {}, {}, math.inf
        while error < (1 - _MIN_IMPROVEMENT) * prev_error:
            for factor in self.factors:
                lookups.pop(factor, None)
                levels[factor] = checkpoint_dataframe(
                    self._fit_levels(factor, self._add_up(coefs, lookups, cells))
                )
                lookups[factor] = self._lookup(levels[factor])
            prev_error = error
            coefs, error = self._fit_constants(self._add_up({}, lookups, cells))
        coefs_df = cells.sparkSession.createDataFrame(
            pa.table({"term": [*coefs], "effect": [*coefs.values()]})
        )
        effects = reduce(DataFrame.union, levels.values()).unionByName(
            coefs_df, allowMissingColumns=True
        )
        return (
            effects
            if self.quantile is None
            else self._raised_to_quantile(effects, examples)
        )

    def predict(self, effects: DataFrame, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the fitted effects."""
        coefs = dict(
            effects.filter(col("level_id").isNull()).select("term", "effect").collect()
        )
        return self._add_up(
            coefs, dict.fromkeys(self.factors, self._lookup(effects)), examples
        )

    def _level_id(self, factor: str) -> Column:
        columns = self.factors[factor]
        return xxhash64(lit(factor), *columns, *map(isnull, columns))

    @staticmethod
    def _lookup(effects: DataFrame) -> DataFrame:
        return broadcast_if_small(
            effects.select("level_id", "effect"), effects.count() * _LOOKUP_ROW_BYTES
        )

    def _add_up(
        self,
        coefs: Mapping[str, float],
        lookups: Mapping[str, DataFrame],
        df: DataFrame,
    ) -> DataFrame:
        """Add a ``prediction`` column using only the given coefficients and factor lookups."""
        terms = [
            lit(value) if term == _INTERCEPT else value * col(term)
            for term, value in coefs.items()
        ]
        df = df.withColumn("prediction", sum(terms, lit(0.0)))
        for factor, lookup in lookups.items():
            df = (
                df.join(lookup, self._level_id(factor) == col("level_id"), "left")
                .withColumn("prediction", col("prediction") + zeroifnull("effect"))
                .drop(*lookup.columns)
            )
        return df

    def _fit_levels(self, factor: str, cells: DataFrame) -> DataFrame:
        """Fit one factor's effects to the cell residuals, ``label - prediction``."""
        columns = self.factors[factor]
        effect = F.sum(col("trips") * (col("label") - col("prediction"))) / (
            F.sum("trips") + _PRIOR_TRIP_COUNT
        )
        return (
            cells.groupBy(*columns)
            .agg(effect.alias("effect"))
            .select(
                lit(factor).alias("term"),
                struct(*columns).cast("string").alias("level"),
                self._level_id(factor).alias("level_id"),
                "effect",
            )
        )

    def _fit_constants(self, cells: DataFrame) -> tuple[dict[str, float], float]:
        """Solve the normal equations on the residuals. Return the slopes and intercept, and the squared error."""
        values = [*map(col, self.numeric), lit(1.0), col("label") - col("prediction")]
        sums = cells.select(
            *(F.sum(col("trips") * x * y) for x in values for y in values)
        ).first()
        moments = np.reshape(sums, (len(values), len(values)))
        penalty = np.diag([_PRIOR_TRIP_COUNT] * len(self.numeric) + [0.0])
        solution = np.linalg.solve(moments[:-1, :-1] + penalty, moments[-1, :-1])
        # Add the prior to the error so that a perfect fit does not keep iterating on floating-point noise.
        error = moments[-1, -1] - solution @ moments[-1, :-1] + _PRIOR_TRIP_COUNT
        return dict(zip([*self.numeric, _INTERCEPT], solution.tolist())), error

    def _raised_to_quantile(self, effects: DataFrame, examples: DataFrame) -> DataFrame:
        """Return the effects with the intercept shifted by the target quantile of the residuals."""
        residual = col("label") - col("prediction")
        offset = log_percentile(
            self.predict(effects, examples), residual, self.quantile
        )
        return effects.withColumn(
            "effect",
            col("effect") + when(col("term") == _INTERCEPT, offset).otherwise(0),
        )
