"""Record each model's evaluation metrics on held-out data."""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from farelake.store.warehouse import Table, Transaction

logger = logging.getLogger(__name__)

MODEL_METRICS = Table(
    "model_metrics", "model string, metric string, value double", monthly=False
)


def mae_aggregates(actual: str, predicted: str, baseline: Column) -> list[Column]:
    """Return aggregate expressions for the mean absolute error of a model and of its baseline."""
    return [
        avg(F.abs(col(actual) - col(predicted))).alias("mean_absolute_error"),
        avg(F.abs(col(actual) - baseline)).alias("baseline_mean_absolute_error"),
    ]


def record_metrics(transaction: Transaction, model: str, metrics: DataFrame) -> None:
    """Log the single row of ``metrics`` and store it, replacing the model's previous metrics."""
    metric_values = metrics.first().asDict()
    logger.info("%s on held-out data: %s", model, metric_values)
    new_metrics = transaction.spark.createDataFrame(
        pa.table(
            {
                "metric": list(metric_values),
                "value": pa.array(metric_values.values(), pa.float64()),
            }
        )
    ).withColumn("model", lit(model))
    other_model_metrics = transaction.read(MODEL_METRICS).filter(col("model") != model)
    transaction.replace_table(
        MODEL_METRICS, other_model_metrics.unionByName(new_metrics)
    )
