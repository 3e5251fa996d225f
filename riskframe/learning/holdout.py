"""Holdout splitting and metrics for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, sqrt, when

from riskframe.curation.metrics import format_report


def is_held_out() -> Column:
    """Flag every fifth record id as held out: excluded from training, but still scored."""
    return col("record_id") % 5 == 0


def subset(is_unlabelled: Column, name: str) -> Column:
    """Return ``name`` for unlabelled records, otherwise ``'held_out'`` or ``'train'``."""
    return when(is_unlabelled, name).when(is_held_out(), "held_out").otherwise("train")


def accuracy(label_col: str, prediction_col: str) -> Column:
    """Return the fraction of correct predictions."""
    return avg(col(label_col).eqNullSafe(col(prediction_col)).cast("int")).alias(
        "held_out_accuracy"
    )


def rmse(label_col: str, prediction_col: str) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg((col(label_col) - col(prediction_col)) ** 2)).alias("held_out_rmse")


def report_holdout_metric(held_out: DataFrame, metric: Column) -> dict[str, object]:
    """Print and return the number of held-out rows and ``metric`` over them."""
    metrics = held_out.agg(count("*").alias("held_out_rows"), metric).first().asDict()
    print(format_report(metrics))
    return metrics
