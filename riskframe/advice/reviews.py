"""Aggregate human annotations of advice lines and score the content checks against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    signum,
    struct,
    try_divide,
    when,
)

from riskframe.advice.content import REVIEW_QUESTIONS


def compute_consensus(annotations: DataFrame, min_margin: int = 2) -> DataFrame:
    """Return the majority label per ``sample_id`` and question, or null below ``min_margin``.

    Each reviewer gets one vote per line and question, set by the majority of their annotations.
    All anonymous annotations of a line count as a single reviewer's.
    """
    votes = (
        annotations.dropna(subset="sample_id")
        .distinct()
        .groupBy("sample_id", "reviewer_id")
        .agg(
            *(
                signum(F.sum(2 * col(name).cast("int") - 1)).alias(name)
                for name in REVIEW_QUESTIONS
            )
        )
    )
    labels = (
        when(F.abs(F.sum(q)) >= min_margin, F.sum(q) > 0).alias(q)
        for q in REVIEW_QUESTIONS
    )
    return votes.groupBy("sample_id").agg(*labels)


def compute_precision_recall(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute per-rule precision and recall of predicted violations against human labels."""
    pairs = [
        struct(
            lit(name).alias("rule"),
            (predictions[name] == (name == "names_sector")).alias("flagged"),
            (labels[name] == (name == "names_sector")).alias("breach"),
        )
        for name in REVIEW_QUESTIONS
    ]
    outcomes = (
        predictions.join(labels, "sample_id").select(inline(array(*pairs))).dropna()
    )
    predicted = col("flagged")
    actual = col("breach")
    return outcomes.groupBy("rule").agg(
        count("*").alias("lines"),
        count_if(actual).alias("breaches"),
        try_divide(count_if(predicted & actual), count_if(predicted)).alias(
            "precision"
        ),
        try_divide(count_if(predicted & actual), count_if(actual)).alias("recall"),
        avg((predicted == actual).cast("int")).alias("accuracy"),
    )
