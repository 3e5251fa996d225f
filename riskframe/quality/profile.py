"""Column profiling for the raw input, including measures that have no validation rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, when

from riskframe.columns import INPUT_COLUMNS, MEASURES
from riskframe.functions.aggregates import sum_where
from riskframe.functions.numbers import is_finite, parse_number
from riskframe.operators.rows import add_group_placeholders


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts per input column, plus numeric stats for measures.

    The scan only counts occurrences of each column's distinct values, so each is parsed once.
    """
    unpivoted = raw.unpivot([], list(INPUT_COLUMNS), "column_name", "text")
    value_counts = unpivoted.groupBy("column_name", "text").count()
    text, number = col("text"), col("number")
    finite_value = when(is_finite(number), number)
    numeric_aggs = {
        "malformed_rows": sum_where("count", (trim(text) != "") & number.isNull()),
        "non_finite_rows": sum_where("count", ~is_finite(number)),
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
    }
    is_measure = col("column_name").isin(*MEASURES)
    return (
        add_group_placeholders(value_counts, "column_name", INPUT_COLUMNS)
        .withColumn("number", parse_number(text))
        .groupBy("column_name")
        .agg(
            sum_where("count", text.isNull()).alias("null_rows"),
            sum_where("count", trim(text) == "").alias("blank_rows"),
            count(text).alias("distinct_values"),
            *(when(is_measure, agg).alias(name) for name, agg in numeric_aggs.items()),
        )
    )
