"""Single-pass heavy hitter detection that avoids shuffling infrequent values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGE_BUCKETS = 256
# For a sketch tracking k values, the error in any count is below _ERROR_FACTOR / k of the total row count.
_ERROR_FACTOR = 3


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that make up roughly `min_share` or more of a column's non-null rows, with `occurrences`.

    Counts come from Spark's frequent-items sketch, with an error below `min_share / 4` of the row count.
    A threshold of `0.75 * min_share` therefore includes every value above `min_share` and none below half
    of it. Partial sketches are merged in buckets first, so no single task has to merge them all.
    """
    max_items_tracked = math.ceil(4 * _ERROR_FACTOR / min_share)
    non_null = df.filter(F.col(column).isNotNull()).withColumn(
        "_lane", F.spark_partition_id() % _MERGE_BUCKETS
    )
    bucket_sketches = non_null.groupBy("_lane").agg(
        F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS total"),
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the aggregation on empty input.
    merged = bucket_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(total) AS total"),
    )
    top_items = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    )
    frequent = top_items.filter(F.col("count") >= 0.75 * min_share * F.col("total"))
    return frequent.select(
        F.col("item").alias(column), F.col("count").alias("occurrences")
    )
