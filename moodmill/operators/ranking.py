"""Top-N selection per group without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.columns import ColumnOrName

_MERGE_BUCKETS = 64


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `by` columns of the greatest row per key, comparing the `by` columns in order.

    Nulls sort lowest. Partial aggregation means each task shuffles only one row per key.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(F.struct(*by)).alias("_best"))
    return max_per_key.selectExpr(*keys, "_best.*")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows per group with a 1-based rank in `place`. `order_by` must be a total ordering.

    Spark applies the limit within each task before the shuffle. The remaining rows are merged in buckets
    first, because even `limit` rows from each of many tasks could overload a single task.
    """

    def select_top_rows(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", row_number).filter(f"place <= {limit}")

    bucketed = df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS)
    return select_top_rows(
        select_top_rows(bucketed, [*group_cols, "_lane"]).drop("_lane", "place"),
        group_cols,
    )


def top_with_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    totals: Sequence[str],
) -> DataFrame:
    """Like `top_per_group`, for input where each group also has one totals row flagged by `is_total`.

    The totals row is ranked first and its `totals` columns are copied to the other rows as `total_NAME`.
    This avoids recomputing `df` for a join.
    """
    top_rows = top_per_group(df, group_cols, [F.desc("is_total"), *order_by], limit + 1)
    window = Window.partitionBy(*group_cols).orderBy("place")
    with_totals = top_rows.withColumns(
        {f"total_{name}": F.first(name).over(window) for name in totals}
    )
    return (
        with_totals.filter("NOT is_total")
        .drop("is_total")
        .withColumn("place", F.col("place") - 1)
    )
