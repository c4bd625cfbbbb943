"""Time-based window calculations that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TICKS_PER_BLOCK = 1 << 16


def trailing_counts(
    events: DataFrame, key: str, time_col: str, flag_col: str, windows_ms: Sequence[int]
) -> DataFrame:
    """Count preceding events with the same key, returning one row per event and `window_ms`.

    `earlier` counts strictly earlier events within the window, and `earlier_flagged` counts the subset
    where `flag_col` is true. Time is bucketed by the longest window and each event is replicated to the
    next bucket, which spreads a hot key across tasks. Each count is the difference of two running
    totals, because Spark would recompute a sliding frame for every row.
    """
    bucket_micros = max(windows_ms) * 1_000
    with_micros = events.withColumn("_micros", F.unix_micros(time_col))
    bucket_start = f"_micros - pmod(_micros, {bucket_micros})"
    replicated = with_micros.selectExpr(
        "*",
        f"stack(2, {bucket_start}, true, {bucket_start} + {bucket_micros}, false) AS (_slice, _own)",
    )
    bucket_window = Window.partitionBy(key, "_slice").orderBy("_micros")

    def count_in_window(count: Column, window_ms: int) -> Column:
        running_total = count.over(
            bucket_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        return running_total - count.over(
            bucket_window.rangeBetween(
                Window.unboundedPreceding, -window_ms * 1_000 - 1
            )
        )

    window_counts = [
        F.struct(
            F.lit(window_ms).alias("window_ms"),
            count_in_window(F.count("*"), window_ms).alias("earlier"),
            count_in_window(F.count_if(flag_col), window_ms).alias("earlier_flagged"),
        )
        for window_ms in windows_ms
    ]
    with_counts = replicated.withColumn("_windows", F.array(*window_counts)).filter(
        "_own"
    )
    return with_counts.select(*events.columns, F.inline("_windows"))


def with_run_start(df: DataFrame, tick_col: str) -> DataFrame:
    """Add `run_start`, the first value in each row's run of consecutive integers (gaps and islands).

    Values in `tick_col` must be unique. Runs are first detected within fixed-size blocks. Only segments
    that touch a block boundary, at most two per block, then need to be merged across blocks.
    """
    with_blocks = df.withColumn("_block", F.floor(F.col(tick_col) / TICKS_PER_BLOCK))
    with_segments = _with_chain_start(
        with_blocks, "_block", tick_col, tick_col, "_piece"
    )
    segments = with_segments.groupBy("_block", "_piece").agg(
        F.max(tick_col).alias("_last")
    )
    touches_boundary = (
        f"pmod(_piece, {TICKS_PER_BLOCK}) = 0 OR pmod(_last + 1, {TICKS_PER_BLOCK}) = 0"
    )
    grouped = segments.withColumn(
        "_company", F.expr(f"if({touches_boundary}, NULL, _block)")
    )
    runs = _with_chain_start(
        grouped, "_company", "_piece", "_last", "run_start"
    ).select("_block", "_piece", "run_start")
    return with_segments.join(runs, ["_block", "_piece"]).drop("_block", "_piece")


def _with_chain_start(
    ranges: DataFrame, group_col: str, start_col: str, end_col: str, name: str
) -> DataFrame:
    """Add column `name` with the start of each run of adjacent ranges in a group. `ranges` must be disjoint."""
    window = Window.partitionBy(group_col).orderBy(start_col)
    run_start = F.when(
        ~F.lag(end_col).over(window).eqNullSafe(F.col(start_col) - 1), F.col(start_col)
    )
    return ranges.withColumn(name, run_start).withColumn(name, F.max(name).over(window))
