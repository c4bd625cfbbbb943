"""Range joins between post dates and each entity's reporting periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.dates import post_day
from moodmill.operators.joins import broadcast_if_small

PERIOD_COLUMNS = ["entity", "date_from", "date_to"]


def usable_periods(periods: DataFrame) -> DataFrame:
    """Return the distinct periods with a non-null entity and `date_from <= date_to`."""
    return periods.filter("entity IS NOT NULL AND date_from <= date_to").distinct()


def join_periods(df: DataFrame, periods: DataFrame, how: str = "inner") -> DataFrame:
    """Join `df` to `periods` on `entity` where `post_day` is within the period's inclusive bounds."""
    return _join_ranges(df, broadcast_if_small(periods), how)


def join_valid_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Inner join `df` to the distinct valid periods, returning each row once per matching period."""
    return _join_ranges(
        df, broadcast_if_small(usable_periods(periods), bounded_by=periods), "inner"
    )


def filter_posts_in_period(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep scraped rows posted within any of their entity's periods. Overlapping periods do not duplicate rows."""
    return join_periods(
        posts.withColumn("post_day", post_day()), periods, "left_semi"
    ).drop("post_day")


def with_period_position(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the position of each row's `post_day` relative to its entity's periods.

    `position` is covered, before_first, in_gap or after_last, or null if there is no date or no valid
    period. `days_off` is the number of days from an uncovered date to the nearest covered one.
    """
    coverage_ranges = broadcast_if_small(
        _build_coverage_ranges(usable_periods(periods)), bounded_by=periods
    )
    days_off = F.expr(
        "least(datediff(post_day, covered_until), datediff(covered_again, post_day))"
    )
    return _join_ranges(df, coverage_ranges, "left").select(
        *df.columns, "position", days_off.alias("days_off")
    )


def count_overlaps(periods: DataFrame) -> DataFrame:
    """Return each valid period with `overlapping`, the number of the entity's other periods it overlaps.

    A sweep over the bounds avoids a self-join: it counts the periods that start on or before the end
    date and subtracts those that end before the start date.
    """
    bounds = usable_periods(periods).selectExpr(
        "*", "stack(2, date_from, true, date_to, false) AS (day, opens)"
    )
    window = Window.partitionBy("entity").orderBy(F.unix_date("day"))
    started_count = F.count_if("opens").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    ended_count = F.expr("count_if(NOT opens)").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    running_counts = bounds.withColumns(
        {"begun": started_count, "already_over": ended_count}
    )
    return running_counts.groupBy(*PERIOD_COLUMNS).agg(
        F.expr("sum(if(opens, -already_over, begun)) - 1 AS overlapping")
    )


def _join_ranges(df: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    condition = F.expr(
        "entity = _range_entity AND post_day >= date_from AND post_day <= date_to"
    )
    return df.join(
        ranges.withColumnRenamed("entity", "_range_entity"), condition, how
    ).drop("_range_entity")


def _build_coverage_ranges(valid_periods: DataFrame) -> DataFrame:
    """Split each entity's timeline into disjoint covered and uncovered ranges, so a date matches exactly one."""
    window = Window.partitionBy("entity").orderBy("date_from", "date_to")
    max_prior_end = F.max("date_to").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    annotated = valid_periods.withColumns(
        {"reach": max_prior_end, "is_last": F.isnull(F.lead("date_from").over(window))}
    )
    ranges = annotated.selectExpr(
        "entity",
        """stack(3,
            if(reach IS NULL, 'before_first', 'in_gap'),
                coalesce(reach + 1, DATE '0001-01-01'), date_from - 1, reach, date_from,
            'covered',
                greatest(reach + 1, date_from), date_to, NULL, NULL,
            'after_last',
                greatest(reach, date_to) + 1, if(is_last, DATE '9999-12-31', NULL), greatest(reach, date_to), NULL
        ) AS (position, date_from, date_to, covered_until, covered_again)""",
    )
    return ranges.filter("date_from <= date_to")
