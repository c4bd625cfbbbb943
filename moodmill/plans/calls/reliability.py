"""Model service reliability reports: retries, throttling, usage and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.calls import (
    SUCCEEDED,
    FIRST_BACKOFF_SECS,
    MAX_RETRIES,
    RATE_LIMITED,
    RETRYABLE,
    SERVER_ERROR,
    hold_back_probability,
)
from moodmill.functions.dates import MINUTE, epoch_interval, utc_day
from moodmill.operators.call_log import ATTEMPT_KEY, EXTRACTED, deduplicate_calls
from moodmill.operators.joins import broadcast_if_few
from moodmill.operators.timeline import trailing_counts, with_run_start
from moodmill.sources.tables import read_table
from moodmill.storage import checkpoint_with_metric, store


def retry_passes(
    spark: SparkSession,
    data_dir: str,
    *,
    retries: int = MAX_RETRIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the retry policy over each request's logged attempts and write the results partitioned by queue.

    The partitions are `queue=ok`, `queue=pending` and `queue=dead_letter` (failed and exhausted
    requests). Calls that the policy would not have made are counted in `surplus_calls`.
    """
    outcome_expr = f"""CASE
        WHEN {EXTRACTED} THEN 'ok'
        WHEN {RETRYABLE} THEN 'retryable'
        WHEN {SUCCEEDED} THEN 'pending'
        ELSE 'failed' END AS outcome"""
    calls = deduplicate_calls(
        read_table(spark, data_dir, "model_calls"),
        *ATTEMPT_KEY,
        "requested_at",
        outcome_expr,
    )
    attempts = calls.groupBy(*ATTEMPT_KEY).agg(
        F.expr("count(*) AS calls"),
        F.expr("max_by(outcome, (requested_at, call_id)) AS outcome"),
    )
    allowed_attempts = range(1, retries + 2)
    requests = attempts.groupBy("request_id").agg(
        F.array(
            *(
                F.expr(f"max(if(attempt = {attempt}, outcome, NULL))")
                for attempt in allowed_attempts
            )
        ).alias("outcomes"),
        F.array(
            *(
                F.expr(f"sum(if(attempt BETWEEN 1 AND {attempt}, calls, 0))")
                for attempt in allowed_attempts
            )
        ).alias("made"),
        F.sum("calls").alias("all_calls"),
    )
    last_attempt = F.coalesce(
        *(
            F.expr(f"if(outcomes[{attempt - 1}] <=> 'retryable', NULL, {attempt})")
            for attempt in allowed_attempts[:-1]
        ),
        F.lit(allowed_attempts[-1]),
    )
    statuses = requests.withColumn("attempts", last_attempt).selectExpr(
        "request_id",
        "attempts",
        "coalesce(replace(outcomes[attempts - 1], 'retryable', 'exhausted'), 'pending') AS status",
        "made[attempts - 1] AS calls",
        "all_calls - made[attempts - 1] AS surplus_calls",
        f"{FIRST_BACKOFF_SECS} * (shiftleft(1L, attempts - 1) - 1) AS backoff_secs",
    )
    with_queue = statuses.withColumn(
        "queue", F.expr("if(status IN ('ok', 'pending'), status, 'dead_letter')")
    )
    return store(with_queue, "requests", output_dir, split_by=["queue"]).drop("queue")


def throttle_probability(
    spark: SparkSession, data_dir: str, *, windows_ms: Sequence[int] = (1, 60_000)
) -> DataFrame:
    """Compute the probability that adaptive throttling would have delayed each logged call, per window length."""
    call_log = read_table(spark, data_dir, "model_calls")
    calls = deduplicate_calls(
        call_log, "worker_id", "requested_at", f"{SUCCEEDED} AS is_accepted"
    )
    with_counts = trailing_counts(
        calls, "worker_id", "requested_at", "is_accepted", windows_ms
    )
    return with_counts.select(
        "call_id",
        "window_ms",
        "worker_id",
        F.col("earlier").alias("requests"),
        F.col("earlier_flagged").alias("accepted"),
        hold_back_probability("earlier", "earlier_flagged").alias("probability"),
    )


def model_usage_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up calls by outcome, billed tokens and throttled seconds per platform and day, per platform and overall."""
    call_log = read_table(spark, data_dir, "model_calls").withColumn(
        "call_day", utc_day("requested_at")
    )
    tokens_expr = (
        "coalesce(bigint(prompt_tokens), 0) + coalesce(reply_tokens, 0) AS tokens"
    )
    counters = {
        "calls": "count(*)",
        "answered": f"count_if({SUCCEEDED})",
        "rate_limited": f"count_if({RATE_LIMITED})",
        "server_errors": f"count_if({SERVER_ERROR})",
        "other_errors": f"count_if(({SUCCEEDED} OR {RETRYABLE}) IS NOT TRUE)",
        "tokens": "sum(tokens)",
        "throttled_secs": "sum(throttled_secs)",
    }
    calls = deduplicate_calls(
        call_log, "platform", "call_day", "status_code", tokens_expr, "throttled_secs"
    )
    daily = calls.groupBy("platform", "call_day").agg(
        *(F.expr(sql).alias(name) for name, sql in counters.items())
    )
    # A rollup of empty input has no grand total. A placeholder row guarantees one; its own groups are dropped below.
    padded = daily.unionByName(
        spark.sql("SELECT 0L AS calls"), allowMissingColumns=True
    )
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'platform' ELSE 'job' END AS grain"
    )
    totals = padded.rollup("platform", "call_day").agg(
        grain, *(F.sum(name).alias(name) for name in counters)
    )
    return (
        totals.filter("calls > 0 OR grain = 'job'")
        .fillna(0)
        .select("grain", "platform", "call_day", *counters)
    )


def service_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_calls: int = 3,
    min_error_share: float = 0.25,
) -> DataFrame:
    """Report each run of consecutive degraded minutes with its calls, retryable errors and affected requests.

    A minute is degraded if it has at least `min_calls` calls and a retryable error rate of at least `min_error_share`.
    """
    call_log = read_table(spark, data_dir, "model_calls").withColumn(
        "minute", epoch_interval("requested_at", MINUTE)
    )
    minute_counts = (
        deduplicate_calls(call_log, "minute", f"{RETRYABLE} AS is_error")
        .groupBy("minute")
        .agg(F.expr("count(*) AS calls"), F.expr("count_if(is_error) AS errors"))
    )
    degraded = minute_counts.filter(
        (F.col("calls") >= min_calls)
        & (F.col("errors") >= F.col("calls") * min_error_share)
    )
    outage_minutes, num_outage_minutes = checkpoint_with_metric(
        with_run_start(degraded, "minute"), F.count("*")
    )
    errors = call_log.filter(RETRYABLE).join(
        broadcast_if_few(outage_minutes, num_outage_minutes), "minute"
    )
    affected_requests = errors.groupBy("run_start").agg(
        F.count_distinct("request_id").alias("requests_hit")
    )
    outages = outage_minutes.groupBy("run_start").agg(
        F.timestamp_seconds(F.min("minute") * MINUTE).alias("started_at"),
        F.timestamp_seconds((F.max("minute") + 1) * MINUTE).alias("ended_at"),
        F.sum("calls").alias("calls"),
        F.sum("errors").alias("errors"),
    )
    return (
        outages.join(affected_requests, "run_start", "left")
        .drop("run_start")
        .fillna({"requests_hit": 0})
    )
