"""Streaming jobs that monitor the model service using its call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.calls import SUCCEEDED, RETRYABLE, hold_back_probability
from moodmill.functions.dates import MINUTE
from moodmill.operators.call_log import ATTEMPT_KEY, CLASSIFIED
from moodmill.sinks.tables import AppendTable, KeyedTable
from moodmill.sources.tables import read_spread
from moodmill.storage import new_folder
from moodmill.streaming.job import StreamJob
from moodmill.streaming.repeats import deduplicate_stream
from moodmill.streaming.replay import replay_table

_MAX_GAP_MICROS = 10 * MINUTE * 1_000_000
_PAIR_SCHEMA = "classify_call_id bigint, extract_call_id bigint, request_id bigint, attempt int, gap_ms bigint, extract_status int"
_HEALTH_SCHEMA = "window_start timestamp, calls bigint, accepted bigint, retryable bigint, throttled_secs bigint, probability double"


def call_pairs_stream(spark: SparkSession, folder: str) -> StreamJob:
    """Build a job that joins each successful classify call to its attempt's extract calls in the next ten minutes.

    A stream-stream outer join would require a watermark, which drops late matches. The job instead uses
    an inner join and also writes each classify call as its own row; `current_pairs` combines the two.
    """
    return StreamJob(
        AppendTable(spark, f"{folder}/pairs", _PAIR_SCHEMA),
        f"{folder}/progress",
        _build_pairs_and_classify_calls,
    )


def current_pairs(output_df: DataFrame) -> DataFrame:
    """Return all pairs in the output of `call_pairs_stream`, plus one row per unmatched classify call."""
    pairs = output_df.filter("extract_call_id IS NOT NULL")
    matched_ids = pairs.select("classify_call_id").distinct()
    unmatched = (
        output_df.filter("extract_call_id IS NULL")
        .distinct()
        .join(matched_ids, "classify_call_id", "left_anti")
    )
    return pairs.unionByName(unmatched)


def service_health_stream(spark: SparkSession, folder: str) -> StreamJob:
    """Build a job that tracks call counts and job-wide throttle probability in 5-minute windows (1-minute slide)."""
    table = KeyedTable(spark, f"{folder}/windows", _HEALTH_SCHEMA, ["window_start"])
    return StreamJob(table, f"{folder}/progress", _aggregate_health_windows)


def stream_pair_calls(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the call log through `call_pairs_stream` and return the pairs and unmatched classify calls."""
    job = call_pairs_stream(spark, output_dir or new_folder(spark, "stream"))
    return current_pairs(replay_table(job, read_spread(spark, data_dir, "model_calls")))


def stream_service_health(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replay the call log through `service_health_stream` and return the metrics for each window."""
    job = service_health_stream(spark, output_dir or new_folder(spark, "stream"))
    return replay_table(job, read_spread(spark, data_dir, "model_calls"))


def _build_pairs_and_classify_calls(calls: DataFrame) -> DataFrame:
    """Union call pairs with classify calls. The join key includes a time bucket to limit skew from hot request IDs."""
    timestamped_calls = calls.withColumn("micros", F.unix_micros("requested_at"))
    bucketed_calls = timestamped_calls.withColumn(
        "slice", F.expr(f"micros - pmod(micros, {_MAX_GAP_MICROS})")
    )
    classify_calls = bucketed_calls.filter(CLASSIFIED).selectExpr(
        "call_id AS classify_call_id", *ATTEMPT_KEY, "slice", "micros AS sent"
    )
    extract_calls = bucketed_calls.filter("step = 'extract'").selectExpr(
        "call_id AS extract_call_id",
        *ATTEMPT_KEY,
        "slice",
        "micros",
        "status_code AS extract_status",
    )
    buckets = F.expr(f"explode(array(slice, slice - {_MAX_GAP_MICROS}))")
    pairs = (
        deduplicate_stream(classify_calls, "classify_call_id")
        .join(
            deduplicate_stream(extract_calls, "extract_call_id").withColumn(
                "slice", buckets
            ),
            [*ATTEMPT_KEY, "slice"],
        )
        .filter(f"micros - sent BETWEEN 0 AND {_MAX_GAP_MICROS}")
        .withColumn("gap_ms", F.expr("(micros - sent) div 1000"))
    )
    return pairs.unionByName(classify_calls, allowMissingColumns=True)


def _aggregate_health_windows(calls: DataFrame) -> DataFrame:
    deduped = deduplicate_stream(
        calls.select("call_id", "requested_at", "status_code", "throttled_secs"),
        "call_id",
    )
    window_metrics = deduped.groupBy(
        F.window("requested_at", "5 minutes", "1 minute")
    ).agg(
        F.expr("count(*) AS calls"),
        F.expr(f"count_if({SUCCEEDED}) AS accepted"),
        F.expr(f"count_if({RETRYABLE}) AS retryable"),
        F.expr("sum(throttled_secs) AS throttled_secs"),
    )
    return window_metrics.withColumns(
        {
            "window_start": F.col("window.start"),
            "probability": hold_back_probability("calls", "accepted"),
        }
    )
