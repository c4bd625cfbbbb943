"""Jobs that build prompts and request batches for bulk model calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.prompts import (
    ENTITY_PROMPT,
    EXTRACT_PROMPT,
    OVERALL_PROMPT,
    TEMPERATURE,
    render_prompt,
)
from moodmill.operators.batching import BatchLimits, flatten_batches, pack_batches
from moodmill.operators.call_log import (
    ATTEMPT_KEY,
    CLASSIFIED,
    EXTRACTED,
    deduplicate_calls,
)
from moodmill.operators.joins import lookup_join
from moodmill.operators.selection import RECORD_FIELDS
from moodmill.sinks.jsonl import JsonLinesSink, read_json_lines
from moodmill.sources.posts import read_scorable
from moodmill.sources.tables import read_table
from moodmill.storage import new_folder, store


def classify_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    temperature: float = TEMPERATURE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write both classify prompts for each distinct text and entity as JSON Lines requests."""
    output_path = output_dir or new_folder(spark, "requests")
    prompt_inputs = (
        read_scorable(spark, data_dir, [platform]).select("text", "entity").distinct()
    )
    prompts = prompt_inputs.withColumns(
        {
            "overall_prompt": render_prompt(OVERALL_PROMPT, text="text"),
            "entity_prompt": render_prompt(ENTITY_PROMPT, text="text", entity="entity"),
        }
    )
    JsonLinesSink("requests").write(
        prompts.withColumn("temperature", F.lit(temperature)), output_path
    )
    return read_json_lines(spark, [output_path], prompts.schema)


def extract_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract prompt for each logged classify reply, flagged `outstanding` if no extract call succeeded."""
    calls = read_table(spark, data_dir, "model_calls")
    replies = deduplicate_calls(
        calls.filter(f"{CLASSIFIED} AND reply IS NOT NULL"), *ATTEMPT_KEY, "reply"
    )
    completed_attempts = (
        calls.filter(EXTRACTED)
        .selectExpr(*ATTEMPT_KEY, "true AS is_finished")
        .distinct()
    )
    return lookup_join(replies, completed_attempts, ATTEMPT_KEY).select(
        "call_id",
        *ATTEMPT_KEY,
        render_prompt(EXTRACT_PROMPT, text="reply").alias("prompt"),
        F.isnull("is_finished").alias("outstanding"),
    )


def request_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = "twitter",
    min_batch_size: int = BatchLimits.min_size,
    max_batch_size: int = BatchLimits.max_size,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a platform's records as one row per model batch, and return the stored batches flattened to records."""
    limits = BatchLimits(min_batch_size, max_batch_size)
    records = read_scorable(spark, data_dir, [platform]).selectExpr(*RECORD_FIELDS)
    return flatten_batches(store(pack_batches(records, limits), "batches", output_dir))
