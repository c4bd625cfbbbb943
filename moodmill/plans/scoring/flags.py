"""A scoring run configured by command-line flags."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.calls import MAX_RETRIES, THROTTLE_DELAY_SECS
from moodmill.functions.prompts import TEMPERATURE
from moodmill.inference.hosted import HostedModel
from moodmill.inference.model import OVERALL_SENTIMENT, ENTITY_SENTIMENT, ModelOptions
from moodmill.inference.scorer import CallPolicy, ModelScorer
from moodmill.operators.periods import filter_posts_in_period
from moodmill.operators.scoring import Scorer
from moodmill.operators.selection import records, filter_scorable
from moodmill.plans.scoring.runs import BATCHED_POLICY, offline_scorer
from moodmill.schemas import DEFAULT_PLATFORM, RECORD_SCHEMA, check_schema
from moodmill.session import run_in_parallel
from moodmill.sinks.published import (
    RESULT_SINK,
    Publication,
    PublishStats,
    result_folder,
)
from moodmill.sources.dumps import BucketPrefix, dumped_posts
from moodmill.sources.posts import resolve_platform
from moodmill.sources.query import read_query
from moodmill.sources.tables import post_table_name, read_catalog_posts, read_table
from moodmill.storage import new_folder

_SINK_FLAGS = (
    "suffix",
    "num_shards",
    "max_records_per_shard",
    "max_bytes_per_shard",
    "skip_if_empty",
)
_POLICY_FLAGS = (
    "throttle_delay",
    "retries",
    "max_callers",
    "requests_per_task",
    "instalments",
    "stop_after",
)


class RunResult(NamedTuple):
    """A run's publication, its statistics and its path relative to the output directory."""

    folder: str
    publication: Publication
    tally: PublishStats


def add_flags(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the scoring flags to `parser`."""
    source = parser.add_argument_group("what to score")
    source.add_argument(
        "--data_dir", required=True, help="the folder of the input tables"
    )
    source.add_argument(
        "--query_socmed",
        default=DEFAULT_PLATFORM,
        help="the platform; an unknown one reads twitter",
    )
    source.add_argument(
        "--in_periods",
        action="store_true",
        help="only posts within their entity's reporting periods",
    )
    source_override = source.add_mutually_exclusive_group()
    source_override.add_argument(
        "--query",
        help="SQL that gives the records, naming tables as in {twitter_posts}",
    )
    source_override.add_argument(
        "--table", help="read the posts from this catalog table instead"
    )
    source_override.add_argument(
        "--bucket_name",
        help="read scraper dumps from this bucket (a URI or folder) instead",
    )
    source.add_argument(
        "--prefix", default="", help="only the dumps whose names start with this"
    )

    model = parser.add_argument_group("the model")
    model.add_argument(
        "--endpoint", help="URL of a hosted model; without it the lexicon scores"
    )
    model.add_argument(
        "--model_name", default="", help="the model that the service should use"
    )
    model.add_argument(
        "--api_key_variable",
        help="the executors' environment variable that holds the key",
    )
    model.add_argument(
        "--unfiltered_fields",
        type=json.loads,
        help="JSON fields that turn its safety filters off",
    )
    model.add_argument("--temperature", type=float, default=TEMPERATURE)
    model.add_argument(
        "--toward_entity",
        action="store_true",
        help="ask about the entity, in batches; fail on errors",
    )

    calls = parser.add_argument_group("how it is called")
    calls.add_argument(
        "--throttle_delay",
        type=int,
        default=THROTTLE_DELAY_SECS,
        help="seconds to hold back",
    )
    calls.add_argument(
        "--retries",
        type=int,
        default=MAX_RETRIES,
        help="after rate limits and server errors",
    )
    calls.add_argument(
        "--max_callers", type=int, help="the most tasks that call the model at once"
    )
    calls.add_argument(
        "--requests_per_task",
        type=int,
        default=CallPolicy.requests_per_task,
        help="between saves",
    )
    calls.add_argument(
        "--instalments",
        type=int,
        help="settle the requests in at least this many parts",
    )
    calls.add_argument(
        "--stop_after",
        type=int,
        help="stop after this many instalments; the next run carries on",
    )

    output = parser.add_argument_group("the output")
    output.add_argument(
        "--output_dir", required=True, help="gets the results and the saved answers"
    )
    output.add_argument(
        "--suffix",
        default=RESULT_SINK.suffix,
        help="of the shards; .gz and .bz2 compress them",
    )
    output.add_argument("--num_shards", type=int, default=0)
    output.add_argument("--max_records_per_shard", type=int)
    output.add_argument("--max_bytes_per_shard", type=int)
    output.add_argument("--skip_if_empty", action="store_true")
    return parser


def parse_flags(argv: Sequence[str]) -> argparse.Namespace:
    """Parse the scoring flags, rejecting values of the wrong type before any data is read."""
    return add_flags(argparse.ArgumentParser(exit_on_error=False)).parse_args(argv)


def run_with_flags(spark: SparkSession, flags: argparse.Namespace) -> RunResult:
    """Select, score and publish according to `flags`. The output path uses the platform flag even if it is unknown."""
    result_dir = result_folder(flags.query_socmed, flags.toward_entity)
    sink = replace(RESULT_SINK, **{name: getattr(flags, name) for name in _SINK_FLAGS})
    scored = _build_scorer(spark, flags).score(_load_records(spark, flags))
    publication = Publication(spark, f"{flags.output_dir}/{result_dir}", sink)
    return RunResult(result_dir, publication, publication.replace(scored))


def platform_flag_entry(
    spark: SparkSession,
    data_dir: str,
    *,
    platform_flags: Sequence[str | None] = (None, "tiktok", "Facebook"),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the CLI once per platform flag (None omits the flag) and count each run's published records by sentiment."""
    common_args = [
        "--data_dir",
        data_dir,
        "--output_dir",
        output_dir or new_folder(spark, "results"),
    ]

    def run_and_count(platform_flag: str | None) -> DataFrame:
        flags = parse_flags(
            common_args
            if platform_flag is None
            else [*common_args, "--query_socmed", platform_flag]
        )
        result = run_with_flags(spark, flags)
        return (
            result.publication.read()
            .groupBy("sentiment")
            .count()
            .select(
                F.lit(flags.query_socmed).alias("flag"),
                "sentiment",
                F.lit(post_table_name(resolve_platform(flags.query_socmed))).alias(
                    "source_table"
                ),
                F.lit(result.folder).alias("folder"),
                F.col("count").alias("records"),
            )
        )

    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, run_and_count, platform_flags)
    )


def _build_scorer(spark: SparkSession, flags: argparse.Namespace) -> Scorer:
    task, policy = (
        (ENTITY_SENTIMENT, BATCHED_POLICY)
        if flags.toward_entity
        else (OVERALL_SENTIMENT, CallPolicy())
    )
    policy = replace(policy, **{name: getattr(flags, name) for name in _POLICY_FLAGS})
    options = ModelOptions(flags.temperature)
    answers_dir = f"{flags.output_dir}/{flags.query_socmed}/answers"
    if not flags.endpoint:
        return offline_scorer(spark, flags.data_dir, task, policy, answers_dir)
    model = HostedModel(
        flags.endpoint,
        flags.model_name,
        api_key_variable=flags.api_key_variable,
        unfiltered_fields=flags.unfiltered_fields,
    )
    return ModelScorer(model, task, options, policy, answers_dir)


def _load_records(spark: SparkSession, flags: argparse.Namespace) -> DataFrame:
    if flags.query:
        if flags.in_periods:
            raise ValueError(
                "--in_periods does not apply to --query; join {reporting_periods} in the query"
            )
        query_result = read_query(spark, flags.data_dir, flags.query)
        check_schema(query_result.schema, RECORD_SCHEMA, source="the query")
        return query_result.select(*RECORD_SCHEMA.names)
    platform = resolve_platform(flags.query_socmed)
    if flags.bucket_name:
        lines = BucketPrefix(flags.bucket_name, flags.prefix).read(spark)
        posts = dumped_posts(lines.filter(F.col("platform") == platform))
    elif flags.table:
        posts = read_catalog_posts(spark, flags.table)
    else:
        posts = read_table(spark, flags.data_dir, post_table_name(platform))
    if flags.in_periods:
        posts = filter_posts_in_period(
            posts, read_table(spark, flags.data_dir, "reporting_periods")
        )
    return records(filter_scorable(posts, platform))
