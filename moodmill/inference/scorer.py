"""LLM sentiment scoring with prompt deduplication, persisted responses and retries for transient errors."""

import hashlib
import logging
import math
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from time import sleep

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.calls import (
    FIRST_BACKOFF_SECS,
    MAX_RETRIES,
    RETRYABLE,
    THROTTLE_DELAY_SECS,
)
from moodmill.functions.columns import digest
from moodmill.functions.sentiment import INFERENCE_ERROR
from moodmill.inference.answers import AnswerLog
from moodmill.inference.attempt import Attempt
from moodmill.inference.model import OVERALL_SENTIMENT, Model, ModelOptions, PromptSpec
from moodmill.operators.batching import BatchLimits
from moodmill.operators.call_log import EXTRACTED, with_answers
from moodmill.operators.joins import ROWS_PER_PIECE, HotKeys, broadcast_if_few
from moodmill.session import estimate_num_partitions
from moodmill.storage import WorkFolder, new_folder, store

# Tasks per core in each instalment when max_callers is unset, to reduce idle time spent waiting for stragglers.
_TASKS_PER_CORE = 4
_MIN_REQUESTS_PER_TASK = 100
# The intermediate tables are mostly free text, which Parquet's default Snappy codec compresses poorly.
_TEXT_COMPRESSION = "zstd"
_COUNTERS = (
    "count(*) AS requests",
    "count(*) + count_if(step = 'extract') AS calls",
    f"count_if({EXTRACTED}) AS answered",
    f"count_if({RETRYABLE}) AS retryable",
    "coalesce(sum(throttled_secs), 0) AS throttled_secs",
)

_log = logging.getLogger(__name__)


class ModelFailure(RuntimeError):
    """Raised when requests fail permanently and the policy sets `fail_on_error`."""


class RunStopped(RuntimeError):
    """Raised when a run reaches its instalment limit. Rerun with the same `answers_dir` to resume."""


@dataclass(frozen=True)
class CallPolicy:
    """Batching, throttling, retry and concurrency settings for model calls.

    Attributes:
        batch: limits on the number of requests per batch.
        throttle_delay: seconds to sleep between checks while the model is overloaded.
        retries: maximum number of retries after a rate limit or a server error.
        first_backoff: seconds before the first retry; the delay doubles with each further retry.
        fail_on_error: raise `ModelFailure` instead of scoring a failed request as inference_error.
        max_callers: maximum number of tasks calling the model concurrently; None leaves it to the cluster.
        requests_per_task: approximate maximum number of requests a task sends before its responses are saved.
        instalments: minimum number of chunks to process sequentially, each including its retries. More are used
            if a chunk would need more than one task per caller.
        stop_after: raise `RunStopped` after this many instalments, to spread the cost over several runs.
    """

    batch: BatchLimits = BatchLimits(1, 32)
    throttle_delay: float = THROTTLE_DELAY_SECS
    retries: int = MAX_RETRIES
    first_backoff: float = FIRST_BACKOFF_SECS
    fail_on_error: bool = False
    max_callers: int | None = None
    requests_per_task: int = 2_000
    instalments: int | None = None
    stop_after: int | None = None

    def __post_init__(self) -> None:
        if min(self.throttle_delay, self.retries, self.first_backoff) < 0:
            raise ValueError("delays and the number of retries must not be negative")
        counts = (
            self.max_callers,
            self.requests_per_task,
            self.instalments,
            self.stop_after,
        )
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "max_callers, requests_per_task, instalments and stop_after must be at least 1"
            )

    @property
    def needs_instalments(self) -> bool:
        """Whether instalments are explicitly configured, or required to limit concurrency or stop early."""
        return bool(
            self.instalments
            or self.max_callers
            or self.stop_after
            or self.fail_on_error
        )


class ModelScorer:
    """Scores the sentiment of each row with a language model.

    Each task saves its results to `answers_dir` on completion, so an executor or application failure only loses
    the calls of unfinished tasks. A rerun with the same directory, model, prompt and options only sends
    unanswered requests. `counters` accumulates this scorer's requests, calls, answered, retryable and
    throttled_secs metrics across all attempts.
    """

    def __init__(
        self,
        model: Model,
        prompt_spec: PromptSpec = OVERALL_SENTIMENT,
        options: ModelOptions = ModelOptions(),
        policy: CallPolicy = CallPolicy(),
        answers_dir: str | None = None,
    ):
        self._attempt = Attempt(
            model, prompt_spec, options, policy.batch, policy.throttle_delay
        )
        self._question = prompt_spec
        self._policy = policy
        self._answers_dir = answers_dir
        config_bytes = repr((model.name, prompt_spec.template, options)).encode()
        self._table_name = (
            f"{prompt_spec.name}-{hashlib.sha256(config_bytes).hexdigest()[:12]}"
        )
        self.counters: Counter[str] = Counter()
        for warning in model.ignored_options(options):
            _log.warning("%s", warning)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `sentiment` and `score` columns. Calls the model eagerly; the result only reads saved responses."""
        return self.score_with_run(df).drop("scored_in_run")

    def score_with_run(self, df: DataFrame) -> DataFrame:
        """Like `score`, but also add `scored_in_run`, the 1-based run in `answers_dir` that produced the response."""
        spark = df.sparkSession
        prompt_columns = self._question.columns
        answer_log = self.attempts(spark)
        # Snapshot the input first, because hours may pass before the responses are joined back.
        snapshot = store(df, "rows", compression=_TEXT_COMPRESSION)
        without_collation = [
            F.col(name).cast("string").alias(name) for name in prompt_columns
        ]
        requests = snapshot.groupBy(*without_collation).agg(F.count("*").alias("rows"))
        with WorkFolder(spark, "requests") as scratch_dir:
            key_counts, max_answers = self._ask(requests, answer_log, scratch_dir)
            hot_keys = HotKeys(key_counts, ["request_key"], F.col("hot_hash"))
        return answer_log.join_to(
            snapshot, self._request_key(), hot_keys, max_answers
        ).fillna({"sentiment": INFERENCE_ERROR})

    def attempts(self, spark: SparkSession) -> AnswerLog:
        """Return the log that stores the result of every attempt."""
        self._answers_dir = self._answers_dir or new_folder(spark, "answers")
        return AnswerLog(spark, f"{self._answers_dir}/{self._table_name}")

    def _request_key(self) -> Column:
        """Hash the prompt columns. Digests are incompressible, so they are recomputed, not carried with the text."""
        return digest(*self._question.columns)

    def _ask(
        self, requests: DataFrame, answer_log: AnswerLog, scratch_dir: str
    ) -> tuple[DataFrame, int]:
        """Process the pending `requests`: those with non-null text and no saved answer.

        Only pending requests and hot keys are staged in `scratch_dir`. Returns the staged table (empty if there are
        no hot keys) and an upper bound on the number of answers in the log afterwards.

        With instalments, each partition is sorted by key hash and each instalment reads one hash range. The ranges
        span the minimum to the maximum hash, so the first and last are never empty. Every instalment reads from every
        file, so unless the policy or the log requires them, all requests share one position and are sent in one pass.
        """
        spark = requests.sparkSession
        policy = self._policy
        run_number = 1
        is_pending = F.isnotnull("text")
        requests = requests.withColumn("request_key", self._request_key())
        key_hash = F.xxhash64("request_key")
        num_logged = 0
        if answer_log.exists():
            last_run, num_logged = (
                answer_log.read().agg(F.max("run"), F.count("*")).first()
            )
            run_number += last_run or 0
            answered = answer_log.answers().select("request_key", "scored_in_run")
            requests = requests.join(
                broadcast_if_few(answered, num_logged), "request_key", "left"
            )
            is_pending &= F.isnull("scored_in_run")
        use_instalments = policy.needs_instalments or not answer_log.saves_each_task()
        is_hot_key = F.col("rows") > ROWS_PER_PIECE
        hash_columns = {
            "position": F.when(is_pending, key_hash if use_instalments else 0),
            "hot_hash": F.when(is_hot_key, key_hash),
        }
        hashed = (
            requests.filter(is_pending | is_hot_key)
            .withColumns(hash_columns)
            .drop("request_key", "scored_in_run")
        )
        observation = Observation()
        observed = hashed.observe(
            observation,
            F.expr("(count(position), min(position), max(position), max(rows)) AS all"),
        )
        ordered = (
            observed.sortWithinPartitions("position") if use_instalments else observed
        )
        staged = store(ordered, "waiting", scratch_dir, compression=_TEXT_COMPRESSION)
        num_pending, min_hash, max_hash, max_rows = observation.get["all"]

        num_callers = (
            policy.max_callers
            or _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        min_instalments = (
            math.ceil(num_pending / (num_callers * policy.requests_per_task))
            if use_instalments
            else 1
        )
        num_instalments = max(policy.instalments or 1, min_instalments)
        num_tasks = estimate_num_partitions(
            spark,
            math.ceil(num_pending / num_instalments),
            (_MIN_REQUESTS_PER_TASK, policy.requests_per_task),
        )
        num_tasks = min(num_tasks, policy.max_callers or num_tasks)
        boundaries = (
            sorted(
                {
                    min_hash + (max_hash + 1 - min_hash) * i // num_instalments
                    for i in range(num_instalments + 1)
                }
            )
            if num_pending
            else []
        )
        for num_completed, (start, end) in enumerate(pairwise(boundaries)):
            if num_completed == policy.stop_after:
                raise RunStopped(
                    f"stopped after {num_completed} instalments; answers are in {self._answers_dir}"
                )
            self._settle(
                staged.filter(F.col("position").between(start, end - 1)),
                num_tasks,
                answer_log,
                run_number,
            )
        _log.info("Model usage so far: %s", dict(self.counters))
        key_counts = staged if (max_rows or 0) > ROWS_PER_PIECE else staged.limit(0)
        return key_counts, num_logged + num_pending

    def _settle(
        self,
        requests: DataFrame,
        num_tasks: int,
        answer_log: AnswerLog,
        run_number: int,
    ) -> None:
        """Send `requests` and retry transient failures. Backoff happens on the driver, so no task sits idle."""
        policy = self._policy
        for attempt in range(1, policy.retries + 2):
            observation = Observation()
            results = self._attempt.run(
                _repartition_round_robin(requests, num_tasks).withColumn(
                    "request_key", self._request_key()
                )
            )
            log_records = with_answers(results).selectExpr(
                "*", f"{run_number} AS run", f"{attempt} AS attempt"
            )
            saved = answer_log.append(
                log_records.observe(observation, *map(F.expr, _COUNTERS))
            )
            metrics = observation.get
            self.counters.update(metrics)
            num_to_retry = metrics["retryable"] if attempt <= policy.retries else 0
            num_failed = metrics["requests"] - metrics["answered"] - num_to_retry
            if num_failed and policy.fail_on_error:
                raise ModelFailure(
                    f"{num_failed} requests failed in attempt {attempt}; see {self._answers_dir}"
                )
            if not num_to_retry:
                return
            backoff_secs = policy.first_backoff * 2 ** (attempt - 1)
            _log.warning(
                "%d requests hit rate limits or server errors; retrying in %s s",
                num_to_retry,
                backoff_secs,
            )
            sleep(backoff_secs)
            requests = saved.filter(RETRYABLE)
            num_tasks = min(num_tasks, math.ceil(num_to_retry / _MIN_REQUESTS_PER_TASK))


def _repartition_round_robin(parquet_df: DataFrame, num_partitions: int) -> DataFrame:
    """Distribute each Parquet file's rows round-robin, avoiding the in-memory sort that `repartition` performs."""
    partition_id = F.expr(
        f"int(pmod(hash(_metadata.file_name) + _metadata.row_index, {num_partitions}))"
    )
    return (
        parquet_df.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )
