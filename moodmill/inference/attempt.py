"""One attempt at a table of requests: the only step of scoring that leaves the JVM."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from moodmill.functions.calls import OK, is_retryable
from moodmill.functions.prompts import EXTRACT_PROMPT
from moodmill.inference.model import Model, ModelOptions, PromptSpec, Reply, Request
from moodmill.inference.throttle import Throttle
from moodmill.operators.batching import BatchLimits
from moodmill.session import ship_package

# `step`, `status_code` and `reply` are those of the attempt's last call. `text` and `entity` are only
# kept for a request that got no answer, so that it can be sent again or looked into.
OUTCOME_SCHEMA = (
    "request_key binary, text string, entity string, "
    "step string, status_code int, reply string, throttled_secs double"
)
_OUTCOME_ARROW = pa.schema(
    {
        "request_key": pa.binary(),
        "text": pa.string(),
        "entity": pa.string(),
        "step": pa.string(),
        "status_code": pa.int32(),
        "reply": pa.string(),
        "throttled_secs": pa.float64(),
    }
)
_OUTCOMES_PER_TRANSFER = BatchLimits(1, 5_000)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Attempt:
    """Sends every request to the model once: a classify call and, if that gave a text, an extract call."""

    model: Model
    question: PromptSpec
    options: ModelOptions
    batch: BatchLimits
    throttle_delay: float

    def run(self, requests: DataFrame) -> DataFrame:
        """The outcome of each request. Every action on the result calls the model, so write it once."""
        ship_package(requests.sparkSession)
        return requests.select("request_key", *self.question.columns).mapInArrow(
            self._task, OUTCOME_SCHEMA
        )

    def _task(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in chunk.columns]
            for chunk in chunks
        )
        rows = chain.from_iterable(zip(*chunk) for chunk in columns)
        throttle = Throttle(self.throttle_delay)
        with self.model.session() as model:
            outcomes = chain.from_iterable(
                self._ask(model, throttle, batch) for batch in self.batch.cut(rows)
            )
            for transfer in _OUTCOMES_PER_TRANSFER.cut(outcomes):
                yield pa.record_batch(
                    list(map(list, zip(*transfer))), schema=_OUTCOME_ARROW
                )

    def _ask(
        self, model: Model, throttle: Throttle, rows: Sequence[tuple]
    ) -> Iterator[tuple]:
        requests = [Request(self.question.template, *row[1:]) for row in rows]
        judgements, waited = self._call(model.classify, requests, throttle)
        judged = [
            at
            for at, reply in enumerate(judgements)
            if reply.status_code == OK and reply.body is not None
        ]
        follow_ups = [Request(EXTRACT_PROMPT, judgements[at].body) for at in judged]
        extractions, waited_again = self._call(model.extract, follow_ups, throttle)
        extracted = dict(zip(judged, extractions))
        for at, (row, request) in enumerate(zip(rows, requests)):
            step, reply = (
                ("extract", extracted[at])
                if at in extracted
                else ("classify", judgements[at])
            )
            answered = at in extracted and reply.status_code == OK
            text, entity = (None, None) if answered else (request.text, request.entity)
            throttled_secs = waited + waited_again if at == 0 else 0.0
            yield row[0], text, entity, step, reply.status_code, _as_utf8(
                reply.body
            ), throttled_secs

    def _call(
        self, step: Callable, requests: list[Request], throttle: Throttle
    ) -> tuple[list[Reply], float]:
        """The replies to one batch and the seconds held back for it.

        If the model raises, one request may be to blame, so each is then sent on its own. That is not worth it when
        the exception's `status_code` says that the service is overloaded. Without one, the call had no response.
        """
        if not requests:
            return [], 0.0
        waited = throttle.wait()
        try:
            replies = list(step(requests, self.options))
        except Exception as error:
            failure = Reply.of_error(error)
            if len(requests) > 1 and not is_retryable(failure.status_code):
                singly = [self._call(step, [request], throttle) for request in requests]
                return [reply for (reply,), _ in singly], waited + sum(
                    secs for _, secs in singly
                )
            _log.exception("The model failed on %d requests", len(requests))
            replies = [failure] * len(requests)
        if len(replies) != len(requests):
            raise ValueError(
                f"the model gave {len(replies)} replies to {len(requests)} requests"
            )
        throttle.record(len(replies), sum(reply.status_code == OK for reply in replies))
        return replies, waited


def _as_utf8(body: str | None) -> bytes | None:
    """A reply cut off inside a surrogate pair must not fail the task that carries it."""
    return None if body is None else body.encode(errors="replace")
