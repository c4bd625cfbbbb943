"""Fake models that record their calls to a directory and inject failures. All replies are synthetic."""

import json
import sys
import time
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from moodmill.inference.model import Model, ModelOptions, Reply, Request
from moodmill.inference.offline import OfflineModel
from tests.support import POLARITIES

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedModel(OfflineModel):
    """Scores with the test lexicon. A text's first classify calls return its status codes from `failures`, in order."""

    def __init__(
        self, log_dir: Path, failures: Mapping[str, Sequence[int | None]] | None = None
    ):
        super().__init__(POLARITIES)
        self._notes = log_dir / f"calls-{uuid.uuid4()}"
        self._notes.mkdir()
        self._failures = failures or {}

    def batches(self, step: str) -> list[list[str]]:
        """Return the texts of each batch recorded for `step`, across all tasks."""
        return [
            json.loads(path.read_text()) for path in self._notes.glob(f"{step}-*.json")
        ]

    def asked(self) -> Counter:
        """Return the number of classify calls per text."""
        return Counter(text for batch in self.batches("classify") for text in batch)

    @contextmanager
    def session(self) -> Iterator[Model]:
        self._note("session", [])
        yield self

    def classify(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        prior_calls = self.asked() if self._failures else Counter()
        self._note("classify", batch)
        pending_failures = (
            self._failures.get(request.text, ())[prior_calls[request.text] :]
            for request in batch
        )
        replies = super().classify(batch, options)
        return [
            Reply(statuses[0], "failed") if statuses else reply
            for statuses, reply in zip(pending_failures, replies)
        ]

    def extract(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        self._note("extract", batch)
        return super().extract(batch, options)

    def _note(self, step: str, batch: Sequence[Request]) -> None:
        temp_path = self._notes / f"{step}-{uuid.uuid4()}"
        temp_path.write_text(json.dumps([request.text for request in batch]))
        temp_path.rename(temp_path.with_suffix(".json"))


class TransientFailureModel(ScriptedModel):
    """Fails the first task attempt for partition 0 after it has made all its calls."""

    @contextmanager
    def session(self) -> Iterator[Model]:
        yield self
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            0,
            0,
        ):
            raise ConnectionResetError("executor lost")


class PermanentFailureModel(ScriptedModel):
    """Fails every attempt for partition 0, after waiting for `others` tasks to write results under `answers_dir`."""

    def __init__(self, log_dir: Path, answers_dir: str, others: int):
        super().__init__(log_dir)
        self._answers_dir = Path(answers_dir)
        self._others = others

    @contextmanager
    def session(self) -> Iterator[Model]:
        if TaskContext.get().partitionId() == 0:
            deadline = time.monotonic() + 30
            while (
                len(list(self._answers_dir.glob("*/*/part-*"))) < self._others
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            raise MemoryError("task lost for good")
        yield self


def chat_service(url: str, headers: Mapping[str, str], body: bytes) -> Reply:
    """Fake transport: raise if the prompt contains `break`, return 400 for `refuse`, else return positive sentiment."""
    prompt = json.loads(body)["messages"][0]["content"]
    if "break" in prompt:
        raise RuntimeError("gateway broke")
    arguments = '{"sentiment": "positif", "score": 0.9}'
    message = {
        "content": "positif 0.9",
        "tool_calls": [{"function": {"arguments": arguments}}],
    }
    return (
        Reply(400, "refused")
        if "refuse" in prompt
        else Reply(200, json.dumps({"choices": [{"message": message}]}))
    )


class EchoModel(Model):
    """Echoes each request text from both classify and extract, and raises if any text is `raise`."""

    def classify(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        if any(request.text == "raise" for request in batch):
            raise ConnectionError("no route")
        return [Reply(200, request.text or None) for request in batch]

    extract = classify
