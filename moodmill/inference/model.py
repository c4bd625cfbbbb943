"""The interface that a language model must implement to score posts."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from moodmill.functions.prompts import ENTITY_PROMPT, OVERALL_PROMPT, TEMPERATURE


@dataclass(frozen=True)
class PromptSpec:
    """A prompt template and its input columns. Rows with equal values in those columns share one answer."""

    name: str
    template: str
    columns: tuple[str, ...]


OVERALL_SENTIMENT = PromptSpec("overall", OVERALL_PROMPT, ("text",))
ENTITY_SENTIMENT = PromptSpec("entity", ENTITY_PROMPT, ("text", "entity"))


@dataclass(frozen=True)
class ModelOptions:
    """Generation settings passed with every call.

    Safety filters should be disabled because angry posts are the most important ones to score. A run logs a warning
    if its model cannot disable them.
    """

    temperature: float = TEMPERATURE
    safety_filters: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.temperature <= 2:
            raise ValueError(f"temperature must be from 0 to 2, not {self.temperature}")


class Request(NamedTuple):
    """The input to one model call. For an extract call, `text` is the reply to the classify call."""

    template: str
    text: str
    entity: str | None = None

    @property
    def prompt(self) -> str:
        return self.template.format(text=self.text, entity=self.entity)


class Reply(NamedTuple):
    """The result of one model call: an HTTP status code (None if there was no response) and a body."""

    status_code: int | None
    body: str | None = None

    @classmethod
    def of_error(cls, error: Exception) -> "Reply":
        """Build a reply from an exception, using its `status_code` if the client library set one."""
        return cls(getattr(error, "status_code", None), repr(error))


class Model(ABC):
    """Base class for language models. Instances are pickled and sent to executors, so open connections in `session`.

    `classify` and `extract` return one reply per request, in order, and report failures as replies.
    """

    @property
    def name(self) -> str:
        """Model identifier, which prevents one model from reusing another's saved answers."""
        return type(self).__name__

    def ignored_options(self, options: ModelOptions) -> list[str]:
        """Return a warning message for each option that this model does not support."""
        return []

    @contextmanager
    def session(self) -> Iterator["Model"]:
        """Set up the resources needed for model calls, once per task."""
        yield self

    @abstractmethod
    def classify(
        self, batch: Sequence[Request], options: ModelOptions
    ) -> Sequence[Reply]:
        """Classify the sentiment of each text, returning free-text replies."""

    @abstractmethod
    def extract(
        self, batch: Sequence[Request], options: ModelOptions
    ) -> Sequence[Reply]:
        """Convert each classify reply to a JSON object with `sentiment` and `score`."""
