"""Client for a hosted language model with a chat-completions-compatible HTTP API."""

import copy
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from http.client import HTTPException
from typing import Any

from moodmill.functions.calls import OK
from moodmill.inference.model import Model, ModelOptions, Reply, Request

Transport = Callable[[str, Mapping[str, str], bytes], Reply]

_TIMEOUT_SECS = 60

# Tool that the model must call in the extract step; the call's arguments contain the answer.
_ANSWER_TOOL = {
    "type": "function",
    "function": {
        "name": "report_sentiment",
        "description": "Report the sentiment label and the score that a text states.",
        "parameters": {
            "type": "object",
            "properties": {
                "sentiment": {"type": "string"},
                "score": {"type": "number"},
            },
        },
    },
}


def post_json(url: str, headers: Mapping[str, str], body: bytes) -> Reply:
    """Send one HTTP POST request. HTTP and connection errors are returned as replies instead of raised."""
    request = urllib.request.Request(url, data=body)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=_TIMEOUT_SECS) as response:
            return Reply(response.status, response.read().decode(errors="replace"))
    except urllib.error.HTTPError as http_error:
        with http_error:
            return Reply(http_error.code, str(http_error.reason))
    except (OSError, HTTPException) as connection_error:
        return Reply(None, repr(connection_error))


class HostedModel(Model):
    """Sends the requests in a batch concurrently, one HTTP call per request.

    Args:
        endpoint: the URL to post to.
        model_name: the model that the service should use.
        api_key_variable: the environment variable that holds the API key on the executors, if one is needed.
            The key itself never appears in a Spark plan or log.
        concurrency: the maximum number of concurrent calls per task.
        unfiltered_fields: the service-specific request fields that disable safety filters.
        transport: sends one request; override it to sign requests or route them through a gateway.
    """

    def __init__(
        self,
        endpoint: str,
        model_name: str,
        *,
        api_key_variable: str | None = None,
        concurrency: int = 8,
        unfiltered_fields: Mapping[str, Any] | None = None,
        transport: Transport = post_json,
    ):
        if not endpoint.startswith(("https://", "http://")):
            raise ValueError(f"the endpoint must be an HTTP URL, not {endpoint!r}")
        self._endpoint = endpoint
        self._model_name = model_name
        self._api_key_variable = api_key_variable
        self._concurrency = concurrency
        self._unfiltered_fields = dict(unfiltered_fields or {})
        self._transport = transport
        self._headers = {"Content-Type": "application/json"}
        self._map = map

    @property
    def name(self) -> str:
        return self._model_name

    def ignored_options(self, options: ModelOptions) -> list[str]:
        if options.safety_filters or self._unfiltered_fields:
            return []
        return [
            "The service's safety filters stay as they are: pass unfiltered_fields to turn them off."
        ]

    @contextmanager
    def session(self) -> Iterator["HostedModel"]:
        client = copy.copy(self)
        if self._api_key_variable:
            client._headers = {
                **self._headers,
                "Authorization": f"Bearer {os.environ[self._api_key_variable]}",
            }
        with ThreadPoolExecutor(self._concurrency) as pool:
            client._map = pool.map if self._concurrency > 1 else map
            yield client

    def classify(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        return [
            _extract_message_field(reply, "content")
            for reply in self._send(batch, options)
        ]

    def extract(self, batch: Sequence[Request], options: ModelOptions) -> list[Reply]:
        replies = self._send(
            batch, options, tools=[_ANSWER_TOOL], tool_choice="required"
        )
        return [
            _extract_message_field(reply, "tool_calls", 0, "function", "arguments")
            for reply in replies
        ]

    def _send(
        self, batch: Sequence[Request], options: ModelOptions, **fields: Any
    ) -> Iterator[Reply]:
        fields.update(model=self._model_name, temperature=options.temperature)
        if not options.safety_filters:
            fields.update(self._unfiltered_fields)

        def send_request(request: Request) -> Reply:
            body = {**fields, "messages": [{"role": "user", "content": request.prompt}]}
            try:
                return self._transport(
                    self._endpoint, self._headers, json.dumps(body).encode()
                )
            except Exception as error:
                return Reply.of_error(error)

        return self._map(send_request, batch)


def _extract_message_field(response: Reply, *path: str | int) -> Reply:
    """Extract `path` from the response's first message, with no body if it is missing. Failures pass through unchanged."""
    if response.status_code != OK:
        return response
    try:
        value = json.loads(response.body)
        for key in ("choices", 0, "message", *path):
            value = value[key]
    except (ValueError, LookupError, TypeError):
        return Reply(OK)
    return Reply(
        OK, value if value is None or isinstance(value, str) else json.dumps(value)
    )
