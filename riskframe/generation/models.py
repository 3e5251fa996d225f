"""Language model interfaces and a client with rate limiting and retries.

A model is any picklable callable that takes a JSON request (``model``, ``messages``, ``max_tokens``,
``temperature``) and returns a JSON response with a list of ``content`` blocks.
"""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any

Json = dict[str, Any]
Model = Callable[[Json], Json]
HeaderSource = Callable[[bytes], Mapping[str, str]]
Transport = Callable[[str, bytes, Mapping[str, str]], bytes]

_MODEL_IN_URL = "{model}"
_TIMEOUT_SECONDS = 120.0


class TransientModelError(Exception):
    """A retryable failure, such as throttling, with the retry delay requested by the service."""

    def __init__(self, message: str, retry_after: float = 0.0):
        super().__init__(message)
        self.retry_after = retry_after


@dataclass(frozen=True)
class CallPolicy:
    """Generation parameters, rate limits, retry settings and the batch size for saving answers."""

    max_tokens: int = 900
    temperature: float = 0.2
    max_concurrency: int = 8
    requests_per_minute: float | None = None
    attempts: int = 4
    backoff_seconds: float = 1.0
    calls_per_wave: int = 20_000

    def __post_init__(self) -> None:
        if min(self.max_concurrency, self.attempts, self.calls_per_wave) < 1:
            raise ValueError(
                "max_concurrency, attempts and calls_per_wave must be at least 1"
            )

    @property
    def seconds_between_calls(self) -> float:
        """Minimum interval that keeps each concurrent client within its share of the rate limit."""
        if self.requests_per_minute is None:
            return 0.0
        return 60.0 * self.max_concurrency / self.requests_per_minute


DEFAULT_POLICY = CallPolicy()


class ModelClient:
    """Sends prompts sequentially, applying the policy's rate limit and retries.

    Concurrent clients use different ``lane`` indexes to stagger their first calls.
    """

    def __init__(
        self, model: Model, policy: CallPolicy = DEFAULT_POLICY, lane: int = 0
    ):
        self._model = model
        self._policy = policy
        initial_delay = (
            policy.seconds_between_calls * (lane + 1) / policy.max_concurrency
        )
        self._next_call = time.monotonic() + initial_delay

    def ask(self, model_id: str, prompt: str) -> str:
        """Send ``prompt`` as one user message, and return the text of the first content block."""
        request = {
            "model": model_id,
            "max_tokens": self._policy.max_tokens,
            "temperature": self._policy.temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        for attempt in range(self._policy.attempts - 1):
            try:
                return self._send(request)
            except TransientModelError as error:
                time.sleep(
                    max(error.retry_after, self._policy.backoff_seconds * 2**attempt)
                )
        return self._send(request)

    def _send(self, request: Json) -> str:
        time.sleep(max(0.0, self._next_call - time.monotonic()))
        self._next_call = time.monotonic() + self._policy.seconds_between_calls
        match self._model(request):
            case {"content": [{"text": str(text)}, *_]}:
                return text
        raise ValueError("The reply has no text in its first content block")


def post_over_http(url: str, body: bytes, headers: Mapping[str, str]) -> bytes:
    """Send a POST request, raising ``TransientModelError`` for retryable failures."""
    request = urllib.request.Request(url, body, dict(headers))
    try:
        with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.read()
    except urllib.error.HTTPError as error:
        retryable_codes = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
        if (
            error.code not in retryable_codes
            and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
        ):
            raise
        retry_after = error.headers.get("Retry-After", "")
        raise TransientModelError(
            str(error), float(retry_after) if retry_after.isdigit() else 0.0
        ) from error
    except OSError as error:
        raise TransientModelError(str(error)) from error


@dataclass(frozen=True)
class HostedModel:
    """A model served by an endpoint that accepts and returns JSON.

    If ``url`` contains ``{model}``, the model ID is sent there instead of in the body. ``body_fields``
    are added to every request. ``headers`` provides authentication; if callable, it is invoked with
    the body bytes on each request, so it can sign them or fetch a fresh token.
    """

    url: str
    headers: Mapping[str, str] | HeaderSource = field(default_factory=dict, repr=False)
    body_fields: Json = field(default_factory=dict)
    transport: Transport = post_over_http

    def __call__(self, request: Json) -> Json:
        url = self.url
        payload = {**self.body_fields, **request}
        if _MODEL_IN_URL in url:
            url = url.replace(
                _MODEL_IN_URL, urllib.parse.quote(payload.pop("model"), safe="")
            )
        body = json.dumps(payload).encode()
        headers = self.headers(body) if callable(self.headers) else self.headers
        response = self.transport(
            url, body, {"Content-Type": "application/json", **headers}
        )
        return json.loads(response)
