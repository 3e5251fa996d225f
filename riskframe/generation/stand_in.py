"""Offline stub models for dry runs. They flag each role for review instead of giving advice.

Stubs are never used as a fallback; callers must select one explicitly.
"""

import hashlib
import json
from collections.abc import Callable, Mapping

from riskframe.columns import RISK
from riskframe.generation.models import HostedModel, Json
from riskframe.generation.service import ModelService

STUB_MODEL_ID = "stand-in"
_LINE_START = "job_role: "
_REQUIRED_FIELDS = {"api_version": "v1"}


def stand_in_model(request: Json) -> Json:
    """Return a stub response to a prompt built by this library.

    Each role extends to the risk field on its line, so it may contain delimiters.
    """
    return _build_stub_response(request, lambda line: line.rsplit(f" ; {RISK}: ", 1)[0])


def logged_prompt_model(request: Json) -> Json:
    """Return a stub response to a prompt with unknown fields, using each line's first as the role."""
    return _build_stub_response(request, lambda line: line.partition(" ; ")[0])


def digest_signature(body: bytes) -> Mapping[str, str]:
    """Build the signature header required by ``stand_in_endpoint``.

    The digest uses no secret, so it provides no authentication.
    """
    return {"x-signature": hashlib.sha256(body).hexdigest()}


def stand_in_endpoint(url: str, body: bytes, headers: Mapping[str, str]) -> bytes:
    """Simulate a hosted endpoint, rejecting calls without a valid API version and signature."""
    request = json.loads(body)
    is_signed = digest_signature(body).items() <= headers.items()
    if not (is_signed and _REQUIRED_FIELDS.items() <= request.items()):
        raise PermissionError(f"{url} refused the call")
    return json.dumps(stand_in_model(request)).encode()


def _build_stub_response(request: Json, extract_role: Callable[[str], str]) -> Json:
    lines = request["messages"][0]["content"].split("\n")
    records = (
        line.removeprefix(_LINE_START) for line in lines if line.startswith(_LINE_START)
    )
    advice = "".join(f"\n{extract_role(record)} : à revoir" for record in records)
    return {"content": [{"type": "text", "text": f"1. Personnes exposées{advice}"}]}


STUB_SERVICE = ModelService(stand_in_model, STUB_MODEL_ID)
LOGGED_PROMPT_STUB_SERVICE = ModelService(logged_prompt_model, STUB_MODEL_ID)
HOSTED_STUB_SERVICE = ModelService(
    HostedModel(
        "offline:{model}", digest_signature, _REQUIRED_FIELDS, stand_in_endpoint
    ),
    STUB_MODEL_ID,
)
