"""Tests for model calls. Prompts, replies, URLs and keys are fake; no network requests are made."""

import io
import json
import time
import urllib.error
import urllib.request
import uuid
from dataclasses import replace

import pytest

from riskframe.curation.records import curate
from riskframe.generation import models
from riskframe.generation.batch import answer_prompts
from riskframe.generation.models import (
    ModelClient,
    CallPolicy,
    HostedModel,
    TransientModelError,
)
from riskframe.generation.queries import (
    extract_model_replies,
    generate_with_hosted_model,
)
from riskframe.generation.service import ModelService, load_hosted_service
from riskframe.generation.stand_in import (
    HOSTED_STUB_SERVICE,
    digest_signature,
    stand_in_endpoint,
)
from riskframe.generation.upkeep import refresh_advice, read_stored_advice
from riskframe.operators.rows import create_local_df
from riskframe.session import session_settings
from riskframe.sources.store import TableStore
from tests.support import (
    frame,
    record,
    reply,
    stopping_before,
    collect_tuples,
    write_tables,
)

URL = "https://model.invalid/messages"
TWO_BLOCK_RESPONSE = {"content": [{"text": "first"}, {"text": "second"}]}


class FakeClock:
    def __init__(self):
        self.now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(models, "time", FakeClock())
    return models.time


@pytest.fixture
def endpoint(monkeypatch, clock):
    """Return a helper that mocks HTTP responses or errors and records (time, request) pairs."""

    def mock_responses(*outcomes):
        request_log = []

        def urlopen(request, timeout):
            outcome = outcomes[len(request_log)]
            request_log.append((clock.now, request))
            if isinstance(outcome, Exception):
                raise outcome
            return io.BytesIO(json.dumps(outcome).encode())

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return request_log

    return mock_responses


def http_error(code, headers=None):
    return urllib.error.HTTPError(URL, code, "made up", headers or {}, None)


def logging_model(log_dir, failing=()):
    """Return a stub model that logs each call to a file, since it runs in worker processes."""
    log_dir.mkdir()

    def model(request):
        prompt = request["messages"][0]["content"]
        start_time = time.time()
        time.sleep(0.02)
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps([prompt, start_time, time.time()])
        )
        if prompt in failing:
            raise RuntimeError("made-up outage")
        return {"content": [{"text": f"réponse {prompt}"}]}

    return model


def logging_endpoint(log_dir, policy=CallPolicy(), failing="no such role"):
    """Return a service for the stub endpoint whose transport logs each call's time to a file."""
    log_dir.mkdir()

    def transport(url, body, headers):
        (log_dir / uuid.uuid4().hex).write_text(json.dumps(time.time()))
        if failing.encode() in body:
            raise RuntimeError("made-up outage")
        return stand_in_endpoint(url, body, headers)

    return ModelService(
        replace(HOSTED_STUB_SERVICE.model, transport=transport), "advisor", policy
    )


def read_logged_calls(log_dir):
    return sorted(json.loads(path.read_text()) for path in log_dir.iterdir())


def test_configured_model_receives_single_user_message(spark, endpoint):
    settings = {
        "url": URL,
        "id": "advisor",
        "secretHeader.Authorization": "Bearer made-up",
    }
    with session_settings(
        spark, {f"spark.riskframe.model.{k}": v for k, v in settings.items()}
    ):
        service = load_hosted_service(spark)
    request_log = endpoint(TWO_BLOCK_RESPONSE)
    assert (
        ModelClient(service.model, service.policy).ask(service.model_id, "Bonjour")
        == "first"
    )
    [(_, request)] = request_log
    assert (request.full_url, request.get_header("Authorization")) == (
        URL,
        "Bearer made-up",
    )
    assert "made-up" not in repr(service)
    assert json.loads(request.data) == {
        "model": "advisor",
        "max_tokens": 900,
        "temperature": 0.2,
        "messages": [{"role": "user", "content": "Bonjour"}],
    }


def test_missing_model_config_raises(spark, sample_dir):
    with pytest.raises(ValueError, match="url"):
        generate_with_hosted_model(spark, sample_dir)
    with pytest.raises(ValueError, match="model"):
        ModelService(HostedModel(URL), "")


def test_each_request_includes_body_fields_and_dynamic_headers(spark, endpoint):
    settings = {
        "url": "https://model.invalid/{model}/invoke",
        "id": "advisor:1",
        "bodyField.api_version": "v1",
        "headerSource": "riskframe.generation.stand_in:digest_signature",
    }
    with session_settings(
        spark, {f"spark.riskframe.model.{k}": v for k, v in settings.items()}
    ):
        service = load_hosted_service(spark)
    request_log = endpoint(TWO_BLOCK_RESPONSE, TWO_BLOCK_RESPONSE)
    for prompt in "ab":
        ModelClient(service.model).ask(service.model_id, prompt)
    for _, request in request_log:
        assert request.full_url == "https://model.invalid/advisor%3A1/invoke"
        payload = json.loads(request.data)
        assert (payload["api_version"], "model" in payload) == ("v1", False)
        assert (
            request.get_header("X-signature")
            == digest_signature(request.data)["x-signature"]
        )


@pytest.mark.parametrize("lacking", ["headers", "body_fields"])
def test_stub_endpoint_rejects_incomplete_requests(lacking):
    with pytest.raises(PermissionError):
        ModelClient(replace(HOSTED_STUB_SERVICE.model, **{lacking: {}})).ask(
            "advisor", "x"
        )


def test_transient_errors_are_retried_with_backoff(endpoint):
    rate_limit_error = http_error(429, {"Retry-After": "30"})
    request_log = endpoint(
        http_error(503), TimeoutError(), rate_limit_error, TWO_BLOCK_RESPONSE
    )
    assert ModelClient(HostedModel(URL)).ask("advisor", "x") == "first"
    assert [timestamp for timestamp, _ in request_log] == [0, 1, 3, 33]


@pytest.mark.parametrize(
    ("outcome", "error", "calls"),
    [
        (http_error(500), TransientModelError, 4),
        (http_error(401), urllib.error.HTTPError, 1),
        ({"content": [{"type": "trace"}, {"text": "late"}]}, ValueError, 1),
    ],
)
def test_persistent_errors_are_raised(endpoint, outcome, error, calls):
    request_log = endpoint(*[outcome] * 9)
    with pytest.raises(error):
        ModelClient(HostedModel(URL)).ask("advisor", "x")
    assert len(request_log) == calls


def test_client_respects_its_share_of_rate_limit(endpoint):
    request_log = endpoint(*[TWO_BLOCK_RESPONSE] * 3)
    client = ModelClient(
        HostedModel(URL), CallPolicy(max_concurrency=4, requests_per_minute=60), lane=2
    )
    for prompt in "abc":
        client.ask("advisor", prompt)
    assert [timestamp for timestamp, _ in request_log] == [3, 7, 11]


def test_batch_deduplicates_prompts_and_resumes_after_failures(spark, tmp_path):
    texts = [f"p{i:02d}" for i in range(24)]
    rows = [(i, "advisor", texts[i % 24]) for i in range(60)]
    prompts_df = create_local_df(spark, rows, "id int, model_id string, prompt string")
    store_path = tmp_path / "answers"
    policy = CallPolicy(max_concurrency=2, calls_per_wave=10)

    def run_batch(name, failing=()):
        model = logging_model(tmp_path / name, failing)
        responses_df = answer_prompts(prompts_df, model, str(store_path), policy)
        expected = [
            (n, None if text in failing else f"réponse {text}") for n, _, text in rows
        ]
        assert collect_tuples(responses_df, "id", "recommendations") == expected
        return read_logged_calls(tmp_path / name)

    calls = run_batch("first", failing=["p03"])
    assert [prompt for prompt, _, _ in calls] == texts
    assert (
        max(sum(start <= now < end for _, start, end in calls) for _, now, _ in calls)
        <= 2
    )
    assert '"recommendations":"réponse p00"' in "".join(
        p.read_text() for p in store_path.glob("*.json")
    )
    assert [prompt for prompt, _, _ in run_batch("second")] == ["p03"]
    assert run_batch("third") == []


def test_hosted_query_respects_rate_limit(spark, tmp_path):
    rows = [
        record(n, industry=f"I{n}", automation_risk_score=f"0.{n}") for n in range(6)
    ]
    input_dir = write_tables(tmp_path, job_records=rows)
    policy = CallPolicy(max_concurrency=1, requests_per_minute=300)
    service = logging_endpoint(tmp_path / "calls", policy)
    responses_df = generate_with_hosted_model(spark, input_dir, service=service)
    expected_advice = "1. Personnes exposées" + "\nNurse : à revoir" * 2
    assert (
        collect_tuples(responses_df, "model_id", "recommendations")
        == [("advisor", expected_advice)] * 6
    )
    call_times = read_logged_calls(tmp_path / "calls")
    assert len(call_times) == 6
    assert call_times[-1] - call_times[0] > 0.9


def test_refresh_requests_only_stale_groups_and_retries_failures_on_rerun(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path / "store"))
    initial_rows = [record(1, industry="A"), record(2, industry="B")]
    new_rows = [
        record(3, industry="B", job_role="Doctor"),
        record(4, industry="C", job_role="Cook"),
    ]
    all_rows = initial_rows + new_rows

    def refresh(name, rows, run_number, **options):
        service = logging_endpoint(tmp_path / name, **options)
        refresh_advice(
            store, curate(frame(spark, "job_records", rows)), service, run_number
        )
        advice = collect_tuples(
            read_stored_advice(store.tables()), "industry", "status", "answers"
        )
        return len(read_logged_calls(tmp_path / name)), [row[1:] for row in advice]

    with stopping_before(monkeypatch, "_commits"):
        refresh("stopped", initial_rows, 0)
    assert refresh("restarted", initial_rows, 0) == (0, [("new", 1), ("new", 1)])
    outage_result = refresh("outage", all_rows, 1, failing="Doctor")
    assert outage_result == (2, [("kept", 1), ("kept", 1), ("new", 1)])
    expected = [("kept", 1), ("refreshed", 2), ("new", 1)]
    assert refresh("retried", all_rows, 1) == (1, expected)
    assert refresh("out of date", initial_rows, 0) == (0, expected)


def test_reply_parsing_requires_single_object_and_allows_duplicate_keys(
    spark, tmp_path
):
    bodies = [
        '{"content":[{"text":"a"}]},"usage":{"input_tokens":3}',
        '{"content":[{"type":"text","type":"text","text":"a"}]}',
    ]
    input_dir = write_tables(
        tmp_path, model_replies=[reply(n, n, body=b) for n, b in enumerate(bodies)]
    )
    decoded = collect_tuples(
        extract_model_replies(spark, input_dir),
        "reply_id",
        "outcome",
        "recommendations",
    )
    assert decoded == [(0, "unreadable", None), (1, "usable", "a")]
