"""Model service configuration, loaded from Spark session settings."""

import math
import pkgutil
from dataclasses import dataclass

from pyspark.sql import SparkSession

from riskframe.generation.models import DEFAULT_POLICY, CallPolicy, HostedModel, Model

SETTING_PREFIX = "spark.riskframe.model."
# Spark redacts settings with "secret" in their name from its logs.
_HEADER_PREFIX = "secretHeader."
# Roughly this many minutes of billed calls are lost if a job or an executor fails.
_MINUTES_PER_BATCH = 5


@dataclass(frozen=True)
class ModelService:
    """A model callable with its ID and call policy."""

    model: Model
    model_id: str
    policy: CallPolicy = DEFAULT_POLICY

    def __post_init__(self) -> None:
        if not callable(self.model) or not self.model_id:
            raise ValueError("A model and its id are needed")


def load_hosted_service(spark: SparkSession) -> ModelService:
    """Build a hosted model service from the settings under ``spark.riskframe.model``.

    Supported keys are ``url``, ``id``, ``concurrency``, ``requestsPerMinute``, ``bodyField.NAME``,
    and either ``secretHeader.NAME`` or ``headerSource`` (a function given as ``MODULE:CALLABLE``).
    """
    settings = _get_prefixed_settings(SETTING_PREFIX, spark.conf.getAll)
    if not {"url", "id"} <= settings.keys():
        raise ValueError(
            f"Set {SETTING_PREFIX}url and {SETTING_PREFIX}id to use a hosted model"
        )
    rate_limit = float(settings.get("requestsPerMinute", 50))
    policy = CallPolicy(
        max_concurrency=int(settings.get("concurrency", 4)),
        requests_per_minute=rate_limit,
        calls_per_wave=math.ceil(rate_limit * _MINUTES_PER_BATCH),
    )
    header_source = settings.get("headerSource")
    headers = (
        pkgutil.resolve_name(header_source)
        if header_source
        else _get_prefixed_settings(_HEADER_PREFIX, settings)
    )
    model = HostedModel(
        settings["url"], headers, _get_prefixed_settings("bodyField.", settings)
    )
    return ModelService(model, settings["id"], policy)


def _get_prefixed_settings(prefix: str, settings: dict[str, str]) -> dict[str, str]:
    return {
        key.removeprefix(prefix): settings[key]
        for key in settings
        if key.startswith(prefix)
    }
