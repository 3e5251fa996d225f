"""Build a playbook of roles to retrain, invest in or preserve, with their most frequent advice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, lower, struct, when

from riskframe.advice.evidence import is_high_risk, is_low_risk, aggregate_role_risk
from riskframe.advice.rules import EMPLOYERS, EXPOSED, PRESERVE

_DECISIONS = {
    EXPOSED.name: "retrain",
    EMPLOYERS.name: "invest",
    PRESERVE.name: "preserve",
}
_KEY = ["role_key", "decision"]


def build_playbook(curated: DataFrame, parts: DataFrame) -> DataFrame:
    """Return one row per role and risk-based decision, joined with the matching advice.

    High-risk roles get ``retrain`` and ``invest``; low-risk roles get ``preserve``. ``documents``
    is 0 when there is no advice. ``top_lead`` and ``top_detail`` are the lowercased parts with the
    highest document count, with ties broken by ascending code-point order.
    """
    high_risk_decisions = lit(["retrain", "invest"])
    low_risk_decisions = lit(["preserve"])
    role_decisions = when(is_high_risk(), high_risk_decisions).when(
        is_low_risk(), low_risk_decisions
    )
    decisions = aggregate_role_risk(curated).withColumn(
        "decision", explode(role_decisions)
    )
    playbook = decisions.join(_aggregate_advice(parts), _KEY, "left")
    return playbook.fillna(0, ["documents", "lead_documents", "detail_documents"])


def _aggregate_advice(parts: DataFrame) -> DataFrame:
    """Count documents per text in one pass, using the constant ``any`` part to get the total."""
    decision_map = create_map(
        *(lit(item) for pair in _DECISIONS.items() for item in pair)
    )
    texts = parts.select(
        lower("job_role").alias("role_key"),
        decision_map[col("section")].alias("decision"),
        "response_id",
        lit("").alias("any"),
        lower("lead_text").alias("lead"),
        lower("detail").alias("detail"),
    ).unpivot([*_KEY, "response_id"], None, "part", "text")
    text_counts = (
        texts.dropna(subset="text").distinct().groupBy(*_KEY, "part", "text").count()
    )
    count, agg_exprs = col("count"), []
    for part in ("lead", "detail"):
        is_part = col("part") == part
        agg_exprs += [
            F.min(when(is_part, struct(-count, "text")))["text"].alias(f"top_{part}"),
            F.max(when(is_part, count)).alias(f"{part}_documents"),
        ]
    return text_counts.groupBy(*_KEY).agg(F.max(count).alias("documents"), *agg_exprs)
