"""Column names and column groups for raw and curated job records."""

from typing import NamedTuple


class Factor(NamedTuple):
    """A job characteristic with its 0-1 input column, percentage column and chart label."""

    name: str
    score: str
    percent: str
    label: str


REPETITION = Factor(
    "repetition", "task_repetition_level", "task_repetition_pct", "Répétitivité"
)
CREATIVITY = Factor(
    "creativity", "creativity_requirement", "creativity_requirement_pct", "Créativité"
)
PHYSICAL = Factor(
    "physical", "physical_labor_level", "physical_labor_pct", "Travail physique"
)
ANALYTICAL = Factor(
    "analytical",
    "analytical_complexity",
    "analytical_complexity_pct",
    "Complexité analytique",
)
SOCIAL = Factor(
    "social",
    "social_interaction_level",
    "social_interaction_pct",
    "Interaction sociale",
)
FACTORS = (REPETITION, CREATIVITY, PHYSICAL, ANALYTICAL, SOCIAL)
FACTOR_SCORES = tuple(factor.score for factor in FACTORS)
FACTOR_PERCENTS = tuple(factor.percent for factor in FACTORS)

TOOL = "ai_tool_availability"
RISK_SCORE = "automation_risk_score"
RISK = "automation_risk_pct"
EXPOSURE = "automation_exposure_pct"
SALARY = "avg_salary_usd"
EXPERIENCE = "experience_required_years"
TRAINING_HOURS = "training_hours_needed"

REQUIRED_TEXT = ("job_role", "industry", "education_level")
SCORES = (RISK_SCORE, *FACTOR_SCORES)
ENRICHED_COLUMNS = (
    SALARY,
    EXPERIENCE,
    "job_demand_index",
    "job_growth_rate",
    "skill_complexity_score",
    TRAINING_HOURS,
    "ai_dependency_current",
    "ai_dependency_future",
)
MEASURES = (*SCORES, *ENRICHED_COLUMNS)
INPUT_COLUMNS = (*REQUIRED_TEXT, TOOL, *MEASURES)
INTEGER_COLUMNS = (SALARY, EXPERIENCE, TRAINING_HOURS)
PERCENT_COLUMNS = (RISK, *FACTOR_PERCENTS, EXPOSURE)
CURATED_COLUMNS = (*INPUT_COLUMNS, "domain", "risk_level", *PERCENT_COLUMNS)

# Metadata columns that the loader adds to each ingested row. Plain CSV uploads have none of these.
LANDING_TYPES = {
    "record_id": "bigint",
    "batch_id": "bigint",
    "received_at": "timestamp_ntz",
    "job_id": "bigint",
    "assessed_at": "timestamp_ntz",
}
