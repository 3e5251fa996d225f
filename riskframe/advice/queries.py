"""Predefined queries on stored advice, over the tables in the data directory ``sf_dir``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.advice import reconversion, reviews
from riskframe.advice.audit import audit_responses, compliance_by_model
from riskframe.advice.cards import get_latest_cards
from riskframe.advice.content import evaluate_content, evaluate_lines
from riskframe.advice.evidence import compare_with_measurements
from riskframe.advice.parsing import (
    classify_lines,
    decode_documents,
    clean_display_text,
    extract_advice,
)
from riskframe.advice.parts import split_parts
from riskframe.advice.playbook import build_playbook
from riskframe.advice.reconversion import MOVE_MARKERS
from riskframe.advice.rules import PART_MARKERS, Markers
from riskframe.curation.records import load_curated_records
from riskframe.session import new_result_folder
from riskframe.sources.tables import read_table, store_table


def clean_recommendation_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove markup that the dashboard cannot render from each stored response."""
    cleaned = clean_display_text(col("text")).alias("cleaned_text")
    return _read_answers(spark, sf_dir).select("response_id", "status", cleaned)


def classify_recommendation_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each response line with its section and line type."""
    return classify_lines(_read_answers(spark, sf_dir), keep=["response_id"])


def audit_advice_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each stored response's violations of the prompt's format rules."""
    return audit_responses(
        _read_answers(spark, sf_dir), _read_requests(spark, sf_dir)
    ).drop("model_id")


def model_compliance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the violation rate of stored responses per model and rule."""
    return compliance_by_model(
        audit_responses(_read_answers(spark, sf_dir), _read_requests(spark, sf_dir))
    )


def judge_advice_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Heuristically check each advice line for one role, a reason, an action and no sector."""
    return evaluate_content(_read_answers(spark, sf_dir), _read_requests(spark, sf_dir))


def advice_screen_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the heuristic content checks against human consensus labels, per rule."""
    predictions = evaluate_lines(read_table(spark, sf_dir, "advice_samples"))
    return reviews.compute_precision_recall(
        predictions,
        reviews.compute_consensus(read_table(spark, sf_dir, "advice_marks")),
    )


def split_advice_parts(
    spark: SparkSession, sf_dir: str, *, markers: Mapping[str, Markers] = PART_MARKERS
) -> DataFrame:
    """Split each advice line into its lead text and its career move, human role or AI support."""
    return split_parts(
        extract_advice(_read_answers(spark, sf_dir), keep=["response_id"]), markers
    )


def build_role_playbook(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the roles to retrain, invest in or preserve, with their most frequent advice."""
    playbook = build_playbook(
        load_curated_records(spark, sf_dir), split_advice_parts(spark, sf_dir)
    )
    return store_table(playbook, output or new_result_folder(spark, "playbook"))


def latest_advice_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest parseable advice for each audience, nested by section."""
    documents = read_table(spark, sf_dir, "recommendation_docs")
    return get_latest_cards(documents, _read_requests(spark, sf_dir))


def advice_vs_measured_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the responses that mention each role and those that contradict its measured risk."""
    return compare_with_measurements(
        _read_answers(spark, sf_dir), load_curated_records(spark, sf_dir)
    )


def advised_reconversion_moves(
    spark: SparkSession, sf_dir: str, *, markers: Sequence[str] = MOVE_MARKERS
) -> DataFrame:
    """Return the transitions the model recommends for exposed roles, with their frequencies."""
    return reconversion.add_transition_shares(
        reconversion.extract_role_transitions(_read_answers(spark, sf_dir), markers)
    )


def reconversion_routes(
    spark: SparkSession, sf_dir: str, *, markers: Sequence[str] = MOVE_MARKERS
) -> DataFrame:
    """Find each role's shortest path of recommended transitions to a low-risk role, if any."""
    transitions = reconversion.extract_role_transitions(
        _read_answers(spark, sf_dir), markers
    )
    return reconversion.find_shortest_paths_to_low_risk(
        transitions, load_curated_records(spark, sf_dir)
    )


def reconversion_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the three most similar low-risk roles for each high-risk role."""
    return reconversion.find_nearest_low_risk_roles(load_curated_records(spark, sf_dir))


def _read_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode_documents(read_table(spark, sf_dir, "recommendation_docs"))


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "model_requests")
