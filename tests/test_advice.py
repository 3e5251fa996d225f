"""Tests for parsing and validating model responses. All responses here are synthetic."""

import json

import pytest

from riskframe.advice import queries, reviews
from riskframe.advice.audit import audit_responses
from riskframe.advice.content import (
    REVIEW_QUESTIONS,
    evaluate_content,
    evaluate_lines,
    evaluate_with_model,
)
from riskframe.advice.parsing import classify_lines, decode_documents, extract_advice
from riskframe.advice.parts import split_parts
from riskframe.advice.reconversion import extract_role_transitions
from riskframe.advice.rules import Markers, Section
from riskframe.generation.service import ModelService
from riskframe.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    document,
    frame,
    record,
    request,
    collect_tuples,
    write_tables,
)

EXPOSED = "Personnes exposées"
EMPLOYERS = "Entreprises"
PRESERVE = "Postes à préserver"

PARSE_CASES = {
    "1. A\n- Nurse : retrain": [(EXPOSED, 1, "Nurse", "retrain")],
    "## **ENTREPRISES**\nLawyer : sort. Human : plead": [
        (EMPLOYERS, 1, "Lawyer", "sort. Human : plead")
    ],
    "postes a preserver\n10. - Doctor : keep": [(PRESERVE, 1, "Doctor", "keep")],
    "Nurse : too early\n1. A\nno colon": [],
    "personnes exposees\nNurse : retrain": [],
    "1. A\nNurse : aider les entreprises\nDoctor : keep": [
        (EMPLOYERS, 1, "Doctor", "keep")
    ],
    "1. A\n3. Nurse : retrain\nDoctor : keep": [(PRESERVE, 1, "Doctor", "keep")],
    "2. B\n*#*Nurse\xa0: assist": [(EMPLOYERS, 1, "Nurse", "assist")],
    "1.\na:b\n2.\n:\n1.\n- 4. a:b": [
        (EMPLOYERS, 1, "", ""),
        (EXPOSED, 1, "a", "b"),
        (EXPOSED, 2, "4. a", "b"),
    ],
}
# Response text -> expected (one_role, gives_reason, gives_action, names_sector).
VALIDATION_CASES = {
    "1.\nCashier : gestes routiniers. Reconversion vers la vente.": (
        True,
        True,
        True,
        False,
    ),
    "1.\nCashier : gestes routiniers.": (True, True, False, False),
    "1.\nCashier : gestes routiniers. Reconversion conseillée :": (
        True,
        True,
        False,
        False,
    ),
    "1.\nCashier : Reconversion conseillée : Software Engineer.": (
        True,
        False,
        True,
        False,
    ),
    "1.\nCashier et Clerk : tâches simples. Une formation suffit.": (
        False,
        True,
        True,
        False,
    ),
    "1.\nClerk, Records : tâches simples. Une formation suffit.": (
        True,
        True,
        True,
        False,
    ),
    "1.\n : tâches simples. Une formation suffit.": (False, True, True, False),
    "2.\nLawyer : déléguer le tri, délais réduits. Humain : plaider.": (
        True,
        True,
        True,
        False,
    ),
    "2.\nLawyer : déléguer le tri. À garder : la plaidoirie.": (
        True,
        False,
        True,
        False,
    ),
    "3.\nNurse : rare dans ce secteur. L’IA résume les dossiers.": (
        True,
        True,
        True,
        True,
    ),
    "3.\nNurse : recherché en SOFTWARE. Un assistant peut aider.": (
        True,
        True,
        True,
        True,
    ),
    "1.\nCook : bla bla. Formation.": (True, False, True, False),
    "1.\nCook : aucune idée, aucune formation possible.": (True, False, False, False),
    "1.\nCook : métier menacé dans la banque. Formation utile.": (
        True,
        False,
        True,
        True,
    ),
    "1.\nCook : se reconvertir car les tâches sont répétitives.": (
        True,
        True,
        True,
        False,
    ),
    "1.\nCook : gestes routiniers. "
    "Apprendre le code et devenir développeur.": (True, True, True, False),
    "1.\nCook : moins d’erreurs dans la banque d’images.": (True, True, False, False),
}


def answers(spark, texts, **overrides):
    rows = [
        document(response_id, text, **overrides)
        for response_id, text in enumerate(texts)
    ]
    return decode_documents(frame(spark, "recommendation_docs", rows))


def test_parses_responses_into_advice_entries(spark):
    expected = [
        (n, *entry)
        for n, entries in enumerate(PARSE_CASES.values())
        for entry in entries
    ]
    assert (
        collect_tuples(extract_advice(answers(spark, PARSE_CASES), ["response_id"]))
        == expected
    )


def test_sections_are_configurable(spark):
    sections = [Section("Workers", "1)", ("workers at risk",))]
    advice_df = extract_advice(
        answers(spark, ["WORKERS AT RISK\n2. Nurse : go"]), [], sections
    )
    assert collect_tuples(advice_df) == [("Workers", 1, "Nurse", "go")]


def test_parses_long_repetitive_response_without_truncation(spark):
    text = "".join(f"{n % 3 + 1}. Titre\nRole {n} : conseil\n" for n in range(30_000))
    advice_rows = collect_tuples(extract_advice(answers(spark, [text]), []))
    assert (len(advice_rows), advice_rows[-1]) == (
        30_000,
        (PRESERVE, 10_000, "Role 29999", "conseil"),
    )


def test_flags_advice_misclassified_as_header(spark):
    lines_df = classify_lines(
        answers(spark, ["Hello : you\n\n1. A :\nx\n2. Nurse : go\nb : c"]), []
    )
    assert collect_tuples(lines_df, "line_no", "kind", "section", "lost_advice") == [
        (1, "preamble", None, False),
        (2, "header", EXPOSED, False),
        (3, "other", EXPOSED, False),
        (4, "header", EMPLOYERS, True),
        (5, "advice", EMPLOYERS, False),
    ]


def test_audit_counts_each_rule_violation(spark):
    texts = [
        "1.\nNURSE : " + "mot " * 24 + "\n2.\nNurse : ok",
        "1.\nNurse : " + "mot\xa0" * 25,
        "1.\n" + "Nurse : ok\n" * 6,
        "1.\n**Pilot** : ok",
        "Non.",
    ]
    requests_df = frame(
        spark, "model_requests", [request(1, low_roles=[" nurse", None])] * 2
    )
    assert collect_tuples(
        audit_responses(answers(spark, texts, request_id=1), requests_df)
    ) == [
        (0, "small", 2, 0, 0, 0, 0, False, True),
        (1, "small", 1, 0, 1, 0, 0, False, False),
        (2, "small", 6, 1, 0, 5, 0, False, False),
        (3, "small", 1, 0, 0, 0, 1, True, False),
        (4, "small", 0, 0, 0, 0, 0, False, False),
    ]


def test_content_checks_match_manual_labels(spark):
    request_row = request(
        1, group_key="Software / Master", high_roles=["Clerk, Records"]
    )
    requests_df = frame(spark, "model_requests", [request_row])
    evaluated_df = evaluate_content(
        answers(spark, VALIDATION_CASES, request_id=1), requests_df
    )
    assert collect_tuples(
        evaluated_df.drop("section", "item_no", "job_role", "advice", "fits_section")
    ) == [
        (response_id, *labels, labels == (True, True, True, False))
        for response_id, labels in enumerate(VALIDATION_CASES.values())
    ]


def test_detects_action_when_line_is_in_wrong_section(spark):
    line = "Cashier : gestes routiniers. Reconversion vers la vente."
    empty_requests_df = frame(spark, "model_requests", [])
    evaluated_df = evaluate_content(
        answers(spark, [f"1.\n{line}\n2.\n{line}"]), empty_requests_df
    )
    expected = [(EMPLOYERS, True, False), (EXPOSED, True, True)]
    assert (
        collect_tuples(evaluated_df, "section", "gives_action", "fits_section")
        == expected
    )


def test_content_checks_evaluate_every_line(spark, data_dir):
    evaluated_rows = collect_dicts(queries.judge_advice_content(spark, data_dir))
    expected = run_reference_sql(data_dir, "parse_recommendation_docs")
    assert all(None not in row.values() for row in evaluated_rows)
    assert_same_rows(
        [{c: row[c] for c in expected.column_names} for row in evaluated_rows],
        expected.to_pylist(),
    )


def test_content_checks_meet_precision_and_recall_on_holdout_set(spark, sample_dir):
    """The vocabulary was built from even sample IDs only, so odd IDs form the holdout set."""
    holdout_df = read_table(spark, sample_dir, "advice_samples").where(
        "sample_id % 2 = 1"
    )
    consensus_df = reviews.compute_consensus(
        read_table(spark, sample_dir, "advice_marks")
    )
    metrics = collect_dicts(
        reviews.compute_precision_recall(evaluate_lines(holdout_df), consensus_df)
    )
    assert {row["rule"] for row in metrics} == set(REVIEW_QUESTIONS)
    for row in metrics:
        assert (
            row["lines"] > 500 and row["precision"] > 0.85 and row["recall"] > 0.85
        ), row


def test_consensus_deduplicates_reviewer_votes_and_requires_margin(spark, tmp_path):
    votes = [
        (1, 1, False),
        (1, 2, False),
        (2, 1, False),
        (2, 1, False),
        (3, 1, True),
        (3, 2, True),
    ]
    marks = [
        {
            "mark_id": mark_id,
            "sample_id": sample_id,
            "reviewer_id": reviewer_id,
            "gives_reason": label,
        }
        for mark_id, (sample_id, reviewer_id, label) in enumerate(votes)
    ]
    samples = [
        {"sample_id": sample_id, "section": EXPOSED, "advice": "bla"}
        for sample_id in (1, 2, 3)
    ]
    input_dir = write_tables(tmp_path, advice_samples=samples, advice_marks=marks)
    expected = [("gives_reason", 2, 1, 0.5, 1.0, 0.5)]
    assert collect_tuples(queries.advice_screen_accuracy(spark, input_dir)) == expected


def test_evaluates_content_with_model(spark, tmp_path):
    def fake_model(payload):
        labels_json = json.dumps(
            {name: name != "names_sector" for name in REVIEW_QUESTIONS}
        )
        is_known = "Conseil : partir" in payload["messages"][0]["content"]
        return {
            "content": [{"text": f"Voici : {labels_json}" if is_known else "Pardon ?"}]
        }

    advice_df = extract_advice(answers(spark, ["1.\nCook : partir\nCook : rester"]), [])
    evaluated_df = evaluate_with_model(
        advice_df, ModelService(fake_model, "judge"), str(tmp_path / "answers")
    )
    assert collect_tuples(evaluated_df, "advice", "meets_rules") == [
        ("partir", True),
        ("rester", None),
    ]


def test_splits_on_leftmost_longest_whole_word_marker(spark):
    markers = {EXPOSED: Markers("move", ("VERS", "vers (où)", "après"))}
    text = "1.\na : Divers2vers.\xa0Vers (OÙ) : b, après.\nb : APRÈS\nc : envers.\n2.\nd : vers"
    parts_df = split_parts(extract_advice(answers(spark, [text]), []), markers)
    assert collect_tuples(
        parts_df, "job_role", "kind", "marker", "lead_text", "detail"
    ) == [
        ("a", "move", "vers (où)", "Divers2vers", "b, après"),
        ("b", "move", "après", None, None),
        ("c", None, None, "envers", None),
        ("d", None, None, "vers", None),
    ]


def test_transition_markers_are_configurable(spark):
    text = "1.\nCook : Reconversion vers Nurse.\nClerk : reconversion conseillée: Pilot"
    assert collect_tuples(extract_role_transitions(answers(spark, [text]))) == [
        ("clerk", "pilot", 1)
    ]
    markers = ["reconversion conseillée :", "Reconversion vers"]
    transitions_df = extract_role_transitions(answers(spark, [text]), markers)
    assert collect_tuples(transitions_df) == [
        ("clerk", "pilot", 1),
        ("cook", "nurse", 1),
    ]


def test_playbook_counts_documents_not_lines(spark, tmp_path):
    texts = [
        "1.\n" + "Cook : z\n" * 5,
        "1.\nCOOK : B. Piste possible, Y",
        "1.\ncook : b",
    ]
    scores = {"Cook": "0.9", "Nurse": "0.3", "Pilot": "0.7"}
    input_dir = write_tables(
        tmp_path,
        job_records=[
            record(job_role=role, automation_risk_score=s) for role, s in scores.items()
        ],
        recommendation_docs=[
            document(response_id, text) for response_id, text in enumerate(texts)
        ],
    )
    assert collect_tuples(queries.build_role_playbook(spark, input_dir)) == [
        ("cook", "invest", 1, 90.0, 0, None, 0, None, 0),
        ("cook", "retrain", 1, 90.0, 3, "b", 2, "y", 1),
        ("nurse", "preserve", 1, 30.0, 0, None, 0, None, 0),
    ]


@pytest.mark.parametrize("tail", [',"x":1', ',"complete":true} junk'])
def test_json_body_with_trailing_data_is_unreadable(spark, tmp_path, tail):
    malformed_doc = document(1, "", body='{"recommendations":"1. A"}' + tail)
    input_dir = write_tables(tmp_path, recommendation_docs=[malformed_doc])
    assert collect_tuples(queries.clean_recommendation_text(spark, input_dir)) == [
        (1, "unreadable", "")
    ]
