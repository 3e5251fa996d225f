"""Check advice against the prompt's content rules.

Each line should give a reason and an action for one role, and never name the sector. A heuristic
splits each line into clauses on punctuation and causal connectors, then classifies them by grammar
and vocabulary. It is cheap enough to run on every line; a model can then review the flagged ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    split,
    split_part,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    when,
)

from riskframe.advice import wording
from riskframe.advice.audit import supplied_roles
from riskframe.advice.parsing import extract_advice
from riskframe.advice.rules import EMPLOYERS, EXPOSED, PRESERVE
from riskframe.generation.batch import answer_prompts
from riskframe.generation.service import ModelService
from riskframe.sources.responses import TEXT_FIELD

# The yes/no review question for each content rule.
REVIEW_QUESTIONS = {
    "one_role": "l'intitulé désigne-t-il un seul métier ?",
    "gives_reason": "le conseil dit-il pourquoi ?",
    "gives_action": "le conseil dit-il quoi faire ?",
    "names_sector": "l'intitulé ou le conseil cite-t-il un secteur économique ?",
}
_SECTION_ACTION_PATTERNS = {
    EXPOSED.name: wording.RETRAINING_PATTERN,
    EMPLOYERS.name: wording.AUTOMATION_PATTERN,
    PRESERVE.name: wording.AI_SUPPORT_PATTERN,
}
_REASON = "reason"
_ACTION = "action"
_NOTHING = "nothing"
_CAUSE_MARKER = "¶"


def evaluate_content(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Run ``evaluate_lines`` on every advice line, using the sector and roles from its request.

    A request's sector is the first part of its ``group_key``.
    """
    sector = trim(split_part("group_key", lit(" / "), lit(1)))
    context = requests.select(
        "request_id", sector.alias("sector"), supplied_roles().alias("roles")
    )
    joined = responses.join(context.distinct(), "request_id", "left")
    lines = extract_advice(joined, keep=["response_id", "sector", "roles"])
    return evaluate_lines(lines, col("sector"), col("roles")).drop("sector", "roles")


def evaluate_lines(
    lines: DataFrame, sector: Column | None = None, known_roles: Column | None = None
) -> DataFrame:
    """Add a flag per ``REVIEW_QUESTIONS`` rule to rows of ``section``, ``job_role`` and ``advice``.

    ``meets_rules`` is the overall result. ``fits_section`` is informational: it shows whether the
    action type matches the section. ``sector`` is an extra sector name to detect. Lowercase
    ``known_roles`` count as one role even with a comma or an "and". Nulls are treated as empty.
    """
    role = coalesce("job_role", lit(""))
    clause_labels = col("_parts")
    one_role = _is_single_role(role)
    names_sector = _mentions_sector(role, col("_plain"))
    if known_roles is not None:
        one_role |= array_contains(known_roles, lower(role)).eqNullSafe(True) & (
            role != ""
        )
    if sector is not None:
        names_sector |= _mentions_request_sector(
            col("_plain"), _plain(sector)
        ).eqNullSafe(True)
    verdicts = {
        "one_role": one_role,
        "gives_reason": array_contains(clause_labels, _REASON),
        "gives_action": arrays_overlap(
            clause_labels, lit([_ACTION, *_SECTION_ACTION_PATTERNS])
        ),
        "names_sector": names_sector,
        "fits_section": array_contains(clause_labels, col("section")).eqNullSafe(True),
    }
    return _with_overall_verdict(
        lines.withColumn("_plain", _plain(coalesce("advice", lit(""))))
        .withColumn(
            "_parts", transform(_split_clauses(col("_plain")), _classify_clause)
        )
        .withColumns(verdicts)
        .drop("_plain", "_parts")
    )


def evaluate_with_model(
    lines: DataFrame, service: ModelService, path: str
) -> DataFrame:
    """Ask a model the ``REVIEW_QUESTIONS`` for each line and cache its responses in ``path``.

    Duplicate lines share one call. Verdicts are null if the call fails or returns no valid JSON.
    """
    questions = "".join(
        f"\n{name} : {question}" for name, question in REVIEW_QUESTIONS.items()
    )
    instructions = f"Réponds par un seul objet JSON dont ces champs valent true ou false.{questions}\n\n"
    line_fields = lit("Intitulé : "), "job_role", lit("\nConseil : "), "advice"
    prompt = concat_ws("", lit(instructions), *line_fields)
    prompts = lines.withColumns({"model_id": lit(service.model_id), "prompt": prompt})
    responses = answer_prompts(prompts, service.model, path, service.policy)
    schema = ", ".join(f"{name} boolean" for name in REVIEW_QUESTIONS)
    parsed = from_json(regexp_extract(TEXT_FIELD, r"\{[^{}]*+}", 0), schema)
    evaluated = responses.withColumns({name: parsed[name] for name in REVIEW_QUESTIONS})
    return _with_overall_verdict(evaluated.drop("call_key", TEXT_FIELD))


def _with_overall_verdict(evaluated: DataFrame) -> DataFrame:
    has_required_content = col("one_role") & col("gives_reason") & col("gives_action")
    return evaluated.withColumn(
        "meets_rules", has_required_content & ~col("names_sector")
    )


def _plain(text: Column) -> Column:
    """Lowercase, strip French accents (NFC or NFD), and normalize spaces and apostrophes."""
    unaccented = translate(lower(text), "àâäçéèêëîïôöùûü’\xa0 ", "aaaceeeeiioouuu'  ")
    return regexp_replace(unaccented, r"\p{M}", "")


def _split_clauses(normalized: Column) -> Column:
    """Split a line into clauses, prefixing causal clauses with ``_CAUSE_MARKER``."""
    marked = regexp_replace(
        normalized,
        rf"\b{wording.CAUSE_CONNECTOR_PATTERN}(?:\b|(?<='))\s*",
        f";{_CAUSE_MARKER}",
    )
    return split(
        marked,
        rf"(?:^|[.,;!?()]|\b{wording.RESULT_CONNECTOR_PATTERN}\b)[^\p{{L}}{_CAUSE_MARKER}]*+",
    )


def _classify_clause(marked: Column) -> Column:
    """Label a clause as reason, action or nothing; section-specific actions get the section name."""
    clause = ltrim(marked, lit(_CAUSE_MARKER))
    is_cause = marked.startswith(_CAUSE_MARKER)
    has_reason = clause.rlike(rf"\b{wording.REASON_PATTERN}")
    label = when(
        (clause == "")
        | clause.rlike(f"{wording.HUMAN_ROLE_PATTERN}|{wording.NON_ANSWER_PATTERN}"),
        _NOTHING,
    )
    # A marker with no text after its colon means the clause was truncated.
    label = label.when(clause.rlike(r":\P{L}*+$"), _NOTHING)
    is_instruction = clause.rlike(wording.INSTRUCTION_PATTERN)
    is_non_action = (
        is_cause | clause.rlike(wording.NEGATION_PATTERN)
    ) & ~is_instruction
    label = label.when(is_non_action, when(has_reason, _REASON).otherwise(_NOTHING))
    for section, pattern in _SECTION_ACTION_PATTERNS.items():
        label = label.when(clause.rlike(rf"\b{pattern}"), section)
    return (
        label.when(is_instruction, _ACTION)
        .when(has_reason, _REASON)
        .otherwise(_NOTHING)
    )


def _is_single_role(role: Column) -> Column:
    """Check whether the title names exactly one role.

    A separator starts another role only before a capital, unless the title is all lowercase.
    """
    title = trim(substring_index(role, "(", 1))
    cased_title = when(title == lower(title), upper(title)).otherwise(title)
    has_multiple_roles = cased_title.rlike(rf"{wording.ROLE_SEPARATOR_PATTERN}\p{{Lu}}")
    return (
        title.rlike(r"\p{L}")
        & ~has_multiple_roles
        & ~_plain(title).rlike(f"^{wording.NON_ROLE_PATTERN}$")
    )


def _mentions_sector(role: Column, advice: Column) -> Column:
    """Check the role and normalized advice for a sector; parenthesized text in a role counts."""
    return (
        advice.rlike(wording.SECTOR_PATTERN)
        | role.rlike(r"\(\p{L}")
        | _plain(role).rlike(wording.SECTOR_PATTERN)
    )


def _mentions_request_sector(advice: Column, sector: Column) -> Column:
    prefixes = lit(
        [" en ", " dans ", " dans l ", " dans la ", " dans le ", " secteur "]
    )
    words, name = (
        regexp_replace(text, r"[^\p{L}\p{N}]+", " ") for text in (advice, sector)
    )
    padded = concat(lit(" "), words, lit(" "))
    has_prefixed_name = exists(
        prefixes, lambda prefix: padded.contains(concat(prefix, name, lit(" ")))
    )
    return (sector != "") & advice.contains(sector) & has_prefixed_name
