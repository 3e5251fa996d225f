"""Build advice prompts from each group's highest-risk and lowest-risk records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)

from riskframe.advice import rules
from riskframe.columns import ANALYTICAL, CREATIVITY, REPETITION, RISK, SOCIAL
from riskframe.dashboard.extremes import select_extreme_rows

# Grouping keys: advice is generated separately for each combination of these columns.
AUDIENCE_COLUMNS = ["domain", "industry"]

# Columns included in the prompt for high-risk and low-risk records.
PROMPT_COLUMNS = {
    "high": ("job_role", RISK, REPETITION.percent, CREATIVITY.percent),
    "low": ("job_role", RISK, CREATIVITY.percent, ANALYTICAL.percent, SOCIAL.percent),
}

INSTRUCTIONS = f"""\
À partir des relevés ci-dessous, rédige des conseils qui seront affichés tels quels à l'écran.
Écris trois rubriques sous ces titres exacts, et rien avant ni après elles.

{rules.EXPOSED.prefix} {rules.EXPOSED.name}
Dis ce qui menace le métier, puis termine par « {rules.MOVE_MARKER.capitalize()} : autre métier. »
{rules.EMPLOYERS.prefix} {rules.EMPLOYERS.name}
Dis quoi automatiser, ce qu'on y gagne et ce qui doit rester entre des mains humaines.
{rules.PRESERVE.prefix} {rules.PRESERVE.name}
Dis pourquoi garder le métier et comment l'IA peut l'épauler.

Chaque conseil tient sur une ligne « métier : conseil » de {rules.MAX_WORDS_PER_LINE} mots au plus.
Une rubrique compte au plus {rules.MAX_LINES_PER_SECTION} conseils, chacun sur un métier différent.
Ne cite que des métiers présents dans les relevés, un par conseil, sans nommer leur secteur.
Réponds en texte brut, sans aucun de ces signes : {" ".join(rules.MARKUP)}"""

_HIGH_TITLE = "\n\nRelevés au risque le plus élevé\n"
_LOW_TITLE = "\n\nRelevés au risque le plus faible\n"


def serialize_row(columns: Sequence[str]) -> Column:
    """Serialize a row as ``name: value`` pairs joined by `` ; ``. Nulls become empty strings."""
    pairs = (
        concat_ws("", lit(f"{name}: "), col(name).cast("string")) for name in columns
    )
    return concat_ws(" ; ", *pairs)


def select_prompt_inputs(curated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select only the columns needed to build prompts."""
    required_cols = {"record_id", *by, *PROMPT_COLUMNS["high"], *PROMPT_COLUMNS["low"]}
    return curated.select(*(name for name in curated.columns if name in required_cols))


def build_prompts(
    curated: DataFrame, by: Sequence[str] = (), instructions: str = INSTRUCTIONS
) -> DataFrame:
    """Build ``high_block``, ``low_block`` and ``prompt`` per group (one row if ``by`` is empty).

    Each group is limited to its twelve extreme rows before ``collect_list`` runs.
    """
    extremes = select_extreme_rows(select_prompt_inputs(curated, by), by)
    blocks = extremes.groupBy(*by).agg(_block("high"), _block("low"))
    prompt = concat(
        lit(instructions + _HIGH_TITLE), "high_block", lit(_LOW_TITLE), "low_block"
    )
    return blocks.withColumn("prompt", prompt)


def _block(side: str) -> Column:
    line = struct("position", serialize_row(PROMPT_COLUMNS[side]).alias("line"))
    lines = sort_array(collect_list(when(col("side") == side, line)))
    return array_join(lines["line"], "\n").alias(f"{side}_block")
