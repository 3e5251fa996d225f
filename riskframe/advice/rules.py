"""Response format rules, requested by the prompt and checked by the audit."""

from typing import NamedTuple


class Section(NamedTuple):
    """A response section, whose header is matched by ``prefix`` or a case-insensitive phrase."""

    name: str
    prefix: str
    phrases: tuple[str, ...]


# The sections for exposed workers, employers and roles to preserve, in matching order.
EXPOSED = Section("Personnes exposées", "1.", ("personnes exposées",))
EMPLOYERS = Section("Entreprises", "2.", ("entreprises",))
PRESERVE = Section(
    "Postes à préserver", "3.", ("postes à préserver", "postes a preserver")
)
SECTIONS = (EXPOSED, EMPLOYERS, PRESERVE)

# Markup that the dashboard cannot render, in removal order.
MARKUP = ("#", "**", "|", "---")

MAX_LINES_PER_SECTION = 5
MAX_WORDS_PER_LINE = 25

# Lowercase phrase that precedes the target role of a transition.
MOVE_MARKER = "reconversion conseillée"


class Markers(NamedTuple):
    """The detail type of a section's lines, and the marker phrases that introduce it."""

    kind: str
    phrases: tuple[str, ...]


PART_MARKERS = {
    EXPOSED.name: Markers("move", (MOVE_MARKER, "reconversion vers", "piste possible")),
    EMPLOYERS.name: Markers("human_role", ("à garder", "humain")),
    PRESERVE.name: Markers("ai_support", ("ia", "un assistant peut")),
}
