"""Business rules for curation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from riskframe.columns import EXPERIENCE, REQUIRED_TEXT, SALARY, SCORES

OTHER_DOMAIN = "Other"
UNKNOWN_TOOL = "Unknown"
RISK_LEVELS = ("Low", "Medium", "High")

# Inclusive upper bounds for 'Low' and 'Medium' risk, as scores and as percentages.
SCORE_THRESHOLDS = (0.3, 0.7)
PERCENT_THRESHOLDS = (30.0, 70.0)

# The inclusive range of each validated measure.
BOUNDS = {
    **dict.fromkeys(SCORES, (0, 1)),
    SALARY: (30_000, 180_000),
    EXPERIENCE: (0, 14),
}

# The built-in taxonomy maps each domain to its lower-case job titles.
TAXONOMY = {
    "Finance & Business": (
        "accountant",
        "business analyst",
        "consultant",
        "product manager",
    ),
    "Data & Tech": ("data analyst", "software engineer", "ux designer"),
    "Healthcare": ("doctor", "nurse"),
    "Engineering & Maintenance": (
        "civil engineer",
        "electrician",
        "mechanic",
        "plumber",
    ),
    "Legal & Compliance": ("lawyer",),
    "Marketing & Creative": ("marketing specialist", "graphic designer"),
    "HR & Support": ("hr specialist", "customer support"),
    "Education": ("teacher",),
    "Sales": ("sales manager",),
}

Taxonomy = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class CurationSpec:
    """Configuration for validation rules, risk level thresholds and the job title taxonomy."""

    required: Sequence[str] = REQUIRED_TEXT
    bounds: Mapping[str, tuple[float, float]] = field(default_factory=BOUNDS.copy)
    cuts: tuple[float, float] = SCORE_THRESHOLDS
    taxonomy: Taxonomy = field(default_factory=TAXONOMY.copy)

    def __post_init__(self) -> None:
        for name, (low, high) in {**self.bounds, "cuts": self.cuts}.items():
            if not low <= high:
                raise ValueError(f"{name}: {low} lies above {high}")

    @property
    def rules(self) -> list[str]:
        """The validation rules, each named after its column, in alphabetical order."""
        return sorted([*self.required, *self.bounds])

    def with_bounds(self, **bounds: tuple[float, float]) -> Self:
        """Return a copy with the bounds of the given measures overridden."""
        return replace(self, bounds={**self.bounds, **bounds})


DEFAULT_SPEC = CurationSpec()


def invert_taxonomy(taxonomy: Taxonomy) -> dict[str, str]:
    """Invert a taxonomy into a mapping from lower-case title to domain."""
    return {
        role.lower(): domain for domain, roles in taxonomy.items() for role in roles
    }
