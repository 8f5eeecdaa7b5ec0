"""Settings for rule mining and summary generation."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

# Maximum number of rules and paths used to generate the summary text.
TOP_RULES = 50
SAMPLE_PATHS = 50


@dataclass(frozen=True)
class TextLengths:
    """Limits on the rules, paths and seeds listed in summary text. The rest are aggregated or appear only in tables."""

    stated_rules: int = 8
    personal_rules: int = 3
    personal_paths: int = 5
    personal_seeds: int = 5


class Mode(StrEnum):
    """How far a personalised summary expands from the nodes that match a user's interests."""

    STRICT = "Strict"
    LOOSE = "Loose"
    ASSOCIATION = "Association"


DEFAULT_MODE = Mode.LOOSE


@dataclass(frozen=True)
class DegreeBand:
    """The inclusive range of degrees (distinct neighbour counts) for which a node produces a basket."""

    lowest: int = 2
    highest: int = 9

    def __post_init__(self) -> None:
        if not 1 <= self.lowest <= self.highest:
            raise ValueError(
                f"The degree band must satisfy 1 <= lowest <= highest, got {self}."
            )


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for the minimum support search.

    Support starts at ``start_support`` and is divided by ``support_divisor``, at most ``max_steps``
    times, until the fraction of nodes that appear in the rules reaches ``coverage``.
    """

    start_support: float = 0.1
    support_divisor: float = 1.5
    max_steps: int = 10
    min_confidence: float = 0.5
    coverage: float = 0.02
    band: DegreeBand = DegreeBand()

    def __post_init__(self) -> None:
        if not 0 < self.start_support <= 1:
            raise ValueError("start_support must be above 0 and at most 1.")
        if self.support_divisor <= 1 or self.max_steps < 0:
            raise ValueError(
                "support_divisor must be above 1, and max_steps must not be negative."
            )
        if not (0 <= self.min_confidence <= 1 and 0 <= self.coverage <= 1):
            raise ValueError("min_confidence and coverage must lie between 0 and 1.")

    def supports(self) -> list[float]:
        """Return each step's support threshold by repeated division; exponentiation would round differently."""
        supports = [self.start_support]
        for _ in range(self.max_steps):
            supports.append(supports[-1] / self.support_divisor)
        return supports


@dataclass(frozen=True)
class FixedSupport:
    """Thresholds for mining without the search: a minimum basket count and a minimum support of ``1 / one_in``."""

    min_baskets: int = 3
    one_in: int = 2000
    min_confidence: float = 0.5

    def __post_init__(self) -> None:
        if self.min_baskets < 1 or self.one_in < 1 or not 0 <= self.min_confidence <= 1:
            raise ValueError(
                f"Basket bounds must be positive and the confidence a share, got {self}."
            )

    def min_count(self, basket_count: int) -> int:
        """Return the minimum number of baskets that must contain an itemset for it to be frequent."""
        return max(self.min_baskets, (basket_count + self.one_in - 1) // self.one_in)
