"""Shopper intent scoring based on event weights and exponential time decay."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.times import HOUR_SECONDS

# Weights for event types that score higher than a page view.
EVENT_WEIGHTS = {"add_to_cart": 5, "search": 3, "product_view": 2}


@dataclass(frozen=True)
class ScoringConfig:
    """Event scoring parameters. A score starts at the event type's weight and halves every ``half_life_hours``."""

    weights: Mapping[str, int] = field(default_factory=EVENT_WEIGHTS.copy)
    default_weight: int = 1
    half_life_hours: float = 48

    def __post_init__(self) -> None:
        if (
            min(self.default_weight, *self.weights.values(), 0) < 0
            or self.half_life_hours <= 0
        ):
            raise ValueError(
                "weights must not be negative, and the half-life must be positive"
            )

    def weight(self, event_type_col: str = "event_type") -> Column:
        """Return the weight for each event type. Unknown and null types get the default weight."""
        weight_expr = F.lit(self.default_weight)
        for event_type, event_weight in self.weights.items():
            weight_expr = F.when(
                F.col(event_type_col) == event_type, event_weight
            ).otherwise(weight_expr)
        return weight_expr

    def decay(self, start: Column | str, end: Column | str) -> Column:
        """Return the decay factor from ``start`` to ``end``, which exceeds 1 if ``end`` is earlier."""
        age_seconds = F.unix_seconds(end) - F.unix_seconds(start)
        return F.pow(0.5, age_seconds / (self.half_life_hours * HOUR_SECONDS))

    def score(self, as_of: Column | str) -> Column:
        """Return the event's decayed score at ``as_of``, or null if ``event_time`` is null."""
        return self.weight() * self.decay("event_time", as_of)


DEFAULT_SCORING = ScoringConfig()


def desc_rounded(score_col: str, decimals: int = 9) -> Column:
    """Return a descending sort expression, rounded so that floating-point error does not break ties."""
    return F.rint(F.col(score_col) * 10.0**decimals).desc()
