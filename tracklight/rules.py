"""Proximity scoring rules: neighbour criteria, point values and retention."""

from __future__ import annotations

from dataclasses import dataclass

# Base points per report, bonus points per neighbour, and the minimum neighbour count to flag a report as crowded.
BASE_POINTS = 10
POINTS_PER_NEIGHBOUR = 50
MIN_CROWD_SIZE = 2

# Multiplier for positions outside all zones.
DEFAULT_MULTIPLIER = 1


@dataclass(frozen=True)
class ScoringRules:
    """Configurable scoring parameters.

    A report's neighbours are the reports of other trains that arrived before it, lie at most ``radius``
    planar degrees away, and have an event time strictly less than ``lookback_seconds`` before its arrival.
    A fact expires from the live map once its event time is more than ``retention_seconds`` before the latest arrival.
    """

    radius: float = 0.0027
    lookback_seconds: int = 120
    retention_seconds: int = 600

    def __post_init__(self) -> None:
        if not self.radius > 0 or self.lookback_seconds <= 0:
            raise ValueError("radius and lookback must be positive")
        if self.retention_seconds < self.lookback_seconds:
            raise ValueError(
                "retention must be at least the lookback, or expiry would change scores"
            )


DEFAULT_RULES = ScoringRules()
