"""Scoring expressions based on a report's neighbour count and zone multiplier."""

from __future__ import annotations

from pyspark.sql import Column

from tracklight.functions.columns import as_column
from tracklight.rules import BASE_POINTS, MIN_CROWD_SIZE, POINTS_PER_NEIGHBOUR


def score(neighbour_count: Column | str, multiplier: Column | str) -> Column:
    """Compute the points for a single report. Scores are not cumulative."""
    return (
        BASE_POINTS + POINTS_PER_NEIGHBOUR * as_column(neighbour_count).cast("long")
    ) * as_column(multiplier)


def is_crowded(neighbour_count: Column | str) -> Column:
    """Check whether a train meets the crowd threshold (a "potato holder"). Facts store this flag as ``in_zone``."""
    return as_column(neighbour_count) >= MIN_CROWD_SIZE
