"""Time-based train/test split, so that models are evaluated only on data later than their training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros


def training_cutoff(staging: DataFrame, percent: int = 80) -> int:
    """Return the cutoff at ``percent`` of the arrival time range, in epoch microseconds. Later arrivals are held out."""
    arrival = unix_micros("arrived_at")
    first, last = staging.agg(F.min(arrival), F.max(arrival)).first()
    return 0 if first is None else first + (last - first) * percent // 100
