"""Counting incidents in rows that may each stand for several."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def incident_count(counted: str | None = None) -> Column:
    """Number of incidents in a group: its rows, or the sum of a column that counts them."""
    return F.sum(counted) if counted else F.count(F.lit(1))
