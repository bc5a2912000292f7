"""Scalar column expressions shared by the feature operators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-5


def velocity(plays: Column, moving_avg: Column) -> Column:
    """Today's plays relative to the recent average."""
    return plays / (moving_avg + F.lit(EPS))


def momentum(ewma_short: Column, ewma_long: Column) -> Column:
    """Short smoothed average relative to the long one."""
    return ewma_short / (ewma_long + F.lit(EPS))


def replay_rate(plays: Column, unique_items: Column) -> Column:
    """Plays per distinct item; null when there are no items (no division error)."""
    return F.try_divide(plays.cast("double"), unique_items.cast("double"))


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end`` (truncated, not midnights crossed)."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def ewma_decay(span: int) -> float:
    """Decay factor of an exponentially weighted mean with the given span."""
    return 1.0 - 2.0 / (span + 1.0)


def ewma_horizon(span: int, tolerance: float = 1e-18) -> int:
    """Rows after which a weight falls below ``tolerance``; older rows cannot change
    a double-precision result."""
    return int(math.ceil(math.log(tolerance) / math.log(ewma_decay(span)))) + 1
