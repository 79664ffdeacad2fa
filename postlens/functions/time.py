"""Epoch-aligned time buckets, computed on microseconds since the epoch.

Buckets are half-open ``[start, start + width)`` and aligned to the epoch, so
they do not depend on the session time zone.  Sliding windows are rolled up
from panes: a window of ``length`` sliding by ``slide`` is the union of
``length / slide`` consecutive panes of width ``slide``.  Aggregating per
pane first and expanding panes, not rows, keeps the fan-out off the raw data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
BATCH_S = 1          # tumbling batch width, seconds
SLIDE_S = 30         # sliding window step, seconds
LENGTH_S = 300       # sliding window length, seconds


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_us(ts: Column | str, width_s: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_s`` seconds, in micros."""
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(width_s * SECOND_US))


def to_ts(us: Column | str) -> Column:
    """Microseconds since the epoch as a timestamp."""
    return F.timestamp_micros(_col(us))


def window_starts_us(pane_us: Column | str, length_s: int = LENGTH_S,
                     slide_s: int = SLIDE_S) -> Column:
    """Starts, in micros, of every sliding window holding the pane."""
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    n = length_s // slide_s
    pane = _col(pane_us)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda k: pane - k.cast("long") * F.lit(slide_s * SECOND_US))
