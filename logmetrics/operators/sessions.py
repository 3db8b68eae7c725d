"""Sessions: runs of events without a pause longer than a gap.

Events in the same time slot as long as the gap always share a session, so
they are first combined to one row per slot. Slots can be combined in any
order and added to later, and only their rows are put in order per user:
their number depends on the time span, not on the number of events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_micros(gap: timedelta) -> int:
    width = gap // timedelta(microseconds=1)
    if width <= 0:
        raise ValueError("gap must be positive")
    return width


def slot_start(micros: Column, width: int) -> Column:
    """The start of the slot of ``width`` microseconds that holds a time."""
    return micros - F.pmod(micros, F.lit(width))


def with_session_start(slots: DataFrame, users: list[str], width: int) -> DataFrame:
    """Add ``start``, the first time of the session that a slot belongs to.

    ``slots`` has one row per user and slot, with the first and last time in it.
    """
    in_order = Window.partitionBy(*users).orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    marked = slots.withColumn("_begins", F.when(pause.isNull() | (pause > width), F.col("first")))
    return marked.withColumn("start", F.last("_begins", ignorenulls=True).over(in_order)).drop("_begins")
