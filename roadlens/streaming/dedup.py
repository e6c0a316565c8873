"""Streaming removal of repeated rows that one hot key cannot skew.

A plain streaming ``dropDuplicates(keys)`` sends every copy of a key to the
one task that owns it.  When a single submission or file line is resent a
huge number of times, that task does all the work.  Here a first stage
removes copies per (key, random spread slot), so the copies of a hot key are
spread over ``spread`` tasks and at most ``spread`` of them survive; the
second stage removes the rest per key, and its state alone decides what is
emitted, so every key still passes exactly once, across restarts too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SPREAD = 16


def drop_copies(stream: DataFrame, keys: Sequence[str], spread: int = DEFAULT_SPREAD) -> DataFrame:
    """Pass the first row of every key once; later rows with that key are dropped."""
    slotted = stream.withColumn("_slot", (F.rand() * spread).cast("int"))
    return slotted.dropDuplicates([*keys, "_slot"]).dropDuplicates(list(keys)).drop("_slot")
