"""Joins of tables that both grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_growing(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables of which neither has a bounded number of rows.

    Spark takes the few columns of a well compressed Parquet table for a small
    table and may broadcast millions of rows, which then pass whole through the
    driver and stand in memory on every executor.  The hint keeps both sides
    spread over the cluster.
    """
    return left.join(right.hint("merge"), on, how)
