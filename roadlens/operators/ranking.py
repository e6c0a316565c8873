"""Frequencies, top-k, rank bands, top-per-group and top-N membership.

Every cut has a total order: the measure descending, then the group key
ascending with NULL last, so results do not depend on partitioning.  Top-k
and bands plan as ``TakeOrderedAndProject`` (each task keeps its best k rows,
then one merge), never a full global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def order_desc(measure: str, key: str | Sequence[str]) -> list[Column]:
    """Measure descending, then keys ascending with NULL last."""
    return [F.col(measure).desc()] + [F.col(k).asc_nulls_last() for k in _keys(key)]


def frequency(df: DataFrame, key: str | Sequence[str], alias: str = "count",
              count_non_null: str | None = None) -> DataFrame:
    """Rows per key (NULL is a group with its real size).

    With ``count_non_null`` the measure counts non-NULL values of that column
    instead of rows, so a NULL key's group keeps a count of 0.
    """
    measure = F.count(count_non_null) if count_non_null else F.count(F.lit(1))
    return df.groupBy(*_keys(key)).agg(measure.alias(alias))


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by measure descending, then key ascending with NULL last."""
    return df.orderBy(*order_desc(measure, key)).limit(k)


def rank_band(df: DataFrame, measure: str, key: str | Sequence[str],
              first: int, last: int) -> DataFrame:
    """Rows at 1-based positions ``first`` .. ``last`` of the total order."""
    return (df.orderBy(*order_desc(measure, key))
              .offset(first - 1).limit(last - first + 1))


def most_frequent(df: DataFrame, key: str, alias: str, count_non_null: bool = False) -> DataFrame:
    """The most frequent value of ``key`` with its count (non-NULL values only if asked)."""
    counts = frequency(df, key, alias, count_non_null=key if count_non_null else None)
    return top_k(counts, alias, key, 1)


def top_per_group(df: DataFrame, group: str | Sequence[str], measure: str) -> DataFrame:
    """Rows whose measure equals the maximum of their group; ties all stay.

    Expressed as a rank filter so Spark inserts a partial group limit
    before the shuffle (``WindowGroupLimit``).
    """
    w = Window.partitionBy(*_keys(group)).orderBy(F.col(measure).desc())
    return (df.withColumn("_rank", F.rank().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def dense_rank_desc(df: DataFrame, measure: str, alias: str,
                    within: str | Sequence[str] | None = None) -> DataFrame:
    """Dense rank by ``measure`` descending, optionally within groups.

    Used on aggregated tables whose row count is the number of categories
    (makes, states, body styles), so an unpartitioned window stays small.
    """
    w = Window.orderBy(F.col(measure).desc())
    if within:
        w = Window.partitionBy(*_keys(within)).orderBy(F.col(measure).desc())
    return df.withColumn(alias, F.dense_rank().over(w).cast("int"))


def semi_top_n(df: DataFrame, base: DataFrame, column: str, n: int) -> DataFrame:
    """Keep ``df`` rows whose ``column`` is among the ``n`` most frequent in ``base``.

    NULL may take a slot in the list but never matches.  The list has at most
    ``n`` rows, so broadcasting it is bounded by construction.
    """
    top = top_k(frequency(base, column, "_n"), "_n", column, n).select(column)
    return df.join(F.broadcast(top), column, "left_semi")
