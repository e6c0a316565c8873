"""Compares the members of groups of any size, and turns links into classes.

A group too large for one task is cut into slices, and every pair of slices is
compared by itself.  Tasks report, for each member, how many links it has and the
smallest id that it reaches there, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.components import connected_components

#: What compare_groups returns: links of ``id`` found in one task, and the smallest id reached.
LINKS = "id long, links long, reached long"


def deal_groups(members: DataFrame, group: str, id_col: str, slice_rows: int, bins: int) -> DataFrame:
    """Repeat each member for every pair of slices that it takes part in.

    Adds ``pair`` (names the pair of slices), ``side`` (0 or 1: the slice of the
    pair; 2: both slices are one) and ``bin`` (which task compares the pair).
    Groups of up to ``slice_rows`` members have one slice.
    """
    large = (members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > slice_rows)
             .select(F.col(group).alias("_group"), F.ceil(F.col("_n") / slice_rows).cast("int").alias("_slices")))
    dealt = (members.join(large, F.col(group) == F.col("_group"), "left")
             .withColumn("_slices", F.coalesce("_slices", F.lit(1)))
             .withColumn("_own", F.pmod(F.xxhash64(id_col), F.col("_slices")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))))
    pair = F.xxhash64(F.col(group), F.least("_own", "_other"), F.greatest("_own", "_other"))
    side = F.when(F.col("_own") == F.col("_other"), 2).when(F.col("_own") < F.col("_other"), 0).otherwise(1)
    return (dealt.withColumn("pair", pair).withColumn("side", side)
            .withColumn("bin", F.pmod(F.hash("pair"), F.lit(bins))).drop("_group", "_slices", "_own", "_other"))


def pair_runs(pair: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(left rows, right rows, same) for each pair of slices among the rows of a task.

    Where the slices are one, both are the same rows in ascending order.  In
    pairs of two slices, rows of side 2 belong to another pair and are not met.
    """
    order = np.lexsort((side, pair))
    edges = np.flatnonzero(np.concatenate([[True], np.diff(pair[order]) != 0, [True]])) if len(pair) else np.zeros(1, int)
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a > 1:
            rows = order[a:b]
            if side[rows[0]] == 2:
                yield rows, rows, True
            else:
                middle = int(np.searchsorted(side[rows], 1))
                if 0 < middle < len(rows):
                    yield rows[:middle], rows[middle:], False


def link_rows(ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Links found between rows ``left`` and ``right`` as LINKS; each adds the other row's weight."""
    links = (np.bincount(left, weights[right], len(ids)) + np.bincount(right, weights[left], len(ids))).astype(np.int64)
    reached = ids.copy()
    while True:
        least = np.minimum(reached[left], reached[right])
        if (least == reached[left]).all() and (least == reached[right]).all():
            break
        np.minimum.at(reached, left, least)
        np.minimum.at(reached, right, least)
    linked = links > 0
    return pa.table({"id": ids[linked], "links": links[linked], "reached": reached[linked]})


def compare_groups(dealt: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Run ``compare`` on each bin; it returns LINKS."""
    return dealt.groupBy("bin").applyInArrow(compare, LINKS).checkpoint()


def classes(links: DataFrame) -> DataFrame:
    """(node, n, label): the links of each linked id and the smallest id of its class."""
    counts = links.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("n"))
    return counts.join(connected_components(links, "id", "reached"), "node")
