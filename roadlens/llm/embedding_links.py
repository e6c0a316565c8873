"""Finds near-duplicate vectors with cross-polytope hashing.

A random rotation turns each vector, and its hash is the axis, with sign, that it
then lies closest to.  Rotations are random sign flips followed by fast Hadamard
transforms, three times over.  Two rotations together name a bucket of a table.
A vector enters the ``PROBES`` buckets that it lies closest to in each of
``TABLES`` tables.  At a cosine of 0.98 two vectors of 64 components miss each
other in one table with a probability of 0.02, and in all with about 2e-7.

Equal vectors of one label are merged first and stand for their number, so many
copies of one vector cost no more than one.  Vectors that meet are compared exactly.  Those that meet in several buckets are
counted only in the one that comes first in both their lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.linking import classes, compare_groups, deal_groups, link_rows, pair_runs
from roadlens.session import checkpoint_root

TABLES, PROBES = 4, 4
#: Near axes looked at in each rotation when buckets are ranked.
NEAR = 4


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, width, half = *x.shape, 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(n, width)
        half *= 2
    return x / math.sqrt(width)


def _near_axes(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest signed axes of each row after one random rotation, and how much farther than the first each is."""
    signs = np.random.Generator(np.random.PCG64(seed)).integers(0, 2, (3, x.shape[1])) * 2.0 - 1
    for flip in signs:
        x = hadamard(x * flip)
    near = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :NEAR]
    value = np.take_along_axis(x, near, 1)
    return near * 2 + (value > 0), np.abs(value[:, :1]) - np.abs(value)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The TABLES * PROBES buckets of each unit vector, table by table."""
    width = 1 << max(2, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    found = []
    for table in range(TABLES):
        (a, far_a), (b, far_b) = _near_axes(padded, 2 * table), _near_axes(padded, 2 * table + 1)
        names = (a[:, :, None] * 2 * width + b[:, None, :]).reshape(len(vectors), -1)
        far = (far_a[:, :, None] + far_b[:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(far, axis=1, kind="stable")[:, :PROBES]
        found.append(np.take_along_axis(names, best, 1) + table * 4 * width * width)
    return np.concatenate(found, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as (id, label, copies, size, vector bytes, buckets, bucket bytes)."""
    for batch in batches:
        lists = batch["vector"]
        lengths = np.asarray(lists.value_lengths().fill_null(0))
        values = np.asarray(lists.flatten().cast(pa.float64()).fill_null(math.nan))
        starts = np.cumsum(lengths) - lengths
        for size in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == size)
            x = values[starts[rows][:, None] + np.arange(size)]
            good = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
            rows, x = rows[good], x[good]
            if len(rows):
                x = x / np.abs(x).max(axis=1)[:, None]
                x /= np.sqrt((x * x).sum(axis=1))[:, None]
                names = buckets(x)
                yield pa.record_batch({
                    "id": batch["id"].take(pa.array(rows)), "label": batch["label"].take(pa.array(rows)),
                    "copies": batch["copies"].take(pa.array(rows)),
                    "size": pa.array(np.full(len(rows), size), pa.int32()), "vector": pa.array([v.tobytes() for v in x], pa.binary()),
                    "buckets": pa.array(list(names), pa.list_(pa.int64())), "names": pa.array([v.tobytes() for v in names], pa.binary())})


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of bucket lists, the first bucket in table order, then by name, that both have."""
    best = np.full(len(a), np.iinfo(np.int64).max)
    for table in range(TABLES):
        part = slice(table * PROBES, (table + 1) * PROBES)
        for probe in range(PROBES):
            mine = a[:, part][:, probe]
            best = np.where((b[:, part] == mine[:, None]).any(axis=1), np.minimum(best, mine), best)
    return best


def _links_of_bin(rows: pa.Table, least_cosine: float) -> pa.Table:
    ids, bucket = rows["id"].to_numpy(), rows["bucket"].to_numpy()
    vectors, names = rows["vector"].combine_chunks(), rows["names"].combine_chunks()
    found = [np.zeros((2, 0), np.int64)]
    for left, right, same in pair_runs(rows["pair"].to_numpy(), rows["side"].to_numpy()):
        x, y = (np.stack([np.frombuffer(vectors[int(r)].as_buffer(), np.float64) for r in side]) for side in (left, right))
        linked = x @ y.T >= least_cosine
        if same:
            linked = np.triu(linked, 1)
        i, j = np.nonzero(linked)
        i, j = left[i], right[j]
        i, j = i[ids[i] != ids[j]], j[ids[i] != ids[j]]
        for begin in range(0, len(i), 1 << 17):
            a, b = i[begin:begin + (1 << 17)], j[begin:begin + (1 << 17)]
            used = np.unique(np.concatenate([a, b]))
            lists = np.stack([np.frombuffer(names[int(r)].as_buffer(), np.int64) for r in used])
            own = _first_shared(lists[np.searchsorted(used, a)], lists[np.searchsorted(used, b)]) == bucket[a]
            found.append(np.stack([a[own], b[own]]))
    left, right = np.concatenate(found, axis=1)
    return link_rows(ids, rows["copies"].to_numpy().astype(float), left, right)


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least_cosine: float = 0.98, slice_rows: int = 2000, bin_rows: int = 20_000) -> DataFrame:
    """Links vectors of one label whose cosine is at least ``least_cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (true for that id itself).  A vector links with nothing if it, its label or its
    id is null, if it is zero, or if a component is null or not finite.  Vectors
    of different lengths never link.  Repeated rows count once; an id with several
    vectors counts once for each.
    """
    checkpoint_root(vectors.sparkSession)
    number = lambda x: x.cast("double")
    usable = (F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < math.inf)))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
            .withColumns({"size": F.when(usable, F.size("vector")), "hash": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}))
    same = ["label", "size", "hash", "check"]
    sets = (rows.dropna().groupBy(*same)
            .agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies"), F.first("vector").alias("vector"))
            .withColumn("key", F.monotonically_increasing_id()).checkpoint())
    label = sets.schema["label"].dataType.simpleString()
    hashed = sets.select(F.col("key").alias("id"), "label", "copies", "vector").mapInArrow(
        _hashed, f"id long, label {label}, copies long, size int, vector binary, buckets array<long>, names binary")
    probed = hashed.withColumn("bucket", F.explode("buckets")).drop("buckets").withColumn("met", F.xxhash64("label", "size", "bucket"))
    bins = max(1, math.ceil(sets.count() * TABLES * PROBES / bin_rows))
    dealt = deal_groups(probed, "met", "id", slice_rows, bins).select("bin", "pair", "side", "id", "copies", "bucket", "vector", "names")
    found = classes(compare_groups(dealt, lambda t: _links_of_bin(t, least_cosine))).withColumnRenamed("label", "class")
    least = found.join(sets, F.col("node") == F.col("key")).groupBy("class").agg(F.min("first").alias("least"))
    answers = (sets.join(found.join(least, "class"), F.col("key") == F.col("node"), "left")
               .select(*same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("least", "first").alias("component")))
    component = F.coalesce("component", "id")
    return (rows.select("id", *same).join(answers, same, "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def embedding_links_from(spark: SparkSession, tables: str) -> DataFrame:
    """All vectors with their near-duplicates' number and class."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
