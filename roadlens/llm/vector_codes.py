"""Compresses vectors to one byte per part, by the nearest entry of a codebook per part.

Vectors become integers, so every distance, tie and mean is exact and a result
does not depend on how rows are spread over tasks.  The codebooks start as the
parts of the vectors with the smallest ids and are refined by rounds of k-means;
tasks send sums and counts per entry, never vectors.

The nearest entry is found in a GNAT, a tree over the entries of one codebook.
Each node has a few split points far from each other, and every other entry
belongs to the child of the split point nearest to it.  For each split point and
child the node stores the range of distances between them.  A vector whose
distance to a split point puts a whole child out of reach of the best entry so
far skips that child.  Distances are rounded so that a child holding an equally
near entry is never skipped; integers decide among the entries that are left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import checkpoint_root

#: Split points of a node, and the most entries of a node without children.
SPLITS, LEAF = 6, 8
#: Relative slack on stored ranges; square roots of 64-bit integers are exact to 1e-15.
SLACK = 1e-9


def _squares(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer rows and points."""
    return np.stack([((rows - point) ** 2).sum(axis=1) for point in points], axis=1)


class EntryTree:
    """A GNAT over some entries of a codebook; ``members`` are their indexes."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        self.splits, self.children = members, []
        if len(members) <= LEAF:
            self.points = entries[members]
            return
        chosen, far = [0], _squares(entries[members], entries[members[:1]])[:, 0]
        while len(chosen) < SPLITS and far.max() > 0:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, _squares(entries[members], entries[members[chosen[-1:]]])[:, 0])
        self.splits = members[chosen]
        self.points = entries[self.splits]
        others = np.delete(members, chosen)
        squares = _squares(entries[others], self.points)
        nearest, distances = squares.argmin(axis=1), np.sqrt(squares)
        for split in np.unique(nearest):
            inside = nearest == split
            self.children.append((EntryTree(entries, others[inside]), distances[inside].min(axis=0) * (1 - SLACK),
                                  distances[inside].max(axis=0) * (1 + SLACK)))

    def search(self, rows: np.ndarray, best: np.ndarray, index: np.ndarray, which: np.ndarray) -> None:
        """Improve the best squared distance and entry of the rows ``which``; of equally near entries the first wins."""
        squares = _squares(rows[which], self.points)
        for k, entry in enumerate(self.splits):
            better = (squares[:, k] < best[which]) | ((squares[:, k] == best[which]) & (entry < index[which]))
            best[which[better]], index[which[better]] = squares[better, k], entry
        distances = np.sqrt(squares)
        for child, least, most in self.children:
            reach = np.sqrt(best[which])[:, None] * (1 + SLACK) + SLACK
            near = ((distances - reach <= most) & (distances + reach >= least)).all(axis=1)
            if near.any():
                child.search(rows, best, index, which[near])


def nearest_entries(rows: np.ndarray, tree: EntryTree) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each integer row."""
    best, index = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), np.iinfo(np.int64).max)
    tree.search(rows, best, index, np.arange(len(rows)))
    return index, best


def whole_vectors(column: pa.Array, size: int, parts: int, scale: int) -> np.ndarray:
    """Vectors of ``size`` finite components as integers, (row, part, component)."""
    values = np.asarray(column.flatten().cast(pa.float64())).reshape(len(column), size)
    most = math.isqrt((1 << 60) // size)  # so that the sum of all squares fits 64 bits
    whole = np.clip(np.floor(values * scale), -most, most).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -size % parts))).reshape(len(column), parts, -1)


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as (part, entry, component).

    The codes have one row per vector: ``id``, ``label``, ``code`` (two hex digits
    per part) and ``error`` (squared distance to the coded entries).  Left out are
    vectors that are null or empty, hold a component that is null or not finite,
    or have another length than the usable vector with the smallest id.  Rows that
    share an id are coded each by itself; one of them may start a codebook.  A
    vector without an id is coded and never starts one.  If the length is no
    multiple of ``parts``, zeros fill the last part.  Components too large for
    exact 64-bit sums of squares count as the largest that fits, about 5e5 for 64
    components.  ``entries`` is 256 at most.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook has 1 to 256 entries")
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.where((F.size("vector") > 0) & finite)
    first = rows.where("id is not null").orderBy("id", "vector").select(F.size("vector")).first() or rows.select(F.size("vector")).first()
    if first is None:
        return rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    size = first[0]
    rows = rows.where(F.size("vector") == size)
    seeds = rows.where("id is not null").select("id").distinct().orderBy("id").limit(entries)
    started = rows.join(F.broadcast(seeds), "id").groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").select("vector").toArrow()
    if not started.num_rows:  # no vector has an id
        started = rows.select("vector").orderBy("vector").limit(entries).toArrow()
    books = whole_vectors(started["vector"].combine_chunks(), size, parts, scale).transpose(1, 0, 2).copy()

    def coded(column: pa.Array, trees: list[EntryTree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = whole_vectors(column, size, parts, scale)
        found = [nearest_entries(whole[:, part], tree) for part, tree in enumerate(trees)]
        return whole, np.stack([index for index, _ in found], axis=1), sum(best for _, best in found)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees = [EntryTree(book) for book in books]
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                whole, index, _ = coded(batch["vector"], trees)
                for part in range(parts):
                    np.add.at(total[part], index[:, part], whole[:, part])
                    count[part] += np.bincount(index[:, part], minlength=count.shape[1])
            part, entry = np.nonzero(count)
            yield pa.record_batch({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": count[part, entry],
                                   "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

        width = range(books.shape[2])
        means = (rows.select("vector").mapInArrow(sums, "part int, entry int, n long, total array<long>").groupBy("part", "entry")
                 .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in width]).alias("total")).collect())
        books = books.copy()
        for mean in means:  # at most parts * entries rows
            books[mean.part, mean.entry] = np.array(mean.total, np.int64) // mean.n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            _, index, error = coded(batch["vector"], trees)
            yield pa.record_batch({"id": batch["id"], "label": batch["label"], "code": [row.tobytes().hex() for row in index.astype(np.uint8)],
                                   "error": error})

    return rows.mapInArrow(encode, f"id long, label {rows.schema['label'].dataType.simpleString()}, code string, error long"), books


def vector_codes_from(spark: SparkSession, tables: str) -> DataFrame:
    """All usable vectors with their code, its error, the summed error of their label and a digest of the codebooks.

    A label's error is null where it exceeds a 64-bit integer.
    """
    codes, books = encode_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    codes = codes.checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("same")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
