"""Ranks documents for search items by their terms, without an index of the documents.

An Aho-Corasick automaton holds the terms of all items, each between two
separators, so only whole terms match.  One pass of it over the texts counts the
documents of every term; a second pass scores each document from the term
frequencies that the automaton finds.  A task keeps the best documents of every
item, so what is shuffled does not grow with the texts.

A term is a run of ASCII letters and digits and non-ASCII characters; only A to Z
are folded.  Items are searched for in blocks of a bounded size, each with an
automaton of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.hashing import text_chunks

#: Most items, and bytes of their texts, that one automaton is built for.
BLOCK_ITEMS, BLOCK_BYTES = 1000, 2 << 20
#: Cells of the table of scores (documents by items) that a task fills at once.
CELLS = 1 << 21
#: The part of a score that stands for a term without any repeats, per thousand: saturation of repeats,
#: and how much the length of a document counts.
UNIT, SATURATION, LENGTH_SHARE = 1_000_000_000, 8, 90

#: Each byte as it counts: separators as a space, A to Z as a to z.
_FOLDED = np.array([c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)], np.uint8)


@dataclass
class Items:
    """Some items with the automaton of their terms; term t is in items[starts[t]:starts[t + 1]]."""

    ids: pa.Array
    automaton: ahocorasick.Automaton
    starts: np.ndarray
    items: np.ndarray

    @property
    def terms(self) -> int:
        return len(self.starts) - 1


def index_items(ids: pa.Array, texts: list[str | None]) -> Items:
    """Terms of the items; rows that share an id are one item with the terms of all."""
    known = ids.dictionary_encode("encode").combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids.dictionary_encode("encode")
    holders: dict[str, set[int]] = {}
    for item, text in zip(known.indices.to_pylist(), texts):
        folded = _FOLDED[np.frombuffer((text or "").encode(), np.uint8)].tobytes().decode("latin-1")
        for term in folded.split(" "):
            if term:
                holders.setdefault(term, set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(holders):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    items = [np.array(sorted(held), np.int64) for held in holders.values()]
    return Items(known.dictionary, automaton, np.concatenate([[0], np.cumsum([len(held) for held in items], dtype=np.int64)]).astype(np.int64),
                 np.concatenate([*items, np.zeros(0, np.int64)]))


def count_terms(column: pa.Array, items: Items) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, terms of each text with repeats, text, term of an item, its frequency there) by chunk of texts."""
    for row, data, offsets in text_chunks(column, 1 << 18):
        folded = _FOLDED[data]
        inside = np.concatenate([[False], folded != 32])
        begins = inside[1:] & ~inside[:-1]
        edge = offsets[1:-1][offsets[1:-1] < len(data)]
        begins[edge] = inside[1:][edge]
        lengths = np.diff(np.searchsorted(np.flatnonzero(begins), offsets))
        text = folded.tobytes().decode("latin-1")
        found = [np.fromiter((term for _, term in items.automaton.iter(f" {text[a:b]} ")), np.int64)
                 for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        owner = np.repeat(np.arange(len(found)), [len(terms) for terms in found])
        pairs, counts = np.unique(owner * items.terms + np.concatenate(found), return_counts=True)
        yield row, lengths, pairs // items.terms, pairs % items.terms, counts


def _held(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """Documents of each term in this task; term -1 has the documents with any term, and all terms with repeats."""
    held, some, total = np.zeros(items.terms, np.int64), 0, 0
    for batch in batches:
        for _, lengths, _, term, _ in count_terms(batch["text"], items):
            held += np.bincount(term, minlength=items.terms)
            some += int((lengths > 0).sum())
            total += int(lengths.sum())
    known = np.flatnonzero(held)
    yield pa.record_batch({"term": np.append(known, -1), "documents": np.append(held[known], some), "occurrences": np.append(known * 0, total)})


def _best(scores: np.ndarray, ids: np.ndarray, items: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` best (score, then smaller id) of each item."""
    order = np.lexsort((ids, -scores, items))
    ordered = items[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]


def _ranked(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, some: int, total: int, most: int) -> Iterator[pa.RecordBatch]:
    """This task's best documents of every item."""
    best = np.zeros((3, 0), np.int64)  # item, id, score
    size = len(items.ids)
    least = np.ones(size, np.int64)
    for batch in batches:
        for begin in range(0, len(batch), max(1, CELLS // size)):
            part = batch.slice(begin, max(1, CELLS // size))
            ids = part["id"].to_numpy()
            for row, lengths, owner, term, count in count_terms(part["text"], items):
                norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * some // total for n in lengths.tolist()], np.int64)
                gain = weights[term] * (UNIT * count // (1000 * count + SATURATION * norm[owner]))
                holders = np.diff(items.starts)[term]
                ends = np.cumsum(holders)
                held = items.items[np.arange(ends[-1] if len(ends) else 0) + np.repeat(items.starts[term] - ends + holders, holders)]
                scores = np.zeros(len(lengths) * size, np.int64)
                np.add.at(scores, np.repeat(owner, holders) * size + held, np.repeat(gain, holders))
                good = np.flatnonzero(scores >= np.tile(least, len(lengths)))
                if len(good):
                    best = np.concatenate([best, [good % size, ids[row + good // size], scores[good]]], axis=1)
                    best = best[:, _best(best[2], best[1], best[0], most)]
                    full = np.bincount(best[0], minlength=size) == most
                    lowest = np.full(size, np.iinfo(np.int64).max)
                    np.minimum.at(lowest, best[0], best[2])
                    least = np.where(full, lowest, 1)
    yield pa.record_batch({"item": items.ids.take(pa.array(best[0])), "id": best[1], "score": best[2]})


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", most: int = 10, block_items: int = BLOCK_ITEMS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` highest-scoring documents of each item: item id, ``rank`` from 1, document id and ``score``.

    Equal scores rank by ascending id.  Documents without a shared term are not
    listed, so an item may have fewer rows or none.  A null text has no terms.  A
    document without an id counts in the statistics and is never listed; rows that
    share an id are ranked each by itself.  Items that share an id, null included,
    are one item with the terms of all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kind = asked.schema["item"].dataType.simpleString()
    count, size = asked.agg(F.count_distinct("item"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(count / block_items), math.ceil(size / block_bytes))
    best = spark.createDataFrame([], f"item {kind}, id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        indexed = index_items(rows["item"], rows["text"].to_pylist())
        if not indexed.terms:
            continue
        shared = spark.sparkContext.broadcast(indexed)
        held = (texts.select("text").mapInArrow(lambda batches, shared=shared: _held(batches, shared.value), "term long, documents long, occurrences long")
                .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")).collect())
        documents = np.zeros(indexed.terms + 1, np.int64)  # the last cell is that of term -1
        for row in held:
            documents[row.term] = row.documents
        some, total = int(documents[-1]), sum(row.occurrences for row in held)
        if not some:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1))) for n in documents[:-1].tolist()], np.int64)
        ranked = texts.where("id is not null").mapInArrow(
            lambda batches, shared=shared, known=(weights, some, total): _ranked(batches, shared.value, *known, most), best.schema)
        best = best.unionAll(ranked)
    # Every task may send its best; many of them meet in two steps.
    best = best.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["item", "slot"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def item_documents_from(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents of every benchmark item."""
    return rank_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
