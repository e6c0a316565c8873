"""Scores texts for quality with random-indexing word vectors and a small network.

Every word has a random sparse index vector.  A word's vector is the sum of the
index vectors of the words around it in all texts, scaled to length 1;
a text's vector is the mean over its words.  Words are runs of one kind of
character, so shouting, symbols between words and cell borders are words of
their own, and a word that was there one or two words before counts as the word
"repeat", whatever it is.  A network of two layers, in numpy, turns the vector into a
probability, and a temperature fitted on texts that it has not learned from
calibrates it.

The network is fitted on at most ``TRAINING_TEXTS`` labelled texts, drawn by the
hash of their ids.  Word vectors are summed where the texts are; the driver
receives one vector per word slot and one per training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.hashing import slice_hashes, text_chunks

#: Most labelled texts that the network learns from; word vectors come from all texts.
TRAINING_TEXTS = 20_000
#: Slots that words are hashed to, components of a vector, and those that an index vector uses.
SLOTS, SIZE, FILLED = 1 << 14, 48, 4
#: Slot of words that repeat.
REPEAT = 0
HIDDEN = 32
BLOCKS = 16

_random = np.random.Generator(np.random.PCG64(5))
_PLACES = _random.integers(0, SIZE, (FILLED, SLOTS))
_SIGNS = _random.integers(0, 2, (FILLED, SLOTS)) * 2.0 - 1

#: Kind of each byte: 0 white space, 1 small letters and non-ASCII bytes, 2 capitals, 3 digits, 4 other signs.
_KINDS = np.array([0 if c in b" \t\r\n\v\f" else 1 if c >= 128 or 97 <= c <= 122 else 2 if 65 <= c <= 90 else
                   3 if 48 <= c <= 57 else 4 for c in range(256)], np.uint8)


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots, bounds) of the words of each text of a chunk."""
    kinds = _KINDS[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    starts, ends = edges[:-1], edges[1:]
    words = kinds[starts] > 0 if len(data) else np.zeros(0, bool)
    starts, ends = starts[words], ends[words]
    bounds = np.searchsorted(starts, offsets)
    hashes = slice_hashes(data, starts, ends)
    slots = (hashes >> np.uint64(40)).astype(np.int64) % (SLOTS - 1) + 1
    within = np.arange(len(slots)) - np.repeat(bounds[:-1], np.diff(bounds))
    for step in (1, 2):
        slots[step:][(hashes[step:] == hashes[:-step]) & (within[step:] >= step)] = REPEAT
    return slots, bounds


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's sum of neighbours' index vectors for all word slots, in blocks."""
    total = np.zeros(SLOTS * SIZE, np.float64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch["text"]):
            slots, bounds = word_slots(data, offsets)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for step in (1, 2):
                near = text[step:] == text[:-step]
                before, after = slots[:-step][near], slots[step:][near]
                for word, other in ((before, after), (after, before)):
                    for place, sign in zip(_PLACES, _SIGNS):
                        total += np.bincount(word * SIZE + place[other], sign[other], SLOTS * SIZE)
    yield pa.record_batch({"block": pa.array(range(BLOCKS), pa.int32()),
                           "sums": pa.array([part.tobytes() for part in total.astype(np.float32).reshape(BLOCKS, -1)], pa.binary())})


def _sum_block(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_buffer(), np.float32).astype(np.float64) for part in parts["sums"])
    return pa.table({"block": parts["block"].slice(0, 1), "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    pooled = np.zeros((len(column), SIZE), np.float32)
    for row, data, offsets in text_chunks(column, 1 << 19):
        slots, bounds = word_slots(data, offsets)
        some = np.flatnonzero(np.diff(bounds))
        if len(some):
            sums = np.add.reduceat(vectors[slots], bounds[some], axis=0)
            pooled[row + some] = sums / np.diff(bounds)[some, None]
    return pooled


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 256) -> Network:
    """Learn from four fifths of the rows by Adam, then set the temperature on the rest."""
    random = np.random.Generator(np.random.PCG64(1))
    order = random.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-6, layers)
    z = (x - net.mean) / net.scale
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // batch)):
            w1, b1, w2, b2 = layers
            hidden = np.maximum(z[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -500, 500))) - y[rows]) / len(rows)
            back = error[:, None] * w2 * (hidden > 0)
            step += 1
            for k, slope in enumerate((z[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True))):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                layers[k] -= 3e-3 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logit, truth = net.logits(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logit, logit) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, column: pa.Array) -> np.ndarray:
        return self.network.probability(pool(column, self.vectors).astype(np.float64))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most: int = TRAINING_TEXTS) -> QualityModel:
    """Learn word vectors from all documents, and the network from labelled ones.

    Labels are 0 or 1; others, nulls and ids with both are left out.  With labels
    of one kind only, the model learns to answer that label.
    """
    spark = docs.sparkSession
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
             .agg(F.min(label_col).alias("label"), F.max(label_col).alias("_most")).where("label = _most").drop("_most"))
    share = min(1.0, most / max(1, known.count()))
    # At most about TRAINING_TEXTS ids of 8 bytes, whatever the size of the tables.
    drawn = F.broadcast(known.where(F.pmod(F.xxhash64("_id", F.lit("draw")), F.lit(1 << 30)) < int(share * (1 << 30))))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    sample = texts.join(drawn, "_id").select(F.col("label").cast("double").alias("label"), "text").checkpoint()
    sums = (texts.select("text").mapInArrow(_neighbour_sums, "block int, sums binary")
            .groupBy("block").applyInArrow(_sum_block, "block int, sums binary").collect())
    vectors = np.zeros((BLOCKS, SLOTS // BLOCKS * SIZE), np.float32)
    for row in sums:
        vectors[row.block] = np.frombuffer(row.sums, np.float32)
    vectors = vectors.reshape(SLOTS, SIZE)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    shared = spark.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"label": batch["label"], "x": pa.array([v.tobytes() for v in pool(batch["text"], shared.value)], pa.binary())})

    rows = sample.mapInArrow(pooled, "label double, x binary").collect()
    rows.sort(key=lambda r: (bytes(r.x), r.label))
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows], np.float64).reshape(-1, SIZE)
    y = np.array([r.label for r in rows])
    if len(y) == 0:
        x, y = np.zeros((1, SIZE)), np.array([0.5])
    return QualityModel(vectors, fit_network(x, y))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` as struct ``row``, and ``score`` from 0 to 1.

    Whole texts are scored; a null or empty text gets the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["row"].field(text_col)
            yield pa.record_batch({"row": batch["row"], "score": pa.array(shared.value.score(text), pa.float64())})

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def is_held_out(id_column: F.Column) -> F.Column:
    """Ids that no model may learn from: a third, by checksum."""
    return F.crc32(id_column.cast("string").cast("binary")) % 3 == 1


def document_quality_from(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with a quality score, from labels outside the held-out third."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
