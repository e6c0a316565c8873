"""Scores texts for toxicity with a linear classifier trained by weak supervision.

1. Words and word beginnings whose share of toxic texts differs from that of other
   texts beyond doubt are the vocabulary.  Those that speak for toxicity are dealt
   out to ``LEXICONS`` lists.  Each list votes on a text that holds one
   of its words, and so does each pattern in ``PATTERNS`` on a text that it matches.
2. A generative model of the votes estimates by expectation maximisation how
   often each voter speaks up in toxic and in other texts, labelled or not, and
   which voters agree more than that explains.  Those share their weight.  A hand
   label counts as a voter of known accuracy.  The result is the probability that
   each text is toxic.
3. A logistic regression on the vocabulary learns these probabilities.

The model is fitted on at most ``TRAINING_TEXTS`` labelled texts and as many
others, drawn by the hash of their ids.  Of near-copies among them one counts, or
the words of a text with many copies would seem to mean something.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.hashing import mix, slice_hashes, text_chunks, word_hashes
from roadlens.session import checkpoint_root

#: Most labelled texts, and most others, that a model learns from.
TRAINING_TEXTS = 20_000
#: Bits of a word's slot, and bytes that count as a word's beginning.
SLOT_BITS, BEGINNING = 20, 6
#: Standard errors between the two shares of a word of the vocabulary.
DOUBT = 6
LEXICONS = 16
#: Habits of writing that go with abuse to some degree: masked letters, rows of exclamation marks, shouting, direct address.
PATTERNS = (r"\pL[*#@$%]+\pL", r"![!?1]+", r"(?:\b\p{Lu}{3,}\b\W+){4}", r"(?i)\b(?:you are|you're|du bist|tu es|eres)\b")
#: How often a hand label is right.
HAND_ACCURACY = 0.99


def text_slots(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, texts, text, slot, number) by chunk of texts.

    A distinct word of a text adds 1 to its own slot and 1 to that of its beginning.
    """
    for row, data, offsets in text_chunks(pc.utf8_lower(column)):
        words, starts, ends, bounds = word_hashes(data, offsets)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        first = np.unique(words ^ mix(owner.astype(np.uint64)), return_index=True)[1]
        begun = mix(slice_hashes(data, starts[first], np.minimum(ends[first], starts[first] + BEGINNING)) + np.uint64(1))
        slots = (np.concatenate([words[first], begun]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        pairs, number = np.unique((np.tile(owner[first], 2) << SLOT_BITS) + slots, return_counts=True)
        yield row, len(offsets) - 1, pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1), number


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts of this task that have each slot."""
    held = np.zeros((2, 1 << SLOT_BITS), np.int32)
    for batch in batches:
        toxic = batch["label"].to_numpy().astype(np.int64)
        for row, _, owner, slot, _ in text_slots(batch["text"]):
            np.add.at(held, (toxic[row + owner], slot), 1)
    slot = np.flatnonzero(held.any(axis=0))
    yield pa.record_batch({"slot": slot, "other": held[0, slot].astype(np.int64), "toxic": held[1, slot].astype(np.int64)})


@dataclass
class ToxicityModel:
    """Slots in ascending order with the weight of each; without any slot every score is that of ``bias``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        total = np.full(len(column), self.bias)
        for row, texts, owner, place, number in known_slots(column, self.slots):
            total[row:row + texts] += np.bincount(owner, self.weights[place] * number, texts)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def known_slots(column: pa.Array, slots: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """As text_slots, with places in ``slots`` and nothing for other slots."""
    for row, texts, owner, slot, number in text_slots(column):
        place = np.searchsorted(slots, slot)
        known = np.append(slots, -1)[place] == slot
        yield row, texts, owner[known], place[known], number[known]


def posterior(votes: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """The probability that each text is toxic, from 0/1 votes and hand labels (NaN where there is none)."""
    known = ~np.isnan(labels)
    hand = np.where(known, np.where(labels > 0, 1, -1) * np.log(HAND_ACCURACY / (1 - HAND_ACCURACY)), 0)
    toxic = np.where(known, np.where(labels > 0, HAND_ACCURACY, 1 - HAND_ACCURACY), 0.0)
    weight = known.astype(float)  # the first estimate comes from labelled texts alone
    for _ in range(steps):
        shares = np.stack([weight * (1 - toxic), weight * toxic])
        sizes = shares.sum(axis=1)
        rates = (shares @ votes + 0.5) / (sizes[:, None] + 1)
        rest = votes - np.where(toxic[:, None] > 0.5, rates[1], rates[0])
        spread = (rest * weight[:, None]).T @ rest
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        agreement = np.maximum(spread / scale / scale[:, None], 0)
        gain = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.where(votes > 0, *gain) / np.maximum(agreement.sum(axis=1), 1)
        toxic = 1 / (1 + np.exp(-np.clip(odds.sum(axis=1) + hand + np.log((sizes[1] + 0.5) / (sizes[0] + 0.5)), -500, 500)))
        weight = np.ones(len(votes))
    return toxic


def fit_weights(text: np.ndarray, place: np.ndarray, number: np.ndarray, target: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression of probabilities on sparse counts, by Adam over all texts."""
    weights, first, second = (np.zeros(size + 1) for _ in range(3))  # the last is the bias
    for step in range(1, steps + 1):
        total = np.bincount(text, weights[place] * number, len(target)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - target
        slope = np.append(np.bincount(place, error[text] * number, size) + 0.05 * weights[:-1], error.sum()) / len(target)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from labelled and other documents.

    Labels are 0 or 1; others, nulls and ids with both are left out.  Without a
    toxic label every text scores 0.
    """
    checkpoint_root(docs.sparkSession)
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
             .agg(F.min(label_col).alias("label"), F.max(label_col).alias("_most")).where("label = _most").drop("_most"))
    texts = docs.select(F.col(id_col).alias("_id"), F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))

    def drawn(frame: DataFrame) -> F.Column:
        share = min(1.0, most / max(1, frame.count()))
        return F.pmod(F.xxhash64("_id", F.lit("toxicity")), F.lit(1 << 30)) < int(share * (1 << 30))

    # At most about TRAINING_TEXTS ids of 8 bytes, whatever the size of the tables.
    labelled = F.broadcast(known.where(drawn(known)))
    least_words = F.slice(F.array_sort(F.array_distinct(F.transform(F.split("text", r"\s+"), lambda word: F.xxhash64(word)))), 1, 4)
    sample = (texts.join(labelled, "_id", "left").where(F.col("label").isNotNull() | drawn(texts))
              .groupBy(F.col("label").cast("double").alias("label"), least_words.alias("near")).agg(F.min("text").alias("text"))
              .drop("near").checkpoint())
    toxic, other = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -500.0)
    in_toxic, in_other = F.col("toxic") / toxic, F.col("other") / max(1, other)
    in_all = (F.col("toxic") + F.col("other")) / (toxic + other)
    error = F.sqrt(in_all * (1 - in_all) * (1 / toxic + 1 / max(1, other)))
    found = (sample.where("label is not null").mapInArrow(_holders, "slot long, other long, toxic long")
             .groupBy("slot").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") + F.col("other") > 1) & (F.abs(in_toxic - in_other) > DOUBT * error))
             .select("slot", ((F.col("toxic") > 1) & (in_toxic > 5 * in_other)).alias("telling")).collect())
    found.sort(key=lambda row: row.slot)
    slots, telling = (np.array([row[k] for row in found], kind) for k, kind in enumerate((np.int64, bool)))

    def looked_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = np.stack([np.asarray(pc.match_substring_regex(batch["text"], pattern)) for pattern in PATTERNS], axis=1)
            for row, size, owner, place, number in known_slots(batch["text"], slots):
                edges = np.searchsorted(owner, np.arange(size + 1))
                yield pa.record_batch({
                    "label": batch["label"].slice(row, size), "patterns": [m.tobytes() for m in matches[row:row + size]],
                    "places": [place[a:b].astype(np.int32).tobytes() for a, b in zip(edges, edges[1:])],
                    "numbers": [np.minimum(number[a:b], 255).astype(np.uint8).tobytes() for a, b in zip(edges, edges[1:])]})

    rows = sample.mapInArrow(looked_at, "label double, patterns binary, places binary, numbers binary").toArrow().sort_by(
        [("places", "ascending"), ("numbers", "ascending"), ("patterns", "ascending"), ("label", "ascending")])
    places, numbers = ([np.frombuffer(x, kind) for x in rows[name].to_pylist()] for name, kind in (("places", np.int32), ("numbers", np.uint8)))
    text = np.repeat(np.arange(len(places)), [len(x) for x in places])
    place, number = np.concatenate(places), np.concatenate(numbers).astype(float)
    votes = np.zeros((len(places), LEXICONS + len(PATTERNS)))
    votes[:, LEXICONS:] = np.frombuffer(b"".join(rows["patterns"].to_pylist()), bool).reshape(len(places), -1)
    votes[text[telling[place]], slots[place[telling[place]]] % LEXICONS] = 1
    labels = rows["label"].to_numpy()
    return ToxicityModel(slots, *fit_weights(text, place, number, posterior(votes, labels.astype(float)), len(slots)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` as struct ``row``, and ``score`` from 0 to 1; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"row": batch["row"], "score": pa.array(shared.value.score(batch["text"]), pa.float64())})

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def is_held_out(id_column: F.Column) -> F.Column:
    """Ids whose labels no model may learn from: a quarter, by checksum."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def document_toxicity_from(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with a toxicity score, from labels outside the held-out quarter; 0.3 and more counts as toxic."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
