"""Joins documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

1. Each text becomes a MinHash signature.  Texts with equal sets are merged and
   go on as one, with their number.
2. Texts that agree in one of ``BANDS`` bands of the signature are candidates.
   Two sets at the threshold miss each other in every band with a probability of
   about 1e-5, and more similar ones far less often.  Candidates form clusters.
3. Within a cluster, signatures are compared a few values at a time.  A pair is
   dropped once the posterior probability that its similarity reaches the
   threshold, from a uniform prior, falls below ``TOLERANCE``.  The sets of all
   other pairs are compared exactly.

A word is a run of letters and digits of any script; case and punctuation do not count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.hashing import mix, shingle_hashes, text_chunks, word_hashes
from roadlens.llm.linking import classes, compare_groups, deal_groups, link_rows, pair_runs
from roadlens.llm.memory import released
from roadlens.operators.components import connected_components

BANDS, BAND_VALUES = 30, 5
VALUES = BANDS * BAND_VALUES
#: Signature values compared before each look at the posterior.
STEP = 25
TOLERANCE = 1e-7

_random = np.random.Generator(np.random.PCG64(11))
_FLIPS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)


def minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The signature of each run of shingles; runs must not be empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(bounds) - 1, VALUES), np.uint32)
    for k in range(VALUES):
        signature[:, k] = np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], bounds[:-1])
    return signature


def fewest_matches(threshold: float) -> dict[int, int]:
    """For each number of values compared, the matches below which a pair is dropped.

    With m of n values equal, the posterior of the similarity is
    Beta(m + 1, n - m + 1).  Its chance to lie above the threshold equals that of
    at most m successes in n + 1 trials of that probability.
    """
    least = {}
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least[n] = m
    return least


def _sets(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct shingles of each text in ascending order, bounds) by chunk."""
    # word_hashes folds and splits ASCII only.
    text = pc.replace_substring_regex(pc.utf8_lower(text), r"[^\p{L}\p{N}\x00-\x7F]+", " ")
    for row, data, offsets in text_chunks(text):
        words, _, _, bounds = word_hashes(data, offsets)
        shingles, bounds = shingle_hashes(words, bounds)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((shingles, owner))
        shingles = shingles[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        yield row, shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with at least one word as (id, hash, digest, check, bands)."""
    for batch in batches:
        for row, shingles, bounds in _sets(batch["text"]):
            some = np.flatnonzero(np.diff(bounds))
            if len(some):
                starts = bounds[some]
                bounds = np.append(starts, len(shingles))
                signature = minhash(shingles, bounds).astype(np.uint64).reshape(len(some), BANDS, BAND_VALUES)
                factors = (np.arange(BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                bands = mix((signature * factors).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
                yield pa.record_batch({
                    "id": batch["id"].take(pa.array(row + some)),
                    "hash": batch["hash"].take(pa.array(row + some)),
                    "digest": np.add.reduceat(mix(shingles), starts).view(np.int64),
                    "check": np.bitwise_xor.reduceat(mix(~shingles), starts).view(np.int64),
                    "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))})


def _links_of_bin(rows: pa.Table, threshold: float) -> pa.Table:
    parts = list(_sets(rows["text"]))
    some = np.concatenate([np.diff(x[2]) for x in parts]) > 0  # a repeated id may bring a text without words
    rows = rows.filter(pa.array(some))
    if not rows.num_rows:
        return pa.schema([(c, pa.int64()) for c in ("id", "links", "reached")]).empty_table()
    ids = rows["id"].to_numpy()
    shingles = np.concatenate([x[1] for x in parts])
    sizes = np.concatenate([np.diff(x[2]) for x in parts])[some]
    starts = np.cumsum(sizes) - sizes
    signature = minhash(shingles, np.append(starts, len(shingles)))
    least = fewest_matches(threshold)
    found = [np.zeros((2, 0), np.int64)]
    for left, right, same in pair_runs(rows["pair"].to_numpy(), rows["side"].to_numpy()):
        own = right if same else np.concatenate([left, right])
        values = np.concatenate([shingles[starts[r]:starts[r] + sizes[r]] for r in own])
        names = np.unique(values, return_inverse=True)[1]
        ends = np.cumsum(sizes[own])
        begins = ends - sizes[own]
        known = np.zeros(len(names) + 1, bool)
        signs = signature[own]
        for i in range(len(left)):
            others = np.arange(i + 1 if same else len(left), len(own))
            matches = np.zeros(len(others), np.int64)
            for n, fewest in least.items():
                matches += (signs[others, n - STEP:n] == signs[i, n - STEP:n]).sum(axis=1)
                others, matches = others[matches >= fewest], matches[matches >= fewest]
                if not len(others):
                    break
            if len(others):
                mine = names[begins[i]:ends[i]]
                known[mine] = True
                lengths = ends[others] - begins[others]
                stops = np.cumsum(lengths)
                held = known[names[np.arange(stops[-1]) + np.repeat(begins[others] - stops + lengths, lengths)]]
                shared = np.add.reduceat(held.astype(np.int64), stops - lengths)
                known[mine] = False
                others = others[shared >= threshold * (len(mine) + lengths - shared) - 1e-9]
                found.append(np.stack([np.full(len(others), own[i]), own[others]]))
    left, right = np.concatenate(found, axis=1)
    other = ids[left] != ids[right]
    return link_rows(ids, rows["copies"].to_numpy().astype(float), left[other], right[other])


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                 slice_rows: int = 1000, bin_bytes: int = 4 << 20) -> DataFrame:
    """The number of similar documents and the class of every document.

    Returns one row per input row: the id, ``n_links`` (other rows similar to it,
    equal texts included), ``class_id`` (smallest id reachable by such links) and
    ``kept`` (true for that id).  Texts of fewer than five words are compared as
    one word sequence.  A text that is null or has no word, and a row with a null
    id, links with nothing.  Rows that share an id get one answer: the
    most links and the smallest class of any of them, and ``kept`` if any of
    their texts has that id as its class, so that no class goes as a whole.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.make_valid_utf8(F.col(text_col)).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sketched = rows.where("id is not null and text is not null").mapInArrow(
        _sketched, "id long, hash long, digest long, check long, bands array<long>").checkpoint()
    # An id may stand for several texts, so each set has a key of its own and names one text that has it.
    sets = (sketched.groupBy("digest", "check")
            .agg(F.min("id").alias("first"), F.min_by("hash", "id").alias("first_hash"), F.count(F.lit(1)).alias("copies"))
            .withColumn("key", F.monotonically_increasing_id()).checkpoint())
    members = sketched.join(sets, ["digest", "check"])
    bands = (members.where("id = first and hash = first_hash").select("key", F.explode("bands").alias("band"))
             .groupBy("band", "key").agg(F.count(F.lit(1))).select("band", "key"))
    centres = bands.groupBy("band").agg(F.min("key").alias("centre"), F.max("key").alias("last")).where("centre < last")
    met = bands.join(centres, "band").where("key > centre").select("key", "centre").distinct()
    clusters = connected_components(met, "key", "centre").withColumnRenamed("label", "cluster")
    named = sets.join(clusters, F.col("key") == F.col("node")).select("key", "cluster", "copies", "first", "first_hash")
    texts = (rows.join(named, (F.col("id") == F.col("first")) & (F.col("hash") == F.col("first_hash")))
             .groupBy("key", "cluster", "copies").agg(F.min("text").alias("text")))  # repeated rows are in ``copies``
    bins = max(1, math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / bin_bytes))
    dealt = (deal_groups(texts, "cluster", "key", slice_rows, bins)
             .select("bin", "pair", "side", F.col("key").alias("id"), "copies", "text"))
    found = classes(compare_groups(dealt, lambda t: released(_links_of_bin(t, threshold))))
    least = (found.join(sets.select("key", "first"), F.col("node") == F.col("key"))
             .groupBy("label").agg(F.min("first").alias("least")))
    found = found.join(least, "label").select("node", "n", "least")
    links = (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).cast("long")
    label = F.coalesce("least", "first")
    answers = (members.join(found, F.col("key") == F.col("node"), "left").groupBy(F.col("id").alias("member"))
               .agg(F.max(links).alias("links"), F.min(label).alias("class"), F.max(label == F.col("id")).alias("own")))
    answered = rows.select("id").join(answers, F.col("id") == F.col("member"), "left")
    return answered.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                           F.coalesce("class", "id").alias("class_id"), F.coalesce("own", F.lit(True)).alias("kept"))


def similar_documents_from(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with the number of near-copies and the class of each."""
    return join_similar(spark.read.parquet(f"{tables}/documents.parquet"))
