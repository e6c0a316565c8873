"""Finds benchmark items that leaked into documents, with built-in functions only.

1. The word 5-grams of all documents are looked up among those of the items.  A
   window without any of them has similarity 0, so only places with a hit
   go on: the window of the item's size that puts the hit where the item has it.
2. Each window gets a 64-bit SimHash of its 5-grams.  Fingerprints are cut into
   ``BLOCKS`` blocks.  Two that differ in at most ``RADIUS`` bits differ in at most
   ``NEAR`` bits in some block, so looking up every block value that near finds
   all items of the window's size within the radius.
3. What is found is compared exactly: the weight of the 5-grams in both, divided
   by that of those in either.  A 5-gram's weight falls with the number of items
   that hold it, so stock phrases count less.

Words are runs of letters and digits in lower case.  Items of fewer than five
words are too short to tell a leak from chance and are left out.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
BLOCKS, BLOCK_BITS, NEAR = 8, 8, 2
#: Differing bits up to which every pair is found: one more would allow NEAR + 1 in every block.
RADIUS = BLOCKS * (NEAR + 1) - 1
#: Most item 5-grams that are sent to every executor; larger benchmarks are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def _split(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def word_hashes(text: Column) -> Column:
    """Hashes of the words in order.

    If the text begins or ends with other signs, an empty word stands there.
    """
    return F.transform(_split(text), lambda word: F.xxhash64(word))


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words in order; none for fewer words."""
    places = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.greatest(F.size(words), F.lit(SHINGLE)) - SHINGLE))
    return F.transform(F.coalesce(places, F.array().cast("array<int>")),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))


def simhash(shingles: Column) -> Column:
    """64 bits, each 1 if most hashes have a 1 there."""
    def bit(place: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        return F.when(ones * 2 > F.size(shingles), F.lit("1")).otherwise(F.lit("0"))
    bits = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), "")
    return F.conv(bits, 2, -10).cast("long")


def _block(fingerprint: Column, block: int) -> Column:
    return F.shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _near_masks() -> list[int]:
    """All block values with at most NEAR bits set."""
    return [sum(1 << b for b in bits) for n in range(NEAR + 1) for bits in combinations(range(BLOCK_BITS), n)]


def _block_keys(fingerprint: Column, masks: list[int]) -> Column:
    """Names of (block, value) for every block, with the value changed by each mask."""
    def keys(block: int) -> Column:
        value = _block(fingerprint, block)
        return F.transform(F.array(*map(F.lit, masks)), lambda mask: F.lit(block << BLOCK_BITS) + value.bitwiseXOR(mask))
    return F.flatten(F.array(*map(keys, range(BLOCKS))))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row for each document and item of which a window reaches the threshold.

    Returns the document's id, ``item``, ``first_word`` (place of the best
    window in the document, from 0), ``n_words``, ``distance`` (differing bits)
    and ``similarity``.  Null and empty texts hold no leaks.  Repeated documents are
    reported once, and so are repeated items.
    """
    empty = F.xxhash64(F.lit(""))
    items = (items.select(F.col(item_col).alias("item"), F.array_remove(word_hashes(F.col(item_text_col)), empty).alias("words")).checkpoint()
             .select("item", F.size("words").alias("n_words"), shingles_of(F.col("words")).alias("item_shingles"))
             .where(F.col("n_words") >= SHINGLE).checkpoint())
    places = items.select("item", "n_words", F.posexplode("item_shingles").alias("offset", "shingle"))
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    texts = texts.where("text is not null")
    worded = texts.select("key", word_hashes(F.col("text")).alias("words"))
    hits = worded.select("key", F.posexplode(shingles_of(F.col("words"))).alias("place", "shingle")).join(places, "shingle")
    starts = (hits.groupBy("key", "n_words", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("first_word"))
              .agg(F.count(F.lit(1))).groupBy("key").agg(F.collect_set(F.struct("first_word", "n_words")).alias("starts")).checkpoint())
    cut = F.transform("starts", lambda at: F.struct(at["first_word"].alias("first_word"), at["n_words"].alias("n_words"),
                                                    F.slice("words", at["first_word"] + 1, at["n_words"]).alias("words")))
    windows = (texts.join(starts, "key").select("id", "starts", word_hashes(F.col("text")).alias("words"))
               .select("id", (F.col("words")[0] == empty).cast("int").alias("ahead"), F.explode(cut).alias("at"))
               .select("id", (F.col("at.first_word") - F.col("ahead")).alias("first_word"), "at.n_words",
                       F.array_distinct(shingles_of(F.col("at.words"))).alias("shingles"))
               .select("*", simhash(F.col("shingles")).alias("fingerprint")).checkpoint())
    marked = items.select("item", "n_words", F.array_distinct("item_shingles").alias("item_shingles")) \
                  .select("*", simhash(F.col("item_shingles")).alias("item_fingerprint"))
    index = marked.select("item", "n_words", "item_fingerprint", "item_shingles",
                          F.explode(_block_keys(F.col("item_fingerprint"), _near_masks())).alias("block"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    first_block = F.array_min(F.array_intersect(_block_keys(F.col("fingerprint"), [0]),
                                                _block_keys(F.col("item_fingerprint"), _near_masks())))
    found = (windows.withColumn("block", F.explode(_block_keys(F.col("fingerprint"), [0]))).join(index, ["n_words", "block"])
             .where((distance <= RADIUS) & (F.col("block") == first_block)).withColumn("distance", distance))
    # Weights: items that hold a 5-gram; one that no item holds weighs like one that a single item holds.
    common = (items.select("item", F.explode(F.array_distinct("item_shingles")).alias("shingle")).groupBy("shingle")
              .agg(F.countDistinct("item").alias("n")).where("n > 1"))
    return _similarity(found, common, threshold).withColumnRenamed("id", id_col)


def _similarity(found: DataFrame, common: DataFrame, threshold: float) -> DataFrame:
    """Exact weighted similarity of each candidate; the best window for each document and item."""
    either = F.array_union("shingles", "item_shingles")
    in_both = F.array_contains("shingles", F.col("shingle")) & F.array_contains("item_shingles", F.col("shingle"))
    weight = 1 / F.coalesce(F.col("n"), F.lit(1))
    scored = (found.select("id", "item", "first_word", "n_words", "distance", "shingles", "item_shingles", F.explode(either).alias("shingle"))
              .select("id", "item", "first_word", "n_words", "distance", "shingle", in_both.alias("both"))
              .join(common, "shingle", "left")
              .groupBy("id", "item", "first_word", "n_words", "distance")
              .agg((F.sum(F.when(F.col("both"), weight).otherwise(0.0)) / F.sum(weight)).alias("similarity")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("order"), "first_word", "n_words", "distance"))
    return (scored.where(F.col("similarity") >= threshold - 1e-9).groupBy("id", "item").agg(best.alias("best"))
            .select("id", "item", "best.first_word", "best.n_words", "best.distance", "best.similarity"))


def document_leaks_from(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
