"""Deals records out to weighted shards by rendezvous hashing of their keys.

Every shard draws a score from the hash of (key, shard) and the highest score
wins.  A record's shard therefore depends on its key and the shards alone: when
a shard is added, only the records that it wins move, and all of them to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Parts in which the rows of a shard are numbered, so that no task numbers a whole shard.
SLOT_PARTS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (position in ``weights``) of each key; a null key is a key like others.

    A shard receives a share of keys in proportion to its weight; a shard of
    weight 0 receives none.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def score(shard: int, weight: float) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(weight) / -F.log(drawn)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, float(w)) for i, w in enumerate(weights) if w > 0]
    return F.array_max(F.array(*scores))["shard"]


def number_rows(rows: DataFrame, group: str, *order: str, parts: int = SLOT_PARTS) -> DataFrame:
    """Add ``slot``, counting the rows of each group from 0 without gaps.

    The rows of a group are dealt to ``parts`` parts by the hash of the
    ``order`` columns, numbered within each part, and moved up by the size of
    the parts before it.  Rows that are equal in ``order`` are numbered in any order.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within)
            .join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn("slot", (F.col("_start") + F.col("_within")).cast("long"))
            .drop("_part", "_within", "_group", "_of", "_start"))


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's shard, its slot there, and its shard if there were one more.

    ``size`` is the text's UTF-8 bytes (a null text has none) plus 8 for the
    id; ``text_crc32`` is the checksum of the text.  Rows with one id share a shard.
    """
    key = F.col(id_col)
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        key, (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"))
    return number_rows(rows, "shard", id_col).select(
        id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write all columns of ``docs`` to a new folder, one ``shard=N`` subfolder for each shard."""
    (docs.withColumn("shard", rendezvous_shard(F.col(id_col), weights))
     .write.partitionBy("shard").mode("error").parquet(folder))


def document_shards_from(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt to 24 equal shards by their ids."""
    return assign_shards(spark.read.parquet(f"{tables}/documents.parquet"))
