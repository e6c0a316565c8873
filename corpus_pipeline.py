"""Turns raw documents into token ids for training, stage by stage.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of documents.  ``run`` writes every stage's result to the
shared scratch folder, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.benchmark_leaks import find_leaks
from roadlens.llm.byte_bpe import encode_texts, tokenizer_file
from roadlens.llm.jaccard_join import join_similar
from roadlens.llm.quality import fit_quality, score_quality
from roadlens.llm.repeated_passages import strip_repeats
from roadlens.session import scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality model rejects (a score under 0.5)."""
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(docs, model).where("score >= 0.5").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-copies.

    Of rows with the same id and text one stays; rows without an id all stay.
    """
    marked = (join_similar(docs).where("doc_id is not null").groupBy("doc_id")
              .agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1").checkpoint())
    single = docs.join(marked, "doc_id", "left_anti").select(docs.columns)
    repeats = marked.where("kept")
    if repeats.isEmpty():  # ids are unique, so one join is enough
        return single
    repeated = docs.join(repeats, "doc_id", "left_semi").withColumn("_text", F.sha2("text", 256))
    return single.unionAll(repeated.dropDuplicates(["doc_id", "_text"]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that stand in a document with a smaller id.

    A character of which only some bytes were cut goes as a whole, and so do replacement characters.
    """
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    return (strip_repeats(docs).select("row.*", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document as little-endian unsigned 32-bit integers."""
    coded = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("row.doc_id", "row.lang", "row.source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
