"""Running totals per make over streaming unit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.streaming.runner import start_query
from roadlens.streaming.sinks import latest_per_key, read_batches, write_changes


def start_running_casualties(units: DataFrame, table: str, checkpoint: str,
                             trigger: dict | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Units, injuries and deaths per make, re-emitted for makes each batch touches.

    Rows count as given (repeats included); the totals live in the state
    store, so a restart continues them without double counting.
    """
    zero = lambda c: F.coalesce(F.col(c).cast("bigint"), F.lit(0))
    totals = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("units"),
                                              F.sum(zero("TOT_INJRY_CNT")).alias("injuries"),
                                              F.sum(zero("DEATH_CNT")).alias("deaths"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table, batch_id, lambda rows: latest_per_key(rows, ["VEH_MAKE_ID"]))

    return start_query(totals.writeStream.outputMode("update").foreachBatch(merge),
                       totals.sparkSession, checkpoint, "running_casualties", trigger, state_partitions)


def read_running_casualties(spark: SparkSession, table: str) -> DataFrame:
    """The latest totals of every make."""
    changes = read_batches(spark, table, "VEH_MAKE_ID string, units bigint, injuries bigint, deaths bigint")
    return latest_per_key(changes, ["VEH_MAKE_ID"])
