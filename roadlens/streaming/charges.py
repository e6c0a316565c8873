"""Streaming ingest of delivered charge files.

Lines of delivered files stream in.  A delivery is a file name with one arrival
time.  The first delivery of a file is ingested; any later one is skipped whole,
also if it is longer.  The deliveries taken are kept in a table of their own, so
that the decision holds for lines that arrive in a later micro-batch and after a
restart.  Each micro-batch is parsed with the batch parser and split into the
charges and quarantine tables, once per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.sources.charge_files import CHARGE_COLUMNS, classify_lines, parsed_charges, quarantined_lines
from roadlens.streaming.dedup import drop_copies
from roadlens.streaming.runner import start_query
from roadlens.streaming.sinks import read_batches, write_batch, write_changes


def _take_deliveries(batch: DataFrame, files_table: str, batch_id: int) -> DataFrame:
    """Add the first delivery of every new file to ``files_table``; return all deliveries taken."""
    spark = batch.sparkSession
    schema = f"FILE_NAME string, RECEIVED_TS {batch.schema['RECEIVED_TS'].dataType.simpleString()}"
    first = batch.groupBy("FILE_NAME").agg(F.min("RECEIVED_TS").alias("RECEIVED_TS"))
    new = first.join(read_batches(spark, files_table, schema), "FILE_NAME", "left_anti")
    write_changes(new, files_table, batch_id, lambda rows: rows)
    return read_batches(spark, files_table, schema).drop("batch_id")


def start_charge_ingest(lines: DataFrame, charges_table: str, quarantine_table: str, checkpoint: str,
                        trigger: dict | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Parse arriving charge-file lines into the charges and quarantine tables.

    ``<charges_table>_files`` lists the deliveries taken.
    """
    firsts = drop_copies(lines, ["FILE_NAME", "LINE_NBR", "RECEIVED_TS"])

    def ingest(batch: DataFrame, batch_id: int) -> None:
        taken = _take_deliveries(batch, f"{charges_table.rstrip('/')}_files", batch_id)
        accepted = batch.join(taken, ["FILE_NAME", "RECEIVED_TS"], "left_semi")
        classified = classify_lines(accepted, deduplicate=False).persist()
        try:
            write_batch(parsed_charges(classified), charges_table, batch_id)
            write_batch(quarantined_lines(classified), quarantine_table, batch_id)
        finally:
            classified.unpersist()

    return start_query(firsts.writeStream.outputMode("append").foreachBatch(ingest),
                       firsts.sparkSession, checkpoint, "charge_ingest", trigger, state_partitions)


def read_ingested_charges(spark: SparkSession, charges_table: str) -> DataFrame:
    """All charges ingested so far."""
    schema = ("FILE_NAME string, LINE_NBR bigint, CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, "
              "CHARGE string, CITATION_NBR string")
    return read_batches(spark, charges_table, schema).select(*CHARGE_COLUMNS)
