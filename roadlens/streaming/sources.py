"""Streaming sources: Parquet files landing in a folder.

Deliveries arrive as Parquet files (or folders of part files) below a landing
folder; the file source picks up new files in arrival order and records what
it has read in the query's checkpoint, so a restarted query neither loses nor
re-reads a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("SUBMISSION_ID", T.LongType()), T.StructField("CRASH_ID", T.LongType()),
    T.StructField("RPT_VERSION", T.IntegerType()), T.StructField("RPT_STATUS", T.StringType()),
    T.StructField("CRASH_TS", T.TimestampNTZType()), T.StructField("RECEIVED_TS", T.TimestampNTZType()),
    T.StructField("CNTY_NAME", T.StringType()), T.StructField("CITY_NAME", T.StringType()),
    T.StructField("AGENCY_NAME", T.StringType()), T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()), T.StructField("SPEED_LIMIT", T.IntegerType()),
    T.StructField("WTHR_COND_ID", T.StringType()), T.StructField("LIGHT_COND_ID", T.StringType()),
])

CHARGE_LINE_SCHEMA = T.StructType([
    T.StructField("FILE_NAME", T.StringType()), T.StructField("LINE_NBR", T.LongType()),
    T.StructField("LINE", T.StringType()), T.StructField("RECEIVED_TS", T.TimestampNTZType()),
])

UNIT_STREAM_SCHEMA = T.StructType([
    T.StructField("CRASH_ID", T.LongType()), T.StructField("UNIT_NBR", T.IntegerType()),
    T.StructField("VEH_MAKE_ID", T.StringType()), T.StructField("TOT_INJRY_CNT", T.IntegerType()),
    T.StructField("DEATH_CNT", T.IntegerType()),
])


def landing_stream(spark: SparkSession, landing: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving below ``landing`` (oldest first).

    ``landing`` may be a glob such as ``/in/*`` when each delivery is a
    folder of part files.  Only the columns of ``schema`` are read.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# Crash and arrival times are UTC wall-clock values without a zone
# (timestamp_ntz); event-time watermarks need instants.  These convert
# between the two through microseconds since the epoch, independent of the
# session time zone.
def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def utc_instant(column: str) -> Column:
    """The instant of a UTC wall-clock timestamp_ntz column."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col(column)))


def utc_wall_clock(c: Column) -> Column:
    """The UTC wall-clock timestamp_ntz of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())
