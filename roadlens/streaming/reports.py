"""Streaming jobs over arriving crash-report submissions.

Every job takes a streaming DataFrame of submissions (see
``streaming.sources``), an output folder and a checkpoint folder, and returns
the started ``StreamingQuery``.  State lives in the state store under the
checkpoint, so a stopped job resumes where it left off with no lost or
doubled effect.  ``trigger`` defaults to processing everything available and
stopping; pass ``{"processingTime": "1 minute"}`` to run continuously.
``state_partitions`` sets the number of state partitions of a new
checkpoint (see ``streaming.runner``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadlens.plans.reports import best_reports, read_current_table
from roadlens.session import scratch_folder
from roadlens.streaming.dedup import drop_copies
from roadlens.streaming.runner import start_query
from roadlens.streaming.sinks import COMPACT_EVERY, latest_per_key, read_batches, write_batch, write_changes
from roadlens.streaming.sources import utc_instant, utc_wall_clock

def _start(df: DataFrame, writer, checkpoint: str, trigger: dict | None, name: str,
           state_partitions: int | None) -> StreamingQuery:
    return start_query(writer, df.sparkSession, checkpoint, name, trigger, state_partitions)


# ---------------------------------------------------------------- current-report upsert

UPSERT_COLUMNS = ("SUBMISSION_ID", "RPT_VERSION", "RPT_STATUS", "CRASH_TS")


def start_report_upsert(submissions: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None, state_partitions: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the current report of every crash in a table keyed by CRASH_ID.

    A streaming aggregation holds, per crash, the maximum of (version,
    arrival, submission id) with the report fields; it only grows, so a late
    older version never replaces a newer one.  Each micro-batch merges the
    crashes whose best row it changed into the current-report table (see
    ``plans.reports.merge_into_current_table``); a void best row is the
    deletion marker that removes the crash from the current table.  Every
    ``compact_every`` batches, the table is reduced to one row per crash.
    """
    best = best_reports(submissions)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table, batch_id, best_reports, compact_every)

    return _start(best, best.writeStream.outputMode("update").foreachBatch(merge), checkpoint, trigger,
                  "report_upsert", state_partitions)


def read_upserted_reports(spark: SparkSession, table: str) -> DataFrame:
    """The current-report table kept by :func:`start_report_upsert`."""
    return read_current_table(spark, table, UPSERT_COLUMNS)


# ---------------------------------------------------------------- exactly-once pass-through

def start_report_dedup(submissions: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Append each submission once, dropping resent copies however late.

    The set of seen submission ids is kept in the state store (RocksDB for
    large state), with copies spread before they meet (``drop_copies``); the
    file sink's commit log makes the append exactly-once across restarts.
    """
    firsts = drop_copies(submissions, ["SUBMISSION_ID"]).select("SUBMISSION_ID", "CRASH_ID", "RPT_VERSION",
                                                                "RECEIVED_TS")
    return _start(firsts, firsts.writeStream.outputMode("append").format("parquet").option("path", output),
                  checkpoint, trigger, "report_dedup", state_partitions)


def read_dedup_output(spark: SparkSession, output: str) -> DataFrame:
    """The submissions passed on so far, one row each."""
    return spark.read.parquet(output)


# ---------------------------------------------------------------- late-report routing

def start_late_routing(submissions: DataFrame, main_table: str, late_table: str, checkpoint: str,
                       late_after_days: int = 30, trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Route each distinct submission to the main or the late table, never both."""
    firsts = drop_copies(submissions, ["SUBMISSION_ID"]).select(
        "SUBMISSION_ID", "CRASH_ID",
        (F.col("RECEIVED_TS") > F.col("CRASH_TS") + F.make_interval(days=F.lit(late_after_days))).alias("is_late"))

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(~F.col("is_late")), main_table, batch_id)
            write_batch(batch.where(F.col("is_late")), late_table, batch_id)
        finally:
            batch.unpersist()

    return _start(firsts, firsts.writeStream.outputMode("append").foreachBatch(route), checkpoint, trigger,
                  "late_routing", state_partitions)


def read_routed(spark: SparkSession, main_table: str, late_table: str) -> DataFrame:
    """Both routing tables together, with the is_late flag."""
    schema = "SUBMISSION_ID bigint, CRASH_ID bigint, is_late boolean"
    both = read_batches(spark, main_table, schema).unionByName(read_batches(spark, late_table, schema))
    return both.drop("batch_id")


# ---------------------------------------------------------------- hourly windows

HOURLY_KEYS = ("window_start", "CNTY_NAME")


def start_hourly_counts(submissions: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Original reports per county and event-time hour, updated as late rows arrive.

    No watermark: every row counts however late, so window state is kept;
    each micro-batch writes the windows it changed.
    """
    originals = drop_copies(submissions.where(F.col("RPT_VERSION") == 1), ["SUBMISSION_ID"])
    counts = (originals.groupBy(F.window("CRASH_TS", "1 hour").start.alias("window_start"), "CNTY_NAME")
                       .agg(F.count(F.lit(1)).alias("reports")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table, batch_id, lambda rows: latest_per_key(rows, HOURLY_KEYS))

    return _start(counts, counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, trigger,
                  "hourly_counts", state_partitions)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest count of every (hour, county) window."""
    changes = read_batches(spark, table, "window_start timestamp_ntz, CNTY_NAME string, reports bigint")
    return latest_per_key(changes, HOURLY_KEYS)


def start_hourly_counts_with_watermark(submissions: DataFrame, output: str, checkpoint: str,
                                       delay: str = "180 days", trigger: dict | None = None,
                                       state_partitions: int | None = None) -> StreamingQuery:
    """Reports per county and event-time hour, final once the watermark passes.

    Rows whose crash time is older than the watermark (latest crash time
    seen minus ``delay``) are dropped, which bounds the state; each window is
    appended once, when closed.  Reports arrive up to 180 days late, so with
    the default delay none is lost, however the stream is cut into deliveries.
    """
    recent = (submissions.withColumn("_event", utc_instant("CRASH_TS"))
                         .withWatermark("_event", delay)
                         .dropDuplicatesWithinWatermark(["SUBMISSION_ID"]))
    counts = (recent.groupBy(F.window("_event", "1 hour"), "CNTY_NAME")
                    .agg(F.count(F.lit(1)).alias("reports"))
                    .select(utc_wall_clock(F.col("window.start")).alias("window_start"), "CNTY_NAME", "reports"))
    return _start(counts, counts.writeStream.outputMode("append").format("parquet").option("path", output),
                  checkpoint, trigger, "hourly_counts_watermark", state_partitions)


# ---------------------------------------------------------------- agency sessions

SESSION_GAP = "2 hours"   # a gap of exactly two hours keeps the session open


def start_agency_sessions(submissions: DataFrame, table: str, checkpoint: str,
                          delay: str = "1 hour", trigger: dict | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Sessions of each agency's submissions, split by more than two quiet hours.

    The stream arrives in arrival-time order, so a watermark on arrival time
    bounds the state; a session is appended once the watermark passes its
    end, i.e. once the stream's clock is ``delay`` past its last quiet gap.
    """
    firsts = (submissions.withColumn("_arrival", utc_instant("RECEIVED_TS"))
                         .withWatermark("_arrival", delay)
                         .dropDuplicatesWithinWatermark(["SUBMISSION_ID"]))
    sessions = (firsts.groupBy("AGENCY_NAME", F.session_window("_arrival", SESSION_GAP).alias("s"))
                      .agg(F.min("RECEIVED_TS").alias("session_start"),
                           F.max("RECEIVED_TS").alias("last_arrival"),
                           F.count(F.lit(1)).alias("submissions"))
                      .select("AGENCY_NAME", "session_start", "last_arrival", "submissions"))

    return _start(sessions, sessions.writeStream.outputMode("append").format("parquet").option("path", table),
                  checkpoint, trigger, "agency_sessions", state_partitions)


def read_agency_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The closed agency sessions."""
    return spark.read.parquet(table)


# ---------------------------------------------------------------- fatal-crash alerts

ALERT_SCHEMA = "CRASH_ID long, CNTY_NAME string, deaths long"
ALERT_STATE = "alerted boolean"


def fatal_crashes(units: DataFrame) -> DataFrame:
    """Crashes whose distinct unit rows carry at least one death, with the total."""
    deaths = F.sum(F.coalesce(F.col("DEATH_CNT").cast("bigint"), F.lit(0)))
    return (units.dropDuplicates(["CRASH_ID", "UNIT_NBR"]).groupBy("CRASH_ID")
                 .agg(deaths.alias("deaths")).where(F.col("deaths") >= 1))


def _alert_once(key, batches, state: GroupState):
    import pandas as pd
    if state.exists:
        return
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames)
    first = rows.sort_values(["RECEIVED_TS", "SUBMISSION_ID"]).iloc[0]
    state.update((True,))
    yield pd.DataFrame({"CRASH_ID": [int(first.CRASH_ID)], "CNTY_NAME": [first.CNTY_NAME],
                        "deaths": [int(first.deaths)]})


def start_fatal_crash_alerts(submissions: DataFrame, units: DataFrame, output: str, checkpoint: str,
                             trigger: dict | None = None,
                             state_partitions: int | None = None) -> StreamingQuery:
    """One alert per fatal crash when its first original report arrives.

    Original submissions are joined with the static per-crash death totals;
    a per-crash state flag makes sure a crash alerts once, also across
    restarts.  The county is taken from the earliest-received original.
    The death totals are worked out once, when the job starts.
    """
    totals = scratch_folder(submissions.sparkSession, "fatal-crashes")
    fatal_crashes(units).write.parquet(totals)
    fatal = submissions.sparkSession.read.parquet(totals)
    # Copies are removed first, so a crash's group holds its distinct
    # original submissions only (a handful), however often one is resent.
    originals = (drop_copies(submissions.where(F.col("RPT_VERSION") == 1), ["SUBMISSION_ID"])
                 .select("CRASH_ID", "SUBMISSION_ID", "RECEIVED_TS", "CNTY_NAME")
                 .join(fatal, "CRASH_ID"))
    alerts = originals.groupBy("CRASH_ID").applyInPandasWithState(
        _alert_once, ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(alerts, alerts.writeStream.outputMode("append").format("parquet").option("path", output),
                  checkpoint, trigger, "fatal_alerts", state_partitions)
