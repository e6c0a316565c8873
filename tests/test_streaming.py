"""Streaming jobs on small hand-made deliveries: late and out-of-order
versions, voids, resent copies across a restart, the exact two-hour session
gap, one alert per fatal crash, and redelivered charge files."""

from __future__ import annotations

import datetime as dt
import os

from roadlens.streaming import charges as SC
from roadlens.streaming import reports as SR
from roadlens.streaming import units as SU
from roadlens.streaming.sinks import read_batches, write_batch
from roadlens.streaming.sources import CHARGE_LINE_SCHEMA, REPORT_SCHEMA, UNIT_STREAM_SCHEMA, landing_stream

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


# Every submission, unit and charge line below is made up for the tests.
def report(sub, crash, version, status, crash_ts, received, county="A", agency="AG"):
    return (sub, crash, version, status, crash_ts, received, county, None, agency, None, None, None, None, None)


class Landing:
    """Writes deliveries one folder at a time and runs a job over them."""

    def __init__(self, spark, root, schema):
        self.spark, self.root, self.schema, self.n = spark, root, schema, 0

    def deliver(self, rows):
        path = os.path.join(self.root, "landing", f"delivery-{self.n:04d}")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(path)
        self.n += 1

    def run(self, start):
        stream = landing_stream(self.spark, os.path.join(self.root, "landing", "*"), self.schema,
                                max_files_per_trigger=1)
        query = start(stream, os.path.join(self.root, "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None


def test_upsert_keeps_highest_version_and_applies_voids(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    table = os.path.join(scratch_dir, "current")
    start = lambda s, c: SR.start_report_upsert(s, table, c)
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0), report(2, 20, 1, "ORIGINAL", T0, T0)])
    land.deliver([report(3, 10, 2, "AMENDED", T0, T0 + dt.timedelta(days=1))])
    land.run(start)
    # After a restart: an older version arrives late, crash 20 is voided, a copy is resent.
    land.deliver([report(4, 10, 1, "ORIGINAL", T0, T0 + dt.timedelta(days=40)),
                  report(5, 20, 2, "Void", T0, T0 + dt.timedelta(days=2)),
                  report(3, 10, 2, "AMENDED", T0, T0 + dt.timedelta(days=1))])
    land.run(start)
    got = {r.CRASH_ID: (r.SUBMISSION_ID, r.RPT_VERSION) for r in SR.read_upserted_reports(spark, table).collect()}
    assert got == {10: (3, 2)}


def test_dedup_across_restart(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    out = os.path.join(scratch_dir, "out")
    start = lambda s, c: SR.start_report_dedup(s, out, c)
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0), report(1, 10, 1, "ORIGINAL", T0, T0)])
    land.run(start)
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0), report(2, 11, 1, "ORIGINAL", T0, T0)])
    land.run(start)
    assert sorted(r.SUBMISSION_ID for r in SR.read_dedup_output(spark, out).collect()) == [1, 2]


def test_late_routing_exactly_thirty_days(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    main, late = os.path.join(scratch_dir, "main"), os.path.join(scratch_dir, "late")
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0 + dt.timedelta(days=30)),
                  report(2, 11, 1, "ORIGINAL", T0, T0 + dt.timedelta(days=30, seconds=1)),
                  report(2, 11, 1, "ORIGINAL", T0, T0 + dt.timedelta(days=30, seconds=1))])
    land.run(lambda s, c: SR.start_late_routing(s, main, late, c))
    got = {r.SUBMISSION_ID: r.is_late for r in SR.read_routed(spark, main, late).collect()}
    assert got == {1: False, 2: True}


def test_hourly_counts_include_late_rows(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    table = os.path.join(scratch_dir, "counts")
    start = lambda s, c: SR.start_hourly_counts(s, table, c)
    land.deliver([report(1, 10, 1, "ORIGINAL", T0 + dt.timedelta(minutes=5), T0),
                  report(2, 11, 2, "AMENDED", T0, T0)])
    land.run(start)
    land.deliver([report(3, 12, 1, "ORIGINAL", T0 + dt.timedelta(minutes=59), T0 + dt.timedelta(days=90)),
                  report(1, 10, 1, "ORIGINAL", T0 + dt.timedelta(minutes=5), T0)])
    land.run(start)
    rows = SR.read_hourly_counts(spark, table).collect()
    assert [(r.window_start, r.reports) for r in rows] == [(T0, 2)]


def test_sessions_split_only_after_more_than_two_hours(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    table = os.path.join(scratch_dir, "sessions")
    two_h = dt.timedelta(hours=2)
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0), report(2, 11, 1, "ORIGINAL", T0, T0 + two_h),
                  report(3, 12, 1, "ORIGINAL", T0, T0 + two_h + two_h + dt.timedelta(seconds=1)),
                  report(3, 12, 1, "ORIGINAL", T0, T0 + two_h + two_h + dt.timedelta(seconds=1))])
    # Made-up heartbeat far later so the watermark passes the real sessions.
    land.deliver([report(99, 99, 1, "ORIGINAL", T0, T0 + dt.timedelta(days=30), agency="(clock)")])
    land.run(lambda s, c: SR.start_agency_sessions(s, table, c))
    got = sorted((r.session_start, r.submissions) for r in SR.read_agency_sessions(spark, table).collect()
                 if r.AGENCY_NAME == "AG")
    assert got == [(T0, 2), (T0 + 2 * two_h + dt.timedelta(seconds=1), 1)]


def test_fatal_alert_once(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    out = os.path.join(scratch_dir, "alerts")
    units = spark.createDataFrame([(10, 1, 1), (10, 1, 1), (10, 2, None), (11, 1, 0)],
                                  "CRASH_ID long, UNIT_NBR int, DEATH_CNT int")
    start = lambda s, c: SR.start_fatal_crash_alerts(s, units, out, c)
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0, county="FIRST"),
                  report(2, 10, 1, "ORIGINAL", T0, T0 + dt.timedelta(hours=1), county="SECOND"),
                  report(3, 11, 1, "ORIGINAL", T0, T0)])
    land.run(start)
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0, county="FIRST")])
    land.run(start)
    rows = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert rows == [(10, "FIRST", 1)]


def test_charge_ingest_skips_redelivered_files(spark, scratch_dir):
    land = Landing(spark, scratch_dir, CHARGE_LINE_SCHEMA)
    charges, quarantine = os.path.join(scratch_dir, "charges"), os.path.join(scratch_dir, "quarantine")
    start = lambda s, c: SC.start_charge_ingest(s, charges, quarantine, c)
    lines = ["CRASH_ID,UNIT_NBR,PRSN_NBR,CHARGE,CITATION_NBR", "1,1,1,SPEEDING,C1", "bad line"]
    land.deliver([("a.csv", i + 1, text, T0) for i, text in enumerate(lines)])
    land.run(start)
    land.deliver([("a.csv", i + 1, text, T0 + dt.timedelta(days=1)) for i, text in enumerate(lines)])
    land.run(start)
    land.deliver([("a.csv", i + 1, text, T0 + dt.timedelta(days=2)) for i, text in enumerate([*lines, "2,1,1,LONGER,C2"])]
                 + [("b.csv", i + 1, text, T0 + dt.timedelta(days=2)) for i, text in enumerate([*lines, "3,1,1,NEW,C3"])])
    land.deliver([("a.csv", 9, "4,1,1,REST OF THE FIRST DELIVERY,C4", T0)])
    land.run(start)
    assert sorted((r.FILE_NAME, r.CRASH_ID) for r in SC.read_ingested_charges(spark, charges).collect()) == [
        ("a.csv", 1), ("a.csv", 4), ("b.csv", 1), ("b.csv", 3)]
    assert spark.read.parquet(quarantine).count() == 2


def test_running_totals_across_restart(spark, scratch_dir):
    land = Landing(spark, scratch_dir, UNIT_STREAM_SCHEMA)
    table = os.path.join(scratch_dir, "totals")
    start = lambda s, c: SU.start_running_casualties(s, table, c)
    land.deliver([(1, 1, "FORD", 1, 0), (1, 1, "FORD", 1, 0), (2, 1, None, None, 1)])
    land.run(start)
    land.deliver([(3, 1, "FORD", 2, None)])
    land.run(start)
    got = {r.VEH_MAKE_ID: (r.units, r.injuries, r.deaths) for r in SU.read_running_casualties(spark, table).collect()}
    assert got == {"FORD": (3, 4, 0), None: (1, 0, 1)}


def test_hot_resent_submission_passes_once(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    out = os.path.join(scratch_dir, "out")
    start = lambda s, c: SR.start_report_dedup(s, out, c)
    hot = report(7, 70, 1, "ORIGINAL", T0, T0)
    land.deliver([hot] * 3000 + [report(8, 80, 1, "ORIGINAL", T0, T0)])
    land.run(start)
    land.deliver([hot] * 500)
    land.run(start)
    assert sorted(r.SUBMISSION_ID for r in SR.read_dedup_output(spark, out).collect()) == [7, 8]


def test_state_partitions_apply_to_the_query_only(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    out = os.path.join(scratch_dir, "out")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0), report(2, 11, 1, "ORIGINAL", T0, T0)])
    land.run(lambda s, c: SR.start_report_dedup(s, out, c, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    operators = os.path.join(scratch_dir, "checkpoint", "state")
    for op in os.listdir(operators):
        parts = [p for p in os.listdir(os.path.join(operators, op)) if p.isdigit()]
        assert sorted(parts) == ["0", "1", "2"]


def test_unfinished_attempts_at_a_batch_do_not_count(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    assert read_batches(spark, table, "id long").count() == 0
    # An attempt that was lost after its files became visible, but before it was marked as finished.
    (spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
          .parquet(f"{table}/batch_id=0/attempt=lost"))
    assert read_batches(spark, table, "id long").count() == 0
    for _ in range(2):
        write_batch(spark.range(3), table, 0)
    write_batch(spark.range(3, 5), table, 1)
    assert sorted((r.batch_id, r.id) for r in read_batches(spark, table).collect()) == [(0, 0), (0, 1), (0, 2), (1, 3), (1, 4)]


def test_upsert_table_is_compacted_between_batches(spark, scratch_dir):
    land = Landing(spark, scratch_dir, REPORT_SCHEMA)
    table = os.path.join(scratch_dir, "current")
    start = lambda s, c: SR.start_report_upsert(s, table, c, compact_every=2)
    land.deliver([report(1, 10, 1, "ORIGINAL", T0, T0), report(2, 20, 1, "ORIGINAL", T0, T0)])
    land.deliver([report(3, 10, 2, "AMENDED", T0, T0), report(5, 20, 2, "VOID", T0, T0)])
    land.run(start)
    assert read_batches(spark, table).count() == 2                     # one row per crash, the void's marker included
    land.deliver([report(4, 30, 1, "ORIGINAL", T0, T0)])
    land.run(start)
    assert read_batches(spark, table).count() == 3
    assert {r.CRASH_ID: r.SUBMISSION_ID for r in SR.read_upserted_reports(spark, table).collect()} == {10: 3, 30: 4}
