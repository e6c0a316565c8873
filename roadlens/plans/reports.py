"""Crash-report submissions: current versions and time-based profiles.

The report log holds every submitted version of a crash report in arrival
order, with resent copies, late arrivals and voids.  The current report of a
crash is its row with the highest version, ties to the latest arrival, then
the largest submission id; a current row marked VOID (any case) removes the
crash.  It is one aggregation per crash: ``max`` over a struct whose leading
fields are the ordering keys, combined partially on the map side, so no
window over the whole log is needed.

The crash-level analyses take that current-report table (one row per crash,
from ``current_reports`` or ``read_current_table``) rather than the log, so
a deployment computes or maintains it once and every analysis reads it.
Their ``*_from`` loaders derive it from the log with just the columns each
needs.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import predicates as P
from roadlens.operators.joins import join_growing
from roadlens.operators.ranking import dense_rank_desc, frequency, top_k
from roadlens.session import scratch_folder
from roadlens.sources.tables import COPY_KEYS, PERSONS, REPORTS, UNITS, distinct_rows, read_table
from roadlens.streaming.sinks import compact, read_batches, write_batch

ORDER_FIELDS = ("RPT_VERSION", "RECEIVED_TS", "SUBMISSION_ID")
CURRENT_COLUMNS = ("SUBMISSION_ID", "RPT_VERSION", "RPT_STATUS", "CRASH_TS", "CNTY_NAME",
                   "LATITUDE", "LONGITUDE")
# Columns kept in the current-report table: the ordering fields and the report.
TABLE_COLUMNS = ("RPT_VERSION", "RECEIVED_TS", "SUBMISSION_ID", "RPT_STATUS", "CRASH_TS", "CNTY_NAME",
                 "LATITUDE", "LONGITUDE")


def best_reports(reports: DataFrame, columns: Sequence[str] = TABLE_COLUMNS) -> DataFrame:
    """Per crash, its row with the highest (version, arrival, submission id), voids included."""
    payload = [c for c in dict.fromkeys(["RPT_STATUS", *columns]) if c not in ORDER_FIELDS]
    best = reports.groupBy("CRASH_ID").agg(F.max(F.struct(*ORDER_FIELDS, *payload)).alias("_r"))
    return best.select("CRASH_ID", *[F.col(f"_r.{c}").alias(c) for c in (*ORDER_FIELDS, *payload)])


def current_reports(reports: DataFrame, columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """One row per crash with a current (non-void) report, with ``columns``."""
    best = best_reports(reports, columns)
    return best.where(F.upper(F.col("RPT_STATUS")) != "VOID").select("CRASH_ID", *columns)


def voided_crashes(reports: DataFrame) -> DataFrame:
    """The ids of crashes whose latest report is a void, one row each."""
    return best_reports(reports, ()).where(F.upper(F.col("RPT_STATUS")) == "VOID").select("CRASH_ID")


def merge_into_current_table(reports: DataFrame, table: str) -> None:
    """Merge a batch of submissions into the current-report table at ``table``.

    The table is a log of per-crash best rows (void rows included, as
    deletion markers), one partition per merge; reading it takes the best
    row per crash over all merges.  A merge writes only the rows that beat the
    stored ones, so merging the same submissions again adds none.  One merge
    runs at a time; :func:`compact_current_table` reduces the log.
    """
    best, spark = best_reports(reports), reports.sparkSession
    stored = best_reports(read_batches(spark, table, ", ".join(f"{name} {kind}" for name, kind in best.dtypes)))
    order = F.struct(*ORDER_FIELDS)
    beaten = join_growing(best, stored.select("CRASH_ID", order.alias("_stored")), "CRASH_ID", "left")
    better = beaten.where(F.col("_stored").isNull() | (order > F.col("_stored"))).select(best.columns)
    write_batch(better, table, time.time_ns())


def compact_current_table(spark: SparkSession, table: str) -> None:
    """Reduce the log at ``table`` to one row per crash.

    A voided crash keeps its deletion marker, so that an older version that
    arrives later does not bring it back.
    """
    compact(spark, table, best_reports)


def read_current_table(spark: SparkSession, table: str, columns: Sequence[str] = CURRENT_COLUMNS) -> DataFrame:
    """The current report of every crash in the table; voided crashes have none."""
    return current_reports(read_batches(spark, table).drop("batch_id"), columns)


def merged_current_reports(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the submission log into the current-report table at ``table`` and read it back."""
    table = table or scratch_folder(spark, "current_reports")
    merge_into_current_table(read_table(spark, tables_dir, REPORTS), table)
    return read_current_table(spark, table)


CURRENT_SQL = """cur AS (
  SELECT * FROM crash_reports
  QUALIFY row_number() OVER (PARTITION BY CRASH_ID
                             ORDER BY RPT_VERSION DESC, RECEIVED_TS DESC, SUBMISSION_ID DESC) = 1),
current AS (SELECT * FROM cur WHERE upper(RPT_STATUS) <> 'VOID')"""

REPORT_CURRENT_VERSIONS_SQL = f"""
WITH {CURRENT_SQL}
SELECT CRASH_ID, SUBMISSION_ID, RPT_VERSION, RPT_STATUS, CRASH_TS, CNTY_NAME, LATITUDE, LONGITUDE
FROM current
"""


def _fatal_crashes(units: DataFrame) -> DataFrame:
    return units.where(F.col("DEATH_CNT") >= 1).select("CRASH_ID").distinct().withColumn("_fatal", F.lit(True))


def _flagged(current: DataFrame, flags: DataFrame) -> DataFrame:
    """Current reports with a boolean column from a per-crash flag table."""
    return join_growing(current, flags, "CRASH_ID", "left").withColumn("_flag", F.col(flags.columns[1]).isNotNull())


def report_lateness_profile(reports: DataFrame, days: int = 7) -> DataFrame:
    """Per crash month: distinct submissions, those received more than ``days`` late, and the share."""
    subs = reports.dropDuplicates(list(COPY_KEYS[REPORTS]))
    late = F.col("RECEIVED_TS") > F.col("CRASH_TS") + F.make_interval(days=F.lit(days))
    return (subs.groupBy(F.date_format("CRASH_TS", "yyyy-MM").alias("month"))
                .agg(F.count(F.lit(1)).alias("submissions"), F.count_if(late).alias("late"))
                .withColumn("late_share", F.col("late") / F.col("submissions")))


REPORT_LATENESS_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT * FROM crash_reports)
SELECT strftime(CRASH_TS, '%Y-%m') AS month, count(*) AS submissions,
       count(*) FILTER (WHERE RECEIVED_TS > CRASH_TS + INTERVAL 7 DAY) AS late,
       (count(*) FILTER (WHERE RECEIVED_TS > CRASH_TS + INTERVAL 7 DAY)) / count(*) AS late_share
FROM s GROUP BY 1
"""


def county_late_report_share(reports: DataFrame, days: int = 30) -> DataFrame:
    """Per county: distinct submissions, those received more than ``days`` after the crash, and the share."""
    subs = reports.dropDuplicates(list(COPY_KEYS[REPORTS]))
    late = F.col("RECEIVED_TS") > F.col("CRASH_TS") + F.make_interval(days=F.lit(days))
    return (subs.groupBy("CNTY_NAME")
                .agg(F.count(F.lit(1)).alias("submissions"), F.count_if(late).alias("late"))
                .withColumn("late_share", F.col("late") / F.col("submissions")))


COUNTY_LATE_REPORT_SHARE_SQL = """
WITH s AS (SELECT DISTINCT * FROM crash_reports)
SELECT CNTY_NAME, count(*) AS submissions,
       count(*) FILTER (WHERE RECEIVED_TS > CRASH_TS + INTERVAL 30 DAY) AS late,
       (count(*) FILTER (WHERE RECEIVED_TS > CRASH_TS + INTERVAL 30 DAY)) / count(*) AS late_share
FROM s GROUP BY 1
"""


def county_monthly_crashes(current: DataFrame) -> DataFrame:
    """Current crashes per county (NULL a group) and crash month."""
    cur = current
    return frequency(cur.withColumn("month", F.date_format("CRASH_TS", "yyyy-MM")), ["CNTY_NAME", "month"], "crashes")


COUNTY_MONTHLY_CRASHES_SQL = f"""
WITH {CURRENT_SQL}
SELECT CNTY_NAME, strftime(CRASH_TS, '%Y-%m') AS month, count(*) AS crashes FROM current GROUP BY 1, 2
"""


def provisional_count_revisions(reports: DataFrame) -> DataFrame:
    """Crashes per crash month as known at each month's end, and the change since the month before.

    A submission counts from the first month start after its arrival.  Whenever a
    crash's best report changes, the month of the new one gains a crash and that
    of the old one loses it; running totals of these entries are the counts, so the
    log is read once however many months it covers.
    """
    known_by = F.add_months(F.trunc("RECEIVED_TS", "month"), 1)
    month = F.when(F.upper("RPT_STATUS") != "VOID", F.date_format("CRASH_TS", "yyyy-MM"))
    arrived = (reports.groupBy("CRASH_ID", known_by.alias("known_by"))
               .agg(F.max(F.struct(*ORDER_FIELDS, month.alias("month"))).alias("best")))
    # One row per crash and month of arrival, so these windows stay short.
    crash = Window.partitionBy("CRASH_ID").orderBy("known_by")
    best = arrived.withColumn("best", F.max("best").over(crash.rowsBetween(Window.unboundedPreceding, 0)))
    moved = best.select("known_by", F.col("best.month").alias("to"), F.lag("best.month").over(crash).alias("from"))
    entries = moved.select("known_by", F.inline(F.array(F.struct(F.col("to").alias("crash_month"), F.lit(1).alias("n")),
                                                        F.struct(F.col("from").alias("crash_month"), F.lit(-1).alias("n")))))
    changes = entries.where("crash_month is not null").groupBy("crash_month", "known_by").agg(F.sum("n").alias("change"))
    months = (changes.groupBy("crash_month").agg(F.min("known_by").alias("first"))
              .withColumn("last", reports.agg(F.max(known_by)).scalar())
              .select("crash_month", F.explode(F.sequence("first", "last", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("known_by")))
    so_far = Window.partitionBy("crash_month").orderBy("known_by").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(changes, ["crash_month", "known_by"], "left").withColumn("change", F.coalesce("change", F.lit(0)).cast("bigint"))
            .withColumn("crashes", F.sum("change").over(so_far)).where("crashes > 0").select("crash_month", "known_by", "crashes", "change"))


PROVISIONAL_COUNT_REVISIONS_SQL = """
WITH cuts AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(RECEIVED_TS)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(RECEIVED_TS)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS known_by
  FROM crash_reports),
best AS (
  SELECT known_by, r.* FROM cuts JOIN crash_reports r ON r.RECEIVED_TS < known_by
  QUALIFY row_number() OVER (PARTITION BY known_by, CRASH_ID
                             ORDER BY RPT_VERSION DESC, RECEIVED_TS DESC, SUBMISSION_ID DESC) = 1),
n AS (SELECT strftime(CRASH_TS, '%Y-%m') AS crash_month, known_by, count(*) AS crashes
      FROM best WHERE upper(RPT_STATUS) <> 'VOID' GROUP BY 1, 2)
SELECT a.crash_month, a.known_by, a.crashes, a.crashes - coalesce(b.crashes, 0) AS change
FROM n a LEFT JOIN n b ON b.crash_month = a.crash_month AND b.known_by = a.known_by - INTERVAL 1 MONTH
"""


def hour_of_day_alcohol_crashes(current: DataFrame, units: DataFrame) -> DataFrame:
    """Per hour of crash time: current crashes, those with a unit citing alcohol, and the share."""
    cur = current
    alcohol = (units.where(P.cites_alcohol(ignore_case=True)).select("CRASH_ID").distinct()
               .withColumn("_alcohol", F.lit(True)))
    return (_flagged(cur, alcohol).groupBy(F.hour("CRASH_TS").alias("hour"))
            .agg(F.count(F.lit(1)).alias("crashes"), F.count_if("_flag").alias("alcohol_crashes"))
            .withColumn("share", F.col("alcohol_crashes") / F.col("crashes")))


HOUR_OF_DAY_ALCOHOL_CRASHES_SQL = f"""
WITH {CURRENT_SQL},
a AS (SELECT DISTINCT CRASH_ID FROM crash_units
      WHERE contains(upper(CONTRIB_FACTR_1_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_1_ID), 'DRINKING')
         OR contains(upper(CONTRIB_FACTR_2_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_2_ID), 'DRINKING')
         OR contains(upper(CONTRIB_FACTR_P1_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_P1_ID), 'DRINKING'))
SELECT CAST(hour(c.CRASH_TS) AS INTEGER) AS hour, count(*) AS crashes,
       count(a.CRASH_ID) AS alcohol_crashes, count(a.CRASH_ID) / count(*) AS share
FROM current c LEFT JOIN a ON a.CRASH_ID = c.CRASH_ID GROUP BY 1
"""


def speed_limit_fatal_crashes(current: DataFrame, units: DataFrame) -> DataFrame:
    """Per posted speed limit (NULL when not reported): crashes, fatal crashes, share."""
    cur = current
    limit = F.when(F.col("SPEED_LIMIT") > 0, F.col("SPEED_LIMIT")).cast("int")
    return (_flagged(cur, _fatal_crashes(units)).groupBy(limit.alias("speed_limit"))
            .agg(F.count(F.lit(1)).alias("crashes"), F.count_if("_flag").alias("fatal_crashes"))
            .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes")))


SPEED_LIMIT_FATAL_CRASHES_SQL = f"""
WITH {CURRENT_SQL},
f AS (SELECT DISTINCT CRASH_ID FROM crash_units WHERE DEATH_CNT >= 1)
SELECT CASE WHEN SPEED_LIMIT > 0 THEN SPEED_LIMIT END AS speed_limit, count(*) AS crashes,
       count(f.CRASH_ID) AS fatal_crashes, count(f.CRASH_ID) / count(*) AS fatal_share
FROM current c LEFT JOIN f ON f.CRASH_ID = c.CRASH_ID GROUP BY 1
"""


def weather_light_fatal_crashes(current: DataFrame, units: DataFrame) -> DataFrame:
    """Current crashes and fatal crashes per (weather, light condition)."""
    cur = current
    return (_flagged(cur, _fatal_crashes(units)).groupBy("WTHR_COND_ID", "LIGHT_COND_ID")
            .agg(F.count(F.lit(1)).alias("crashes"), F.count_if("_flag").alias("fatal_crashes")))


WEATHER_LIGHT_FATAL_CRASHES_SQL = f"""
WITH {CURRENT_SQL},
f AS (SELECT DISTINCT CRASH_ID FROM crash_units WHERE DEATH_CNT >= 1)
SELECT WTHR_COND_ID, LIGHT_COND_ID, count(*) AS crashes, count(f.CRASH_ID) AS fatal_crashes
FROM current c LEFT JOIN f ON f.CRASH_ID = c.CRASH_ID GROUP BY 1, 2
"""


def rolling_30day_county_crashes(current: DataFrame, days: int = 30) -> DataFrame:
    """Per county and day with crashes: that day's crashes and the trailing ``days``-day total."""
    cur = current.where(F.col("CNTY_NAME").isNotNull())
    daily = frequency(cur.withColumn("day", F.to_date("CRASH_TS")), ["CNTY_NAME", "day"], "crashes_day")
    # The window runs over one county's daily rows (one per calendar day).
    w = Window.partitionBy("CNTY_NAME").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("crashes_30d", F.sum("crashes_day").over(w).cast("bigint"))


ROLLING_30DAY_COUNTY_CRASHES_SQL = f"""
WITH {CURRENT_SQL},
d AS (SELECT CNTY_NAME, CAST(CRASH_TS AS DATE) AS day, count(*) AS crashes_day
      FROM current WHERE CNTY_NAME IS NOT NULL GROUP BY 1, 2)
SELECT CNTY_NAME, day, crashes_day,
       CAST(sum(crashes_day) OVER (PARTITION BY CNTY_NAME ORDER BY day
            RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS crashes_30d
FROM d
"""


def report_version_gaps(reports: DataFrame) -> DataFrame:
    """Hours between a version's first arrival and the previous version's."""
    firsts = reports.groupBy("CRASH_ID", "RPT_VERSION").agg(F.min("RECEIVED_TS").alias("_first"))
    w = Window.partitionBy("CRASH_ID").orderBy("RPT_VERSION")
    with_prev = (firsts.withColumn("previous_version", F.lag("RPT_VERSION").over(w))
                       .withColumn("_prev_first", F.lag("_first").over(w))
                       .where(F.col("previous_version").isNotNull()))
    micros = F.timestamp_diff("MICROSECOND", F.col("_prev_first"), F.col("_first"))
    return with_prev.select("CRASH_ID", "RPT_VERSION", "previous_version",
                            (micros / F.lit(3_600_000_000.0)).alias("gap_hours"))


REPORT_VERSION_GAPS_SQL = """
WITH f AS (SELECT CRASH_ID, RPT_VERSION, min(RECEIVED_TS) AS t FROM crash_reports GROUP BY 1, 2),
g AS (SELECT CRASH_ID, RPT_VERSION, lag(RPT_VERSION) OVER w AS previous_version, lag(t) OVER w AS pt, t
      FROM f WINDOW w AS (PARTITION BY CRASH_ID ORDER BY RPT_VERSION))
SELECT CRASH_ID, RPT_VERSION, previous_version, (epoch_us(t) - epoch_us(pt)) / 3600000000.0 AS gap_hours
FROM g WHERE previous_version IS NOT NULL
"""


def weekday_hour_crash_counts(current: DataFrame) -> DataFrame:
    """Current crashes by weekday (1 Monday .. 7 Sunday) and hour."""
    cur = current
    return frequency(cur.select((F.weekday("CRASH_TS") + 1).alias("weekday"), F.hour("CRASH_TS").alias("hour")),
                     ["weekday", "hour"], "crashes")


WEEKDAY_HOUR_CRASH_COUNTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT CAST(isodow(CRASH_TS) AS INTEGER) AS weekday, CAST(hour(CRASH_TS) AS INTEGER) AS hour,
       count(*) AS crashes
FROM current GROUP BY 1, 2
"""


def county_rank_by_year(current: DataFrame) -> DataFrame:
    """Counties ranked by crashes within each year, with the move from the year before."""
    cur = current.where(F.col("CNTY_NAME").isNotNull())
    yearly = frequency(cur.withColumn("year", F.year("CRASH_TS")), ["year", "CNTY_NAME"], "crashes")
    ranked = dense_rank_desc(yearly, "crashes", "county_rank", within="year")
    before = ranked.select((F.col("year") + 1).alias("year"), "CNTY_NAME", F.col("county_rank").alias("_before"))
    return (ranked.join(before, ["year", "CNTY_NAME"], "left")
                  .select("year", "CNTY_NAME", "crashes", "county_rank",
                          (F.col("_before") - F.col("county_rank")).cast("int").alias("rank_change")))


COUNTY_RANK_BY_YEAR_SQL = f"""
WITH {CURRENT_SQL},
y AS (SELECT CAST(year(CRASH_TS) AS INTEGER) AS year, CNTY_NAME, count(*) AS crashes
      FROM current WHERE CNTY_NAME IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY crashes DESC) AS INTEGER) AS county_rank FROM y)
SELECT r.year, r.CNTY_NAME, r.crashes, r.county_rank, CAST(p.county_rank - r.county_rank AS INTEGER) AS rank_change
FROM r LEFT JOIN r p ON p.year = r.year - 1 AND p.CNTY_NAME = r.CNTY_NAME
"""


def crash_grid_hotspots(current: DataFrame, k: int = 20, cell: float = 0.1) -> DataFrame:
    """The busiest map cells (south-west corners of ``cell``-degree squares)."""
    cur = current.where(
        F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
    scale = round(1 / cell)
    cells = cur.select((F.floor(F.col("LATITUDE") * scale) / scale).alias("lat_cell"),
                       (F.floor(F.col("LONGITUDE") * scale) / scale).alias("lon_cell"))
    return top_k(frequency(cells, ["lat_cell", "lon_cell"], "crashes"), "crashes", ["lat_cell", "lon_cell"], k)


CRASH_GRID_HOTSPOTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT floor(LATITUDE * 10) / 10 AS lat_cell, floor(LONGITUDE * 10) / 10 AS lon_cell, count(*) AS crashes
FROM current WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
GROUP BY 1, 2 ORDER BY crashes DESC, lat_cell, lon_cell LIMIT 20
"""


def night_crash_fatality_by_light(current: DataFrame, units: DataFrame) -> DataFrame:
    """Current crashes, fatal crashes and fatal share per light condition and
    six-hour band of the crash time (00-05, 06-11, 12-17, 18-23)."""
    hour = F.hour("CRASH_TS")
    band = (F.when(hour < 6, "00-05").when(hour < 12, "06-11").when(hour < 18, "12-17").otherwise("18-23"))
    return (_flagged(current, _fatal_crashes(units)).groupBy("LIGHT_COND_ID", band.alias("hour_band"))
            .agg(F.count(F.lit(1)).alias("crashes"), F.count_if("_flag").alias("fatal_crashes"))
            .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes")))


NIGHT_CRASH_FATALITY_BY_LIGHT_SQL = f"""
WITH {CURRENT_SQL},
f AS (SELECT DISTINCT CRASH_ID FROM crash_units WHERE DEATH_CNT >= 1)
SELECT LIGHT_COND_ID,
       CASE WHEN hour(CRASH_TS) < 6 THEN '00-05' WHEN hour(CRASH_TS) < 12 THEN '06-11'
            WHEN hour(CRASH_TS) < 18 THEN '12-17' ELSE '18-23' END AS hour_band,
       count(*) AS crashes, count(f.CRASH_ID) AS fatal_crashes, count(f.CRASH_ID) / count(*) AS fatal_share
FROM current c LEFT JOIN f ON f.CRASH_ID = c.CRASH_ID GROUP BY 1, 2
"""

# Body styles counted as passenger vehicles by restraint_use_trend.
PASSENGER_STYLES = ("PASSENGER CAR, 4-DOOR", "PASSENGER CAR, 2-DOOR", "SPORT UTILITY VEHICLE", "PICKUP", "VAN")


def restraint_use_trend(current: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per crash month: persons of passenger vehicles (distinct persons on their
    own distinct unit), those with restraint NONE, and the unrestrained share."""
    u = (distinct_rows(units, UNITS, "VEH_BODY_STYL_ID").where(F.col("VEH_BODY_STYL_ID").isin(list(PASSENGER_STYLES)))
         .select("CRASH_ID", "UNIT_NBR"))
    p = distinct_rows(persons, PERSONS, "PRSN_REST_ID")
    months = current.select("CRASH_ID", F.date_format("CRASH_TS", "yyyy-MM").alias("month"))
    occupants = join_growing(join_growing(p, u, ["CRASH_ID", "UNIT_NBR"]), months, "CRASH_ID")
    return (occupants.groupBy("month")
                     .agg(F.count(F.lit(1)).alias("occupants"),
                          F.count_if(F.col("PRSN_REST_ID") == "NONE").alias("unrestrained"))
                     .withColumn("unrestrained_share", F.col("unrestrained") / F.col("occupants")))


RESTRAINT_USE_TREND_SQL = f"""
WITH {CURRENT_SQL},
u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units
      WHERE VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE',
                                 'PICKUP', 'VAN')),
p AS (SELECT DISTINCT * FROM crash_persons)
SELECT strftime(c.CRASH_TS, '%Y-%m') AS month, count(*) AS occupants,
       count(*) FILTER (WHERE p.PRSN_REST_ID = 'NONE') AS unrestrained,
       (count(*) FILTER (WHERE p.PRSN_REST_ID = 'NONE')) / count(*) AS unrestrained_share
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
JOIN current c ON c.CRASH_ID = p.CRASH_ID GROUP BY 1
"""


# ---------------------------------------------------------------- loaders

def _t(spark, d, name):
    return read_table(spark, d, name)


def _current(spark, d, *columns):
    return current_reports(_t(spark, d, REPORTS), columns)


def report_current_versions_from(spark: SparkSession, d: str) -> DataFrame:
    return current_reports(_t(spark, d, REPORTS))


def report_lateness_profile_from(spark: SparkSession, d: str) -> DataFrame:
    return report_lateness_profile(_t(spark, d, REPORTS))


def county_monthly_crashes_from(spark: SparkSession, d: str) -> DataFrame:
    return county_monthly_crashes(_current(spark, d, "CNTY_NAME", "CRASH_TS"))


def provisional_count_revisions_from(spark: SparkSession, d: str) -> DataFrame:
    return provisional_count_revisions(read_table(spark, d, REPORTS))


def hour_of_day_alcohol_crashes_from(spark: SparkSession, d: str) -> DataFrame:
    return hour_of_day_alcohol_crashes(_current(spark, d, "CRASH_TS"), _t(spark, d, UNITS))


def speed_limit_fatal_crashes_from(spark: SparkSession, d: str) -> DataFrame:
    return speed_limit_fatal_crashes(_current(spark, d, "SPEED_LIMIT"), _t(spark, d, UNITS))


def weather_light_fatal_crashes_from(spark: SparkSession, d: str) -> DataFrame:
    return weather_light_fatal_crashes(_current(spark, d, "WTHR_COND_ID", "LIGHT_COND_ID"), _t(spark, d, UNITS))


def rolling_30day_county_crashes_from(spark: SparkSession, d: str) -> DataFrame:
    return rolling_30day_county_crashes(_current(spark, d, "CNTY_NAME", "CRASH_TS"))


def report_version_gaps_from(spark: SparkSession, d: str) -> DataFrame:
    return report_version_gaps(_t(spark, d, REPORTS))


def weekday_hour_crash_counts_from(spark: SparkSession, d: str) -> DataFrame:
    return weekday_hour_crash_counts(_current(spark, d, "CRASH_TS"))


def county_rank_by_year_from(spark: SparkSession, d: str) -> DataFrame:
    return county_rank_by_year(_current(spark, d, "CNTY_NAME", "CRASH_TS"))


def crash_grid_hotspots_from(spark: SparkSession, d: str) -> DataFrame:
    return crash_grid_hotspots(_current(spark, d, "LATITUDE", "LONGITUDE"))


def county_late_report_share_from(spark: SparkSession, d: str) -> DataFrame:
    return county_late_report_share(_t(spark, d, REPORTS))


def night_crash_fatality_by_light_from(spark: SparkSession, d: str) -> DataFrame:
    return night_crash_fatality_by_light(_current(spark, d, "LIGHT_COND_ID", "CRASH_TS"), _t(spark, d, UNITS))


def restraint_use_trend_from(spark: SparkSession, d: str) -> DataFrame:
    return restraint_use_trend(_current(spark, d, "CRASH_TS"), _t(spark, d, UNITS), _t(spark, d, PERSONS))
