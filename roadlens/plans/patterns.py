"""Patterns across crashes: crashes that follow one another, and factors that occur together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans.reports import CURRENT_SQL, current_reports
from roadlens.session import checkpoint_root
from roadlens.sources.tables import REPORTS, UNITS, read_table

EARTH_KM = 6371.0
SECOND = 1_000_000
FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
NO_FACTOR = ("NONE", "NA", "UNKNOWN")


def _distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> F.Column:
    """Great-circle distance between two places in degrees (haversine)."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(F.col(other_lon) - F.col(lon)) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def secondary_crashes(current: DataFrame, hours: float = 2, km: float = 3.2, dense: int = 1000) -> DataFrame:
    """Crashes at most ``hours`` after and ``km`` from an earlier crash, with the latest such crash.

    Places are points in space, cut into cubes, so neither the poles nor the date
    line need care.  An earlier crash stands in one cube and time slot; a later
    one is looked up in those that its reach touches.

    Where a cube holds more than ``dense`` crashes in one slot, a shorter reach in
    time is tried first.  The latest earlier crash is in the shortest reach that
    has any, so only crashes without one go on to a longer reach.  In a crowded
    place few are left by then, which keeps the pairs in proportion to the crashes.
    """
    checkpoint_root(current.sparkSession)
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("CRASH_TS"))
    placed = (current.where(F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180))
              .select("CRASH_ID", F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"), at.alias("at")))
    side = 4 * km
    cos_lat = F.cos(F.radians("lat"))
    space = {"x": cos_lat * F.cos(F.radians("lon")), "y": cos_lat * F.sin(F.radians("lon")), "z": F.sin(F.radians("lat"))}
    # Crashes at one place and time have the same answer and are looked up once.
    events = (placed.groupBy("lat", "lon", "at").agg(F.min("CRASH_ID").alias("first"))
              .withColumns({axis: EARTH_KM * value for axis, value in space.items()}).checkpoint())

    def in_cells(slot: int) -> DataFrame:
        return events.withColumns({f"cell_{a}": F.floor(F.col(a) / side) for a in space} | {"slot": F.floor(F.col("at") / slot)})

    cell = [*(f"cell_{a}" for a in space), "slot"]
    longest = round(hours * 3600 * SECOND)
    reaches = [longest]
    while reaches[0] > SECOND and (in_cells(2 * reaches[0]).groupBy(cell).count().agg(F.max("count")).first()[0] or 0) > dense:
        reaches.insert(0, reaches[0] // 8)

    later, answers = events, None
    for reach in reaches:
        slot = 2 * reach
        touched = later.select(F.col("lat").alias("late_lat"), F.col("lon").alias("late_lon"), F.col("at").alias("late_at"), *space)
        for axis in space:
            low, high = (F.floor((F.col(axis) + sign * (km + 1e-6)) / side) for sign in (-1, 1))
            touched = touched.withColumn(f"cell_{axis}", F.explode(F.sequence(low, high))).drop(axis)
        touched = touched.withColumn("slot", F.explode(F.sequence(F.floor((F.col("late_at") - reach) / slot), F.floor((F.col("late_at") - 1) / slot))))
        gap = F.col("late_at") - F.col("at")
        met = (touched.join(in_cells(slot), cell).where((gap > 0) & (gap <= reach))
               .withColumn("km", _distance_km("lat", "lon", "late_lat", "late_lon")).where(F.col("km") <= km))
        found = (met.groupBy("late_lat", "late_lon", "late_at")
                 .agg(F.max(F.struct("at", (-F.col("first")).alias("minus_id"), "km")).alias("primary")))
        if reach < longest:
            found = found.checkpoint()
            same = [F.col(c) == F.col(f"late_{c}") for c in ("lat", "lon", "at")]
            later = later.join(found, same, "left_anti").checkpoint()
        answers = found if answers is None else answers.unionAll(found)
    same = [placed[c] == answers[f"late_{c}"] for c in ("lat", "lon", "at")]
    return placed.join(answers, same).select(
        "CRASH_ID", (-F.col("primary.minus_id")).alias("primary_crash_id"),
        ((F.col("late_at") - F.col("primary.at")) / (60.0 * SECOND)).alias("minutes_after"), F.col("primary.km").alias("distance_km"))


SECONDARY_CRASHES_SQL = f"""
WITH {CURRENT_SQL},
p AS (SELECT CRASH_ID, CRASH_TS, LATITUDE AS lat, LONGITUDE AS lon FROM current
      WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180),
pairs AS (
  SELECT b.CRASH_ID, a.CRASH_ID AS primary_crash_id, a.CRASH_TS AS primary_ts,
         date_diff('microsecond', a.CRASH_TS, b.CRASH_TS) / 60000000.0 AS minutes_after,
         2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
             + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
  FROM p a JOIN p b ON a.CRASH_TS < b.CRASH_TS AND a.CRASH_TS >= b.CRASH_TS - INTERVAL 2 HOUR)
SELECT CRASH_ID, primary_crash_id, minutes_after, distance_km FROM pairs WHERE distance_km <= 3.2
QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY primary_ts DESC, primary_crash_id) = 1
"""


def contributing_factor_sets(units: DataFrame, one_in: int = 200) -> DataFrame:
    """Sets of two or more factors that occur together in at least one of ``one_in`` crashes.

    Sets grow by one factor at a time, in ascending order.  Each keeps the factors
    that may still follow it and the number of crashes that have them; crashes
    with the same ones are one row.  Only sets that are frequent themselves grow,
    since no larger set is more frequent than its parts.
    """
    checkpoint_root(units.sparkSession)
    crashes = units.groupBy("CRASH_ID").agg(F.coalesce(F.max(F.col("DEATH_CNT") >= 1), F.lit(False)).alias("fatal"))
    least = math.ceil(crashes.count() / one_in)
    factors = (units.select("CRASH_ID", F.explode(F.array(*[F.upper(c) for c in FACTOR_COLUMNS])).alias("factor"))
               .where(~F.col("factor").isin(*NO_FACTOR)).distinct())
    # Only frequent factors are gathered per crash: they are few, whatever the number of labels.
    frequent = factors.groupBy("factor").count().where(F.col("count") >= least).select("factor")
    growing = (factors.join(frequent, "factor").groupBy("CRASH_ID").agg(F.array_sort(F.collect_list("factor")).alias("rest"))
               .join(crashes, "CRASH_ID").groupBy("rest").agg(F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
               .withColumn("factors", F.array().cast("array<string>")))
    counts = [F.sum(c).alias(c) for c in ("crashes", "fatal_crashes")]
    sets = None
    while True:
        growing = (growing.select("factors", "rest", "crashes", "fatal_crashes", F.posexplode("rest").alias("place", "next"))
                   .groupBy(F.array_append("factors", F.col("next")).alias("factors"),
                            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest")).agg(*counts).checkpoint())
        found = growing.groupBy("factors").agg(*counts).where(F.col("crashes") >= least).checkpoint()
        sets = found if sets is None else sets.unionAll(found)
        if found.isEmpty():
            break
        growing = growing.join(found.select("factors"), "factors", "left_semi")
    return (sets.where(F.size("factors") >= 2)
            .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes")))


def secondary_crashes_from(spark: SparkSession, tables: str) -> DataFrame:
    """Secondary crashes among all current reports."""
    return secondary_crashes(current_reports(read_table(spark, tables, REPORTS), ("CRASH_TS", "LATITUDE", "LONGITUDE")))


def contributing_factor_sets_from(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent factor sets of all crashes with units."""
    return contributing_factor_sets(read_table(spark, tables, UNITS))
