"""Approximate and sampled answers: distinct counts by HyperLogLog++,
quantiles by Greenwald-Khanna summaries, frequent makes and Bernoulli-sampled
casualty estimates.

These run as ordinary aggregations with mergeable sketches as buffers, so
each task summarises its rows and only the sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.joins import join_growing
from roadlens.sources.tables import PERSONS, REPORTS, UNITS, distinct_rows, read_table

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]

# Relative standard deviation asked of the HyperLogLog++ sketches; 1% keeps
# estimates inside a 5% error band with a wide margin.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (relative error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_crashes_by_licence_state(persons: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct crashes per driver-licence state (NULL a group)."""
    return (persons.groupBy("DRVR_LIC_STATE_ID")
                   .agg(F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("crashes_estimate")))


def approx_distinct_vins_by_make(units: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct vehicles (VIN) per make."""
    kept = units.where(F.col("VIN").isNotNull() & F.col("VEH_MAKE_ID").isNotNull())
    return kept.groupBy("VEH_MAKE_ID").agg(F.approx_count_distinct("VIN", rsd).cast("double").alias("vins_estimate"))


def approx_age_quantiles_by_body_style(units: DataFrame, persons: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile age of persons per body style of their own unit."""
    u = distinct_rows(units, UNITS, "VEH_BODY_STYL_ID").where(F.col("VEH_BODY_STYL_ID").isNotNull())
    p = distinct_rows(persons, PERSONS, "PRSN_AGE").where(F.col("PRSN_AGE").between(0, 120))
    q = F.percentile_approx("PRSN_AGE", [0.5, 0.9], accuracy)
    return (join_growing(u, p, UNIT_KEY).groupBy("VEH_BODY_STYL_ID")
             .agg(F.count(F.lit(1)).alias("persons"), q.alias("_q"))
             .select("VEH_BODY_STYL_ID", "persons", F.col("_q")[0].cast("int").alias("median_age"),
                     F.col("_q")[1].cast("int").alias("p90_age")))


def frequent_makes_approx(units: DataFrame, share: float = 0.02) -> DataFrame:
    """Makes holding at least ``share`` of all unit rows, with their row counts.

    Counts are exact per-make partial aggregates (a few bytes per make and
    task), so the estimate has no error.
    """
    # The row total is a scalar subquery: computed once (from Parquet
    # metadata when no filter applies) and compared inside each task.
    total = units.agg(F.count(F.lit(1))).scalar()
    counts = units.where(F.col("VEH_MAKE_ID").isNotNull()).groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(share) * total)
                  .select("VEH_MAKE_ID", F.col("_n").cast("double").alias("units_estimate")))


def agency_report_latency(reports: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per reporting agency: distinct submissions and the median and 90th
    percentile of hours from crash to receipt (approximate quantiles)."""
    subs = reports.dropDuplicates(["SUBMISSION_ID"])
    hours = F.timestamp_diff("SECOND", F.col("CRASH_TS"), F.col("RECEIVED_TS")) / F.lit(3600.0)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (subs.groupBy("AGENCY_NAME").agg(F.count(F.lit(1)).alias("submissions"), q.alias("_q"))
                .select("AGENCY_NAME", "submissions", F.col("_q")[0].alias("median_hours"),
                        F.col("_q")[1].alias("p90_hours")))


def sampled_casualty_estimate(units: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Casualties per make scaled up from a Bernoulli sample of unit rows."""
    sample = units.sample(withReplacement=False, fraction=fraction, seed=seed)
    casualties = (F.coalesce(F.col("TOT_INJRY_CNT").cast("bigint"), F.lit(0))
                  + F.coalesce(F.col("DEATH_CNT").cast("bigint"), F.lit(0)))
    return (sample.groupBy("VEH_MAKE_ID")
                  .agg(F.count(F.lit(1)).alias("sampled_units"),
                       (F.sum(casualties) / F.lit(fraction)).cast("double").alias("casualties_estimate")))


def _t(spark, d, name):
    return read_table(spark, d, name)


def approx_distinct_crashes_by_licence_state_from(spark: SparkSession, d: str) -> DataFrame:
    return approx_distinct_crashes_by_licence_state(_t(spark, d, PERSONS))


def approx_distinct_vins_by_make_from(spark: SparkSession, d: str) -> DataFrame:
    return approx_distinct_vins_by_make(_t(spark, d, UNITS))


def approx_age_quantiles_by_body_style_from(spark: SparkSession, d: str) -> DataFrame:
    return approx_age_quantiles_by_body_style(_t(spark, d, UNITS), _t(spark, d, PERSONS))


def frequent_makes_approx_from(spark: SparkSession, d: str) -> DataFrame:
    return frequent_makes_approx(_t(spark, d, UNITS))


def sampled_casualty_estimate_from(spark: SparkSession, d: str) -> DataFrame:
    return sampled_casualty_estimate(_t(spark, d, UNITS))


def agency_report_latency_from(spark: SparkSession, d: str) -> DataFrame:
    return agency_report_latency(_t(spark, d, REPORTS))
