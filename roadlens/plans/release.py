"""Person records for publication, without rare combinations of attributes.

A person could be recognised by an unusual mix of age, gender, ethnicity and home
area.  The release therefore holds coarse attributes only, and every combination
of them stands on at least ``least`` persons: the area of rarer ones is left out
first, and persons who are still rare are withheld.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.labels import age_band
from roadlens.plans.profiles import _BAND_SQL
from roadlens.session import scratch_folder
from roadlens.sources.csv_io import read_result, write_csv
from roadlens.sources.tables import PERSONS, distinct_rows, read_table

WHO = ("age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID")


def public_person_release(persons: DataFrame, least: int = 5) -> DataFrame:
    """One row per published person: age band, gender, ethnicity, zip area, injury severity.

    Counts are taken per combination before any row is joined, so the table that
    decides has one row per combination, however many persons share it.
    """
    people = distinct_rows(persons, PERSONS, "PRSN_AGE", "DRVR_ZIP", "PRSN_INJRY_SEV_ID", *WHO[1:]).select(
        age_band().alias("age_band"), *WHO[1:], "PRSN_INJRY_SEV_ID",
        F.when(F.col("DRVR_ZIP").rlike("^[0-9]{5}"), F.substring("DRVR_ZIP", 1, 3)).alias("_zip3"))
    shared = people.groupBy(*WHO, "_zip3").agg(F.count(F.lit(1)).alias("_n"))
    coarse = shared.withColumn("zip3", F.when(F.col("_n") >= least, F.col("_zip3")))
    published = (coarse.withColumn("_shown", F.sum("_n").over(Window.partitionBy(*WHO, "zip3")))
                       .where(F.col("_shown") >= least)
                       .select(*[F.col(c).alias(f"_{c}") for c in WHO], F.col("_zip3").alias("_area"), "zip3"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in WHO],
                  F.col("_zip3").eqNullSafe(F.col("_area")))
    return people.join(published, same).select(*WHO, "zip3", "PRSN_INJRY_SEV_ID")


PUBLIC_PERSON_RELEASE_SQL = f"""
WITH p AS (
  SELECT {_BAND_SQL} AS age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_INJRY_SEV_ID,
         CASE WHEN regexp_matches(DRVR_ZIP, '^[0-9]{{5}}') THEN DRVR_ZIP[1:3] END AS area
  FROM (SELECT DISTINCT * FROM crash_persons)),
coarse AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, area) >= 5
                 THEN area END AS zip3 FROM p)
SELECT age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3, PRSN_INJRY_SEV_ID FROM coarse
QUALIFY count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 5
"""


def public_person_release_from(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the release as CSV with a header to the new ``folder`` and read it back."""
    folder = folder or scratch_folder(spark, "public_persons")
    write_csv(public_person_release(read_table(spark, tables_dir, PERSONS)), folder)
    return read_result(spark, folder)
