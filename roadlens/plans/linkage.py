"""Cross-extract linkage: per-crash and per-unit summaries, orphan rows,
drivers with restrictions, endorsements and charges, and the extract quality
report.

Tables are joined on (CRASH_ID, UNIT_NBR) or CRASH_ID after each side has
been reduced to one row per join key, so a shuffle carries at most one row
per key and side and large crashes cannot multiply rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import predicates as P
from roadlens.operators.components import bipartite_components
from roadlens.operators.joins import join_growing
from roadlens.operators.ranking import frequency
from roadlens.sources.tables import (
    CHARGES, DAMAGES, ENDORSEMENTS, PERSONS, RECORD_TABLES, REQUIRED_COLUMNS, RESTRICTIONS, UNITS,
    distinct_rows, read_table, require_not_null,
)

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def _zero(c: str):
    return F.coalesce(F.col(c).cast("bigint"), F.lit(0))


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame,
                  damages: DataFrame) -> DataFrame:
    """One row per crash in the units extract with its units, persons, deaths,
    injuries, charges and property-damage entries (copies counted once)."""
    # Copies are removed with a map-side partial aggregation before each
    # shuffle, so even a huge group of repeated rows collapses per task; the
    # per-crash counts are partial as well, so one very large crash is
    # combined per task before it reaches a single reducer.
    u = (distinct_rows(units, UNITS, "DEATH_CNT", "TOT_INJRY_CNT").groupBy("CRASH_ID")
         .agg(F.count_distinct("UNIT_NBR").alias("units"),
              F.sum(_zero("DEATH_CNT")).cast("bigint").alias("deaths"),
              F.sum(_zero("TOT_INJRY_CNT")).cast("bigint").alias("injuries")))
    p = distinct_rows(persons, PERSONS).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("persons"))
    c = distinct_rows(charges).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charges"))
    d = (distinct_rows(damages).where(F.col("DAMAGED_PROPERTY").isNotNull())
         .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("damage_entries")))
    joined = reduce(lambda left, right: join_growing(left, right, "CRASH_ID", "left"), (u, p, c, d))
    return joined.select("CRASH_ID", "units", F.coalesce("persons", F.lit(0)).alias("persons"),
                         "deaths", "injuries", F.coalesce("charges", F.lit(0)).alias("charges"),
                         F.coalesce("damage_entries", F.lit(0)).alias("damage_entries"))


CRASH_SUMMARY_SQL = """
WITH u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units,
                  CAST(sum(coalesce(DEATH_CNT, 0)) AS BIGINT) AS deaths,
                  CAST(sum(coalesce(TOT_INJRY_CNT, 0)) AS BIGINT) AS injuries
           FROM (SELECT DISTINCT * FROM crash_units) GROUP BY 1),
p AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM crash_persons) GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM crash_charges) GROUP BY 1),
d AS (SELECT CRASH_ID, count(*) AS n FROM (SELECT DISTINCT * FROM crash_damages)
      WHERE DAMAGED_PROPERTY IS NOT NULL GROUP BY 1)
SELECT u.CRASH_ID, u.units, coalesce(p.n, 0) AS persons, u.deaths, u.injuries,
       coalesce(c.n, 0) AS charges, coalesce(d.n, 0) AS damage_entries
FROM u LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)
"""


def crash_size_distribution(units: DataFrame) -> DataFrame:
    """Crashes and their total units per crash size (distinct unit numbers)."""
    sizes = units.groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR").alias("unit_count"))
    return sizes.groupBy("unit_count").agg(F.count(F.lit(1)).alias("crashes"),
                                           F.sum("unit_count").cast("bigint").alias("units"))


CRASH_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS unit_count FROM crash_units GROUP BY 1)
SELECT unit_count, count(*) AS crashes, CAST(sum(unit_count) AS BIGINT) AS units FROM s GROUP BY 1
"""


def orphan_person_rows(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person keys naming a unit absent from the units extract, with their row counts."""
    keys = frequency(persons, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"], "rows")
    return join_growing(keys, units.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_anti")


ORPHAN_PERSON_ROWS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS rows FROM crash_persons p
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY 1, 2, 3
"""


def unit_charge_counts(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct charges and speeding charges per unit, 0 for units without any."""
    per_unit = (distinct_rows(charges).groupBy(*UNIT_KEY)
                .agg(F.count(F.lit(1)).alias("charges"),
                     F.count_if(F.lower(F.col("CHARGE")).contains("speed")).alias("speeding_charges")))
    keys = units.select(*UNIT_KEY).distinct()
    return (join_growing(keys, per_unit, UNIT_KEY, "left")
                .select(*UNIT_KEY, F.coalesce("charges", F.lit(0)).alias("charges"),
                        F.coalesce("speeding_charges", F.lit(0)).alias("speeding_charges")))


UNIT_CHARGE_COUNTS_SQL = """
WITH k AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units),
c AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n,
             count(*) FILTER (WHERE contains(lower(CHARGE), 'speed')) AS s
      FROM (SELECT DISTINCT * FROM crash_charges) GROUP BY 1, 2)
SELECT k.CRASH_ID, k.UNIT_NBR, coalesce(c.n, 0) AS charges, coalesce(c.s, 0) AS speeding_charges
FROM k LEFT JOIN c ON k.CRASH_ID = c.CRASH_ID AND k.UNIT_NBR = c.UNIT_NBR
"""


def alcohol_units_without_dwi_charge(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Units citing alcohol (any case) whose driver has no intoxication charge."""
    citing = units.where(P.cites_alcohol(ignore_case=True)).select(*UNIT_KEY).distinct()
    text = F.upper(F.col("CHARGE"))
    intox = charges.where(text.contains("INTOX") | text.contains("DWI")).select(*UNIT_KEY).distinct()
    return join_growing(citing, intox, UNIT_KEY, "left_anti")


ALCOHOL_UNITS_WITHOUT_DWI_CHARGE_SQL = """
SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units u
WHERE (contains(upper(CONTRIB_FACTR_1_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_1_ID), 'DRINKING')
    OR contains(upper(CONTRIB_FACTR_2_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_2_ID), 'DRINKING')
    OR contains(upper(CONTRIB_FACTR_P1_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_P1_ID), 'DRINKING'))
  AND NOT EXISTS (SELECT 1 FROM crash_charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
                  AND (contains(upper(c.CHARGE), 'INTOX') OR contains(upper(c.CHARGE), 'DWI')))
"""


def restricted_driver_charges(restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """Per licence restriction: drivers, charged drivers and their charges."""
    drivers = (restrictions.where(P.present_and_not("DRVR_LIC_RESTRIC_ID", ("NONE", "UNKNOWN", "UNLICENSED", "NA")))
               .select("DRVR_LIC_RESTRIC_ID", *UNIT_KEY).distinct())
    per_driver = distinct_rows(charges).groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    joined = join_growing(drivers, per_driver, UNIT_KEY, "left")
    return joined.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count("_n").alias("charged_drivers"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("charges"))


RESTRICTED_DRIVER_CHARGES_SQL = """
WITH d AS (SELECT DISTINCT DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM crash_restrictions
           WHERE DRVR_LIC_RESTRIC_ID IS NOT NULL
             AND DRVR_LIC_RESTRIC_ID NOT IN ('NONE', 'UNKNOWN', 'UNLICENSED', 'NA')),
c AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM crash_charges) GROUP BY 1, 2)
SELECT d.DRVR_LIC_RESTRIC_ID, count(*) AS drivers, count(c.n) AS charged_drivers,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS charges
FROM d LEFT JOIN c ON d.CRASH_ID = c.CRASH_ID AND d.UNIT_NBR = c.UNIT_NBR
GROUP BY 1
"""


def endorsement_mix_by_licence_type(persons: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Matched (licence type, endorsement) row pairs of the same driver."""
    p = distinct_rows(persons, PERSONS, "DRVR_LIC_TYPE_ID")
    e = distinct_rows(endorsements).select(*UNIT_KEY, "DRVR_LIC_ENDORS_ID")
    return frequency(join_growing(p, e, UNIT_KEY), ["DRVR_LIC_TYPE_ID", "DRVR_LIC_ENDORS_ID"], "pairs")


ENDORSEMENT_MIX_BY_LICENCE_TYPE_SQL = """
WITH p AS (SELECT DISTINCT * FROM crash_persons), e AS (SELECT DISTINCT * FROM crash_endorsements)
SELECT p.DRVR_LIC_TYPE_ID, e.DRVR_LIC_ENDORS_ID, count(*) AS pairs
FROM p JOIN e ON p.CRASH_ID = e.CRASH_ID AND p.UNIT_NBR = e.UNIT_NBR GROUP BY 1, 2
"""


# ---------------------------------------------------------------- quality report

QUALITY_NAMES = {
    UNITS: "units", PERSONS: "persons", CHARGES: "charges",
    ENDORSEMENTS: "endorsements", RESTRICTIONS: "restrictions", DAMAGES: "damages",
}


def extract_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts, distinct rows and orphan rows of the six record extracts.

    Loading fails at run time when a key column holds NULL; sentinel text
    stays as it is.  Orphans are distinct rows whose (crash, unit) - or crash,
    for damages - has no units row.
    """
    checked = {n: require_not_null(tables[n], REQUIRED_COLUMNS[n], n) for n in RECORD_TABLES}
    unit_keys = checked[UNITS].select(*UNIT_KEY).distinct().withColumn("_known", F.lit(True))
    crash_keys = checked[UNITS].select("CRASH_ID").distinct().withColumn("_known", F.lit(True))
    parts = []
    for name in RECORD_TABLES:
        df = checked[name]
        # One row per distinct row with its number of copies; NULLs group together.
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        if name == UNITS:
            known = F.lit(True)
        else:
            keys = crash_keys if name == DAMAGES else unit_keys
            join_on = ["CRASH_ID"] if name == DAMAGES else UNIT_KEY
            grouped = join_growing(grouped, keys, join_on, "left")
            known = F.col("_known").isNotNull()
        parts.append(grouped.agg(F.sum("_copies").cast("bigint").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"),
                                 F.count_if(~known).alias("orphan_rows"))
                     .select(F.lit(QUALITY_NAMES[name]).alias("table_name"), "rows", "distinct_rows",
                             "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


EXTRACT_QUALITY_REPORT_SQL = """
SELECT 'units' AS table_name, (SELECT count(*) FROM crash_units) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_units)) AS distinct_rows, 0 AS orphan_rows
UNION ALL
SELECT 'persons', (SELECT count(*) FROM crash_persons), (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_persons)),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_persons) t WHERE NOT EXISTS
     (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = t.CRASH_ID AND u.UNIT_NBR = t.UNIT_NBR))
UNION ALL
SELECT 'charges', (SELECT count(*) FROM crash_charges), (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_charges)),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_charges) t WHERE NOT EXISTS
     (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = t.CRASH_ID AND u.UNIT_NBR = t.UNIT_NBR))
UNION ALL
SELECT 'endorsements', (SELECT count(*) FROM crash_endorsements),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_endorsements)),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_endorsements) t WHERE NOT EXISTS
     (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = t.CRASH_ID AND u.UNIT_NBR = t.UNIT_NBR))
UNION ALL
SELECT 'restrictions', (SELECT count(*) FROM crash_restrictions),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_restrictions)),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_restrictions) t WHERE NOT EXISTS
     (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = t.CRASH_ID AND u.UNIT_NBR = t.UNIT_NBR))
UNION ALL
SELECT 'damages', (SELECT count(*) FROM crash_damages), (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_damages)),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_damages) t WHERE NOT EXISTS
     (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = t.CRASH_ID))
"""


# ---------------------------------------------------------------- loaders

def _t(spark, d, name):
    return read_table(spark, d, name)


def crash_summary_from(spark: SparkSession, d: str) -> DataFrame:
    return crash_summary(_t(spark, d, UNITS), _t(spark, d, PERSONS), _t(spark, d, CHARGES), _t(spark, d, DAMAGES))


def crash_size_distribution_from(spark: SparkSession, d: str) -> DataFrame:
    return crash_size_distribution(_t(spark, d, UNITS))


def orphan_person_rows_from(spark: SparkSession, d: str) -> DataFrame:
    return orphan_person_rows(_t(spark, d, PERSONS), _t(spark, d, UNITS))


def unit_charge_counts_from(spark: SparkSession, d: str) -> DataFrame:
    return unit_charge_counts(_t(spark, d, UNITS), _t(spark, d, CHARGES))


def alcohol_units_without_dwi_charge_from(spark: SparkSession, d: str) -> DataFrame:
    return alcohol_units_without_dwi_charge(_t(spark, d, UNITS), _t(spark, d, CHARGES))


def restricted_driver_charges_from(spark: SparkSession, d: str) -> DataFrame:
    return restricted_driver_charges(_t(spark, d, RESTRICTIONS), _t(spark, d, CHARGES))


def endorsement_mix_by_licence_type_from(spark: SparkSession, d: str) -> DataFrame:
    return endorsement_mix_by_licence_type(_t(spark, d, PERSONS), _t(spark, d, ENDORSEMENTS))


def extract_quality_report_from(spark: SparkSession, d: str) -> DataFrame:
    return extract_quality_report({n: _t(spark, d, n) for n in RECORD_TABLES})


# ---------------------------------------------------------------- vehicle-linked crashes

def vehicle_linked_crash_groups(units: DataFrame) -> DataFrame:
    """Crashes linked, directly or through a chain, by a shared VIN.

    Only VINs seen in two or more crashes can link anything, so the graph is
    built from those alone; every crash on it belongs to a group of at least
    two.  group_id is the smallest crash id of the group.
    """
    pairs = units.where(F.col("VIN").isNotNull()).select("CRASH_ID", "VIN").distinct()
    shared = pairs.groupBy("VIN").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("VIN")
    edges = join_growing(pairs, shared, "VIN", "left_semi")
    labels = bipartite_components(edges, "CRASH_ID", "VIN")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (join_growing(labels, sizes, "label")
                  .select("CRASH_ID", F.col("label").alias("group_id"), "group_size"))


def vehicle_linked_crash_groups_from(spark: SparkSession, d: str) -> DataFrame:
    return vehicle_linked_crash_groups(_t(spark, d, UNITS))
