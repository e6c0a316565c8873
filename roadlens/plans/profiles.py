"""Profiles of vehicles, people and charges: group counts, rates, bands,
cross-tabulations and ranks over the crash extracts.

Where a profile says that exact repeated rows count once, units, persons and
reports are deduplicated on their copy keys (see ``sources.tables``), and the
other extracts on whole rows.  All aggregates are partial on the map side, so
a heavy group (one make holds a tenth of all units, one plate state most of
them) is combined per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import labels as L
from roadlens.functions import predicates as P
from roadlens.operators.fanout import counted, product_count
from roadlens.operators.joins import join_growing
from roadlens.operators.ranking import dense_rank_desc, frequency, top_k, top_per_group
from roadlens.sources.tables import CHARGES, DAMAGES, PERSONS, UNITS, distinct_rows, read_table

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]

# Output column and the exact injury-severity text it counts.
SEVERITY_COLUMNS = (("killed", "KILLED"), ("serious", "SUSPECTED SERIOUS INJURY"),
                    ("minor", "SUSPECTED MINOR INJURY"), ("possible", "POSSIBLE INJURY"),
                    ("not_injured", "NOT INJURED"), ("unknown_severity", "UNKNOWN"))


def _units(df: DataFrame, *columns: str) -> DataFrame:
    return distinct_rows(df, UNITS, *columns)


def _persons(df: DataFrame, *columns: str) -> DataFrame:
    return distinct_rows(df, PERSONS, *columns)


def _zero(c: str):
    return F.coalesce(F.col(c).cast("bigint"), F.lit(0))


def _ratio(num: str, den: str):
    """num / den as double, NULL when den is 0."""
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def _lng(c):
    return F.sum(c).cast("bigint")


# ---------------------------------------------------------------- makes

def casualties_by_make(units: DataFrame) -> DataFrame:
    """Per make: units, units with a casualty, total injuries, total deaths."""
    u = _units(units, "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT")
    casualty = (_zero("TOT_INJRY_CNT") + _zero("DEATH_CNT")) > 0
    return u.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(casualty).alias("casualty_units"),
        _lng(_zero("TOT_INJRY_CNT")).alias("injuries"),
        _lng(_zero("DEATH_CNT")).alias("deaths"))


CASUALTIES_BY_MAKE_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units)
SELECT VEH_MAKE_ID, count(*) AS units,
       count(*) FILTER (WHERE coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0) > 0) AS casualty_units,
       CAST(sum(coalesce(TOT_INJRY_CNT, 0)) AS BIGINT) AS injuries,
       CAST(sum(coalesce(DEATH_CNT, 0)) AS BIGINT) AS deaths
FROM u GROUP BY VEH_MAKE_ID
"""


def motorcycle_units_by_make(units: DataFrame) -> DataFrame:
    """Motorcycle unit rows per make (repeats count, NULL make a group)."""
    moto = units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
    return frequency(moto, "VEH_MAKE_ID", "units")


MOTORCYCLE_UNITS_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, count(*) AS units FROM crash_units
WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE') GROUP BY VEH_MAKE_ID
"""


def makes_without_casualties(units: DataFrame) -> DataFrame:
    """Makes never seen on a unit row with an injury or death.

    All makes except those with a casualty row: ``subtract`` is EXCEPT
    DISTINCT, which compares NULL as equal to NULL, so a NULL make is kept
    or removed like any other value.  Spark plans it as a null-safe anti-join
    of two partially aggregated distinct sets.
    """
    makes = units.select("VEH_MAKE_ID")
    casualty = (F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")) > 0
    return makes.subtract(units.where(casualty).select("VEH_MAKE_ID"))


MAKES_WITHOUT_CASUALTIES_SQL = """
SELECT VEH_MAKE_ID FROM crash_units GROUP BY VEH_MAKE_ID
HAVING count(*) FILTER (WHERE TOT_INJRY_CNT + DEATH_CNT > 0) = 0
"""


def make_frequency_rank(units: DataFrame) -> DataFrame:
    """Every make with its unit rows and dense rank by rows descending."""
    return dense_rank_desc(frequency(units, "VEH_MAKE_ID", "units"), "units", "make_rank")


MAKE_FREQUENCY_RANK_SQL = """
SELECT VEH_MAKE_ID, count(*) AS units,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS make_rank
FROM crash_units GROUP BY VEH_MAKE_ID
"""


def top_colour_per_make(units: DataFrame) -> DataFrame:
    """Most frequent colour of each make, ties kept."""
    kept = units.where(P.present_and_not("VEH_MAKE_ID", ("NA",)) & P.present_and_not("VEH_COLOR_ID", ("NA",)))
    counts = frequency(kept, ["VEH_MAKE_ID", "VEH_COLOR_ID"], "units")
    return top_per_group(counts, "VEH_MAKE_ID", "units")


TOP_COLOUR_PER_MAKE_SQL = """
WITH c AS (
  SELECT VEH_MAKE_ID, VEH_COLOR_ID, count(*) AS units FROM crash_units
  WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
    AND VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY 1, 2)
SELECT * FROM c QUALIFY units = max(units) OVER (PARTITION BY VEH_MAKE_ID)
"""


def colour_frequency_top10(units: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent colours over all unit rows (NULL a group)."""
    return top_k(frequency(units, "VEH_COLOR_ID", "units"), "units", "VEH_COLOR_ID", k)


COLOUR_FREQUENCY_TOP10_SQL = """
SELECT VEH_COLOR_ID, count(*) AS units FROM crash_units GROUP BY VEH_COLOR_ID
ORDER BY units DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""


def vin_repeat_vehicles(units: DataFrame) -> DataFrame:
    """VINs seen in two or more crashes, with their makes and first crash."""
    return (units.where(F.col("VIN").isNotNull()).groupBy("VIN").agg(
                F.count_distinct("CRASH_ID").alias("crashes"),
                F.count_distinct("VEH_MAKE_ID").alias("makes"),
                F.min("CRASH_ID").alias("first_crash"))
            .where(F.col("crashes") >= 2))


VIN_REPEAT_VEHICLES_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID) AS crashes, count(DISTINCT VEH_MAKE_ID) AS makes,
       min(CRASH_ID) AS first_crash
FROM crash_units WHERE VIN IS NOT NULL GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""


def vin_make_conflicts(units: DataFrame) -> DataFrame:
    """VINs recorded under two or more makes, with the sorted makes and crash count.

    A data-quality check: one vehicle should carry one make.  The make list
    per VIN is bounded by the number of makes it was recorded under.
    """
    kept = units.where(F.col("VIN").isNotNull() & F.col("VEH_MAKE_ID").isNotNull())
    return (kept.groupBy("VIN")
                .agg(F.count_distinct("VEH_MAKE_ID").alias("makes"),
                     F.array_join(F.array_sort(F.collect_set("VEH_MAKE_ID")), "|").alias("make_list"),
                     F.count_distinct("CRASH_ID").alias("crashes"))
                .where(F.col("makes") >= 2))


VIN_MAKE_CONFLICTS_SQL = """
SELECT VIN, count(DISTINCT VEH_MAKE_ID) AS makes,
       array_to_string(list_sort(list(DISTINCT VEH_MAKE_ID)), '|') AS make_list,
       count(DISTINCT CRASH_ID) AS crashes
FROM crash_units WHERE VIN IS NOT NULL AND VEH_MAKE_ID IS NOT NULL
GROUP BY VIN HAVING count(DISTINCT VEH_MAKE_ID) >= 2
"""


# ---------------------------------------------------------------- body styles and damage

def body_style_fatality_rank(units: DataFrame, min_units: int = 100) -> DataFrame:
    """Body styles with enough units, ranked by deaths per thousand units."""
    u = _units(units, "VEH_BODY_STYL_ID", "DEATH_CNT").where(P.not_in("VEH_BODY_STYL_ID", P.BODY_STYLE_SENTINELS))
    styles = (u.groupBy("VEH_BODY_STYL_ID")
               .agg(F.count(F.lit(1)).alias("units"), _lng(_zero("DEATH_CNT")).alias("deaths"))
               .where(F.col("units") >= min_units)
               .withColumn("deaths_per_1000", F.lit(1000.0) * F.col("deaths") / F.col("units")))
    return dense_rank_desc(styles, "deaths_per_1000", "style_rank")


BODY_STYLE_FATALITY_RANK_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units),
s AS (
  SELECT VEH_BODY_STYL_ID, count(*) AS units, CAST(sum(coalesce(DEATH_CNT, 0)) AS BIGINT) AS deaths
  FROM u WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'NOT REPORTED', 'UNKNOWN')
  GROUP BY 1 HAVING count(*) >= 100)
SELECT VEH_BODY_STYL_ID, units, deaths, 1000.0 * deaths / units AS deaths_per_1000,
       CAST(dense_rank() OVER (ORDER BY 1000.0 * deaths / units DESC) AS INTEGER) AS style_rank
FROM s
"""


def max_damage_level_histogram(units: DataFrame) -> DataFrame:
    """Units per worse-of-two damage level (NULL when neither has a level)."""
    u = _units(units, "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID").select(L.max_damage_level().alias("max_level"))
    return frequency(u, "max_level", "units")


_LEVEL_SQL = """CASE {c} WHEN 'NO DAMAGE' THEN 0 WHEN 'DAMAGED 1 MINIMUM' THEN 1 WHEN 'DAMAGED 2' THEN 2
  WHEN 'DAMAGED 3' THEN 3 WHEN 'DAMAGED 4' THEN 4 WHEN 'DAMAGED 5' THEN 5 WHEN 'DAMAGED 6' THEN 6
  WHEN 'DAMAGED 7 HIGHEST' THEN 7 END"""

MAX_DAMAGE_LEVEL_HISTOGRAM_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM crash_units)
SELECT CAST(greatest({_LEVEL_SQL.format(c='VEH_DMAG_SCL_1_ID')}, {_LEVEL_SQL.format(c='VEH_DMAG_SCL_2_ID')})
            AS INTEGER) AS max_level, count(*) AS units
FROM u GROUP BY 1
"""


def insured_damage_crashes_by_level(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Per damage level 1..7: crashes with an insured unit at that level and a NONE damages row."""
    insured = units.where(F.col("FIN_RESP_TYPE_ID") == P.LIABILITY_PROOF)
    levels = (insured.select("CRASH_ID", F.explode(F.array(L.damage_level("VEH_DMAG_SCL_1_ID"),
                                                           L.damage_level("VEH_DMAG_SCL_2_ID"))).alias("damage_level"))
                     .where(F.col("damage_level").between(1, 7)).distinct())
    none = damages.where(F.col("DAMAGED_PROPERTY") == "NONE").select("CRASH_ID").distinct()
    counts = join_growing(levels, none, "CRASH_ID", "left_semi").groupBy("damage_level").agg(F.count(F.lit(1)).alias("crashes"))
    all_levels = levels.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("damage_level"))
    return (all_levels.join(F.broadcast(counts), "damage_level", "left")
                      .select("damage_level", F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes")))


INSURED_DAMAGE_CRASHES_BY_LEVEL_SQL = f"""
WITH lv AS (
  SELECT CRASH_ID, {_LEVEL_SQL.format(c='VEH_DMAG_SCL_1_ID')} AS l FROM crash_units
  WHERE FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
  UNION
  SELECT CRASH_ID, {_LEVEL_SQL.format(c='VEH_DMAG_SCL_2_ID')} FROM crash_units
  WHERE FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'),
hit AS (
  SELECT l, count(DISTINCT CRASH_ID) AS n FROM lv
  WHERE l BETWEEN 1 AND 7
    AND CRASH_ID IN (SELECT CRASH_ID FROM crash_damages WHERE DAMAGED_PROPERTY = 'NONE')
  GROUP BY l)
SELECT CAST(g.l AS INTEGER) AS damage_level, coalesce(hit.n, 0) AS crashes
FROM range(1, 8) g(l) LEFT JOIN hit ON hit.l = g.l
"""


# ---------------------------------------------------------------- people

_BAND_SQL = """CASE WHEN PRSN_AGE BETWEEN 0 AND 14 THEN '0-14' WHEN PRSN_AGE BETWEEN 15 AND 24 THEN '15-24'
  WHEN PRSN_AGE BETWEEN 25 AND 34 THEN '25-34' WHEN PRSN_AGE BETWEEN 35 AND 44 THEN '35-44'
  WHEN PRSN_AGE BETWEEN 45 AND 54 THEN '45-54' WHEN PRSN_AGE BETWEEN 55 AND 64 THEN '55-64'
  WHEN PRSN_AGE BETWEEN 65 AND 74 THEN '65-74' WHEN PRSN_AGE BETWEEN 75 AND 120 THEN '75-120'
  ELSE 'unknown' END"""

_BAC_SQL = r"""(CASE WHEN regexp_full_match(regexp_replace(PRSN_BAC_TEST_RSLT, '^\s+|\s+$', '', 'g'), '[0-9]*\.?[0-9]{0,3}')
   AND regexp_matches(PRSN_BAC_TEST_RSLT, '[0-9]')
   AND TRY_CAST(regexp_replace(PRSN_BAC_TEST_RSLT, '^\s+|\s+$', '', 'g') AS DECIMAL(7,3)) < 10
  THEN CAST(TRY_CAST(regexp_replace(PRSN_BAC_TEST_RSLT, '^\s+|\s+$', '', 'g') AS DECIMAL(7,3)) AS DECIMAL(4,3)) END)"""


def person_bac_typed(persons: DataFrame) -> DataFrame:
    """Person keys with the blood-alcohol text typed as decimal(4,3) and kept as text."""
    return persons.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR",
                          L.bac_decimal("PRSN_BAC_TEST_RSLT").alias("BAC"),
                          F.col("PRSN_BAC_TEST_RSLT").alias("BAC_TEXT"))


PERSON_BAC_TYPED_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, {_BAC_SQL} AS BAC, PRSN_BAC_TEST_RSLT AS BAC_TEXT FROM crash_persons
"""


def restraint_severity_matrix(persons: DataFrame) -> DataFrame:
    """Persons by restraint (rows) and injury severity (columns)."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    return _persons(persons, "PRSN_REST_ID", "PRSN_INJRY_SEV_ID").groupBy("PRSN_REST_ID").agg(
        *[F.count_if(sev == value).alias(name) for name, value in SEVERITY_COLUMNS])


RESTRAINT_SEVERITY_MATRIX_SQL = """
WITH p AS (SELECT DISTINCT * FROM crash_persons)
SELECT PRSN_REST_ID,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'SUSPECTED SERIOUS INJURY') AS serious,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'SUSPECTED MINOR INJURY') AS minor,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'POSSIBLE INJURY') AS possible,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'NOT INJURED') AS not_injured,
  count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'UNKNOWN') AS unknown_severity
FROM p GROUP BY PRSN_REST_ID
"""


def age_band_casualties(persons: DataFrame) -> DataFrame:
    """Persons, killed and injured per age band."""
    return (_persons(persons, "PRSN_AGE", "DEATH_CNT", "TOT_INJRY_CNT").withColumn("age_band", L.age_band())
            .groupBy("age_band").agg(F.count(F.lit(1)).alias("persons"),
                                     F.count_if(F.col("DEATH_CNT") >= 1).alias("killed"),
                                     F.count_if(F.col("TOT_INJRY_CNT") >= 1).alias("injured")))


AGE_BAND_CASUALTIES_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM crash_persons)
SELECT {_BAND_SQL} AS age_band, count(*) AS persons,
       count(*) FILTER (WHERE DEATH_CNT >= 1) AS killed,
       count(*) FILTER (WHERE TOT_INJRY_CNT >= 1) AS injured
FROM p GROUP BY 1
"""


def alcohol_result_by_age_band(persons: DataFrame) -> DataFrame:
    """Tested persons, positives and positive share per age band."""
    result = F.col("PRSN_ALC_RSLT_ID")
    counts = (_persons(persons, "PRSN_AGE", "PRSN_ALC_RSLT_ID").withColumn("age_band", L.age_band())
              .groupBy("age_band").agg(F.count_if(result.isin("Positive", "Negative")).alias("tested"),
                                       F.count_if(result == "Positive").alias("positive")))
    return counts.withColumn("positive_share", _ratio("positive", "tested"))


ALCOHOL_RESULT_BY_AGE_BAND_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM crash_persons),
c AS (
  SELECT {_BAND_SQL} AS age_band,
         count(*) FILTER (WHERE PRSN_ALC_RSLT_ID IN ('Positive', 'Negative')) AS tested,
         count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') AS positive
  FROM p GROUP BY 1)
SELECT age_band, tested, positive, CASE WHEN tested > 0 THEN positive / tested END AS positive_share FROM c
"""


def bac_over_limit_persons(persons: DataFrame) -> DataFrame:
    """Persons with a readable BAC and those at or over 0.08, by gender and age band."""
    p = (_persons(persons, "PRSN_GNDR_ID", "PRSN_AGE", "PRSN_BAC_TEST_RSLT")
         .withColumn("_bac", L.bac_decimal()).where(F.col("_bac").isNotNull())
         .withColumn("age_band", L.age_band()))
    return p.groupBy("PRSN_GNDR_ID", "age_band").agg(
        F.count(F.lit(1)).alias("with_result"),
        F.count_if(F.col("_bac") >= F.lit(L.BAC_LIMIT).cast("decimal(4,3)")).alias("over_limit"))


BAC_OVER_LIMIT_PERSONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM crash_persons),
b AS (SELECT PRSN_GNDR_ID, {_BAND_SQL} AS age_band, {_BAC_SQL} AS bac FROM p)
SELECT PRSN_GNDR_ID, age_band, count(*) AS with_result,
       count(*) FILTER (WHERE bac >= 0.080) AS over_limit
FROM b WHERE bac IS NOT NULL GROUP BY 1, 2
"""


def female_driver_crashes_by_state(persons: DataFrame) -> DataFrame:
    """Distinct crashes with a female person, per licence state as stored."""
    return (persons.where(F.col("PRSN_GNDR_ID") == "FEMALE")
                   .groupBy("DRVR_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID").alias("crashes")))


FEMALE_DRIVER_CRASHES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crashes FROM crash_persons
WHERE PRSN_GNDR_ID = 'FEMALE' GROUP BY DRVR_LIC_STATE_ID
"""


# ---------------------------------------------------------------- units with their persons

def _unit_person_pairs(units: DataFrame, persons: DataFrame, unit_cols, person_cols) -> DataFrame:
    u = _units(units, *unit_cols).select(*UNIT_KEY, *unit_cols)
    p = _persons(persons, *person_cols).select(*UNIT_KEY, *person_cols)
    return join_growing(u, p, UNIT_KEY)


def motorcycle_helmet_fatality_rate(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Motorcycle riders, deaths and fatality rate per helmet use."""
    pairs = _unit_person_pairs(units, persons, ["VEH_BODY_STYL_ID"], ["PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID"])
    riders = pairs.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
    return (riders.groupBy("PRSN_HELMET_ID")
                  .agg(F.count(F.lit(1)).alias("riders"),
                       F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"))
                  .withColumn("fatality_rate", F.col("killed") / F.col("riders")))


MOTORCYCLE_HELMET_FATALITY_RATE_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons)
SELECT p.PRSN_HELMET_ID, count(*) AS riders,
       count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       (count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED')) / count(*) AS fatality_rate
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE contains(u.VEH_BODY_STYL_ID, 'MOTORCYCLE') GROUP BY p.PRSN_HELMET_ID
"""


def zip_alcohol_share(units: DataFrame, persons: DataFrame, min_units: int = 100) -> DataFrame:
    """Share of a driver zip's units citing alcohol, for zips with enough units."""
    pairs = _unit_person_pairs(units, persons, list(P.CONTRIBUTING_FACTORS), ["DRVR_ZIP"])
    kept = pairs.where(P.present_and_not("DRVR_ZIP", ("NA",)))
    return (kept.groupBy("DRVR_ZIP")
                .agg(F.count(F.lit(1)).alias("units"),
                     F.count_if(P.is_true(P.cites_alcohol(ignore_case=True))).alias("alcohol_units"))
                .where(F.col("units") >= min_units)
                .withColumn("share", F.col("alcohol_units") / F.col("units")))


_ALCOHOL_ANY_CASE_SQL = """(contains(upper(CONTRIB_FACTR_1_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_1_ID), 'DRINKING')
 OR contains(upper(CONTRIB_FACTR_2_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_2_ID), 'DRINKING')
 OR contains(upper(CONTRIB_FACTR_P1_ID), 'ALCOHOL') OR contains(upper(CONTRIB_FACTR_P1_ID), 'DRINKING'))"""

ZIP_ALCOHOL_SHARE_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons),
c AS (
  SELECT p.DRVR_ZIP, count(*) AS units,
         count(*) FILTER (WHERE coalesce({_ALCOHOL_ANY_CASE_SQL}, false)) AS alcohol_units
  FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE p.DRVR_ZIP IS NOT NULL AND p.DRVR_ZIP <> 'NA'
  GROUP BY p.DRVR_ZIP HAVING count(*) >= 100)
SELECT DRVR_ZIP, units, alcohol_units, alcohol_units / units AS share FROM c
"""


def licence_class_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Drivers by body style driven and licence class."""
    pairs = _unit_person_pairs(units, persons, ["VEH_BODY_STYL_ID"], ["PRSN_TYPE_ID", "DRVR_LIC_CLS_ID"])
    drivers = pairs.where(F.col("PRSN_TYPE_ID").startswith("DRIVER"))
    return frequency(drivers, ["VEH_BODY_STYL_ID", "DRVR_LIC_CLS_ID"], "drivers")


LICENCE_CLASS_BY_BODY_STYLE_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons)
SELECT u.VEH_BODY_STYL_ID, p.DRVR_LIC_CLS_ID, count(*) AS drivers
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE starts_with(p.PRSN_TYPE_ID, 'DRIVER') GROUP BY 1, 2
"""


def make_adjusted_deaths(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per make: persons, killed, and the deaths expected from their body styles, restraints and ages.

    A person's expected deaths are the death rate, over all makes, of persons with
    the same body style, restraint and age band.  Makes far above 1 in ``ratio``
    see more deaths than their mix of vehicles and people explains.
    """
    pairs = _unit_person_pairs(units, persons, ["VEH_MAKE_ID", "VEH_BODY_STYL_ID"], ["PRSN_REST_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID"])
    stratum = ["VEH_BODY_STYL_ID", "PRSN_REST_ID", "age_band"]
    counts = (pairs.where(P.present_and_not("VEH_MAKE_ID", ["NA"])).withColumn("age_band", L.age_band())
              .groupBy("VEH_MAKE_ID", *stratum)
              .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed")))
    # The window sees one row per make and stratum, not persons.
    alike = Window.partitionBy(*stratum)
    rate = F.sum("killed").over(alike) / F.sum("persons").over(alike)
    return (counts.withColumn("expected", F.col("persons") * rate).groupBy("VEH_MAKE_ID")
            .agg(_lng("persons").alias("persons"), _lng("killed").alias("killed"), F.sum("expected").alias("expected"))
            .withColumn("ratio", _ratio("killed", "expected")))


MAKE_ADJUSTED_DEATHS_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons),
j AS (SELECT VEH_MAKE_ID, VEH_BODY_STYL_ID AS style, PRSN_REST_ID AS restraint,
             coalesce(PRSN_INJRY_SEV_ID = 'KILLED', false)::INT AS dead,
             CASE WHEN PRSN_AGE BETWEEN 0 AND 14 THEN 0 WHEN PRSN_AGE BETWEEN 75 AND 120 THEN 7
                  WHEN PRSN_AGE BETWEEN 15 AND 74 THEN (PRSN_AGE + 5) // 10 - 1 END AS band
      FROM u JOIN p USING (CRASH_ID, UNIT_NBR) WHERE VEH_MAKE_ID <> 'NA'),
r AS (SELECT *, avg(dead) OVER (PARTITION BY style, restraint, band) AS rate FROM j)
SELECT VEH_MAKE_ID, count(*) AS persons, CAST(sum(dead) AS BIGINT) AS killed, sum(rate) AS expected,
       CASE WHEN sum(rate) > 0 THEN sum(dead) / sum(rate) END AS ratio
FROM r GROUP BY VEH_MAKE_ID
"""


def unit_person_pairs(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Each unit matched with its own primary person(s)."""
    pairs = _unit_person_pairs(units, persons, ["VEH_MAKE_ID", "VEH_BODY_STYL_ID"],
                               ["PRSN_NBR", "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID"])
    return pairs.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID",
                        "PRSN_AGE", "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID")


UNIT_PERSON_PAIRS_SQL = """
WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons)
SELECT u.CRASH_ID, u.UNIT_NBR, p.PRSN_NBR, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID,
       p.PRSN_AGE, p.PRSN_GNDR_ID, p.PRSN_INJRY_SEV_ID
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
"""


def unit_severity_by_damage_level(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons by their own unit's worse damage level and injury severity.

    Copies count once.  One row per max_level (NULL when neither scale has a
    level); the columns count persons by exact severity text.
    """
    pairs = _unit_person_pairs(units, persons, list(P.DAMAGE_SCALES), ["PRSN_INJRY_SEV_ID"])
    sev = F.col("PRSN_INJRY_SEV_ID")
    return (pairs.withColumn("max_level", L.max_damage_level())
                 .groupBy("max_level").agg(
                     F.count(F.lit(1)).alias("persons"),
                     *[F.count_if(sev == value).alias(name) for name, value in SEVERITY_COLUMNS]))


UNIT_SEVERITY_BY_DAMAGE_LEVEL_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons)
SELECT CAST(greatest({_LEVEL_SQL.format(c='u.VEH_DMAG_SCL_1_ID')}, {_LEVEL_SQL.format(c='u.VEH_DMAG_SCL_2_ID')})
            AS INTEGER) AS max_level,
  count(*) AS persons,
  count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
  count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'SUSPECTED SERIOUS INJURY') AS serious,
  count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'SUSPECTED MINOR INJURY') AS minor,
  count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'POSSIBLE INJURY') AS possible,
  count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'NOT INJURED') AS not_injured,
  count(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'UNKNOWN') AS unknown_severity
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR GROUP BY 1
"""


def make_speeding_share(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per make: distinct units, those with any charge, those with a speeding
    charge (any letter case), and the speeding share of charged units."""
    per_unit = (charges.groupBy(*UNIT_KEY)
                       .agg(F.count_if(F.upper(F.col("CHARGE")).contains("SPEED")).alias("_speed")))
    u = _units(units, "VEH_MAKE_ID")
    joined = join_growing(u, per_unit, UNIT_KEY, "left")
    return (joined.groupBy("VEH_MAKE_ID")
                  .agg(F.count(F.lit(1)).alias("units"),
                       F.count("_speed").alias("charged_units"),
                       F.count_if(F.col("_speed") > 0).alias("speeding_units"))
                  .withColumn("speeding_share", _ratio("speeding_units", "charged_units")))


MAKE_SPEEDING_SHARE_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM crash_units),
c AS (SELECT CRASH_ID, UNIT_NBR, count(*) FILTER (WHERE contains(upper(CHARGE), 'SPEED')) AS s
      FROM crash_charges GROUP BY 1, 2),
m AS (SELECT u.VEH_MAKE_ID, count(*) AS units, count(c.s) AS charged_units,
             count(*) FILTER (WHERE c.s > 0) AS speeding_units
      FROM u LEFT JOIN c ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR GROUP BY 1)
SELECT *, CASE WHEN charged_units > 0 THEN speeding_units / charged_units END AS speeding_share FROM m
"""


def helmet_use_by_age_band(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Motorcycle riders by helmet use and age band, with deaths and fatality rate.

    Riders are distinct persons matched to their own distinct unit whose body
    style contains MOTORCYCLE; NULL helmet use is a group of its own.
    """
    pairs = _unit_person_pairs(units, persons, ["VEH_BODY_STYL_ID"],
                               ["PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE"])
    riders = pairs.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).withColumn("age_band", L.age_band())
    return (riders.groupBy("PRSN_HELMET_ID", "age_band")
                  .agg(F.count(F.lit(1)).alias("riders"),
                       F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed"))
                  .withColumn("fatality_rate", F.col("killed") / F.col("riders")))


HELMET_USE_BY_AGE_BAND_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM crash_units), p AS (SELECT DISTINCT * FROM crash_persons),
r AS (SELECT p.PRSN_HELMET_ID, {_BAND_SQL} AS age_band, p.PRSN_INJRY_SEV_ID
      FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
      WHERE contains(u.VEH_BODY_STYL_ID, 'MOTORCYCLE'))
SELECT PRSN_HELMET_ID, age_band, count(*) AS riders,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       (count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED')) / count(*) AS fatality_rate
FROM r GROUP BY 1, 2
"""


def multi_offence_drivers(charges: DataFrame, persons: DataFrame, min_categories: int = 2) -> DataFrame:
    """Per licence type: charged drivers and those charged in several offence categories.

    A driver is a (crash, unit); categories come from ``charge_category``
    (missing charges are not a category).  Drivers without a person row fall
    in the NULL licence type.
    """
    cats = (charges.select("CRASH_ID", "UNIT_NBR", L.charge_category().alias("category"))
                   .where(F.col("category") != "missing").distinct()
                   .groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_categories")))
    types = distinct_rows(persons, PERSONS, "DRVR_LIC_TYPE_ID").groupBy(*UNIT_KEY).agg(F.min("DRVR_LIC_TYPE_ID").alias("DRVR_LIC_TYPE_ID"))
    return (join_growing(cats, types, UNIT_KEY, "left")
                .groupBy("DRVR_LIC_TYPE_ID")
                .agg(F.count(F.lit(1)).alias("charged_drivers"),
                     F.count_if(F.col("_categories") >= min_categories).alias("multi_category_drivers")))


# ---------------------------------------------------------------- charges

def charge_category_counts(charges: DataFrame) -> DataFrame:
    """Charges and crashes per offence category."""
    c = distinct_rows(charges).withColumn("category", L.charge_category())
    return c.groupBy("category").agg(F.count(F.lit(1)).alias("charges"),
                                     F.count_distinct("CRASH_ID").alias("crashes"))


CHARGE_CATEGORY_COUNTS_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM crash_charges),
t AS (SELECT CRASH_ID, upper(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g')) AS x FROM c)
SELECT CASE WHEN x IS NULL OR x = '' THEN 'missing'
            WHEN contains(x, 'SPEED') THEN 'speed'
            WHEN contains(x, 'INTOX') OR contains(x, 'DWI') OR contains(x, 'OPEN CONTAINER') THEN 'alcohol'
            WHEN contains(x, 'INSURANCE') OR contains(x, 'FINANCIAL') THEN 'insurance'
            WHEN contains(x, 'LICENSE') THEN 'licence'
            ELSE 'other' END AS category,
       count(*) AS charges, count(DISTINCT CRASH_ID) AS crashes
FROM t GROUP BY 1
"""


def citation_reuse(charges: DataFrame) -> DataFrame:
    """Citation numbers found on charges of two or more crashes."""
    c = distinct_rows(charges).where(F.col("CITATION_NBR").isNotNull())
    return (c.groupBy("CITATION_NBR").agg(F.count_distinct("CRASH_ID").alias("crashes"),
                                           F.count(F.lit(1)).alias("charges"))
             .where(F.col("crashes") >= 2))


CITATION_REUSE_SQL = """
WITH c AS (SELECT DISTINCT * FROM crash_charges)
SELECT CITATION_NBR, count(DISTINCT CRASH_ID) AS crashes, count(*) AS charges
FROM c WHERE CITATION_NBR IS NOT NULL GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
"""


def plate_state_offence_rank(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Plate states by charges matched to their units, with a dense rank.

    Matched pairs multiply (repeats included); the count per state is the
    sum over (crash, unit) of unit rows x charge rows.
    """
    u = counted(units.where(P.present_and_not("VEH_LIC_STATE_ID", ("NA",))), UNIT_KEY, "_c0",
                groups="VEH_LIC_STATE_ID")
    c = counted(charges, UNIT_KEY, "_c1")
    states = product_count([u, c], UNIT_KEY, "VEH_LIC_STATE_ID", "charges")
    return dense_rank_desc(states, "charges", "state_rank")


PLATE_STATE_OFFENCE_RANK_SQL = """
SELECT u.VEH_LIC_STATE_ID, count(*) AS charges,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS state_rank
FROM crash_charges c JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_LIC_STATE_ID IS NOT NULL AND u.VEH_LIC_STATE_ID <> 'NA'
GROUP BY 1
"""


MULTI_OFFENCE_DRIVERS_SQL = r"""
WITH t AS (SELECT CRASH_ID, UNIT_NBR, upper(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g')) AS x FROM crash_charges),
c AS (SELECT DISTINCT CRASH_ID, UNIT_NBR,
        CASE WHEN x IS NULL OR x = '' THEN 'missing'
             WHEN contains(x, 'SPEED') THEN 'speed'
             WHEN contains(x, 'INTOX') OR contains(x, 'DWI') OR contains(x, 'OPEN CONTAINER') THEN 'alcohol'
             WHEN contains(x, 'INSURANCE') OR contains(x, 'FINANCIAL') THEN 'insurance'
             WHEN contains(x, 'LICENSE') THEN 'licence'
             ELSE 'other' END AS category FROM t),
d AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS k FROM c WHERE category <> 'missing' GROUP BY 1, 2),
p AS (SELECT CRASH_ID, UNIT_NBR, min(DRVR_LIC_TYPE_ID) AS DRVR_LIC_TYPE_ID FROM crash_persons GROUP BY 1, 2)
SELECT p.DRVR_LIC_TYPE_ID, count(*) AS charged_drivers, count(*) FILTER (WHERE d.k >= 2) AS multi_category_drivers
FROM d LEFT JOIN p ON d.CRASH_ID = p.CRASH_ID AND d.UNIT_NBR = p.UNIT_NBR GROUP BY 1
"""


# ---------------------------------------------------------------- loaders

def _t(spark, d, name):
    return read_table(spark, d, name)


def casualties_by_make_from(spark: SparkSession, d: str) -> DataFrame:
    return casualties_by_make(_t(spark, d, UNITS))


def motorcycle_units_by_make_from(spark: SparkSession, d: str) -> DataFrame:
    return motorcycle_units_by_make(_t(spark, d, UNITS))


def makes_without_casualties_from(spark: SparkSession, d: str) -> DataFrame:
    return makes_without_casualties(_t(spark, d, UNITS))


def make_frequency_rank_from(spark: SparkSession, d: str) -> DataFrame:
    return make_frequency_rank(_t(spark, d, UNITS))


def top_colour_per_make_from(spark: SparkSession, d: str) -> DataFrame:
    return top_colour_per_make(_t(spark, d, UNITS))


def colour_frequency_top10_from(spark: SparkSession, d: str) -> DataFrame:
    return colour_frequency_top10(_t(spark, d, UNITS))


def vin_repeat_vehicles_from(spark: SparkSession, d: str) -> DataFrame:
    return vin_repeat_vehicles(_t(spark, d, UNITS))


def body_style_fatality_rank_from(spark: SparkSession, d: str) -> DataFrame:
    return body_style_fatality_rank(_t(spark, d, UNITS))


def max_damage_level_histogram_from(spark: SparkSession, d: str) -> DataFrame:
    return max_damage_level_histogram(_t(spark, d, UNITS))


def insured_damage_crashes_by_level_from(spark: SparkSession, d: str) -> DataFrame:
    return insured_damage_crashes_by_level(_t(spark, d, UNITS), _t(spark, d, DAMAGES))


def person_bac_typed_from(spark: SparkSession, d: str) -> DataFrame:
    return person_bac_typed(_t(spark, d, PERSONS))


def restraint_severity_matrix_from(spark: SparkSession, d: str) -> DataFrame:
    return restraint_severity_matrix(_t(spark, d, PERSONS))


def age_band_casualties_from(spark: SparkSession, d: str) -> DataFrame:
    return age_band_casualties(_t(spark, d, PERSONS))


def alcohol_result_by_age_band_from(spark: SparkSession, d: str) -> DataFrame:
    return alcohol_result_by_age_band(_t(spark, d, PERSONS))


def bac_over_limit_persons_from(spark: SparkSession, d: str) -> DataFrame:
    return bac_over_limit_persons(_t(spark, d, PERSONS))


def female_driver_crashes_by_state_from(spark: SparkSession, d: str) -> DataFrame:
    return female_driver_crashes_by_state(_t(spark, d, PERSONS))


def motorcycle_helmet_fatality_rate_from(spark: SparkSession, d: str) -> DataFrame:
    return motorcycle_helmet_fatality_rate(_t(spark, d, UNITS), _t(spark, d, PERSONS))


def zip_alcohol_share_from(spark: SparkSession, d: str) -> DataFrame:
    return zip_alcohol_share(_t(spark, d, UNITS), _t(spark, d, PERSONS))


def licence_class_by_body_style_from(spark: SparkSession, d: str) -> DataFrame:
    return licence_class_by_body_style(_t(spark, d, UNITS), _t(spark, d, PERSONS))


def make_adjusted_deaths_from(spark: SparkSession, d: str) -> DataFrame:
    return make_adjusted_deaths(_t(spark, d, UNITS), _t(spark, d, PERSONS))


def unit_person_pairs_from(spark: SparkSession, d: str) -> DataFrame:
    return unit_person_pairs(_t(spark, d, UNITS), _t(spark, d, PERSONS))


def charge_category_counts_from(spark: SparkSession, d: str) -> DataFrame:
    return charge_category_counts(_t(spark, d, CHARGES))


def citation_reuse_from(spark: SparkSession, d: str) -> DataFrame:
    return citation_reuse(_t(spark, d, CHARGES))


def plate_state_offence_rank_from(spark: SparkSession, d: str) -> DataFrame:
    return plate_state_offence_rank(_t(spark, d, UNITS), _t(spark, d, CHARGES))


def unit_severity_by_damage_level_from(spark: SparkSession, d: str) -> DataFrame:
    return unit_severity_by_damage_level(_t(spark, d, UNITS), _t(spark, d, PERSONS))


def make_speeding_share_from(spark: SparkSession, d: str) -> DataFrame:
    return make_speeding_share(_t(spark, d, UNITS), _t(spark, d, CHARGES))


def helmet_use_by_age_band_from(spark: SparkSession, d: str) -> DataFrame:
    return helmet_use_by_age_band(_t(spark, d, UNITS), _t(spark, d, PERSONS))


def multi_offence_drivers_from(spark: SparkSession, d: str) -> DataFrame:
    return multi_offence_drivers(_t(spark, d, CHARGES), _t(spark, d, PERSONS))


def vin_make_conflicts_from(spark: SparkSession, d: str) -> DataFrame:
    return vin_make_conflicts(_t(spark, d, UNITS))
