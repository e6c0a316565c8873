"""The eight standard crash analyses, in their established definitions and
as their questions ask.

Each analysis is a lazy function from DataFrames to a DataFrame.  The
``*_from(spark, tables_dir)`` forms load the extracts they need from a folder
of Parquet tables.  The DuckDB SQL constants state the same results over
views named after the tables; the test-suite compares both.

The established definitions (the default, and what the batch job writes)
are kept exactly because reports built on them depend on it, quirks
included: rows rather than crashes are counted, some joins pair every unit
with every person of a crash, and the body-style ranking keeps every pair.
The ``*_asked`` functions answer the questions as worded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import predicates as P
from roadlens.operators.fanout import counted, product_count
from roadlens.operators.joins import join_growing
from roadlens.operators.ranking import frequency, most_frequent, rank_band, semi_top_n, top_k, top_per_group
from roadlens.sources.tables import CHARGES, DAMAGES, ENDORSEMENTS, PERSONS, UNITS, read_table

KEY = "CRASH_ID"
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def _count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


# ---------------------------------------------------------------- male fatalities

def male_fatality_rows(persons: DataFrame, gender: str = "MALE", deaths: int = 1) -> DataFrame:
    """Person rows of the given gender with exactly ``deaths`` deaths; all columns."""
    return persons.where((F.col("PRSN_GNDR_ID") == gender) & (F.col("DEATH_CNT") == deaths))


def male_fatality_count(persons: DataFrame) -> DataFrame:
    """Number of male person rows with DEATH_CNT exactly 1 (rows, not crashes)."""
    return _count_rows(male_fatality_rows(persons))


def male_fatality_crashes_asked(persons: DataFrame) -> DataFrame:
    """Number of distinct crashes in which a male primary person died."""
    killed = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") >= 1))
    return killed.agg(F.count_distinct(KEY).alias("n"))


MALE_FATALITY_COUNT_SQL = """
SELECT count(*) AS n FROM crash_persons
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1
"""

MALE_FATALITY_CRASHES_ASKED_SQL = """
SELECT count(DISTINCT CRASH_ID) AS n FROM crash_persons
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT >= 1
"""


# ---------------------------------------------------------------- motorcycles

def motorcycle_unit_rows(units: DataFrame) -> DataFrame:
    """Unit rows whose body style contains MOTORCYCLE (case-sensitive)."""
    return units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))


def motorcycle_unit_count(units: DataFrame) -> DataFrame:
    """Number of motorcycle unit rows (repeats count)."""
    return _count_rows(motorcycle_unit_rows(units))


MOTORCYCLE_UNIT_COUNT_SQL = """
SELECT count(*) AS n FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


# ---------------------------------------------------------------- female licence state

def top_female_licence_state(persons: DataFrame) -> DataFrame:
    """Licence state with most FEMALE rows; NULL's group counts 0, sentinels compete."""
    female = persons.where(F.col("PRSN_GNDR_ID") == "FEMALE")
    return most_frequent(female, "DRVR_LIC_STATE_ID", "state_count", count_non_null=True)


def top_female_licence_state_asked(persons: DataFrame) -> DataFrame:
    """Licence state with most distinct crashes involving a female person."""
    female = persons.where((F.col("PRSN_GNDR_ID") == "FEMALE")
                           & P.present_and_not("DRVR_LIC_STATE_ID", ("NA", "Unknown")))
    counts = female.groupBy("DRVR_LIC_STATE_ID").agg(F.count_distinct(KEY).alias("state_count"))
    return top_k(counts, "state_count", "DRVR_LIC_STATE_ID", 1)


TOP_FEMALE_LICENCE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DRVR_LIC_STATE_ID) AS state_count
FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY state_count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""

TOP_FEMALE_LICENCE_STATE_ASKED_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS state_count
FROM crash_persons
WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID IS NOT NULL
  AND DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown')
GROUP BY DRVR_LIC_STATE_ID
ORDER BY state_count DESC, DRVR_LIC_STATE_ID ASC LIMIT 1
"""


# ---------------------------------------------------------------- casualty make band

def casualty_make_band(units: DataFrame, first: int = 6, last: int = 15) -> DataFrame:
    """Makes at positions 6..15 by number of unit rows with an injury or death.

    A NULL count makes the sum NULL, so such rows drop out.
    """
    casualties = F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")
    kept = units.where(P.not_in("VEH_MAKE_ID", ("NA",)) & (casualties > 0))
    counts = frequency(kept, "VEH_MAKE_ID", "VEH_MAKE_COUNT")
    return rank_band(counts, "VEH_MAKE_COUNT", "VEH_MAKE_ID", first, last)


def casualty_make_band_asked(units: DataFrame, first: int = 5, last: int = 15) -> DataFrame:
    """Makes at positions 5..15 by total injuries plus deaths, NULL as 0."""
    total = (F.coalesce(F.col("TOT_INJRY_CNT").cast("bigint"), F.lit(0))
             + F.coalesce(F.col("DEATH_CNT").cast("bigint"), F.lit(0)))
    counts = (units.where(P.not_in("VEH_MAKE_ID", ("NA",)))
                   .groupBy("VEH_MAKE_ID").agg(F.sum(total).cast("bigint").alias("VEH_MAKE_COUNT")))
    return rank_band(counts, "VEH_MAKE_COUNT", "VEH_MAKE_ID", first, last)


CASUALTY_MAKE_BAND_SQL = """
SELECT VEH_MAKE_ID, count(*) AS VEH_MAKE_COUNT FROM crash_units
WHERE VEH_MAKE_ID <> 'NA' AND TOT_INJRY_CNT + DEATH_CNT > 0
GROUP BY VEH_MAKE_ID
ORDER BY VEH_MAKE_COUNT DESC, VEH_MAKE_ID ASC LIMIT 10 OFFSET 5
"""

CASUALTY_MAKE_BAND_ASKED_SQL = """
SELECT VEH_MAKE_ID,
       CAST(sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS VEH_MAKE_COUNT
FROM crash_units WHERE VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID
ORDER BY VEH_MAKE_COUNT DESC, VEH_MAKE_ID ASC LIMIT 11 OFFSET 4
"""


# ---------------------------------------------------------------- body style and ethnicity

def ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (body style, ethnicity) pairs co-occurring in a crash.

    The established definition ranks inside a window keyed by both columns, so every pair
    ranks first; the result is the set of pairs.  Each side is reduced to its
    distinct (crash, value) rows before the crash join, which bounds the
    join output by styles x ethnicities per crash instead of units x persons.
    """
    styles = (units.where(P.not_in("VEH_BODY_STYL_ID", P.BODY_STYLE_SENTINELS))
                   .select(KEY, "VEH_BODY_STYL_ID").distinct())
    groups = (persons.where(P.not_in("PRSN_ETHNICITY_ID", P.ETHNICITY_SENTINELS))
                     .select(KEY, "PRSN_ETHNICITY_ID").distinct())
    return join_growing(styles, groups, KEY).select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").distinct()


def top_ethnicity_per_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per body style, the most frequent ethnicity of its own units' persons (ties kept).

    Repeated rows multiply, so pairs are counted as sums of per-unit count
    products rather than by materialising the join.
    """
    u = counted(units.where(P.not_in("VEH_BODY_STYL_ID", P.BODY_STYLE_SENTINELS)), UNIT_KEY, "_c0",
                groups="VEH_BODY_STYL_ID")
    p = counted(persons.where(P.not_in("PRSN_ETHNICITY_ID", P.ETHNICITY_SENTINELS)), UNIT_KEY, "_c1",
                groups="PRSN_ETHNICITY_ID")
    pairs = product_count([u, p], UNIT_KEY, ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"], "pairs")
    return top_per_group(pairs, "VEH_BODY_STYL_ID", "pairs").select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT DISTINCT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'NOT REPORTED', 'UNKNOWN')
  AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
"""

TOP_ETHNICITY_PER_BODY_STYLE_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS n
  FROM crash_units u JOIN crash_persons p
    ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'NOT REPORTED', 'UNKNOWN')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM pairs
QUALIFY n = max(n) OVER (PARTITION BY VEH_BODY_STYL_ID)
"""


# ---------------------------------------------------------------- alcohol zips

def top_alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Driver zips with most unit-person pairs in crashes whose unit cites alcohol.

    The established definition pairs every unit with every person of the
    crash.  The pair count per zip is the sum over crashes of (citing units)
    x (persons with the zip), computed from per-crash counts so no pair is
    materialised.
    """
    citing = counted(units.where(P.cites_alcohol()), KEY, "_c0")
    zips = counted(persons.where(F.col("DRVR_ZIP").isNotNull()), KEY, "_c1", groups="DRVR_ZIP")
    counts = product_count([citing, zips], KEY, "DRVR_ZIP", "count_column")
    return top_k(counts, "count_column", "DRVR_ZIP", k)


def top_alcohol_zips_asked(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Driver zips with most distinct crashes where the driver's own unit cites alcohol."""
    u = units.where(P.cites_alcohol()).select(*UNIT_KEY).distinct()
    p = persons.where(P.present_and_not("DRVR_ZIP", ("NA",))).select(*UNIT_KEY, "DRVR_ZIP").distinct()
    counts = (join_growing(p, u, UNIT_KEY, "left_semi")
               .groupBy("DRVR_ZIP").agg(F.count_distinct(KEY).alias("count_column")))
    return top_k(counts, "count_column", "DRVR_ZIP", k)


_ALCOHOL_SQL = """(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_1_ID, 'DRINKING')
 OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'DRINKING')
 OR contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_P1_ID, 'DRINKING'))"""

TOP_ALCOHOL_ZIPS_SQL = f"""
SELECT p.DRVR_ZIP, count(*) AS count_column
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_ZIP IS NOT NULL AND {_ALCOHOL_SQL}
GROUP BY p.DRVR_ZIP
ORDER BY count_column DESC, DRVR_ZIP ASC LIMIT 5
"""

TOP_ALCOHOL_ZIPS_ASKED_SQL = f"""
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS count_column
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.DRVR_ZIP IS NOT NULL AND p.DRVR_ZIP <> 'NA' AND {_ALCOHOL_SQL}
GROUP BY p.DRVR_ZIP
ORDER BY count_column DESC, DRVR_ZIP ASC LIMIT 5
"""


# ---------------------------------------------------------------- insured, no property damage

def _insured_damaged_units(units: DataFrame, levels) -> DataFrame:
    return units.where(P.equals_any(P.DAMAGE_SCALES, levels)
                       & (F.col("FIN_RESP_TYPE_ID") == P.LIABILITY_PROOF))


def _no_damage_crashes(damages: DataFrame) -> DataFrame:
    return damages.where(F.col("DAMAGED_PROPERTY") == "NONE").select(KEY).distinct()


def insured_undamaged_crash_rows(damages: DataFrame, units: DataFrame) -> DataFrame:
    """One qualifying damages-unit row per crash (the lowest unit number).

    Columns are CRASH_ID, the damages columns, then the units columns, as a
    join of damages with units on CRASH_ID produces them.
    """
    unit_rows = _insured_damaged_units(units, P.DAMAGE_LEVEL_4_UP)
    # min of a struct compares field by field: the lowest unit number wins,
    # the remaining fields break ties between copies deterministically.
    fields = [c for c in unit_rows.columns if c not in (KEY, "UNIT_NBR")]
    first_unit = unit_rows.groupBy(KEY).agg(F.min(F.struct("UNIT_NBR", *fields)).alias("_u"))
    none_rows = damages.where(F.col("DAMAGED_PROPERTY") == "NONE").dropDuplicates([KEY])
    joined = join_growing(none_rows, first_unit, KEY)
    unit_cols = [F.col(f"_u.{c}").alias(c) for c in unit_rows.columns if c != KEY]
    return joined.select(KEY, *[c for c in damages.columns if c != KEY], *unit_cols)


def insured_undamaged_crash_count(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crashes with an insured unit at damage level 4 or worse and a NONE damages row."""
    crashes = _insured_damaged_units(units, P.DAMAGE_LEVEL_4_UP).select(KEY).distinct()
    return join_growing(crashes, _no_damage_crashes(damages), KEY, "left_semi").agg(F.count(F.lit(1)).alias("n"))


def severe_insured_undamaged_crashes(damages: DataFrame, units: DataFrame) -> DataFrame:
    """As above, but damage strictly above level 4."""
    crashes = _insured_damaged_units(units, P.DAMAGE_ABOVE_4).select(KEY).distinct()
    return join_growing(crashes, _no_damage_crashes(damages), KEY, "left_semi").agg(F.count(F.lit(1)).alias("n"))


def _insured_sql(levels: str) -> str:
    return f"""
SELECT count(DISTINCT d.CRASH_ID) AS n
FROM crash_damages d JOIN crash_units u ON d.CRASH_ID = u.CRASH_ID
WHERE (u.VEH_DMAG_SCL_1_ID IN ({levels}) OR u.VEH_DMAG_SCL_2_ID IN ({levels}))
  AND d.DAMAGED_PROPERTY = 'NONE' AND u.FIN_RESP_TYPE_ID = 'PROOF OF LIABILITY INSURANCE'
"""


INSURED_UNDAMAGED_CRASH_COUNT_SQL = _insured_sql("'DAMAGED 4', 'DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'")
SEVERE_INSURED_UNDAMAGED_CRASHES_SQL = _insured_sql("'DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST'")


# ---------------------------------------------------------------- speeding makes

def top_speeding_makes(charges: DataFrame, endorsements: DataFrame, units: DataFrame,
                       k: int = 5, colours: int = 10, states: int = 25) -> DataFrame:
    """Makes with most (speeding charge, endorsement, unit) combinations per crash.

    Units must carry a top-10 colour and a top-25 plate state, both ranked
    over all unit rows (NULL may hold a slot but never matches).  The count
    of combinations per make is sum over crashes of charges x endorsements x
    units, computed from per-crash counts.
    """
    speeding = counted(charges.where(F.col("CHARGE").contains("SPEED")), KEY, "_c1")
    licensed = counted(endorsements.where(P.not_in("DRVR_LIC_ENDORS_ID", P.UNLICENSED_ENDORSEMENTS)), KEY, "_c2")
    kept_units = semi_top_n(semi_top_n(units.where(P.not_in("VEH_MAKE_ID", ("NA",))),
                                       units, "VEH_COLOR_ID", colours),
                            units, "VEH_LIC_STATE_ID", states)
    makes = counted(kept_units, KEY, "_c0", groups="VEH_MAKE_ID")
    counts = product_count([makes, speeding, licensed], KEY, "VEH_MAKE_ID", "count")
    return top_k(counts, "count", "VEH_MAKE_ID", k)


def top_speeding_makes_asked(units: DataFrame, charges: DataFrame, persons: DataFrame,
                             k: int = 5, colours: int = 10, states: int = 25) -> DataFrame:
    """Makes with most unit rows charged with speeding and driven by a licensed driver.

    Colours are ranked by unit rows and plate states by charges matched to
    units on (crash, unit); NA and NULL never enter either list.
    """
    real = lambda c: P.present_and_not(c, ("NA",))
    colour_counts = frequency(units.where(real("VEH_COLOR_ID")), "VEH_COLOR_ID", "_n")
    top_colours = top_k(colour_counts, "_n", "VEH_COLOR_ID", colours).select("VEH_COLOR_ID")
    state_counts = product_count(
        [counted(units.where(real("VEH_LIC_STATE_ID")), UNIT_KEY, "_c0", groups="VEH_LIC_STATE_ID"),
         counted(charges, UNIT_KEY, "_c1")],
        UNIT_KEY, "VEH_LIC_STATE_ID", "_n")
    top_states = top_k(state_counts, "_n", "VEH_LIC_STATE_ID", states).select("VEH_LIC_STATE_ID")
    speeding = charges.where(F.col("CHARGE").contains("SPEED")).select(*UNIT_KEY).distinct()
    drivers = persons.where(F.col("DRVR_LIC_TYPE_ID").isin(list(P.LICENSED_TYPES))).select(*UNIT_KEY).distinct()
    # Unit rows are counted per (crash, unit, make) before the key joins, so
    # repeated rows collapse on the map side and each unit meets the charge
    # and driver keys once; the counts carry the repeats to the total.
    candidates = (units.where(real("VEH_MAKE_ID"))
                       .join(F.broadcast(top_colours), "VEH_COLOR_ID", "left_semi")
                       .join(F.broadcast(top_states), "VEH_LIC_STATE_ID", "left_semi"))
    kept = join_growing(counted(candidates, UNIT_KEY, "_n", groups="VEH_MAKE_ID"), speeding, UNIT_KEY, "left_semi")
    kept = join_growing(kept, drivers, UNIT_KEY, "left_semi")
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.sum("_n").cast("bigint").alias("count"))
    return top_k(counts, "count", "VEH_MAKE_ID", k)


TOP_SPEEDING_MAKES_SQL = """
WITH colours AS (
  SELECT VEH_COLOR_ID FROM crash_units GROUP BY 1
  ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10),
states AS (
  SELECT VEH_LIC_STATE_ID FROM crash_units GROUP BY 1
  ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25)
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM crash_charges c
JOIN crash_endorsements e ON c.CRASH_ID = e.CRASH_ID
JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND e.DRVR_LIC_ENDORS_ID NOT IN ('UNKNOWN', 'UNLICENSED', 'NONE')
  AND u.VEH_MAKE_ID <> 'NA'
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, VEH_MAKE_ID ASC LIMIT 5
"""

TOP_SPEEDING_MAKES_ASKED_SQL = """
WITH colours AS (
  SELECT VEH_COLOR_ID FROM crash_units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10),
states AS (
  SELECT u.VEH_LIC_STATE_ID FROM crash_charges c
  JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_LIC_STATE_ID IS NOT NULL AND u.VEH_LIC_STATE_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC LIMIT 25)
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM crash_units u
WHERE u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
  AND EXISTS (SELECT 1 FROM crash_charges c WHERE c.CRASH_ID = u.CRASH_ID
              AND c.UNIT_NBR = u.UNIT_NBR AND contains(c.CHARGE, 'SPEED'))
  AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID
              AND p.UNIT_NBR = u.UNIT_NBR
              AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
GROUP BY u.VEH_MAKE_ID
ORDER BY count DESC, VEH_MAKE_ID ASC LIMIT 5
"""


# ---------------------------------------------------------------- loaders

def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def male_fatality_count_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return male_fatality_count(_t(spark, tables_dir, PERSONS))


def male_fatality_crashes_asked_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return male_fatality_crashes_asked(_t(spark, tables_dir, PERSONS))


def motorcycle_unit_count_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return motorcycle_unit_count(_t(spark, tables_dir, UNITS))


def top_female_licence_state_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_female_licence_state(_t(spark, tables_dir, PERSONS))


def top_female_licence_state_asked_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_female_licence_state_asked(_t(spark, tables_dir, PERSONS))


def casualty_make_band_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casualty_make_band(_t(spark, tables_dir, UNITS))


def casualty_make_band_asked_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casualty_make_band_asked(_t(spark, tables_dir, UNITS))


def ethnicity_by_body_style_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ethnicity_by_body_style(_t(spark, tables_dir, UNITS), _t(spark, tables_dir, PERSONS))


def top_ethnicity_per_body_style_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_ethnicity_per_body_style(_t(spark, tables_dir, UNITS), _t(spark, tables_dir, PERSONS))


def top_alcohol_zips_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_alcohol_zips(_t(spark, tables_dir, UNITS), _t(spark, tables_dir, PERSONS))


def top_alcohol_zips_asked_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_alcohol_zips_asked(_t(spark, tables_dir, UNITS), _t(spark, tables_dir, PERSONS))


def insured_undamaged_crash_count_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insured_undamaged_crash_count(_t(spark, tables_dir, DAMAGES), _t(spark, tables_dir, UNITS))


def severe_insured_undamaged_crashes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severe_insured_undamaged_crashes(_t(spark, tables_dir, DAMAGES), _t(spark, tables_dir, UNITS))


def top_speeding_makes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_speeding_makes(_t(spark, tables_dir, CHARGES), _t(spark, tables_dir, ENDORSEMENTS),
                              _t(spark, tables_dir, UNITS))


def top_speeding_makes_asked_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_speeding_makes_asked(_t(spark, tables_dir, UNITS), _t(spark, tables_dir, CHARGES),
                                    _t(spark, tables_dir, PERSONS))
