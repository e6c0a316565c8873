"""Parsing delivered charge CSV files from their raw lines.

Charge files arrive as text lines (file name, line number, text, arrival
time).  Parsing is done with built-in regular-expression functions, so it runs
inside generated code on the executors, one line at a time, with no Python
worker.  A line is well-formed when the whole line is exactly five fields:

* a quoted field starts with a double quote and runs to its closing quote,
  with ``""`` standing for one quote;
* an unquoted field holds no comma and does not begin with a quote;
* the quotes of the whole line balance;
* the first three fields, after trimming spaces, are decimal integers that
  fit CRASH_ID (64 bits), UNIT_NBR and PRSN_NBR (32 bits).

Line 1 of each file is a header and is skipped, as are empty lines.  Every
other line lands either in the charges output or in the quarantine output
with a reason, never silently dropped.  A file delivered twice yields each
of its lines once: per (file, line number) the earliest delivery wins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import CHARGE_LINES, read_table

# One CSV field, in Java regex syntax.  Possessive quantifiers keep the
# matcher from backtracking (and from deep recursion on long narratives).
FIELD = r'("(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?)'
LINE_PATTERN = "^" + ",".join([FIELD] * 5) + "$"
INTEGER = r"^[+-]?[0-9]+$"

CHARGE_COLUMNS = ("FILE_NAME", "LINE_NBR", "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR")
QUARANTINE_COLUMNS = ("FILE_NAME", "LINE_NBR", "LINE", "RECEIVED_TS", "reason")


def _field_text(n: int) -> Column:
    raw = F.regexp_extract(F.col("LINE"), LINE_PATTERN, n)
    text = F.when(raw.startswith('"'),
                  F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')).otherwise(raw)
    return F.when(text != "", text)


def latest_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line number): the earliest delivery's text."""
    first = lines.groupBy("FILE_NAME", "LINE_NBR").agg(F.min(F.struct("RECEIVED_TS", "LINE")).alias("_d"))
    return first.select("FILE_NAME", "LINE_NBR", F.col("_d.LINE").alias("LINE"),
                        F.col("_d.RECEIVED_TS").alias("RECEIVED_TS"))


def classify_lines(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Every data line with its parsed fields and a ``reason`` (NULL when well-formed)."""
    data = latest_lines(lines) if deduplicate else lines
    data = data.where((F.col("LINE_NBR") != 1) & (F.col("LINE") != ""))
    shaped = F.col("LINE").rlike(LINE_PATTERN) & (F.regexp_count("LINE", F.lit('"')) % 2 == 0)
    fields = {f"_f{i}": _field_text(i) for i in range(1, 6)}
    parsed = data.withColumn("_shaped", shaped).withColumns(
        {k: F.when(F.col("_shaped"), v) for k, v in fields.items()})
    ids = {}
    for i, (name, kind) in enumerate((("CRASH_ID", "bigint"), ("UNIT_NBR", "int"), ("PRSN_NBR", "int")), start=1):
        t = F.trim(F.col(f"_f{i}"))
        ids[name] = F.when(t.rlike(INTEGER), t.try_cast(kind))
    parsed = parsed.withColumns(ids)
    reason = (F.when(~F.col("_shaped"), F.lit("not five well-quoted fields"))
               .when(F.col("CRASH_ID").isNull(), F.lit("CRASH_ID is not a 64-bit integer"))
               .when(F.col("UNIT_NBR").isNull(), F.lit("UNIT_NBR is not a 32-bit integer"))
               .when(F.col("PRSN_NBR").isNull(), F.lit("PRSN_NBR is not a 32-bit integer")))
    return parsed.select("FILE_NAME", "LINE_NBR", "LINE", "RECEIVED_TS", "CRASH_ID", "UNIT_NBR", "PRSN_NBR",
                         F.col("_f4").alias("CHARGE"), F.col("_f5").alias("CITATION_NBR"),
                         reason.alias("reason"))


def parsed_charges(classified: DataFrame) -> DataFrame:
    """Well-formed lines as typed charge rows."""
    return classified.where(F.col("reason").isNull()).select(*CHARGE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Malformed lines with file, line number, text, arrival and reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def charge_file_parse(lines: DataFrame) -> DataFrame:
    """Typed charge rows from raw delivered lines (malformed lines excluded)."""
    return parsed_charges(classify_lines(lines))


def write_parsed_charges(lines: DataFrame, charges_path: str, quarantine_path: str,
                         mode: str = "errorifexists") -> dict[str, int]:
    """Parse once, write charges and quarantine tables, return their row counts.

    By default both tables must be new folders; ``mode="append"`` adds to
    existing ones.  Nothing already at either path is deleted.
    """
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed_charges(classified).write.mode(mode).parquet(charges_path)
        quarantined_lines(classified).write.mode(mode).parquet(quarantine_path)
        counts = classified.agg(F.count_if(F.col("reason").isNull()).alias("charges"),
                                F.count_if(F.col("reason").isNotNull()).alias("quarantined")).first()
        return {"charges": counts.charges, "quarantined": counts.quarantined}
    finally:
        classified.unpersist()


CHARGE_FILE_PARSE_SQL = r"""
WITH d AS (
  SELECT FILE_NAME, LINE_NBR, arg_min(LINE, RECEIVED_TS) AS LINE FROM charge_lines GROUP BY 1, 2),
m AS (
  SELECT FILE_NAME, LINE_NBR,
         regexp_extract(LINE, '^("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?)$',
                        ['a', 'b', 'c', 'd', 'e']) AS f
  FROM d
  WHERE LINE_NBR <> 1 AND LINE <> '' AND (length(LINE) - length(replace(LINE, '"', ''))) % 2 = 0
    AND regexp_full_match(LINE, '("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?),("(?:[^"]|"")*"|(?:[^,"][^,]*)?)')),
u AS (
  SELECT FILE_NAME, LINE_NBR,
    list_transform([f.a, f.b, f.c, f.d, f.e],
      lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v
  FROM m)
SELECT FILE_NAME, LINE_NBR,
       TRY_CAST(trim(v[1]) AS BIGINT) AS CRASH_ID, TRY_CAST(trim(v[2]) AS INTEGER) AS UNIT_NBR,
       TRY_CAST(trim(v[3]) AS INTEGER) AS PRSN_NBR, v[4] AS CHARGE, v[5] AS CITATION_NBR
FROM u
WHERE regexp_full_match(trim(v[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(v[2]), '[+-]?[0-9]+')
  AND regexp_full_match(trim(v[3]), '[+-]?[0-9]+')
  AND TRY_CAST(trim(v[1]) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(v[2]) AS INTEGER) IS NOT NULL
  AND TRY_CAST(trim(v[3]) AS INTEGER) IS NOT NULL
"""


def charge_file_parse_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charge_file_parse(read_table(spark, tables_dir, CHARGE_LINES))
