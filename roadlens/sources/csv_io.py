"""CSV source and sink for delivered extracts and analysis results.

``read_csv`` is the generic reader: header names, inferred types and silent
removal of records that do not parse.  ``read_crash_csv`` reads the known
crash extracts as text and casts typed columns by name, because inference
turns ``04:43:00`` into a timestamp and drops leading zeros from zip codes,
and an explicit reader schema would bind by position rather than by header.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Typed columns of the crash extracts; every other column stays a string.
# Sentinel strings such as NA stay values: a cast that fails yields NULL.
BIGINT_COLUMNS = ("CRASH_ID", "SUBMISSION_ID", "LINE_NBR")
INT_COLUMNS = (
    "UNIT_NBR", "PRSN_NBR", "PRSN_AGE", "VEH_MOD_YEAR", "RPT_VERSION",
    "SPEED_LIMIT", "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT",
    "NON_INJRY_CNT", "UNKN_INJRY_CNT", "TOT_INJRY_CNT", "DEATH_CNT",
)
DOUBLE_COLUMNS = ("LATITUDE", "LONGITUDE")
TIMESTAMP_COLUMNS = ("CRASH_TS", "RECEIVED_TS")


def _reader(spark: SparkSession, infer: bool):
    return (spark.read.format("csv")
            .option("header", "true")
            .option("inferSchema", "true" if infer else "false")
            .option("mode", "DROPMALFORMED")
            # Without this, which records count as malformed depends on the
            # columns a query reads; with it, every column is parsed.
            .option("columnPruning", "false")
            .option("multiLine", "false"))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated, quoted text with a header, inferring types.

    Records with too few or too many fields are dropped whatever columns a
    query later reads.
    """
    return _reader(spark, infer=True).load(path)


def read_crash_csv(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read one crash extract from CSV, keeping text and typing known columns."""
    raw = _reader(spark, infer=False).load(path)
    casts = {}
    for name in raw.columns:
        if name in BIGINT_COLUMNS:
            casts[name] = F.col(name).try_cast("bigint")
        elif name in INT_COLUMNS:
            casts[name] = F.col(name).try_cast("int")
        elif name in DOUBLE_COLUMNS:
            casts[name] = F.col(name).try_cast("double")
        elif name in TIMESTAMP_COLUMNS:
            casts[name] = F.col(name).try_cast("timestamp_ntz")
    return raw.withColumns(casts) if casts else raw


# Empty file that marks a folder as holding results written by replace_csv.
RESULT_MARKER = "_roadlens_result"


def _file_system(spark: SparkSession, folder: str):
    """The Hadoop path class, ``folder`` as such a path, and its file system."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = path_class(folder)
    return path_class, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_replaceable(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` is new, empty or holds a result written by :func:`replace_csv`."""
    path_class, path, files = _file_system(spark, folder)
    return not files.exists(path) or files.exists(path_class(path, RESULT_MARKER)) or len(files.listStatus(path)) == 0


def _move(files, path_class, source, target, marker_last: bool) -> None:
    """Move the part files and ``_SUCCESS`` of a result, the latter first or last."""
    names = sorted(status.getPath().getName() for status in files.listStatus(source))
    result = [name for name in names if name == "_SUCCESS" or not name.startswith(("_", "."))]
    if result:
        files.mkdirs(target)
    for name in reversed(result) if marker_last else result:
        if not files.rename(path_class(source, name), path_class(target, name)):
            raise OSError(f"cannot move {name} from {source} to {target}")


def replace_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as the result in ``folder``, in place of an earlier one.

    A plain read of ``folder`` then gives the new rows only.  The new result is
    written whole below the folder before the earlier one is touched, so ``df``
    may read from it and a failed job leaves it as it was.  Nothing is deleted:
    earlier part files go to ``_earlier`` inside the folder, which readers skip.
    While files move, ``_SUCCESS`` is missing.  A folder holding anything but
    results of this function is refused.
    """
    spark = df.sparkSession
    if not is_replaceable(spark, folder):
        raise FileExistsError(f"{folder} holds files that are not a result of this job")
    path_class, path, files = _file_system(spark, folder)
    run = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    incoming, earlier = path_class(path, f"_incoming-{run}"), path_class(path, f"_earlier/{run}")
    files.mkdirs(path)
    files.createNewFile(path_class(path, RESULT_MARKER))
    write_csv(df, incoming.toString())
    _move(files, path_class, path, earlier, marker_last=False)
    _move(files, path_class, incoming, path, marker_last=True)
    files.delete(incoming, False)   # made above and empty by now


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """A written result as text columns, line breaks inside values included."""
    return spark.read.option("header", "true").option("multiLine", "true").csv(folder)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as CSV part files, each with a header.

    The folder must not exist yet: a sink never deletes what is already at a
    path it is given, so results from an earlier run are kept and the write
    fails instead.  Text is written as is: no trimming of surrounding
    spaces, and the empty string is quoted so it reads back distinct from
    NULL.  An empty result still writes a header-only part file.
    """
    (df.write.mode("errorifexists")
       .option("header", "true")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
