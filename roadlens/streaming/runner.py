"""Starting streaming queries.

A stateful streaming query fixes its number of state partitions when it
first runs (the value is kept in its checkpoint), taken from
``spark.sql.shuffle.partitions``.  ``state_partitions`` sets that number for
the query being started only: the session value is restored once the query
has started, because a running query works on its own copy of the session.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CATCH_UP = {"availableNow": True}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_query(writer: DataStreamWriter, spark, checkpoint: str, name: str,
                trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint, a name and a trigger (default: catch up, then stop)."""
    writer = (writer.option("checkpointLocation", checkpoint).queryName(name)
                    .trigger(**(trigger or CATCH_UP)))
    if state_partitions is None:
        return writer.start()
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
