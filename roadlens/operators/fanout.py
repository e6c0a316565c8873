"""Counting many-to-many join results without materialising them.

Several analyses pair every row of one table with every row of another that
shares a crash, then count the pairs per group.  A crash with many units and
persons would make that product explode (and one crash may be huge), so the
operators here count each side per join key first and multiply the counts:
the shuffled data is one row per key and group, whatever the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.joins import join_growing


def _list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def counted(df: DataFrame, keys: str | Sequence[str], alias: str,
            groups: str | Sequence[str] = ()) -> DataFrame:
    """Rows per join key (and optional group columns) as column ``alias``."""
    return df.groupBy(*_list(keys), *_list(groups)).agg(F.count(F.lit(1)).alias(alias))


def product_count(sides: Sequence[DataFrame], keys: str | Sequence[str],
                  group: str | Sequence[str], alias: str) -> DataFrame:
    """Number of combinations of one row from each side per ``group``.

    Each side must already be counted with :func:`counted` (its count column
    named ``_c0``, ``_c1``, ...); rows are joined on ``keys`` and the counts
    multiplied, giving exactly the row count of the full inner join.
    """
    keys = _list(keys)
    joined = sides[0]
    for side in sides[1:]:
        joined = join_growing(joined, side, keys)
    count_cols = [c for c in joined.columns if c.startswith("_c")]
    product = F.lit(1).cast("bigint")
    for c in count_cols:
        product = product * F.col(c)
    return joined.groupBy(*_list(group)).agg(F.sum(product).cast("bigint").alias(alias))
