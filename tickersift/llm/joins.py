"""A join whose common keys meet in several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key are dealt to this many tasks.
PARTS = 16


def join_spread(rows: DataFrame, found: DataFrame, keys: list[str], by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with the smaller ``found`` on ``keys``, where a few keys may hold a large share of ``rows``.

    ``by`` is a column of ``rows`` whose values differ within a key. ``found`` is repeated for each part, so it
    should hold only what has a match worth telling.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    repeated = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")
