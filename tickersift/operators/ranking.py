"""Top-k and exact ranking without a single-partition window.

``top_k_per_group`` is a ``row_number`` window with a limit; Spark inserts a partial group limit before
the shuffle (``WindowGroupLimit``), so each map task forwards at most k rows per group.

``exact_rank`` numbers rows 0..n-1 in a global order, optionally restarting per group, for tables
of any size: range-partition on the sort key, sort within partitions, take each partition's size,
turn the sizes into offsets (one small row per partition) and add the position inside the partition.
No step puts the whole table, or a whole group, in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickersift.session import cut_lineage

_POS_MASK = (1 << 33) - 1


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def exact_rank(df: DataFrame, order_cols: list[Column], group_cols: tuple[str, ...] = (),
               rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``rank_col``: position in (``group_cols``, ``order_cols``) order, restarting per group."""
    spark = df.sparkSession
    n_parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order_cols)
    ordered = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    with_part = ordered.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK)))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off")).fillna(0, ["_off"])
    ranked = with_part.join(F.broadcast(offsets), "_part").withColumn("_g", F.col("_off") + F.col("_pos"))
    if group_cols:
        starts = ranked.groupBy(*group_cols).agg(F.min("_g").alias("_start"))
        ranked = ranked.join(starts, list(group_cols), "left").withColumn(rank_col, F.col("_g") - F.col("_start"))
    else:
        ranked = ranked.withColumn(rank_col, F.col("_g"))
    return ranked.drop("_mid", "_part", "_pos", "_off", "_g", "_start")
