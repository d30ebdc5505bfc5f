"""Corpus profiles: lengths, histograms, box statistics, pattern counts and term frequencies.

All are aggregations with map-side partial aggregation. Exact quantiles use ``percentile``, which keeps
one counter per distinct value (lengths have few), so a hot value costs nothing extra. Per-group
statistics are joined back on the group key as tiny tables (one row per measure or class).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickersift.functions import text as tx
from tickersift.operators.ranking import top_k_per_group


def char_length(col) -> Column:
    return F.length(tx._c(col))


def word_count(col) -> Column:
    # The text may be a long expression, so it is named once; a null has a null count.
    return F.array_size(tx.whitespace_tokens(col))


def lab_word_count(col) -> Column:
    c = tx._c(col)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.size(F.split(c, " ")))


def unpivot_measures(df: DataFrame, id_cols: list[str], measures: dict[str, Column],
                     name: str = "measure", value: str = "x") -> DataFrame:
    """Long form: one row per input row and measure."""
    arr = F.array(*[F.struct(F.lit(k).alias(name), v.cast("double").alias(value)) for k, v in measures.items()])
    return df.select(*id_cols, F.inline(arr))


def length_measures(corpus: DataFrame, id_cols=("post_id",)) -> DataFrame:
    return unpivot_measures(corpus, list(id_cols),
                            {"characters": char_length("text"), "words": word_count("text")})


def summary_stats(long: DataFrame, group_cols: list[str], value: str = "x") -> DataFrame:
    x = F.col(value)
    return long.groupBy(*group_cols).agg(
        F.avg(x).alias("mean"), F.percentile(x, 0.5).alias("median"), F.stddev_samp(x).alias("std"),
        F.min(x).cast("double").alias("min"), F.max(x).cast("double").alias("max"))


def equal_width_histogram(long: DataFrame, bins_per_measure: dict[str, int], measure: str = "measure",
                          value: str = "x") -> DataFrame:
    """Every bin of each measure, empty ones included; the last bin is closed; lo == hi puts all in bin 1."""
    spark = long.sparkSession
    nb = spark.createDataFrame([(k, int(v)) for k, v in bins_per_measure.items()], f"{measure} string, bins int")
    bounds = long.groupBy(measure).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    bounds = bounds.join(F.broadcast(nb), measure).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins"))
    x = F.col(value)
    near = F.floor((x - F.col("lo")) / F.col("w")).cast("int") + 1
    # Division may round to the wrong side of an edge; the bounds that the result shows decide.
    exact = (near + (x >= F.col("lo") + near * F.col("w")).cast("int")
             - (x < F.col("lo") + (near - 1) * F.col("w")).cast("int"))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(exact, F.col("bins"))))
    counts = (long.join(F.broadcast(bounds.select(measure, "lo", "hi", "w", "bins")), measure)
              .select(measure, b.alias("bin")).groupBy(measure, "bin").agg(F.count(F.lit(1)).alias("posts")))
    grid = bounds.select(measure, "lo", "w", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return (grid.join(counts, [measure, "bin"], "left")
            .select(measure, F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).cast("double").alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).cast("double").alias("upper"),
                    F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts")))


def box_statistics(df: DataFrame, group_col: str, value: str = "x") -> DataFrame:
    x = F.col(value)
    stats = df.groupBy(group_col).agg(
        F.percentile(x, 0.25).alias("q1"), F.percentile(x, 0.5).alias("median"),
        F.percentile(x, 0.75).alias("q3"), F.avg(x).alias("mean"))
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumn("low", F.col("q1") - 1.5 * iqr).withColumn("high", F.col("q3") + 1.5 * iqr)
    out = (df.join(F.broadcast(stats.select(group_col, "low", "high")), group_col)
           .groupBy(group_col).agg(F.count_if((x < F.col("low")) | (x > F.col("high"))).alias("outliers")))
    return stats.join(out, group_col, "left").select(
        group_col, "q1", "median", "q3", "mean", "low", "high",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))


def word_counts(df: DataFrame, words: Column, group_cols=()) -> DataFrame:
    """(group..., word, count) over exploded words."""
    return (df.select(*group_cols, F.explode(words).alias("word"))
            .groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, group_cols, k: int) -> DataFrame:
    return top_k_per_group(counts, list(group_cols), [F.desc("count"), F.asc("word")], k)
