"""Corpus views over the raw post feeds.

The feeds redeliver posts (same ``post_id``, later ``received_at``) and repeat rows. Every job works on
the *current* row of a post: the latest ``received_at``, ties to the smallest text with null first, then
the other columns in table order. That is one hash aggregation with ``min`` of a struct, so it combines
map-side and never sorts a whole partition; a post's redeliveries are few, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.sources.tables import read_table

VALID_LABELS = (0, 1, 2)


def current_rows(df: DataFrame, key: str = "post_id", received_at: str = "received_at", text: str = "text") -> DataFrame:
    """One row per ``key``: the row with the latest ``received_at``, ties to the smallest text (null first).

    Rows equal in both are ordered by their remaining columns in table order, nulls first, so the winner
    never depends on input order. The winner is one ``min`` of a struct per key, which aggregates
    partially on the map side.
    """
    rest = [c for c in df.columns if c not in (key, received_at, text)]
    order = F.struct((-F.unix_micros(F.col(received_at))).alias("_age"), F.col(text).alias(text),
                     *[F.col(c).alias(c) for c in rest], F.col(received_at).alias(received_at))
    out = df.groupBy(key).agg(F.min(order).alias("_w"))
    return out.select(key, *[F.col(f"_w.{c}").alias(c) for c in df.columns if c != key])


def valid_label(col: str = "label") -> Column:
    return F.col(col).isin(*VALID_LABELS)


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every labelled post, valid or not."""
    return current_rows(read_table(spark, data_dir, "market_posts"))


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus: current rows with non-null text and a label in 0..2."""
    posts = current_posts(spark, data_dir)
    return posts.filter(F.col("text").isNotNull() & valid_label())


def corpus_from(posts: DataFrame) -> DataFrame:
    return current_rows(posts).filter(F.col("text").isNotNull() & valid_label())


def unlabelled_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every post to classify, null text kept."""
    return current_rows(read_table(spark, data_dir, "unlabelled_posts"))


def scoring_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct unlabelled post, null text scored as empty text."""
    return unlabelled_current(spark, data_dir).withColumn("text", F.coalesce(F.col("text"), F.lit("")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()
