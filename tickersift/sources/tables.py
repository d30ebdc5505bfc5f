"""Explicit schemas and readers for the input tables.

Every table is read with its declared schema, so a changed or widened file fails loudly instead of
being inferred differently, and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
])

UNLABELLED_SCHEMA = T.StructType([f for f in POSTS_SCHEMA.fields if f.name != "label"])

MEMBER_OUTPUTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("member", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
    T.StructField("predicted", T.IntegerType()),
])

ENCODER_STATES_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("states", T.ArrayType(T.ArrayType(T.FloatType()))),
    T.StructField("attention_mask", T.ArrayType(T.IntegerType())),
])

POST_ENCODINGS_SCHEMA = T.StructType([f for f in ENCODER_STATES_SCHEMA.fields if f.name != "attention_mask"])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("review_text", T.StringType()),
])

SENTIMENT_POSTS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("tweet_date", T.StringType()),
    T.StructField("original_tweet", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

WORD_VECTORS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("corpus_count", T.LongType()),
])

WORD_LISTS_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("entry", T.StringType()),
    T.StructField("replacement", T.StringType()),
])

CLASS_NAMES_SCHEMA = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

ENSEMBLE_MEMBERS_SCHEMA = T.StructType([
    T.StructField("member", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("model", T.StringType()),
])

SCHEMAS = {
    "market_posts": POSTS_SCHEMA,
    "unlabelled_posts": UNLABELLED_SCHEMA,
    "member_outputs": MEMBER_OUTPUTS_SCHEMA,
    "encoder_states": ENCODER_STATES_SCHEMA,
    "post_encodings": POST_ENCODINGS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "sentiment_posts": SENTIMENT_POSTS_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "word_lists": WORD_LISTS_SCHEMA,
    "class_names": CLASS_NAMES_SCHEMA,
    "ensemble_members": ENSEMBLE_MEMBERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
