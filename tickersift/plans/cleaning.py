"""Cleaning jobs: each applies one step (or the whole chain) to the current row of every post.

Each job is one narrow projection over the deduplicated posts: the only shuffle is the ``post_id``
aggregation that picks the current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.functions import text as tx
from tickersift.functions.chain import DEFAULT_STEPS, clean_text
from tickersift.session import cut_lineage
from tickersift.sources.posts import current_posts, current_rows
from tickersift.sources.tables import read_table
from tickersift.sources.word_resources import read_word_resources, stop_list_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_posts(spark, data_dir).select("post_id", "text")


def lower_case_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.lower_case("text").alias("text_lower"))


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.strip_markup("text").alias("text_clean"))


def remove_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.remove_urls("text").alias("text_clean"))


def remove_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.remove_mentions("text").alias("text_clean"))


def strip_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "post_id", tx.strip_hashtags("text", True).alias("text_kept"),
        tx.strip_hashtags("text", False).alias("text_dropped"))


def replace_prices_and_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "post_id", tx.replace_prices_and_numbers("text", True).alias("text_keep_prices"),
        tx.replace_prices_and_numbers("text", False).alias("text_no_prices"))


def mark_money_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.mark_money_amounts("text").alias("text_clean"))


def remove_emojis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.remove_emojis("text").alias("text_clean"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    res = read_word_resources(spark, data_dir)
    return _posts(spark, data_dir).select(
        "post_id", tx.expand_contractions("text", res.contractions).alias("text_clean"))


def fold_to_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.fold_to_ascii("text").alias("text_clean"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "post_id", tx.tokenize("text").alias("tokens"), tx.whitespace_tokens("text").alias("whitespace_tokens"))


def strip_punctuation_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.strip_punctuation_tokens("text").alias("text_clean"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    res = read_word_resources(spark, data_dir)
    return _posts(spark, data_dir).select(
        "post_id", tx.remove_stop_words("text", res.stop_words).alias("text_clean"))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    res = read_word_resources(spark, data_dir)
    return _posts(spark, data_dir).select(
        "post_id", tx.lemmatize("text", res.lexicon, res.lemma_exceptions).alias("text_clean"))


def stem_tokens(spark: SparkSession, data_dir: str, min_stem: int = 2) -> DataFrame:
    res = read_word_resources(spark, data_dir)
    return _posts(spark, data_dir).select(
        "post_id", tx.stem("text", res.stem_suffixes, min_stem).alias("text_clean"))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select("post_id", tx.collapse_whitespace("text").alias("text_clean"))


def clean_posts_default(spark: SparkSession, data_dir: str, steps=DEFAULT_STEPS) -> DataFrame:
    res = read_word_resources(spark, data_dir)
    return _posts(spark, data_dir).select("post_id", clean_text("text", res, steps).alias("text_clean"))


def letters_only_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    res = read_word_resources(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "review_text").dropDuplicates(["review_id"])
    return reviews.select("review_id", tx.letters_only_clean("review_text", res.stop_words).alias("text_clean"))


def letters_only_roots(spark: SparkSession, data_dir: str, min_stem: int = 2) -> DataFrame:
    """The words of the letters-only cleaner as lemmas, as stems, and as the stems of their lemmas.

    Each distinct word is reduced once and joined back, so a word of many reviews costs no more than a rare one.
    """
    res = read_word_resources(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "review_text").dropDuplicates(["review_id"])
    words = cut_lineage(reviews.select("review_id", tx.letters_only_words("review_text", res.stop_words).alias("words")))
    placed = words.select("review_id", F.posexplode("words").alias("at", "word"))
    lemma = tx.lemma_of(F.col("word"), res.lexicon, res.lemma_exceptions)
    roots = (placed.select("word").distinct().select("word", lemma.alias("lemma"))
             .select("word", "lemma", tx.stem_of(F.col("word"), res.stem_suffixes, min_stem).alias("stem"),
                     tx.stem_of(F.col("lemma"), res.stem_suffixes, min_stem).alias("lemma_stem")))
    ordered = F.array_sort(F.collect_list(F.struct("at", "lemma", "stem", "lemma_stem")))
    reduced = placed.join(roots, "word").groupBy("review_id").agg(ordered.alias("r"))
    empty = F.when(F.col("words").isNotNull(), "")
    return words.join(reduced, "review_id", "left").select("review_id", *(
        F.coalesce(F.array_join(f"r.{one}", " "), empty).alias(many) for one, many in
        (("lemma", "lemmas"), ("stem", "stems"), ("lemma_stem", "lemma_stems"))))


def build_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_list_table(read_table(spark, data_dir, "word_lists"))
