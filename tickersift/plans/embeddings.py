"""Word-vector and encoder jobs: the clean vector lookup, document vectors, subword fallback, context
pairs, pair similarities, odd-word-out, pooled encoder states, combined blocks, principal coordinates and
Gaussian naive Bayes parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.functions.chain import clean_text
from tickersift.operators import vectors as vx
from tickersift.session import cut_lineage
from tickersift.sources.posts import labelled_corpus
from tickersift.sources.tables import read_table
from tickersift.sources.word_resources import read_word_resources

CONTEXT_OFFSETS = (-2, -1, 1, 2)


def space_tokens(col) -> F.Column:
    """Cleaned text split on single spaces, without the empty piece of an empty text."""
    return F.filter(F.split(F.col(col) if isinstance(col, str) else col, " "), lambda t: t != "")


def cleaned_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, label, tokens) of every corpus post after the default cleaning."""
    res = read_word_resources(spark, data_dir)
    corpus = labelled_corpus(spark, data_dir).select("post_id", "label", "text")
    return corpus.select("post_id", "label", space_tokens(clean_text("text", res)).alias("tokens"))


def clean_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    return vx.clean_word_vectors(read_table(spark, data_dir, "word_vectors"))


def word_vectors_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_vectors(spark, data_dir)[0]


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, dim = clean_vectors(spark, data_dir)
    return vx.mean_vectors(cleaned_corpus(spark, data_dir), "post_id", "tokens", vectors, dim)


def unknown_corpus_words(spark: SparkSession, data_dir: str, vectors: DataFrame,
                         corpus: DataFrame | None = None) -> DataFrame:
    corpus = cleaned_corpus(spark, data_dir) if corpus is None else corpus
    tokens = corpus.select(F.explode("tokens").alias("word")).distinct()
    return tokens.join(vectors.select("word"), "word", "left_anti")


def subword_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, _ = clean_vectors(spark, data_dir)
    return vx.subword_vectors(unknown_corpus_words(spark, data_dir, vectors), vectors)


def weighted_document_vectors(spark: SparkSession, data_dir: str, fallback_weight: float = 0.8) -> DataFrame:
    vectors, dim = clean_vectors(spark, data_dir)
    # The cleaned corpus feeds both the unknown words and the document vectors; clean it once.
    corpus = cut_lineage(cleaned_corpus(spark, data_dir))
    fallback = vx.subword_vectors(unknown_corpus_words(spark, data_dir, vectors, corpus), vectors)
    return vx.weighted_document_vectors(corpus, "post_id", "tokens", vectors, fallback, dim, fallback_weight)


def context_pairs(spark: SparkSession, data_dir: str, offsets=CONTEXT_OFFSETS) -> DataFrame:
    """Every (centre, context) pair within the window inside one post; a narrow projection, no shuffle."""
    posts = cleaned_corpus(spark, data_dir)
    at = posts.select("post_id", "tokens", F.posexplode("tokens").alias("position", "centre"))
    offs = F.array(*[F.lit(o) for o in offsets])
    pairs = at.select("post_id", "tokens", "position", "centre", F.explode(offs).alias("offset"))
    target = F.col("position") + F.col("offset")
    inside = (target >= 0) & (target < F.size("tokens"))
    return pairs.filter(inside).select(
        "post_id", F.col("position").cast("int").alias("position"), F.col("offset").cast("int").alias("offset"),
        "centre", F.element_at("tokens", target + 1).alias("context"))


def word_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct adjacent known-word pairs of the cleaned corpus with cosine and Euclidean distance."""
    vectors, _ = clean_vectors(spark, data_dir)
    posts = cleaned_corpus(spark, data_dir)
    pairs = posts.select(F.explode(F.arrays_zip(F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))),
                                                F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0))))
                                   ).alias("p"))
    pairs = pairs.select(F.col("p.0").alias("word_a"), F.col("p.1").alias("word_b")).filter(
        F.col("word_a") != F.col("word_b")).distinct()
    lookup = vx.checked_broadcast(vectors.select("word", "vector"))
    a = lookup.select(F.col("word").alias("word_a"), F.col("vector").alias("va"))
    b = lookup.select(F.col("word").alias("word_b"), F.col("vector").alias("vb"))
    return pairs.join(a, "word_a").join(b, "word_b").select(
        "word_a", "word_b", vx.cosine("va", "vb").alias("cosine"), vx.euclidean("va", "vb").alias("euclidean"))


def odd_word_out(spark: SparkSession, data_dir: str, decimals: int = 9) -> DataFrame:
    """Per post, the known word with the lowest cosine to the mean of the post's unit word vectors."""
    vectors, dim = clean_vectors(spark, data_dir)
    # Cleaning costs most, and the words are read twice: for the mean, then to compare each word with it.
    posts = cut_lineage(cleaned_corpus(spark, data_dir).select("post_id", F.array_distinct("tokens").alias("words")))
    known = vx.checked_broadcast(vectors.select("word", vx.unit("vector").alias("u")))
    found = posts.select("post_id", F.explode("words").alias("word")).join(known, "word")
    means = vx.weighted_mean(found, ["post_id"], "u", out="m", dim=dim).filter(F.col("weight_sum") >= 2)
    each = posts.join(means.select("post_id", vx.unit("m").alias("m")), "post_id").select("post_id", "m", F.explode("words").alias("word"))
    scored = each.join(known, "word").select("post_id", "word", F.round(vx.dot("u", "m"), decimals).alias("cosine"))
    best = scored.groupBy("post_id").agg(F.min(F.struct("cosine", "word")).alias("b"))
    return best.select("post_id", F.col("b.word").alias("word"), F.col("b.cosine").alias("cosine"))


def pooled_encoder_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return vx.pooled_states(read_table(spark, data_dir, "encoder_states"))


def combined_features(spark: SparkSession, data_dir: str, weights: list[float] | None = (0.6, 0.4)) -> DataFrame:
    pooled = pooled_encoder_states(spark, data_dir)
    return vx.combine_blocks(pooled, ["mean_vec", "max_vec"], None if weights is None else list(weights))


def pca_coordinates(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return vx.principal_coordinates(pooled_encoder_states(spark, data_dir), "mean_vec", k)


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, dim = clean_vectors(spark, data_dir)
    corpus = cleaned_corpus(spark, data_dir)
    feats = vx.mean_vectors(corpus, "post_id", "tokens", vectors, dim)
    rows = feats.join(corpus.select("post_id", "label"), "post_id")
    return vx.gaussian_nb_parameters(rows)
