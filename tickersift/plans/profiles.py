"""Profiling jobs over the labelled corpus, the reviews and the lab sentiment posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickersift.functions import text as tx
from tickersift.functions.chain import IMPACT_STEPS, clean_text, single_step
from tickersift.operators import profile as pf
from tickersift.operators.ranking import exact_rank
from tickersift.sources.posts import current_posts, labelled_corpus
from tickersift.sources.tables import read_table
from tickersift.sources.word_resources import read_word_resources

POSITIVE_SENTIMENTS = ("positive", "extremely positive")


def _global_top(counts: DataFrame, k: int) -> DataFrame:
    """Top k overall; the window runs over the k surviving rows only."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))))


def recode_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "score").dropDuplicates(["review_id"])
    positive = F.when(F.col("score").isNull(), F.lit(None)).when(F.col("score") == 5, 1).otherwise(0)
    return reviews.select("review_id", "score", positive.cast("int").alias("positive"))


def sentiment_positive(col: str = "sentiment"):
    s = F.lower(F.trim(F.col(col)))
    return F.when(F.col(col).isNull(), F.lit(None)).when(s.isin(*POSITIVE_SENTIMENTS), 1).otherwise(0).cast("int")


def recode_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "sentiment_posts")
    return posts.select("row_id", "sentiment", sentiment_positive().alias("positive"))


def label_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_table(spark, data_dir, "class_names")
    posts = current_posts(spark, data_dir).select("post_id", "label")
    return posts.join(F.broadcast(names), posts.label == names.code, "left").select(
        "post_id", "label", F.col("name").alias("label_name"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "market_posts")
    blank = F.col("text").isNotNull() & F.col("text").rlike("^(?U)" + tx.WS + "*$")
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in posts.columns] + [F.count_if(blank).alias("text_blank")]
    names = posts.columns + ["text_blank"]
    row = posts.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in names])))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = current_posts(spark, data_dir).select("post_id", "text")
    return posts.select("post_id", pf.char_length("text").cast("int").alias("characters"),
                        pf.word_count("text").cast("int").alias("words"),
                        pf.lab_word_count("text").cast("int").alias("lab_words"))


def posts_of_class(spark: SparkSession, data_dir: str, cls: int = 0, exclude: bool = False) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir)
    cond = F.col("label") != cls if exclude else F.col("label") == cls
    return corpus.filter(cond).select("post_id", "text", "label")


def review_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = (read_table(spark, data_dir, "reviews").select("review_id", "score")
               .dropDuplicates(["review_id"]).filter(F.col("score").isNotNull()))
    x = F.col("score").cast("double")
    return reviews.agg(
        F.count(F.lit(1)).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.percentile(x, 0.25).alias("p25"), F.percentile(x, 0.5).alias("p50"),
        F.percentile(x, 0.75).alias("p75"), F.max(x).alias("max"))


def class_share(labels: DataFrame, names: DataFrame, label_col: str = "label") -> DataFrame:
    """Count and percentage per class code, every named class included."""
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    out = (F.broadcast(names).join(counts, names.code == counts[label_col], "left")
           .select(F.col("code").alias("label"), "name", F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts")))
    return out.withColumn("pct", F.coalesce(F.try_divide(F.col("posts") * 100.0, total), F.lit(0.0)))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir).select("label")
    return class_share(corpus, read_table(spark, data_dir, "class_names"))


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir).select("text")
    sizes = corpus.agg(F.count(F.lit(1)).alias("posts"), F.avg(pf.char_length("text")).alias("mean_characters"),
                       F.avg(pf.word_count("text")).alias("mean_words"))
    distinct = corpus.select(F.explode(tx.whitespace_tokens("text")).alias("w")).agg(
        F.count_distinct("w").alias("distinct_words"))
    one = F.lit(1).alias("_one")
    return sizes.select("*", one).join(distinct.select("*", one), "_one").drop("_one")


def length_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    long = pf.length_measures(labelled_corpus(spark, data_dir))
    return pf.summary_stats(long, ["measure"])


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    long = pf.length_measures(labelled_corpus(spark, data_dir))
    return pf.equal_width_histogram(long, {"characters": 50, "words": 30})


def length_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir)
    return pf.box_statistics(corpus.select("label", pf.word_count("text").cast("double").alias("x")), "label")


SPECIAL_PATTERNS = {
    "hashtag": "#" + tx.WCHAR + "+",
    "mention": tx.MENTION,
    "url": tx.URL,
    "cashtag": tx.CASHTAG,
    "number": tx.NUMBER_COUNTED,
}


def special_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir).select("text")
    per = corpus.select(*[F.regexp_count("text", F.lit(p)).alias(k) for k, p in SPECIAL_PATTERNS.items()])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for k in SPECIAL_PATTERNS:
        aggs += [F.sum(k).cast("long").alias(f"{k}_m"), F.count_if(F.col(k) > 0).alias(f"{k}_w")]
    row = per.agg(*aggs)
    long = row.select("_n", F.inline(F.array(*[
        F.struct(F.lit(k).alias("pattern"), F.coalesce(F.col(f"{k}_m"), F.lit(0)).alias("matches"),
                 F.col(f"{k}_w").cast("long").alias("posts_with")) for k in SPECIAL_PATTERNS])))
    return long.select("pattern", "matches", "posts_with",
                       F.coalesce(F.try_divide(F.col("posts_with") * 100.0, F.col("_n")), F.lit(0.0)).alias("pct_posts"),
                       F.coalesce(F.try_divide(F.col("matches").cast("double"), F.col("_n")), F.lit(0.0)).alias("mean_per_post"))


def special_character_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir).select("text")
    kinds = {
        "emoji": F.regexp_count("text", F.lit(tx.EMOJI_COUNTED)),
        "html": F.regexp_count("text", F.lit(tx.OPENING_TAG)),
        "url": F.regexp_count("text", F.lit(tx.URL)),
        "mention": F.regexp_count("text", F.lit(tx.MENTION)),
        "hashtag": F.regexp_count("text", F.lit("#" + tx.WCHAR + "+")),
        "apostrophe": F.size(F.filter(tx.whitespace_tokens("text"), lambda w: w.contains("'"))),
    }
    row = corpus.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(k) for k, v in kinds.items()])
    long = row.select(F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("total")) for k in kinds])))
    total = F.sum("total").over(Window.partitionBy())
    return long.withColumn("pct", F.coalesce(F.try_divide(F.col("total") * 100.0, total), F.lit(0.0)))


def staged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with the raw text and the default-cleaned text."""
    res = read_word_resources(spark, data_dir)
    corpus = labelled_corpus(spark, data_dir)
    return corpus.select("post_id", "label", "text", clean_text("text", res).alias("clean"))


def length_change_by_cleaning(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    staged = staged_corpus(spark, data_dir) if staged is None else staged
    long = staged.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), pf.word_count("text").alias("words")),
        F.struct(F.lit("clean").alias("stage"), pf.word_count("clean").alias("words")))))
    return long.groupBy("stage", F.col("words").cast("int").alias("words")).agg(F.count(F.lit(1)).alias("posts"))


def _stage_words(staged: DataFrame, with_label: bool = False) -> DataFrame:
    """(stage, [label,] word) rows: raw = lower-cased whitespace words; clean = cleaned text split on spaces."""
    extra = ["label"] if with_label else []
    raw = staged.select(*extra, F.lit("raw").alias("stage"), F.explode(tx.whitespace_tokens(F.lower("text"))).alias("word"))
    clean = staged.select(*extra, F.lit("clean").alias("stage"),
                          F.explode(F.filter(F.split("clean", " "), lambda w: w != "")).alias("word"))
    return raw.unionByName(clean)


def vocabulary_change(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    words = _stage_words(staged_corpus(spark, data_dir) if staged is None else staged)
    per_word = words.groupBy("stage", "word").agg(F.count(F.lit(1)).alias("n"))
    stats = per_word.groupBy("stage").agg(
        F.sum("n").cast("double").alias("total_words"), F.count(F.lit(1)).cast("double").alias("distinct_words"),
        F.try_divide(F.sum(F.col("n") * F.length("word")), F.sum("n")).cast("double").alias("mean_word_length"))
    stages = spark.createDataFrame([("raw",), ("clean",)], "stage string")
    stats = stages.join(stats, "stage", "left").fillna(0.0, ["total_words", "distinct_words"])
    cols = ["total_words", "distinct_words", "mean_word_length"]
    pivot = stats.agg(*[F.max(F.when(F.col("stage") == s, F.col(c))).alias(f"{s}_{c}")
                        for s in ("raw", "clean") for c in cols])
    change = pivot.select(F.lit("change_pct").alias("stage"), *[
        F.when(F.col(f"raw_{c}") == 0, F.lit(None)).otherwise(
            F.try_divide(100.0 * (F.col(f"clean_{c}") - F.col(f"raw_{c}")), F.col(f"raw_{c}"))).alias(c) for c in cols])
    return stats.select("stage", *cols).unionByName(change)


def cleaning_step_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    res = read_word_resources(spark, data_dir)
    corpus = labelled_corpus(spark, data_dir).select("text")
    o = pf.word_count("text")
    cols = [o.alias("_o")] + [pf.word_count(single_step(s, "text", res)).alias(s) for s in IMPACT_STEPS]
    per = corpus.select(*cols)
    aggs = []
    for s in IMPACT_STEPS:
        d = (F.col("_o") - F.col(s)).cast("double")
        aggs += [F.avg(d).alias(f"{s}_r"),
                 F.avg(F.when(F.col("_o") == 0, F.lit(0.0)).otherwise(100.0 * d / F.col("_o"))).alias(f"{s}_p")]
    row = per.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("step"), F.col(f"{s}_r").alias("mean_removed"), F.col(f"{s}_p").alias("mean_pct"))
        for s in IMPACT_STEPS])))


def term_weights(spark: SparkSession, data_dir: str, top_n: int = 200) -> DataFrame:
    res = read_word_resources(spark, data_dir)
    corpus = labelled_corpus(spark, data_dir).select("label", "text")
    words = tx.drop_stop_tokens(tx.whitespace_tokens(F.lower("text")), res.stop_words)
    by_label = pf.word_counts(corpus, words, ["label"])
    overall = by_label.groupBy("word").agg(F.sum("count").alias("count")).select(F.lit("all").alias("grp"), "word", "count")
    groups = by_label.select(F.col("label").cast("string").alias("grp"), "word", "count").unionByName(overall)
    top = pf.top_words(groups, ["grp"], top_n)
    weight = F.col("count") / F.max("count").over(Window.partitionBy("grp"))
    return top.select("grp", "word", F.col("count").cast("long").alias("count"), weight.alias("weight"))


def common_terms(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir).select("text")
    counts = pf.word_counts(corpus, tx.whitespace_tokens("text"))
    return _global_top(counts, top_n).select(F.col("rank").cast("int"), "word", "count")


def common_terms_by_class(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    staged = staged_corpus(spark, data_dir)
    counts = pf.word_counts(staged, F.filter(F.split("clean", " "), lambda w: w != ""), ["label"])
    return pf.top_words(counts, ["label"], top_n).select("label", F.col("rank").cast("int"), "word", "count")


def common_terms_before_after(spark: SparkSession, data_dir: str, top_n: int = 20, staged: DataFrame | None = None) -> DataFrame:
    words = _stage_words(staged_corpus(spark, data_dir) if staged is None else staged, with_label=True)
    counts = words.groupBy("stage", "label", "word").agg(F.count(F.lit(1)).alias("count"))
    return pf.top_words(counts, ["stage", "label"], top_n).select(
        "stage", "label", F.col("rank").cast("int"), "word", "count")


def rank_frequency_curve(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    words = _stage_words(staged_corpus(spark, data_dir) if staged is None else staged)
    counts = words.groupBy("stage", "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = exact_rank(counts, [F.desc("count"), F.asc("word")], group_cols=("stage",))
    return ranked.select("stage", F.col("rank").cast("long"), "word", "count")


def posts_page(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5) -> DataFrame:
    posts = current_posts(spark, data_dir).select("post_id", "text", "label")
    return posts.orderBy("post_id").offset(offset).limit(size)


def invalid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "market_posts").select("label")
    codes = read_table(spark, data_dir, "class_names").select(F.col("code").alias("label"))
    return (posts.join(F.broadcast(codes), "label", "left_anti")
            .groupBy("label").agg(F.count(F.lit(1)).alias("rows")))


QUANTILE_PROBS = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    long = pf.length_measures(labelled_corpus(spark, data_dir))
    q = long.groupBy("measure").agg(F.percentile_approx("x", list(QUANTILE_PROBS), accuracy).alias("q"))
    return q.select("measure", F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in QUANTILE_PROBS]).alias("p"), F.col("q").alias("value")))).select(
        "measure", F.col("p").cast("double"), F.col("value").cast("double"))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    corpus = labelled_corpus(spark, data_dir).select("label", "text")
    words = corpus.select("label", F.explode(tx.whitespace_tokens(F.lower("text"))).alias("w"))
    est = words.rollup("label").agg(F.approx_count_distinct("w", rsd).alias("distinct_words"),
                                    F.grouping("label").alias("_g"))
    grp = F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("label").cast("string"))
    return est.select(grp.alias("grp"), F.col("distinct_words").cast("long"))


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = current_posts(spark, data_dir).filter(F.col("text").isNotNull())
    key = tx.collapse_whitespace(F.lower("text"))
    keyed = posts.select("post_id", "label", key.alias("k")).filter(F.col("k") != "")
    groups = keyed.groupBy("k").agg(F.min("post_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                    F.count_distinct("label").alias("labels"))
    return groups.filter(F.col("copies") >= 2).select(
        "first_id", "copies", F.col("labels").cast("int"), (F.col("labels") > 1).alias("conflict"))
