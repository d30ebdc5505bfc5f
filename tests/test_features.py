"""Bag-of-words features: n-grams, vocabulary, IDF and TF-IDF against reference SQL and worked examples."""

import math

from pyspark.sql import functions as F
from tickersift.operators import features as fx


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")


def test_ngram_order_and_short_documents(spark):
    docs = fx.corpus_ngrams(_docs(spark, ["a bb cc dd", "bb", "", "bb cc"]), "post_id", "text")
    got = {r.post_id: r.ngrams for r in docs.collect()}
    assert got[0] == ["bb", "cc", "dd", "bb cc", "cc dd", "bb cc dd"]
    assert got[1] == ["bb"] and got[2] == [] and got[3] == ["bb", "cc", "bb cc"]


def test_ngrams_are_counted_in_tasks_that_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(fx, "DOCUMENTS_PER_TASK", 10)
    docs = spark.range(95).select(F.col("id").alias("post_id"), F.concat(F.lit("word"), F.col("id") % 7).alias("text"))
    spread = fx.spread_documents(docs, "post_id")
    assert spread.rdd.getNumPartitions() == 10 and spread.count() == 95
    counts = fx.term_counts(fx.corpus_ngrams(spread, "post_id", "text"), "post_id", "ngrams")
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_unbounded_vocabulary_is_numbered_without_a_single_window(spark):
    counts = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "b", 1), (2, "c", 1)], "post_id long, term string, count long")
    settings = fx.VocabularySettings(max_features=None, min_df=1, max_df=1.0)
    found = fx.fit_vocabulary(counts, 2, settings)
    assert {r.term: (r.idx, r.df, r.tf) for r in found.collect()} == {"a": (0, 1, 1), "b": (1, 2, 3), "c": (2, 1, 1)}
    assert "row_number() windowspecdefinition(term" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_terms_are_made_once_for_their_counts(spark, capsys):
    docs = spark.createDataFrame([(1, "buy buy sell"), (2, "")], "id long, text string")
    counts = fx.term_counts(fx.corpus_ngrams(fx.spread_documents(docs, "id"), "id", "text", n_max=1), "id", "ngrams")
    counts.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
    assert sorted(map(tuple, counts.collect())) == [(1, "buy", 2), (1, "sell", 1)]


def test_terms_are_added_up_in_tasks_that_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(fx, "DOCUMENTS_PER_TERM_TASK", 10)
    counts = spark.range(95).select(F.col("id").alias("post_id"), F.concat(F.lit("word"), F.col("id") % 7).alias("term"), F.lit(2).alias("count"))
    found = fx.fit_vocabulary(counts, 95, fx.VocabularySettings(min_df=1, max_df=1.0))
    assert "hashpartitioning(term" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 10), REPARTITION_BY_NUM" in plan
    assert {r.term: (r.df, r.tf) for r in found.collect()} == {f"word{i}": (14 if i < 4 else 13, 28 if i < 4 else 26) for i in range(7)}
