"""Ticker sentiment, vote weights and word roots."""

import datetime

import numpy as np
from pyspark.sql import functions as F
from tickersift.functions import text as tx
from tickersift.operators import metrics as mt
from tickersift.operators import votes as vt
from tickersift.plans import cleaning, evaluation
from tickersift.sources.tables import read_table
from tickersift.sources.word_resources import read_word_resources


def test_scores_follow_from_the_weights(spark, tiny_dir):
    found = {r.candidate: r for r in evaluation.tune_vote_weights(spark, tiny_dir, drawn=40).collect()}
    assert sorted(found) == list(range(41)) and len(set(found[0].weights)) == 1
    ranked = sorted(found.values(), key=lambda r: (-r.macro_f1, r.candidate))
    assert [r["rank"] for r in ranked] == list(range(1, 42))
    members = sorted(r.member for r in read_table(spark, tiny_dir, "ensemble_members").collect())
    rows = evaluation.rows_with_actual(spark, tiny_dir)
    for candidate in (0, 7, ranked[0].candidate):
        weights = found[candidate].weights
        assert min(weights) >= 0 and np.isclose(sum(weights), 1)
        table = spark.createDataFrame(list(zip(members, weights)), "member string, weight double")
        voted = vt.soft_vote(rows, table).join(rows.select("post_id", "actual").distinct(), "post_id")
        report = mt.class_report(mt.confusion_cells(voted.withColumnRenamed("label", "predicted")))
        assert np.isclose(mt.averaged_scores(report).first().macro_f1, found[candidate].macro_f1, atol=1e-12)


def test_roots_equal_those_of_the_tokens(spark, tiny_dir):
    got = cleaning.letters_only_roots(spark, tiny_dir)
    res = read_word_resources(spark, tiny_dir)
    words = tx.letters_only_words("review_text", res.stop_words)
    lemmas = tx.lemmatize_tokens(words, res.lexicon, res.lemma_exceptions)
    want = read_table(spark, tiny_dir, "reviews").dropDuplicates(["review_id"]).select(
        "review_id", F.array_join(lemmas, " ").alias("lemmas"), F.array_join(tx.stem_tokens(words, res.stem_suffixes), " ").alias("stems"),
        F.array_join(tx.stem_tokens(lemmas, res.stem_suffixes), " ").alias("lemma_stems"))
    assert got.columns == want.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))
