"""Each cleaning step on small texts, all made up for these tests, with the results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tickersift.functions import text as tx

STEPS = {
    "collapse_whitespace": (tx.collapse_whitespace, [("  a\t\n b c ", "a b c"), (" \n", ""), ("", "")]),
    "lower_case": (tx.lower_case, [("Buy ÉTÉ $TSLA", "buy été $tsla")]),
    "strip_markup": (tx.strip_markup, [("<b>up</b> &amp; <!-- no -->down<script>x()</script>", "up & down"), ("1 < 2", "1 < 2")]),
    "remove_urls": (tx.remove_urls, [("see https://a.example/x?y=1, or www.b.example now", "see or now"), ("Www.stays", "Www.stays")]),
    "remove_mentions": (tx.remove_mentions, [("@ann_1 hi bob@home.example @", "hi bob.example @")]),
    "keep_hashtag_words": (tx.strip_hashtags, [("#up 5 # #été_1", "up 5 # été_1")]),
    "drop_hashtags": (lambda c: tx.strip_hashtags(c, False), [("#up 5 # #été_1", "5 #")]),
    "keep_prices": (tx.replace_prices_and_numbers, [("paid $12.50 for 3 lots", "paid price for lots")]),
    "drop_prices": (lambda c: tx.replace_prices_and_numbers(c, False), [("paid $12.50 for 3 lots", "paid $ for lots")]),
    "mark_money": (tx.mark_money_amounts, [("£7 and $8.25 and 9", "#COST and #COST.25 and 9")]),
    "remove_emojis": (tx.remove_emojis, [("to the 🚀 moon™ 中", "to the moon™")]),
    "fold_to_ascii": (tx.fold_to_ascii, [("café ﬂat… 日", "cafe flat...")]),
    "contractions": (lambda c: tx.expand_contractions(c, {"can't": "cannot", "i'm": "i am"}), [("I'm sure we can't", "i am sure we cannot")]),
    "stop_words": (lambda c: tx.remove_stop_words(c, ("the", "is")), [("The price is the price", "price price")]),
    "stems": (lambda c: tx.stem(c, (("ing", ""), ("ies", "y"))), [("trading stories ring", "trad story ring")]),
    "letters_only": (lambda c: tx.letters_only_clean(c, ("and",)), [("Good<br />and CHEAP, 9/10!", "good br cheap")]),
}


@pytest.mark.parametrize("step", STEPS)
def test_step(spark, step):
    function, cases = STEPS[step]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate([*cases, (None, None)])], "i int, text string")
    got = {r.i: r.out for r in rows.select("i", function(F.col("text")).alias("out")).collect()}
    assert got == {i: want for i, (_, want) in enumerate([*cases, (None, None)])}


def test_tokens(spark):
    row = spark.createDataFrame([("It's a well-known 3.5% -- up!",)], "text string").select(tx.tokenize("text").alias("t")).first()
    assert row.t == ["It", "'s", "a", "well-known", "3.5", "%", "--", "up", "!"]


def test_only_inflected_forms_are_searched_for_a_lemma(spark):
    lexicon, irregular = ("stock", "loss", "man", "story"), {"rose": ("rise",), "stocks": ("stock",)}
    forms = tx.inflected_forms(lexicon, irregular)
    assert {"stocks", "losses", "men", "stories", "rose"} <= set(forms) and not {"stock", "loss", "market"} & set(forms)
    rows = spark.createDataFrame([([*forms, *lexicon, "market", "s", ""],)], "t array<string>")
    row = rows.select(tx.lemmatize_tokens(F.col("t"), lexicon, irregular).alias("got"),
                      F.transform("t", lambda t: tx.lemma_of(t, lexicon, irregular)).alias("want")).first()
    assert row.got == row.want
