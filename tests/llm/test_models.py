"""Learned operators: exact statistics, held-out accuracy, and odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import sentence
from tickersift.llm import language_model
from tickersift.llm.language_id import LanguageModel
from tickersift.llm.language_model import filter_shape, score_texts
from tickersift.llm.quality import quality_verdicts
from tickersift.llm.secrets import REPLACEMENT, remove_secrets, scan_secrets
from tickersift.llm.toxicity import learn_toxicity, score_toxicity
from tickersift.session import cut_lineage

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def test_base_scores_are_exact(documents, texts, nothing):
    held = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    tokens = [(d, re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None]) for d, t in texts]
    counts = Counter(w for d, t in tokens if d is None or d % 5 for w in t)
    total = sum(counts.values())
    want = sorted((repr(d), len(t), sum(counts[w] > 0 for w in t), total,
                   round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 3)) for d, t in tokens)
    got = score_texts(documents.withColumn("held_out", held)).collect()
    assert sorted((repr(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == want
    assert all(r.score <= 0 for r in got)
    near = [r for r in got if r.held_out and r.doc_id in range(10, 40)]
    assert all(r.score > r.base_score for r in near)  # their text is known from other copies
    assert score_texts(nothing.withColumn("held_out", F.lit(False))).collect() == []
    unlearned = score_texts(documents.withColumn("held_out", F.lit(True))).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in unlearned)


def test_count_filter_grows_with_the_texts(documents, monkeypatch):
    for tokens in (0, 10**6, 10**9, 10**11):
        slices, slice_bits = filter_shape(tokens)
        assert slices * slice_bits >= 8 * tokens and slice_bits <= language_model.SLICE_BITS
    table = documents.filter("doc_id < 100").withColumn("held_out", F.col("doc_id") % 5 == 0)
    want = {r.doc_id: r.score for r in score_texts(table).collect()}
    monkeypatch.setattr(language_model, "SLICE_BITS", 1 << 10)
    monkeypatch.setattr(language_model, "CHUNK", 7)
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 1 << 15)  # so that few words are sent to every worker
    assert filter_shape(1000)[0] == 1024
    got = {r.doc_id: r.score for r in score_texts(table).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[d], want[d], rel_tol=0.02) for d in want)


def test_texts_are_read_equally_often_whatever_the_filter(documents, monkeypatch):
    stored = []
    monkeypatch.setattr(language_model, "cut_lineage", lambda rows: stored.append(rows) or cut_lineage(rows))
    table = documents.filter("doc_id < 100").withColumn("held_out", F.col("doc_id") % 5 == 0)
    assert score_texts(table).count() == table.count()
    once = len(stored)
    monkeypatch.setattr(language_model, "SLICE_BITS", 1 << 10)
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 1 << 15)
    assert score_texts(table).count() == table.count() and len(stored) == 2 * once


def test_scores_equal_those_of_a_plain_bigram_model(documents, texts):
    rows = [(d, [None, *re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]) for d, t in texts]
    learned = [t for d, t in rows if d is None or d % 5]
    words, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    total = sum(words.values())
    unseen = max(sum(n == 1 for n in words.values()), 1) / (total + 1)

    def rough(n):  # a count as its level gives it back
        return float(language_model.level_counts(np.array([1 + int(math.log(n) / math.log(language_model.STEP) + 1e-9)]))[0]) if n else 0.0

    def log_chance(before, word):
        alone, context = rough(words[word]), rough(words[before])
        single = (1 - unseen) * alone / total if alone else unseen
        weight = language_model.BIGRAM_WEIGHT
        return math.log10(weight * min(1.0, rough(pairs[before, word]) / context) + (1 - weight) * single if context else single)

    want = sorted((repr(d), sum(log_chance(*p) for p in zip(t, t[1:]))) for d, t in rows)
    got = score_texts(documents.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))).collect()
    got = sorted((repr(r.doc_id), r.score) for r in got)
    assert [d for d, _ in got] == [d for d, _ in want]
    # An unseen pair may look seen now and then.
    assert all(math.isclose(a, b, rel_tol=0.02) for (_, a), (_, b) in zip(got, want))


def test_languages(spark, documents, nothing):
    rng = random.Random(8)
    kinds = {"a": "ka lo mi ren tu", "b": "sch ung heit ein", "c": "ção ñe oui éa"}
    rows = [(i, sentence(rng, rng.randint(20, 80), s), k) for i in range(150) for k, s in kinds.items()]
    model = LanguageModel.learn(spark.createDataFrame(rows[:300], "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame(rows[300:], "doc_id long, text string, lang string")
    got = model.predict(unseen, ["doc_id", "lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    odd = {r.doc_id: r for r in model.predict(documents, ["doc_id"]).collect()}
    assert {odd[i].lang_pred for i in (200, 201, 202)} == {"und"} and odd[200].score == 0
    assert model.predict(documents, ["doc_id"]).count() == documents.count()
    assert LanguageModel.learn(nothing).predict(documents, ["doc_id"]).filter("lang_pred != 'und'").isEmpty()


def test_rare_languages_are_learned(spark):
    """Two made-up languages, one of them in a hundredth of the rows, and one text with very many copies."""
    rng = random.Random(8)
    common = [(sentence(rng, 30), "aa") for _ in range(5000)] + [("one text again and again", "aa")] * 1000
    rare = [(" ".join("zyx" + "qwv"[rng.randrange(3)] * rng.randint(1, 4) for _ in range(30)), "zz") for _ in range(80)]
    table = spark.createDataFrame(common + rare[:60], "text string, lang string")
    model = LanguageModel.learn(table, fit_rows=100)
    found = model.predict(spark.createDataFrame(common[:50] + rare[60:], "text string, lang string"), ["lang"]).collect()
    assert all(r.lang == r.lang_pred for r in found)


def test_small_groups_are_judged_by_their_language(spark):
    """Sources with three documents each, where one source has nothing but made-up junk."""
    rng = random.Random(9)
    rows = [(i, sentence(rng, rng.randint(30, 300)).capitalize(), "en", f"s{i // 3}") for i in range(300)]
    rows += [(900 + i, sentence(rng, 60).replace(" ", "### "), "en", "junk") for i in range(3)]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {900, 901, 902}


def test_quality(spark, documents, texts, nothing):
    rng = random.Random(5)
    clean = [(i, sentence(rng, rng.randint(30, 300)).capitalize(), "en", "s") for i in range(400)]
    # Made up junk: symbols after every word, and capitals only.
    junk = [(1000 + i, sentence(rng, 60).replace(" ", "### ") if i % 2 else sentence(rng, 60).upper(), "en", "s") for i in range(20)]
    got = quality_verdicts(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {d for d, *_ in junk}
    rows = quality_verdicts(documents).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[200].n_words, by_id[200].base_failed, by_id[200].kept) == (0, True, False)
    assert by_id[207].n_repeat_words == 30_000
    assert quality_verdicts(nothing).collect() == []


def test_toxicity(spark, documents, nothing):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        text, toxic = sentence(rng, 60).split(), int(i % 4 == 0)
        if toxic:  # a made-up insult in varying forms
            text[rng.randrange(60)] = text[rng.randrange(60)] = "grobian" + rng.choice(["", "s", "ish", "ly", "o"])
        rows.append((i, " ".join(text), toxic, int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, other int")
    labels = table.filter("doc_id < 400").select("doc_id", "toxic", "other")
    chain = learn_toxicity(table, labels, ["other", "toxic"])
    got = {r.doc_id: r.toxic for r in score_toxicity(table, chain).collect()}
    assert sum(got[i] == bool(t) for i, _, t, _ in rows[400:]) >= 195
    assert score_toxicity(documents, chain).count() == documents.count()
    assert score_toxicity(nothing, chain).collect() == []
    assert learn_toxicity(nothing, labels, ["toxic"]) is None
    assert score_toxicity(documents, None).filter("toxic").isEmpty()


def test_rare_toxic_texts_teach_their_words(spark):
    rng = random.Random(10)
    # A made-up insult marks 10 of 3,000 texts.
    rows = [(i, sentence(rng, 30) + " grobian" * (i % 300 == 0), int(i % 300 == 0)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = score_toxicity(table, learn_toxicity(table, table.select("doc_id", "toxic"), ["toxic"], fit_rows=600)).collect()
    assert min(r.toxic_score for r in got if r.doc_id % 300 == 0) > max(r.toxic_score for r in got if r.doc_id % 300)


def test_secrets(spark, documents, nothing):
    rng = random.Random(7)
    # All credentials are made up for the test.
    keys = {i: "AKIA" + "".join(rng.choices("ABCDEFGHIJ234567", k=16)) for i in range(20)}
    words = {i: "".join(rng.choices(["tion", "heit", "ing", "er"], k=6)) for i in range(20, 60)}
    rows = [(i, f"{sentence(rng, 10)} {s} and {s} then") for i, s in (keys | words).items()] + [(99, None), (98, "")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, start string")
    found = scan_secrets(table).cache()
    texts = dict(rows)
    got = {r.doc_id for r in found.collect() if r.is_secret}
    assert got == set(keys)
    assert all(texts[r.doc_id][r.start:r.start + r["size"]] == (keys | words)[r.doc_id] for r in found.collect())
    cleaned = {r.doc_id: r.text for r in remove_secrets(table, found).collect()}
    assert cleaned == {i: t.replace(keys[i], REPLACEMENT) if i in keys else t for i, t in texts.items()}
    assert remove_secrets(documents, scan_secrets(documents)).count() == documents.count()
    assert scan_secrets(nothing).collect() == []


def test_assigned_passwords(spark):
    rng = random.Random(9)
    # All passwords are made up for the test.
    secret = ["password = hunter2x", "Passwort: 'Ab!c$9.e@f'", 'db_password="t0p,Secret"', "pwd:k9$Lm!2q", "password = 83620175",
              "my_long_secret_token_name = q7!vB2.x"]
    values = ["hunter2x", "Ab!c$9.e@f", "t0p,Secret", "k9$Lm!2q", "83620175", "q7!vB2.x"]
    harmless = ["author: Smith2000", "key: value", "keyword = banana", "note: hunter2x", "token: string"]
    texts = [f"{sentence(rng, 8)} {s} {sentence(rng, 8)}" for s in secret + harmless]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = scan_secrets(table).cache()
    cleaned = {r.doc_id: r.text for r in remove_secrets(table, found).collect()}
    want = [t.replace(v, REPLACEMENT) for t, v in zip(texts, values)] + texts[len(secret):]
    assert [cleaned[i] for i in range(len(texts))] == want
    assert all(texts[r.doc_id][r.start:r.start + r["size"]] == values[r.doc_id] for r in found.collect() if r.is_secret)
