"""The stages together, on a small table that the test builds."""

import random
import time

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import sentence


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    clean = {i: sentence(rng, 150) for i in range(60)}
    item = sentence(rng, 40)
    key = "AKIA" + "Q7" * 8  # made up for the test
    rows = {**clean, 100: clean[7] + " again", 101: f"{sentence(rng, 50)} {item}", 102: f"{sentence(rng, 50)} {key} end", 103: "12 34", 104: None}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert set(texts) == set(clean) | {102}
    assert key not in texts[102] and all(texts[i] == t for i, t in clean.items())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(texts)


ROWS = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, row string"


def table(spark, tmp_path, rows):
    """``rows`` (doc_id, text) as a stored table with columns that results also have."""
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), 0.5, "clash", "clash") for i, t in rows], ROWS)
    docs.write.parquet(f"{tmp_path}/docs.parquet")
    return spark.read.parquet(f"{tmp_path}/docs.parquet")


def test_documents_without_labelled_languages_stay(spark, tmp_path):
    rng = random.Random(1)
    docs = table(spark, tmp_path, [(i, sentence(rng, 30)) for i in range(20)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.count() == 20 and kept.columns == docs.columns


def test_labelled_languages_with_clashing_columns(spark, tmp_path):
    rng = random.Random(1)
    docs = table(spark, tmp_path, [(None if i % 5 else i, sentence(rng, 60)) for i in range(40)] + [(7, "12 34"), (7, None)])
    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit("en")), str(tmp_path))
    assert kept.count() == 40 and kept.columns == docs.columns


def test_one_copy_stays_whatever_the_ids(spark, tmp_path):
    rng = random.Random(2)
    copied, other = sentence(rng, 80), sentence(rng, 80)
    docs = table(spark, tmp_path, [(3, copied), (3, copied), (None, copied), (None, copied), (3, other), (None, None), (4, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(repr(r.text) for r in kept) == sorted(map(repr, [copied, other, None, ""]))


def test_benchmark_passages_take_no_others_along(spark, tmp_path):
    rng = random.Random(3)
    item, clean = sentence(rng, 30), [sentence(rng, 60) for _ in range(4)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, tmp_path, [(None, clean[0]), (None, f"so {item}"), (None, clean[1]), (5, clean[2]), (5, f"{item} end"), (5, clean[3]), (6, None)])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert sorted(repr(r.text) for r in kept) == sorted(map(repr, [*clean, None]))


def test_many_candidates_in_one_text(spark, tmp_path):
    words = [f"AKIA{i:016d}" if i % 2 else f"plainword{i}withoutsecret" for i in range(20_000)]  # made-up keys
    docs = table(spark, tmp_path, [(1, " ".join(words)), (None, "no candidate"), (2, None)])
    started = time.monotonic()
    texts = {r.doc_id: r.text for r in corpus_pipeline.blank_out_secrets(spark, docs, str(tmp_path)).collect()}
    assert texts[None] == "no candidate" and texts[2] is None
    assert "AKIA" not in texts[1] and texts[1].count("withoutsecret") == 10_000
    assert time.monotonic() - started < 60
