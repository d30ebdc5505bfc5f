"""The saved text classifier: same TF-IDF as the long form, and same labels after loading."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickersift.operators import features as fx
from tickersift.operators import text_pipeline as tp
from tickersift.sources.word_resources import WordResources

LISTS = WordResources(stop_words=("the",), contractions={"can't": "cannot"}, lexicon=("stock", "rise"),
                      lemma_exceptions={"rose": ("rise",)}, stem_suffixes=(("ing", ""),))
SETTINGS = fx.VocabularySettings(max_features=50, min_df=1, max_df=1.0)


@pytest.fixture(scope="module")
def docs(spark):
    """Posts made up for this test."""
    texts = ["The stocks rose and rose", "stocks can't rise", "sell the stock now", "sell sell now", "now we wait", "wait and see", None, " "]
    return spark.createDataFrame([(i, t, i // 2 % 3) for i, t in enumerate(texts)], "id long, text string, label int")


def test_features_equal_the_long_form(spark, docs):
    stages = tp.tfidf_stages(docs, LISTS, SETTINGS)
    rows = PipelineModel(stages).transform(docs)
    got = {(r.id, i): v for r in rows.select("id", F.unwrap_udt("features").alias("f")).collect() for i, v in zip(r.f.indices, r.f["values"])}
    clean = stages[0].transform(docs)
    assert clean.filter("id = 0").first().clean == "stock rise and rise"
    counts = fx.term_counts(fx.corpus_ngrams(clean, "id", "clean", LISTS.stop_words), "id", "ngrams")
    want = {(r.id, r.idx): r["value"] for r in fx.tfidf_vectors(counts, fx.fit_vocabulary(counts, 8, SETTINGS, "id"), "id").collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], v, rel_tol=1e-9) for k, v in want.items())


def test_a_loaded_pipeline_needs_nothing_else(spark, docs, tmp_path):
    model = tp.fit_text_classifier(docs, LISTS, SETTINGS)
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    labels = {r.id: r.label for r in tp.predicted_labels(model, docs).collect()}
    assert len(labels) == 8 and [labels[i] for i in range(6)] == [0, 0, 1, 1, 2, 2]
    assert {r.id: r.label for r in tp.predicted_labels(loaded, docs).collect()} == labels
    assert loaded.stages[0].getOrDefault("wordLists") == model.stages[0].getOrDefault("wordLists")


def test_an_unbounded_vocabulary_is_refused(docs):
    with pytest.raises(ValueError):
        tp.tfidf_stages(docs, LISTS, fx.VocabularySettings(max_features=None))
