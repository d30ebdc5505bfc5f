"""A text classifier as one ``pyspark.ml`` pipeline that takes raw texts and can be saved whole.

The stages hold all that scoring needs: the cleaning steps with their word lists, the stop words, the vocabulary,
the IDF weights and the coefficients. A pipeline that is loaded later therefore gives the same labels, whatever has
become of the tables that it was fitted on.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickersift.functions.chain import DEFAULT_STEPS, clean_text, validate_steps
from tickersift.operators import features as fx
from tickersift.operators import models as md
from tickersift.session import cut_lineage
from tickersift.sources.word_resources import WordResources


class _ColumnStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A writable stage that adds ``outputCol``, computed from ``inputCol``."""

    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, **params):
        super().__init__()
        given = {"inputCol": inputCol, "outputCol": outputCol, **params}
        self._set(**{name: value for name, value in given.items() if value is not None})


class TextCleaner(_ColumnStage):
    """The configurable cleaning chain with its word lists; a null text is cleaned as an empty one."""

    steps = Param(Params._dummy(), "steps", "cleaning steps, in order", TypeConverters.toListString)
    wordLists = Param(Params._dummy(), "wordLists", "the word lists, as JSON", TypeConverters.toString)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lists = WordResources(**json.loads(self.getOrDefault("wordLists")))
        text = F.coalesce(F.col(self.getInputCol()), F.lit(""))
        return dataset.withColumn(self.getOutputCol(), clean_text(text, lists, self.getOrDefault("steps")))


class TermNgrams(_ColumnStage):
    """All n-grams of a text's terms, stop words left out."""

    stopWords = Param(Params._dummy(), "stopWords", "terms to leave out", TypeConverters.toListString)
    shortest = Param(Params._dummy(), "shortest", "terms in the shortest n-gram", TypeConverters.toInt)
    longest = Param(Params._dummy(), "longest", "terms in the longest n-gram", TypeConverters.toInt)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOutputCol()
        found = dataset.withColumn(out, fx.terms(self.getInputCol(), tuple(self.getOrDefault("stopWords"))))
        return found.withColumn(out, fx.ngrams(F.col(out), self.getOrDefault("shortest"), self.getOrDefault("longest")))


class LogCounts(_ColumnStage):
    """1 + ln(count) in place of each count of a sparse vector."""

    size = Param(Params._dummy(), "size", "length of the vectors", TypeConverters.toInt)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        counts = F.unwrap_udt(F.col(self.getInputCol()))
        damped = F.transform(counts["values"], lambda n: F.lit(1.0) + F.log(n))
        return dataset.withColumn(self.getOutputCol(), md.sparse_vector(counts["indices"], damped, self.getOrDefault("size")))


def tfidf_stages(docs: DataFrame, lists: WordResources, settings: fx.VocabularySettings, steps=DEFAULT_STEPS) -> list[Transformer]:
    """Stages from a raw ``text`` to TF-IDF ``features``, fitted on ``docs`` (id, text).

    The vocabulary becomes part of the stages, so ``settings`` must bound it.
    """
    if settings.max_features is None:
        raise ValueError("a saved vocabulary needs max_features")
    cleaner = TextCleaner("text", "clean", steps=list(validate_steps(steps)), wordLists=json.dumps(asdict(lists)))
    grams = TermNgrams("clean", "ngrams", stopWords=list(lists.stop_words), shortest=settings.n_min, longest=settings.n_max)
    counts = fx.term_counts(grams.transform(cleaner.transform(docs)), "id", "ngrams")
    vocabulary = fx.fit_vocabulary(cut_lineage(counts), docs.count(), settings, "id").orderBy("idx").collect()
    if not vocabulary:
        raise ValueError("no term is frequent enough for the vocabulary")
    stages = [cleaner, grams, CountVectorizerModel.from_vocabulary([r.term for r in vocabulary], "ngrams", "counts")]
    last = "counts"
    if settings.sublinear_tf:
        stages.append(LogCounts(last, "damped", size=len(vocabulary)))
        last = "damped"
    idf = [r.idf if settings.use_idf else 1.0 for r in vocabulary]
    norm = {"l1": 1.0, "l2": 2.0, None: None}[settings.norm]
    stages.append(ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=last, outputCol="weighted" if norm else "features"))
    return stages + ([Normalizer(p=norm, inputCol="weighted", outputCol="features")] if norm else [])


def fit_text_classifier(docs: DataFrame, lists: WordResources, settings: fx.VocabularySettings = fx.VocabularySettings(),
                        steps=DEFAULT_STEPS) -> PipelineModel:
    """Class-balanced logistic regression on the TF-IDF of cleaned texts, fitted on ``docs`` (id, text, label)."""
    docs = cut_lineage(docs.select("id", "text", "label"))
    stages = tfidf_stages(docs, lists, settings, steps)
    rows = cut_lineage(PipelineModel(stages).transform(docs).select("features", "label"))
    return PipelineModel([*stages, md.logistic_regression(rows)])


def predicted_labels(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """(id, label) of ``docs`` (id, text)."""
    return model.transform(docs.select("id", "text")).select("id", F.col("prediction").cast("int").alias("label"))
