"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all training texts. The classifier learns from a bounded sample of labelled
rows with the follow-the-regularised-leader method and an elastic-net penalty; a part of the sample is kept
back to set the temperature that turns its scores into probabilities. Every text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.linear import LinearModel, calibrated, train
from tickersift.llm.tables import read_documents

#: N-grams of 1 to 3 characters are hashed into this many features.
FEATURES = 1 << 15
ORDERS = 3
#: The classifier learns from about this many texts of each language at least, or from all that there are.
LEAST_OF_LANGUAGE = 400
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often the character n-grams of each feature occur in ``text``, lower-cased, with a space at both ends."""
    x = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    grams = np.zeros(len(x), np.uint32)
    for n in range(1, ORDERS + 1):
        if len(x) < n:
            break
        grams = (grams[:len(x) - n + 1] + x[n - 1:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(((grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(17),
                              minlength=FEATURES)
    return counts


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The TF-IDF row of unit length, as (indices, values)."""
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    norm = np.sqrt(values @ values)
    return at, (values / norm if norm else values).astype(np.float32)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if has_letter(text):
                total += ngram_counts(text) > 0
                texts += 1
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], texts))],
                                     names=["feature", "texts"])


def _fit(languages: list[str]):
    """Train on the sample that one task gets; a fifth of it only sets the temperature."""
    code = {language: i for i, language in enumerate(languages)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = list(batches)
        if not sum(map(len, sample)):
            return
        rows = pd.concat(sample).sort_values(["place", "lang"])
        data = [(np.frombuffer(i, np.uint16).astype(np.int64), np.frombuffer(v, np.float32), code[c])
                for i, v, c in zip(rows["indices"], rows["values"], rows["lang"])]
        keep = len(data) - len(data) // 5
        model = calibrated(train(data[:keep], len(languages), FEATURES, l1=0.05, l2=0.01, alpha=1.0), data[keep:])
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "temperature": [model.temperature]})
    return run


def _rows(idf: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [weighted(ngram_counts(text), idf) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("lang"),
                 pa.array([i.astype(np.uint16).tobytes() for i, _ in pairs], pa.binary()),
                 pa.array([v.tobytes() for _, v in pairs], pa.binary())],
                names=["place", "lang", "indices", "values"])
    return run


class LanguageModel:
    """A trained identifier; :meth:`predict` applies it to any table of texts."""

    def __init__(self, languages: list[str], idf: np.ndarray, linear: LinearModel | None):
        self.languages, self.idf, self.linear = languages, idf, linear

    @classmethod
    def learn(cls, docs: DataFrame, fit_rows: int = 8000) -> "LanguageModel":
        """Learn from ``docs`` (text, lang). Rows with a null lang or a text without letters teach nothing.

        ``fit_rows`` is about the number of rows that the classifier itself is fitted on, with some more for rare
        languages; they are drawn by a hash of the text, and equal texts teach once. Frequencies use every row.
        """
        docs = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
        counted = (docs.select("text").mapInArrow(_document_frequencies, "feature long, texts long")
                   .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())
        found = dict(zip(counted["feature"], counted["texts"]))
        texts = int(found.pop(-1, 0))
        frequency = np.zeros(FEATURES)
        frequency[list(found)] = list(found.values())
        idf = (np.log((1 + texts) / (1 + frequency)) + 1).astype(np.float32)
        if not texts:
            return cls([], idf, None)
        sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
        languages = sorted(sizes)
        shares = [min(1.0, max(fit_rows / texts, LEAST_OF_LANGUAGE / sizes[language])) for language in languages]
        share = F.create_map(*(F.lit(x) for pair in zip(languages, shares) for x in pair))
        drawn = (docs.withColumn("place", F.xxhash64("text", F.lit(5)))
                 .filter(F.pmod("place", F.lit(1 << 20)) < (1 << 20) * share[F.col("lang")])
                 .filter(F.col("text").rlike(r"\p{L}")).dropDuplicates(["place", "lang"]))
        fitted = (drawn.select("place", "lang", "text").mapInArrow(_rows(idf), "place long, lang string, indices binary, values binary")
                  .repartition(1).mapInPandas(_fit(languages), "weights binary, temperature double").collect())
        if not fitted:
            return cls([], idf, None)
        weights = np.frombuffer(fitted[0]["weights"], np.float32).reshape(len(languages), FEATURES + 1)
        return cls(languages, idf, LinearModel(weights, fitted[0]["temperature"]))

    def predict(self, docs: DataFrame, columns: list[str]) -> DataFrame:
        """``columns`` of ``docs`` with lang_pred and score; ``docs`` needs a column text.

        A null text, one without a letter, and every text of a model that learned nothing get ``und`` and 0.
        """
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                languages, scores = [], []
                for text in batch.column("text").to_pylist():
                    if model.linear is None or not has_letter(text):
                        languages.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    p = model.linear.probabilities(*weighted(ngram_counts(text), model.idf))
                    best = int(np.argmax(p))
                    languages.append(model.languages[best])
                    scores.append(min(1.0, float(p[best])))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    names=[*columns, "lang_pred", "score"])

        inputs = docs.select(*columns, *([] if "text" in columns else ["text"]))
        kinds = {f.name: f.dataType.simpleString() for f in inputs.schema}
        schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), "lang_pred string", "score double"])
        return inputs.mapInArrow(run, schema)


def held_out(remainder: int, folds: int) -> Column:
    """Whether a document's id falls into the part that no model may learn from; a null id never does."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == remainder, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out(2, 4))
    model = LanguageModel.learn(docs.filter(~F.col("held_out")))
    return model.predict(docs, ["doc_id", "held_out"])
