"""Toxicity and its companion categories by a chain of linear classifiers.

The categories come in a fixed order. Each classifier sees the words of a text and the probabilities of all
earlier categories. While training, these probabilities come from models that have not seen the row, one for
each fold, so later classifiers learn how far earlier ones can be trusted. All training uses a bounded sample
of labelled rows; which words count as common is learned from every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.linear import LinearModel, train
from tickersift.llm.tables import read_corpus_table, read_documents

#: Words are hashed into this many features.
FEATURES = 1 << 18
FOLDS = 4
#: A word teaches nothing in fewer labelled texts than this.
LEAST_TEXTS = 3
#: Rows drawn for each answer in each category, if there are so many.
LEAST_ROWS = 500
_WORD = re.compile(r"[^\W\d_]+")


def word_features(text: str | None) -> np.ndarray:
    """The features of the distinct words of ``text`` (runs of letters, in lower case) and of their beginnings.

    Beginnings of 4 and 5 letters, marked by a hyphen, stand for the inflected and compound forms of a word.
    """
    words = set(_WORD.findall((text or "").lower()))
    words |= {w[:n] + "-" for w in words for n in (4, 5) if len(w) > n}
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(w) & (FEATURES - 1) for w in words), np.int64, len(words)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_features(t).astype(np.uint32).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("targets"), batch.column("weight"), pa.array(words, pa.binary())],
                                         names=["place", "targets", "weight", "words"])


class ToxicityChain:
    """Linear models for ``categories``, each with one more input than the one before."""

    def __init__(self, categories: Sequence[str], words: np.ndarray, models: list[LinearModel]):
        self.categories, self.words, self.models = list(categories), words, models

    def row(self, features: np.ndarray, earlier: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of the next classifier: the known words (1 each), then the earlier probabilities."""
        at = np.searchsorted(self.words, features)
        at = at[(at < len(self.words)) & (self.words[np.minimum(at, len(self.words) - 1)] == features)] if len(self.words) else at[:0]
        return (np.concatenate([at, len(self.words) + np.arange(len(earlier))]).astype(np.int64),
                np.concatenate([np.ones(len(at)), np.asarray(earlier, float)]))

    def probabilities(self, features: np.ndarray) -> list[float]:
        found: list[float] = []
        for model in self.models:
            found.append(float(model.probabilities(*self.row(features, found))[1]))
        return found


def fit_chain(categories: Sequence[str], features: list[np.ndarray], targets: np.ndarray, weight: np.ndarray) -> ToxicityChain:
    """Train on ``features`` and ``targets`` (a column of 0 and 1 for each category; -1 is unknown).

    ``weight`` is the number of labelled rows that each row stands for. Probabilities are those among all labelled rows,
    however often an answer was drawn.
    """
    seen, counts = np.unique(np.concatenate(features), return_counts=True)
    chain = ToxicityChain(categories, seen[counts >= LEAST_TEXTS], [])
    earlier = np.zeros((len(features), 0))
    fold = np.arange(len(features)) % FOLDS
    for n in range(len(categories)):
        rows = [(*chain.row(f, e), int(t)) for f, e, t in zip(features, earlier, targets[:, n])]
        width = len(chain.words) + n

        def fit(keep: np.ndarray) -> LinearModel:
            yes, no = (keep & (targets[:, n] == answer) for answer in (1, 0))
            model = train([rows[i] for i in np.flatnonzero(yes | no)], 2, width, alpha=0.2, l1=2.0, l2=0.1)
            if yes.any() and no.any():
                model.weights[1, -1] += np.log(weight[yes].mean() / weight[no].mean())
            return model

        unseen = np.zeros(len(rows))
        if n + 1 < len(categories):
            for k in range(FOLDS):
                model = fit(fold != k)
                for i in np.flatnonzero(fold == k):
                    unseen[i] = model.probabilities(*rows[i][:2])[1]
        chain.models.append(fit(np.ones(len(rows), bool)))
        earlier = np.column_stack([earlier, unseen])
    return chain


def _fit(categories: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = list(batches)
        if sum(map(len, sample)):
            rows = pd.concat(sample).sort_values("place")
            chain = fit_chain(categories, [np.frombuffer(w, np.uint32).astype(np.int64) for w in rows["words"]],
                              np.array(rows["targets"].tolist()), rows["weight"].to_numpy())
            yield pd.DataFrame({"words": [chain.words.astype(np.int64).tobytes()],
                                "weights": [[m.weights.tobytes() for m in chain.models]]})
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], fit_rows: int = 8000) -> ToxicityChain | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id and a column of 0, 1 or null for each category).

    ``fit_rows`` is about the number of labelled rows that are drawn, by a hash of their id. Rows with a rare answer are
    drawn more often, up to about ``LEAST_ROWS`` for each. Without labelled texts there is no model.
    """
    targets = F.array(*(F.coalesce(F.col(c).cast("int"), F.lit(-1)) for c in categories)).alias("targets")
    labels = labels.filter(F.col("doc_id").isNotNull())
    answers = [(c, answer) for c in categories for answer in (0, 1)]
    known, *counts = labels.agg(F.count(F.lit(1)), *(F.count_if(F.col(c).cast("int") == a) for c, a in answers)).first()
    share = F.greatest(F.lit(min(1.0, fit_rows / max(1, known))), *(
        F.when(F.col(c).cast("int") == a, min(1.0, LEAST_ROWS / max(1, n))) for (c, a), n in zip(answers, counts)))
    drawn = (labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < F.floor(share * (1 << 20)) + 1)
             .select("doc_id", targets, (1 / share).alias("weight")).distinct())
    rows = (docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
            .select(F.xxhash64("doc_id", "text").alias("place"), "targets", "weight", "text")
            .mapInArrow(_rows, "place long, targets array<int>, weight double, words binary"))
    found = rows.repartition(1).mapInPandas(_fit(list(categories)), "words binary, weights array<binary>").collect()
    if not found:
        return None
    words = np.frombuffer(found[0]["words"], np.int64)
    return ToxicityChain(categories, words, [LinearModel(np.frombuffer(w, np.float32).reshape(2, -1)) for w in found[0]["weights"]])


def score_toxicity(docs: DataFrame, chain: ToxicityChain | None, threshold: float = 0.5) -> DataFrame:
    """Returns for every row of ``docs`` (doc_id, text): doc_id, a probability for each category of the chain as
    ``<category>_score``, and toxic (whether the last category's probability reaches ``threshold``).

    A null text has no words and gets the probabilities of a text without known words. Repeated rows are scored
    alike. Without a model every row is left unmarked and no scores are given. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if chain is None:
        return docs.select("doc_id", F.lit(False).alias("toxic"))
    names = [f"{c}_score" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([chain.probabilities(word_features(t)) for t in batch.column("text").to_pylist()])
            found = found.reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[:, i]) for i in range(len(names))), pa.array(found[:, -1] >= threshold)],
                names=["doc_id", *names, "toxic"])

    return docs.mapInArrow(run, ", ".join(["doc_id long", *(f"{n} double" for n in names), "toxic boolean"]))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document for low quality, then for toxicity, learned from the labels table."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return score_toxicity(docs, learn_toxicity(docs, labels, ["low_quality", "toxic"]))
