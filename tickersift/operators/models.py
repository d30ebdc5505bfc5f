"""Classifier helpers on MLlib: feature columns as vectors, class-weighted logistic regression, the
perceptron, and scoring into probability arrays.

Sparse rows ``(indices, values)`` become MLlib sparse vectors without Python: the row is written as the
JSON form of ``VectorUDT`` and read back with ``from_json``, so TF-IDF stays sparse into the optimiser.
Fitting runs MLlib's distributed L-BFGS (a tree aggregation of gradients per iteration); only the
coefficients reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickersift.session import cut_lineage

_VECTOR_JSON = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(indices, values, dim: int) -> Column:
    """An MLlib sparse vector of size ``dim`` from sorted ``indices`` and their ``values``."""
    i = F.col(indices) if isinstance(indices, str) else indices
    v = F.col(values) if isinstance(values, str) else values
    body = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(int(dim)).alias("size"),
                    F.coalesce(i, F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(v, F.array().cast("array<double>")).alias("values"))
    return F.from_json(F.to_json(F.struct(body.alias("v"))), _VECTOR_JSON)["v"]


def dense_vector(values) -> Column:
    return array_to_vector(F.col(values) if isinstance(values, str) else values)


def first_max_index(arr: Column) -> Column:
    """0-based index of the largest value, ties to the lowest index."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def class_weight_column(train: DataFrame, label: str = "label") -> tuple[DataFrame, float]:
    """Rows with ``w`` = N / (K n_c) (the plain balanced weight) and the total weight."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    weights = F.create_map(*[x for c in sorted(counts) for x in (F.lit(c), F.lit(n / (k * counts[c])))])
    return train.withColumn("w", F.element_at(weights, F.col(label))), float(n)


def logistic_regression(train: DataFrame, c: float = 1.0, balanced: bool = True, max_iter: int = 1000,
                        features: str = "features", label: str = "label", family: str = "multinomial"):
    """L2-penalised logistic regression with inverse strength ``c`` on unstandardised features.

    The objective C * sum(w_i loss_i) + ||beta||^2 / 2 equals MLlib's mean-loss form with
    regParam = 1 / (C * sum(w)), so the same coefficients come out.
    """
    if balanced:
        rows, total = class_weight_column(train, label)
    else:
        rows, total = train.withColumn("w", F.lit(1.0)), float(train.count())
    lr = LogisticRegression(featuresCol=features, labelCol=label, weightCol="w", maxIter=max_iter,
                            regParam=1.0 / (c * total), elasticNetParam=0.0, standardization=False,
                            family=family, tol=1e-6)
    return lr.fit(rows.withColumn(label, F.col(label).cast("double")))


def perceptron(train: DataFrame, layers: list[int], seed: int = 42, max_iter: int = 200,
               features: str = "features", label: str = "label"):
    """MLlib's multilayer perceptron: logistic hidden units, softmax output, L-BFGS."""
    mlp = MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=layers, seed=seed,
                                         maxIter=max_iter, blockSize=128)
    return mlp.fit(train.withColumn(label, F.col(label).cast("double")))


def scored(model, rows: DataFrame, id_col: str = "post_id", features: str = "features") -> DataFrame:
    """(id, probabilities, label) with the argmax label, ties to the lowest class."""
    out = model.transform(rows.select(id_col, features))
    probs = vector_to_array(F.col("probability"))
    return out.select(id_col, probs.alias("probabilities")).withColumn("label", first_max_index(F.col("probabilities")))


def sparse_gaussian_log_odds(train: DataFrame, labels: DataFrame, queries: DataFrame, ids: DataFrame,
                             smoothings: tuple[float, ...]) -> DataFrame:
    """(id, log_odds): Gaussian naive Bayes of class 1 against class 0 on sparse rows, one value per smoothing.

    ``train`` and ``queries`` hold (id, idx, value), ``labels`` (id, label) for every training row and ``ids`` every
    row to score. Each variance grows by a smoothing times the largest variance of any feature. A row of zeros has
    the same score whatever its id, so only a row's own terms are joined to the parameters.
    """
    posts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = [posts.get(c, 0) for c in (0, 1)]
    if not all(n):  # one class only: nothing speaks for the other
        sure = F.lit(float("inf") if n[1] else float("-inf"))
        return ids.select("id", F.array(*[sure] * len(smoothings)).alias("log_odds"))
    sums = [F.sum(F.when(F.col("label") == c, F.col("value") ** p).otherwise(0.0)).alias(f"s{c}{p}")
            for c in (0, 1) for p in (1, 2)]
    means = [(F.col(f"s{c}1") / n[c]).alias(f"m{c}") for c in (0, 1)]
    spreads = [F.greatest(F.col(f"s{c}2") / n[c] - (F.col(f"s{c}1") / n[c]) ** 2, F.lit(0.0)).alias(f"v{c}") for c in (0, 1)]
    overall = (F.col("s02") + F.col("s12")) / sum(n) - ((F.col("s01") + F.col("s11")) / sum(n)) ** 2
    terms = cut_lineage(train.join(labels, "id").groupBy("idx").agg(*sums)
                        .select("idx", *means, *spreads, overall.alias("spread")))
    largest = terms.agg(F.max("spread")).first()[0] or 1.0

    def odds(of) -> list[Column]:
        return [of(1, F.col("v1") + s * largest) - of(0, F.col("v0") + s * largest) for s in smoothings]

    zero = terms.agg(*[F.sum(o) for o in odds(lambda c, v: -0.5 * (F.log(v) + F.col(f"m{c}") ** 2 / v))]).first()
    prior = math.log(n[1] / n[0])
    own = odds(lambda c, v: (2 * F.col("value") * F.col(f"m{c}") - F.col("value") ** 2) / (2 * v))
    scores = queries.join(terms, "idx").groupBy("id").agg(*[F.sum(o).alias(f"o{i}") for i, o in enumerate(own)])
    return ids.join(scores, "id", "left").select("id", F.array(
        *[F.coalesce(f"o{i}", F.lit(0.0)) + ((zero[i] or 0.0) + prior) for i in range(len(smoothings))]).alias("log_odds"))
