"""Naive Bayes on sparse rows against a plain computation, and the sentiment job against its simplest rival."""

import math

import numpy as np

from tickersift.operators import models as md


def test_sparse_naive_bayes_is_exact(spark):
    rng = np.random.default_rng(1)
    x = rng.random((30, 6)) * (rng.random((30, 6)) < 0.4)
    x[3] = 0
    y = np.arange(30) % 3 % 2
    long = spark.createDataFrame([(i, j, float(x[i, j])) for i in range(30) for j in range(6) if x[i, j]],
                                 "id long, idx int, value double")
    labels = spark.createDataFrame([(i, int(c)) for i, c in enumerate(y[:20])], "id long, label int")
    asked = spark.range(30)
    got = {r.id: r.log_odds for r in md.sparse_gaussian_log_odds(long, labels, long, asked, (1e-3, 0.5)).collect()}
    seen, known = x[:20], y[:20]
    for k, smoothing in enumerate((1e-3, 0.5)):
        sides = []
        for c in (0, 1):
            own = seen[known == c]
            v = own.var(0) + smoothing * seen.var(0).max()
            sides.append(math.log(len(own)) - 0.5 * (np.log(v) + (x - own.mean(0)) ** 2 / v).sum(1))
        np.testing.assert_allclose([got[i][k] for i in range(30)], sides[1] - sides[0], rtol=1e-6)
