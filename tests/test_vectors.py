"""Word vectors, document vectors, encoder pooling, PCA, naive Bayes and nearest-neighbour search, against
reference SQL or brute-force NumPy over small inputs the tests build."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickersift.operators import vectors as vx
from tickersift.plans import embeddings


def _vectors(spark):
    rows = [("up", [1.0, 0.0], 10), ("down", [0.0, 2.0], None), ("flat", [3.0, 4.0], 0), ("zero", [0.0, 0.0], 5)]
    return spark.createDataFrame(rows, "word string, vector array<double>, corpus_count long")


def _docs(spark):
    rows = [(1, ["up", "up", "down", "unknown"]), (2, []), (3, ["nothing", "known"]), (4, ["flat", "zero"])]
    return spark.createDataFrame(rows, "post_id long, tokens array<string>")


def test_mean_and_weighted_document_vectors_brute_force(spark):
    vec = {r.word: (np.array(r.vector), r.corpus_count) for r in _vectors(spark).collect()}
    docs = {r.post_id: r.tokens for r in _docs(spark).collect()}
    means = {r.post_id: r.vector for r in vx.mean_vectors(_docs(spark), "post_id", "tokens", _vectors(spark), 2)
             .collect()}
    fallback = spark.createDataFrame([("known", [0.5, 0.5])], "word string, vector array<double>")
    weighted = {r.post_id: r.vector for r in vx.weighted_document_vectors(
        _docs(spark), "post_id", "tokens", _vectors(spark), fallback, 2).collect()}
    for pid, toks in docs.items():
        found = [vec[t][0] for t in toks if t in vec]
        want = np.mean(found, axis=0) if found else np.zeros(2)
        assert np.allclose(means[pid], want)
        ws, vs = [], []
        for t in toks:
            if t in vec:
                ws.append(1 / (1 + math.log(1 + (vec[t][1] or 0))))
                vs.append(vec[t][0])
            elif t == "known":
                ws.append(0.8)
                vs.append(np.array([0.5, 0.5]))
        m = np.average(vs, axis=0, weights=ws) if vs else np.zeros(2)
        n = np.linalg.norm(m)
        assert np.allclose(weighted[pid], m / n if n > 0 else np.zeros(2))


def test_subword_vectors_brute_force(spark):
    known = spark.createDataFrame([("rally", [1.0, 0.0]), ("tally", [0.0, 1.0]), ("xyz", [5.0, 5.0])],
                                  "word string, vector array<double>")
    query = spark.createDataFrame([("ally",), ("qqqq",)], "word string")
    got = {r.word: (r.vector, r.grams) for r in vx.subword_vectors(query, known).collect()}

    def grams(w):
        w = f"<{w}>"
        return {w[i:i + n] for n in range(3, 7) for i in range(len(w) - n + 1)}

    kv = {r.word: np.array(r.vector) for r in known.collect()}
    per_gram = {}
    for w, v in kv.items():
        for g in grams(w):
            per_gram.setdefault(g, []).append(v)
    hit = [np.mean(per_gram[g], axis=0) for g in grams("ally") if g in per_gram]
    assert got["ally"][1] == len(hit) and np.allclose(got["ally"][0], np.mean(hit, axis=0))
    assert got["qqqq"] == (None, 0)


def test_pooled_states_brute_force(spark, small_dir):
    pooled = {r.post_id: r for r in embeddings.pooled_encoder_states(spark, small_dir).collect()}
    raw = spark.read.parquet(f"{small_dir}/encoder_states.parquet").collect()
    assert len(pooled) == len(raw)

    def unit(v):
        n = np.linalg.norm(v)
        return v / n if n > 0 else v

    for r in raw[:200]:
        s = np.array(r.states, dtype=np.float64)
        m = np.array(r.attention_mask, dtype=np.float64)
        mean = (s * m[:, None]).sum(axis=0) / max(m.sum(), 1e-9)
        mx = np.where(m[:, None] == 1, s, -1e9).max(axis=0)
        got = pooled[r.post_id]
        assert np.allclose(got.mean_vec, unit(mean)) and np.allclose(got.max_vec, unit(mx))
        assert np.allclose(got.cls_vec, unit(s[0]))


def test_combined_features_weights(spark, small_dir):
    feats = embeddings.combined_features(spark, small_dir).first().features
    assert len(feats) == 16
    assert math.isclose(np.linalg.norm(feats[:8]), 0.6, rel_tol=1e-9)
    pooled = embeddings.pooled_encoder_states(spark, small_dir)
    with pytest.raises(ValueError):
        vx.combine_blocks(pooled, ["mean_vec", "max_vec"], [1.0])


def test_pca_laws(spark, small_dir):
    pcs = embeddings.pca_coordinates(spark, small_dir)
    stats = pcs.agg(*[F.avg(f"pc{j}").alias(f"m{j}") for j in (1, 2, 3)],
                    *[F.var_pop(f"pc{j}").alias(f"v{j}") for j in (1, 2, 3)]).first()
    assert all(abs(stats[f"m{j}"]) < 1e-9 for j in (1, 2, 3))
    assert stats.v1 >= stats.v2 >= stats.v3
    x = np.array([r.mean_vec for r in embeddings.pooled_encoder_states(spark, small_dir).collect()])
    eig = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1][:3]
    assert np.allclose([stats.v1, stats.v2, stats.v3], eig, rtol=1e-6)


def test_gaussian_naive_bayes_brute_force(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (0, [3.0, 2.0]), (1, [0.0, 10.0]), (2, [4.0, 4.0])],
                                 "label int, vector array<double>")
    got = {(r.label, r.dim): r for r in vx.gaussian_nb_parameters(rows).collect()}
    x = np.array([[1, 2], [3, 2], [0, 10], [4, 4]], dtype=float)
    eps = 1e-9 * x.var(axis=0).max()
    assert math.isclose(got[(0, 0)].prior, 0.5) and got[(0, 0)].posts == 2
    assert math.isclose(got[(0, 0)].variance, 1.0 + eps) and math.isclose(got[(1, 1)].mean, 10.0)


def sparse_points(spark, rows: int, dim: int):
    """Sparse vectors (id, indices, values) of few whole values, so that many distances tie, with an empty one; and them as a matrix."""
    rng = np.random.default_rng(3)
    sizes = np.r_[0, rng.integers(1, 12, rows - 1)]
    found = [np.unique((rng.random(n) ** 3 * 60).astype(int)) for n in sizes]
    data = [(i, (f * (dim // 60)).tolist(), rng.integers(1, 4, len(f)).astype(float).tolist()) for i, f in enumerate(found)]
    matrix = np.zeros((rows, 60))
    for (i, _, values), f in zip(data, found):
        matrix[i, f] = values
    return spark.createDataFrame(data, "id long, indices array<int>, values array<double>"), matrix


def brute_force(distances: np.ndarray, k: int) -> list[tuple]:
    rounded = np.round(distances, 9)
    order = np.argsort(rounded, axis=1, kind="stable")[:, :k]
    return [(q, rank + 1, int(c), pytest.approx(rounded[q, c], abs=2e-9)) for q, row in enumerate(order) for rank, c in enumerate(row)]


def cosine_distances(matrix: np.ndarray) -> np.ndarray:
    unit = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    return 1 - unit @ unit.T


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_grouped_means_add_up_without_sorting_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1.0), (1, [3.0, 6.0], 3.0), (2, [5.0, 5.0], 0.0)], "g int, vector array<double>, w double")
    means = vx.weighted_mean(rows, ["g"], weight="w")
    assert {r.g: (r.vector, r.weight_sum) for r in means.collect()} == {1: ([2.5, 5.0], 4.0), 2: (None, 0.0)}
    plan = _plan(means)
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_document_vectors_keep_every_row_and_read_documents_once(spark):
    docs = spark.createDataFrame([(1, ["a", "b"]), (1, ["b", "b"]), (2, []), (3, None), (4, ["?"]), (None, ["a"])], "post_id long, tokens array<string>")
    vectors = spark.createDataFrame([("a", [4.0, 0.0], 0), ("b", [0.0, 4.0], 0)], "word string, vector array<double>, corpus_count long")
    none = [0.0, 0.0]
    means = vx.mean_vectors(docs, "post_id", "tokens", vectors, 2)
    assert sorted((r.post_id or 0, r.vector) for r in means.collect()) == [(0, none), (1, [1.0, 3.0]), (1, [1.0, 3.0]), (2, none), (3, none), (4, none)]
    for found in (means, vx.weighted_document_vectors(docs, "post_id", "tokens", vectors, None, 2)):
        plan = _plan(found)
        assert "ObjectHashAggregate" not in plan and plan.count("Generate posexplode") == 1 and "SortMergeJoin" not in plan


def test_naive_bayes_parameters_come_from_stored_sums(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (0, [3.0, 2.0]), (1, [8.0, 2.0])], "label int, vector array<double>")
    found = vx.gaussian_nb_parameters(rows, smoothing=1.0)
    assert "posexplode" not in _plan(found)
    spread = (9 + 1 + 16) / 3  # of 1, 3 and 8 around their mean, 4
    assert {(r.label, r.dim): round(r.variance, 9) for r in found.collect()} == {
        (0, 0): round(1 + spread, 9), (0, 1): round(spread, 9), (1, 0): round(spread, 9), (1, 1): round(spread, 9)}
