"""Dense vectors as ``array<double>`` columns: array math, word-vector lookups, document vectors, subword
fallback, encoder-state pooling and principal components.

Element-wise math is ``transform`` / ``zip_with`` / ``aggregate``, so it runs inside the projection that
reads the arrays. Grouped means are plain sums, one for each dimension: they add up in place on the map side, so a
vector is neither sorted nor sent for each token, and a character n-gram shared by many words never gathers its
rows in one task. The word-vector table is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickersift.session import cut_lineage

MAX_BROADCAST_WORDS = 2_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a, b) -> Column:
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a) -> Column:
    return F.sqrt(F.aggregate(F.transform(_c(a), lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))


def unit(a) -> Column:
    """``a`` divided by its Euclidean norm; a zero vector stays zero."""
    # An array of one holds the norm, so that it is computed once and not for each element.
    scaled = F.transform(F.array(norm(a)), lambda n: F.transform(_c(a), lambda x: F.when(n > 0, x / n).otherwise(F.lit(0.0))))
    return scaled[0]


def scale(a, w) -> Column:
    w = w if isinstance(w, Column) else F.lit(float(w))
    return F.transform(_c(a), lambda x: x * w)


def add(a, b) -> Column:
    return F.zip_with(_c(a), _c(b), lambda x, y: x + y)


def sub(a, b) -> Column:
    return F.zip_with(_c(a), _c(b), lambda x, y: x - y)


def cosine(a, b) -> Column:
    """Cosine similarity; 0 when either vector is zero."""
    den = norm(a) * norm(b)
    return F.when(den > 0, dot(a, b) / den).otherwise(F.lit(0.0))


def euclidean(a, b) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                              lambda acc, v: acc + v))


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)


def as_doubles(a) -> Column:
    return F.transform(_c(a), lambda x: x.cast("double"))


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows; otherwise left to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def dimension(vectors: DataFrame, vec: str = "vector") -> int:
    """The length of the first vector of ``vectors``; 0 without one."""
    row = vectors.filter(F.col(vec).isNotNull()).select(F.size(vec).alias("n")).first()
    return int(row["n"]) if row else 0


def _weighted_sums(vec: str, weight: Column, dim: int) -> list[Column]:
    """Aggregates ``_s0``, ``_s1``, ...: the sum of each dimension. Sums of numbers stay in the hash table of an aggregation."""
    return [F.sum(F.col(vec)[i] * weight).alias(f"_s{i}") for i in range(dim)]


def _summed_mean(total: str, dim: int) -> Column:
    """The mean vector from :func:`_weighted_sums` and the ``total`` weight; null without weight."""
    sums = F.array(*[F.col(f"_s{i}") for i in range(dim)]).cast("array<double>")
    return F.when(F.col(total) > 0, F.transform(sums, lambda x: x / F.col(total)))


def weighted_mean(rows: DataFrame, group_cols, vec: str = "vector", weight: str | None = None,
                  out: str = "vector", dim: int | None = None) -> DataFrame:
    """Weighted mean vector per group, returned as ``array<double>``, with the group's total weight as ``weight_sum``.

    ``dim`` is the length of the vectors; without it, the first row is asked.
    """
    group_cols = list(group_cols)
    dim = dimension(rows, vec) if dim is None else dim
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    agg = rows.groupBy(*group_cols).agg(F.sum(w).alias("weight_sum"), *_weighted_sums(vec, w, dim))
    return agg.select(*group_cols, _summed_mean("weight_sum", dim).alias(out), "weight_sum")


# ---------------------------------------------------------------------------------------------------
# Word vectors


def common_dimension(word_vectors: DataFrame) -> int:
    """The most common vector length (ties to the smaller); one number reaches the driver."""
    row = (word_vectors.filter(F.col("vector").isNotNull()).groupBy(F.size("vector").alias("n")).count()
           .orderBy(F.desc("count"), F.asc("n")).first())
    if row is None:
        raise ValueError("no usable word vectors")
    return int(row["n"])


def clean_word_vectors(word_vectors: DataFrame) -> tuple[DataFrame, int]:
    """Usable vectors, one row per word (case kept): vector not null and of the common length; a repeated
    word keeps the highest corpus_count (null lowest), then the smallest vector in element order."""
    dim = common_dimension(word_vectors)
    ok = word_vectors.filter(F.col("vector").isNotNull() & (F.size("vector") == dim))
    order = F.struct(F.col("corpus_count").isNull().alias("null_count"), (-F.col("corpus_count")).alias("neg"),
                     F.col("vector").alias("vector"), F.col("corpus_count").alias("corpus_count"))
    best = ok.groupBy("word").agg(F.min(order).alias("_b"))
    return best.select("word", as_doubles("_b.vector").alias("vector"),
                       F.col("_b.corpus_count").alias("corpus_count")), dim


def token_means(docs: DataFrame, doc_col: str, tokens: str, lookup: DataFrame, dim: int) -> DataFrame:
    """(doc, vector) for each row of ``docs``: the mean of what ``lookup`` (token, vector, w) has for its tokens, weighted by w.

    The vector is null when no token is found. Rows with the same id share the mean of all their tokens.
    """
    at = docs.select(doc_col, F.posexplode_outer(tokens).alias("_at", "token"))
    found = at.join(checked_broadcast(lookup.select("token", "vector", "w").filter(F.col("w") > 0)), "token", "left")
    rows = F.count_if(F.coalesce(F.col("_at"), F.lit(0)) == 0)
    agg = found.groupBy(doc_col).agg(rows.cast("int").alias("_rows"), F.sum("w").alias("_w"), *_weighted_sums("vector", F.col("w"), dim))
    mean = F.when(F.col(doc_col).isNotNull(), _summed_mean("_w", dim))
    return agg.select(doc_col, mean.alias("vector"), F.explode(F.array_repeat(F.lit(0), F.col("_rows")))).select(doc_col, "vector")


def mean_vectors(docs: DataFrame, doc_col: str, tokens: str, vectors: DataFrame, dim: int) -> DataFrame:
    """Plain mean over token occurrences found in ``vectors`` (word, vector); zeros when none is found."""
    lookup = vectors.select(F.col("word").alias("token"), "vector", F.lit(1.0).alias("w"))
    means = token_means(docs, doc_col, tokens, lookup, dim)
    return means.select(doc_col, F.coalesce("vector", zeros(dim)).alias("vector"))


def damped_weight(corpus_count: Column) -> Column:
    """1 / (1 + ln(1 + count)), a null count taken as 0."""
    return F.lit(1.0) / (F.lit(1.0) + F.log1p(F.coalesce(corpus_count, F.lit(0)).cast("double")))


def weighted_document_vectors(docs: DataFrame, doc_col: str, tokens: str, vectors: DataFrame,
                              fallback: DataFrame | None, dim: int, fallback_weight: float = 0.8) -> DataFrame:
    """Weighted mean over token occurrences, then L2-normalised; zeros when nothing is found.

    Known words weigh ``damped_weight(corpus_count)``; words only in ``fallback`` (word, vector) weigh
    ``fallback_weight``; other tokens are skipped.
    """
    known = vectors.select(F.col("word").alias("token"), "vector", damped_weight(F.col("corpus_count")).alias("w"))
    lookup = known
    if fallback is not None:
        extra = (fallback.filter(F.col("vector").isNotNull())
                 .select(F.col("word").alias("token"), "vector", F.lit(float(fallback_weight)).alias("w"))
                 .join(known.select("token"), "token", "left_anti"))
        lookup = known.unionByName(extra)
    means = token_means(docs, doc_col, tokens, lookup, dim)
    return means.select(doc_col, F.coalesce(unit("vector"), zeros(dim)).alias("vector"))


def char_ngrams(word, n_min: int = 3, n_max: int = 6) -> Column:
    """Distinct character n-grams of '<' + word + '>' for n in [n_min, n_max]."""
    w = F.concat(F.lit("<"), _c(word), F.lit(">"))
    length = F.length(w)
    parts = []
    for n in range(n_min, n_max + 1):
        starts = F.when(length >= n, F.sequence(F.lit(1), length - n + 1)).otherwise(F.array().cast("array<int>"))
        parts.append(F.transform(starts, lambda i: F.substring(w, i, n)))
    return F.array_distinct(F.concat(*parts))


def subword_vectors(query_words: DataFrame, vectors: DataFrame, n_min: int = 3, n_max: int = 6) -> DataFrame:
    """A vector for each query word (word) from the known words (word, vector) sharing its n-grams.

    An n-gram's vector is the mean of the known words holding it; a query word's vector is the mean of its
    n-grams that have one (null when none does); grams counts those n-grams.
    """
    dim = dimension(vectors)
    known_grams = vectors.select("vector", F.explode(char_ngrams("word", n_min, n_max)).alias("gram"))
    gram_vectors = weighted_mean(known_grams, ["gram"], "vector", dim=dim).select("gram", "vector")
    wanted = query_words.select("word", F.explode(char_ngrams("word", n_min, n_max)).alias("gram"))
    hit = wanted.join(gram_vectors, "gram")
    means = weighted_mean(hit, ["word"], "vector", dim=dim).select("word", "vector", F.col("weight_sum").cast("int")
                                                          .alias("grams"))
    return (query_words.select("word").join(means, "word", "left")
            .select("word", "vector", F.coalesce(F.col("grams"), F.lit(0)).alias("grams")))


# ---------------------------------------------------------------------------------------------------
# Encoder token states


def masked_mean(states, mask) -> Column:
    """mean[h] = sum_t m[t] s[t][h] / max(sum_t m[t], 1e-9)."""
    s, m = _c(states), _c(mask)
    hidden = F.size(F.element_at(s, 1))
    total = F.greatest(F.aggregate(m, F.lit(0.0), lambda acc, x: acc + x.cast("double")), F.lit(1e-9))
    return F.transform(F.sequence(F.lit(1), hidden), lambda h: F.aggregate(
        F.zip_with(s, m, lambda row, mm: F.element_at(row, h).cast("double") * mm.cast("double")),
        F.lit(0.0), lambda acc, x: acc + x) / total)


def first_token(states) -> Column:
    return as_doubles(F.element_at(_c(states), 1))


def masked_max(states, mask, pad: float = -1e9) -> Column:
    """max[h] over positions, a masked-out position counting as ``pad``."""
    s, m = _c(states), _c(mask)
    hidden = F.size(F.element_at(s, 1))
    return F.transform(F.sequence(F.lit(1), hidden), lambda h: F.array_max(
        F.zip_with(s, m, lambda row, mm: F.when(mm == 1, F.element_at(row, h).cast("double"))
                   .otherwise(F.lit(pad)))))


def pooled_states(encoded: DataFrame, id_col: str = "post_id") -> DataFrame:
    """mean_vec, cls_vec and max_vec of each row's token states, each L2-normalised."""
    return encoded.select(id_col, unit(masked_mean("states", "attention_mask")).alias("mean_vec"),
                          unit(first_token("states")).alias("cls_vec"),
                          unit(masked_max("states", "attention_mask")).alias("max_vec"))


def combine_blocks(df: DataFrame, blocks: list[str], weights: list[float] | None = None, id_col: str = "post_id",
                   out: str = "features") -> DataFrame:
    """Normalise each block, scale it by its weight (weights rescaled to sum to 1; equal by default) and
    concatenate the blocks in order; no final normalisation."""
    if weights is None:
        weights = [1.0] * len(blocks)
    if len(weights) != len(blocks):
        raise ValueError(f"{len(weights)} weights given for {len(blocks)} feature blocks")
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("feature block weights must have a positive sum")
    parts = [scale(unit(b), w / total) for b, w in zip(blocks, weights)]
    return df.select(id_col, F.concat(*parts).alias(out))


# ---------------------------------------------------------------------------------------------------
# Principal components


def principal_coordinates(df: DataFrame, vec: str, k: int = 3, id_col: str = "post_id") -> DataFrame:
    """Centred coordinates on the top-k principal components (``pc1``..``pck``).

    MLlib's PCA builds the d x d covariance with a tree aggregation, so d must stay modest. Each component
    is oriented so that its largest-magnitude entry is positive; the k x d components and the mean come to
    the driver and go back into the plan as literals.
    """
    from pyspark.ml.feature import PCA

    vectors = df.select(id_col, array_to_vector(F.col(vec)).alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vectors)
    comps = model.pc.toArray().T.tolist()
    oriented = []
    for comp in comps:
        top = max(range(len(comp)), key=lambda i: (abs(comp[i]), -i))
        sign = 1.0 if comp[top] >= 0 else -1.0
        oriented.append([sign * x for x in comp])
    mean_row = vectors.select(Summarizer.mean(F.col("_v")).alias("m")).first()
    mean = [float(x) for x in mean_row["m"].toArray()]
    centred = sub(as_doubles(vec), F.array(*[F.lit(x) for x in mean]))
    cols = [dot(centred, F.array(*[F.lit(float(x)) for x in comp])).alias(f"pc{j + 1}")
            for j, comp in enumerate(oriented)]
    return df.select(id_col, *cols)


# ---------------------------------------------------------------------------------------------------
# Gaussian naive Bayes parameters


def gaussian_nb_parameters(rows: DataFrame, vec: str = "vector", label: str = "label",
                           smoothing: float = 1e-9) -> DataFrame:
    """Per class and dimension: prior, posts, mean and population variance plus ``smoothing`` times the
    largest per-dimension population variance over all rows."""
    long = rows.select(label, F.posexplode_outer(vec).alias("dim", "x"))
    # A few numbers for each class and dimension; they are stored, as the variance and size of all rows follow from them.
    per_class = cut_lineage(long.groupBy(label, "dim").agg(F.count(F.lit(1)).alias("posts"), F.count("x").alias("n"),
                                                           F.avg("x").alias("mean"), F.var_pop("x").alias("var")))
    total = per_class.filter(F.coalesce("dim", F.lit(0)) == 0).agg(F.sum("posts")).first()[0] or 0
    centre = F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    centred = per_class.filter(F.col("n") > 0).join(
        per_class.filter(F.col("n") > 0).groupBy("dim").agg(centre.alias("centre")), "dim")
    spread = F.sum(F.col("n") * (F.col("var") + (F.col("mean") - F.col("centre")) ** 2)) / F.sum("n")
    vmax = centred.groupBy("dim").agg(spread.alias("v")).agg(F.max("v")).first()[0] or 0.0
    return per_class.filter(F.col("dim").isNotNull()).select(
        F.col(label).alias("label"), F.col("dim").cast("int").alias("dim"),
        (F.col("posts") / F.lit(float(total))).alias("prior"), F.col("posts").cast("long").alias("posts"),
        "mean", (F.col("var") + F.lit(smoothing * float(vmax))).alias("variance"))
