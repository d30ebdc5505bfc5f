"""Sparse text features in long form: n-grams, a fitted vocabulary, counts, presence and TF-IDF.

Documents stay sparse end to end as rows ``(doc, idx, value)``. Per-document work (term counts, norms) is
grouped by the document id; the corpus views come out of a ``post_id`` aggregation, so these groupings
reuse that hash partitioning and add no shuffle. Fitting a vocabulary is one aggregation by term, dealt over
a number of tasks that grows with the documents, so the distinct terms that one task holds do not.
The fitted vocabulary is capped (``max_features``), which is the size bound that lets it be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickersift.functions import text as tx
from tickersift.operators.ranking import exact_rank

MAX_BROADCAST_TERMS = 2_000_000
#: A task counts the n-grams of about so many documents, so its memory doesn't grow with the corpus.
DOCUMENTS_PER_TASK = 10_000
#: One task adds up terms, or normalises weights, for so many documents.
DOCUMENTS_PER_TERM_TASK = 40_000


def terms(col, stop_words=()) -> Column:
    """Lower-cased runs of two or more Unicode word characters, stop words removed (order and repeats kept)."""
    found = F.regexp_extract_all(F.lower(tx._c(col)), F.lit("(?U)" + tx.TERM), 0)
    return tx.drop_stop_tokens(found, stop_words)


def ngrams(tokens: Column, n_min: int = 1, n_max: int = 3) -> Column:
    """All n-grams for n in [n_min, n_max] joined by spaces: every unigram in order, then bigrams, ...

    Each order extends the previous one by zipping it with the tokens shifted by one, so a document of
    L tokens costs O(L) per order. Pass ``tokens`` as a column reference (not an expression), since it
    is read several times.
    """
    length = F.size(tokens)
    parts = []
    prev = tokens
    for n in range(1, n_max + 1):
        if n > 1:
            keep = F.greatest(length - (n - 1), F.lit(0))
            prev = F.zip_with(F.slice(prev, 1, keep), F.slice(tokens, n, keep),
                              lambda a, b: F.concat_ws(" ", a, b))
        if n >= n_min:
            parts.append(prev)
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def spread_documents(docs: DataFrame, doc_col: str) -> DataFrame:
    """``docs`` dealt by id over a number of tasks that grows with their own. A text has many times its size in n-grams,
    so it is the texts that are moved, before their n-grams are made."""
    return docs.repartition(1 + docs.count() // DOCUMENTS_PER_TASK, doc_col)


def corpus_ngrams(docs: DataFrame, doc_col: str, text_col: str, stop_words=(), n_min: int = 1,
                  n_max: int = 3) -> DataFrame:
    """(doc, ngrams): terms are extracted once into a column, then the n-grams read that column."""
    with_terms = docs.select(doc_col, terms(text_col, stop_words).alias("_terms"))
    return with_terms.select(doc_col, ngrams(F.col("_terms"), n_min, n_max).alias("ngrams"))


def term_counts(docs: DataFrame, doc_col: str, terms_col: str) -> DataFrame:
    """(doc, term, count) for every term occurring in a document."""
    # A plain explode first drops documents without terms, and for that makes all terms once more where the texts are read.
    return (docs.select(doc_col, F.explode_outer(terms_col).alias("term")).filter(F.col("term").isNotNull())
            .groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("count")))


def smoothed_idf(n_docs: Column, df: Column) -> Column:
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df)) + F.lit(1.0)


def _bound(value, n_docs: int) -> float:
    return value * n_docs if isinstance(value, float) else float(value)


@dataclass(frozen=True)
class VocabularySettings:
    max_features: int | None = 10_000
    min_df: float | int = 3
    max_df: float | int = 0.90
    n_min: int = 1
    n_max: int = 3
    sublinear_tf: bool = True
    use_idf: bool = True
    norm: str | None = "l2"

    def describe(self) -> list[tuple[str, str]]:
        return [("max_features", str(self.max_features)), ("min_df", str(self.min_df)),
                ("max_df", str(self.max_df)), ("ngram_range", f"{self.n_min}-{self.n_max}"),
                ("norm", str(self.norm).lower()), ("sublinear_tf", str(self.sublinear_tf).lower()),
                ("use_idf", str(self.use_idf).lower())]


def fit_vocabulary(counts: DataFrame, n_docs: int, settings: VocabularySettings = VocabularySettings(),
                   doc_col: str = "post_id") -> DataFrame:
    """Keep min_df <= df <= max_df (an int is a count, a float a fraction of ``n_docs``), then the
    ``max_features`` terms of largest total count (ties by term); idx numbers them in term order."""
    dealt = counts.select("term", "count").repartition(1 + n_docs // DOCUMENTS_PER_TERM_TASK, "term")
    stats = dealt.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("tf"))
    lo, hi = _bound(settings.min_df, n_docs), _bound(settings.max_df, n_docs)
    kept = stats.filter((F.col("df") >= lo) & (F.col("df") <= hi))
    if settings.max_features is not None:
        # At most max_features rows remain, so numbering them in one window is bounded.
        kept = kept.orderBy(F.desc("tf"), F.asc("term")).limit(settings.max_features)
        idx = (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    else:
        kept = exact_rank(kept, [F.asc("term")], rank_col="_rank")
        idx = F.col("_rank").cast("int")
    return kept.select("term", idx.alias("idx"), F.col("df").cast("long").alias("df"),
                       F.col("tf").cast("long").alias("tf"),
                       smoothed_idf(F.lit(float(n_docs)), F.col("df")).alias("idf"))


def checked_vocabulary(vocab: DataFrame, settings: VocabularySettings | None = None) -> DataFrame:
    """The vocabulary marked for broadcast when its size is bounded by ``max_features`` or counted to be
    small; a larger one is left to a shuffle join."""
    bounded = settings is not None and settings.max_features is not None
    if bounded and settings.max_features <= MAX_BROADCAST_TERMS:
        return F.broadcast(vocab)
    return F.broadcast(vocab) if vocab.count() <= MAX_BROADCAST_TERMS else vocab


def count_vectors(counts: DataFrame, vocab: DataFrame, doc_col: str = "post_id") -> DataFrame:
    """(doc, idx, count) for vocabulary terms; unseen terms are ignored."""
    return counts.join(vocab.select("term", "idx"), "term").select(doc_col, "idx", F.col("count").cast("long"))


def tfidf_vectors(counts: DataFrame, vocab: DataFrame, doc_col: str = "post_id", sublinear_tf: bool = True,
                  use_idf: bool = True, norm: str | None = "l2", n_docs: int | None = None) -> DataFrame:
    """(doc, idx, value): (1 + ln count) * idf (or count * idf), then divided by the document's norm.

    With ``n_docs``, documents are dealt over a number of tasks that grows with it; leave it out for counts that lie by document.
    """
    joined = counts.join(vocab.select("term", "idx", "idf"), "term")
    tf = (F.lit(1.0) + F.log(F.col("count"))) if sublinear_tf else F.col("count").cast("double")
    weight = tf * F.col("idf") if use_idf else tf
    weighted = joined.select(doc_col, "idx", weight.alias("value"))
    if n_docs is not None and norm not in (None, "none"):
        weighted = weighted.repartition(1 + n_docs // DOCUMENTS_PER_TERM_TASK, doc_col)
    return normalise_rows(weighted, doc_col, norm)


def normalise_rows(long: DataFrame, doc_col: str, norm: str | None = "l2") -> DataFrame:
    """Divide each document's values by its l1 or l2 norm; a zero norm leaves zeros."""
    if norm is None or norm == "none":
        return long
    per_doc = Window.partitionBy(doc_col)
    if norm == "l2":
        size = F.sqrt(F.sum(F.col("value") * F.col("value")).over(per_doc))
    elif norm == "l1":
        size = F.sum(F.abs(F.col("value"))).over(per_doc)
    else:
        raise ValueError(f"unknown norm {norm!r}; use 'l1', 'l2' or None")
    value = F.coalesce(F.try_divide(F.col("value"), size), F.lit(0.0))
    return long.select(doc_col, "idx", value.alias("value"))


def feature_statistics(vectors: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """Per feature: mean, population std and share of zeros over all ``n_docs`` documents, absent
    entries counting as zeros (sums of x and x^2 divided by the document count)."""
    sums = vectors.groupBy("idx").agg(F.sum("value").alias("s"), F.sum(F.col("value") ** 2).alias("ss"),
                                      F.count_if(F.col("value") != 0).alias("nz"))
    n = float(n_docs)
    full = vocab.select("idx", "term").join(sums, "idx", "left").fillna(0, ["s", "ss", "nz"])
    mean = F.col("s") / n if n_docs else F.lit(0.0)
    var = F.greatest(F.col("ss") / n - mean * mean, F.lit(0.0)) if n_docs else F.lit(0.0)
    zero = (F.lit(1.0) - F.col("nz") / n) if n_docs else F.lit(0.0)
    return full.select("idx", "term", mean.alias("mean"), F.sqrt(var).alias("std"), zero.alias("zero_share"))

