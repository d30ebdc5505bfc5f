"""Rules and robust outliers on text statistics.

Two fixed rules reject texts that are too short or repeat themselves. The others are judged by where their
statistics lie among the documents of the same language and source: a minimum-covariance-determinant estimate
describes the middle of each group, and documents far from it by Mahalanobis distance are rejected.

The estimate is refined in rounds from several fixed starts. Each round measures all documents of a group against
its present centres and covariances, and computes them anew from the nearest three quarters; the start that ends
with the smallest determinant counts. A round is a few aggregations with a row for each group and start, so a group
may hold any share of the table. The fewer documents a group has, the more its estimate leans on its language's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.tables import read_documents
from tickersift.llm.words import hash_words, split_words, window_hashes
from tickersift.session import cut_lineage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Words of a repeated window.
WINDOW = 5
#: The estimate of a language counts as much as this many documents of a group.
LANGUAGE_WEIGHT = 200
#: Each group's estimate is refined from its documents' statistics at these quantiles.
STARTS = (0.25, 0.5, 0.75)
#: Tables of groups with at most so many rows are broadcast; a row takes under 500 bytes.
MOST_BROADCAST = 100_000
#: Share of a group that its estimate describes.
CORE = 0.75
ROUNDS = 6
#: Smallest standard deviation of each statistic: differences below it never make an outlier.
TOLERANCES = {"word_length": 0.06, "symbols": 0.03, "capitals": 0.04, "duplicate_lines": 0.15, "repeats": 0.12}
#: Normal deviate of the share of regular documents beyond the cut-off (one in a million).
DEVIATE = 4.75


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that the text has more than once."""
    windows = window_hashes(hash_words(words), WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    starts[at] += 1
    starts[at + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(starts)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text, its number of capitals (A-Z) and of lines with a word."""
    if not text:
        return (0,) * 7
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    white = len(raw) - len(raw.translate(None, b" \t\n\r\x0b\x0c"))
    symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>"))
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - white, symbols, len(lines) - len(set(lines)), repeated_words(words), capitals, len(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([text_counts(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, 7)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(found[:, i]) for i in range(7))],
            names=["doc_id", "lang", "source", *COUNTS, "capitals", "lines"])


def statistics() -> dict[str, Column]:
    """The statistics of a document, on scales where regular texts of any length spread alike."""
    words, chars = F.col("n_words") + 20, F.col("word_chars") + 100
    return {"word_length": F.log((F.col("word_chars") + 100) / words), "symbols": F.sqrt(F.col("n_symbols") / chars),
            "capitals": F.sqrt(F.col("capitals") / chars), "duplicate_lines": F.sqrt(F.col("n_dup_lines") / (F.col("lines") + 5)),
            "repeats": F.sqrt(F.col("n_repeat_words") / words)}


NAMES = list(TOLERANCES)
_PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i, len(NAMES))]


def chi_square(deviate: float, degrees: int) -> float:
    """The chi-square value that corresponds to a normal deviate (the Wilson-Hilferty approximation)."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + deviate * part ** 0.5) ** 3


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the inverse covariance and the logarithm of its determinant, with no variance under the tolerances."""
    floor = np.array(list(TOLERANCES.values())) ** 2
    for rows in batches:
        mean = np.array(rows["centre"].tolist()).reshape(-1, len(NAMES))
        products = np.array(rows["products"].tolist()).reshape(-1, len(_PAIRS))
        covariance = np.zeros((len(rows), len(NAMES), len(NAMES)))
        for at, (i, j) in enumerate(_PAIRS):
            covariance[:, i, j] = covariance[:, j, i] = products[:, at] - mean[:, i] * mean[:, j]
        covariance[:, range(len(NAMES)), range(len(NAMES))] += floor
        yield rows.assign(inverse=list(np.linalg.inv(covariance).reshape(len(rows), -1)), volume=np.linalg.slogdet(covariance)[1])


def _distance() -> Column:
    """The squared Mahalanobis distance of a row from its group's ``centre``, by its ``inverse``."""
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(NAMES)]
    return sum((1 if i == j else 2) * off[i] * off[j] * F.col("inverse")[i * len(NAMES) + j] for i, j in _PAIRS)


def _described(moments: DataFrame) -> DataFrame:
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in moments.schema)
    return cut_lineage(moments.mapInPandas(_invert, f"{kinds}, inverse array<double>, volume double"))


def compact_cores(rows: DataFrame, small) -> DataFrame:
    """(group, centre, products): the means and mean products of the most compact core found in each group of ``rows``."""
    floor = F.array(*(F.lit(float(x)) for x in np.diag([1 / t ** 2 for t in TOLERANCES.values()]).ravel()))
    quantiles = rows.groupBy("group").agg(*(F.percentile_approx(c, list(STARTS), 1000).alias(c) for c in NAMES))
    starts = F.array(*(F.struct(F.lit(s).alias("start"), F.array(*(F.col(c)[s] for c in NAMES)).alias("centre"))
                       for s in range(len(STARTS))))
    state = cut_lineage(quantiles.select("group", F.inline(starts), floor.alias("inverse")))
    for _ in range(ROUNDS):
        measured = rows.join(small(state), "group").withColumn("distance", _distance())
        cut = measured.groupBy("group", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("cut"))
        core = measured.join(small(cut), ["group", "start"]).filter("distance <= cut")
        state = _described(core.groupBy("group", "start").agg(
            F.array(*(F.avg(c) for c in NAMES)).alias("centre"),
            F.array(*(F.avg(F.col(NAMES[i]) * F.col(NAMES[j])) for i, j in _PAIRS)).alias("products")))
    best = F.min_by(F.struct("centre", "products"), F.struct("volume", "start"))
    return state.groupBy("group").agg(best.alias("core")).select("group", "core.*")


def group_estimates(rows: DataFrame) -> DataFrame:
    """(group, centre, inverse, scale) of each group of ``rows`` (group, language, and the statistics).

    A group's moments are blended with those of its language, by its number of documents. ``scale`` makes distances
    comparable to chi-square values: it is what the median distance is too large by, 1 at least.
    """
    members = rows.select("group", *NAMES).union(rows.select("language", *NAMES))
    groups = cut_lineage(rows.groupBy("group", "language").agg(F.count(F.lit(1)).alias("size"))
                         .withColumn("own", F.col("size") / (F.col("size") + LANGUAGE_WEIGHT)))
    few = len(STARTS) * 2 * groups.count() <= MOST_BROADCAST

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    def both(table: DataFrame, *columns: str) -> DataFrame:
        """``groups`` with the ``columns`` of ``table`` for the group, and for its language with the prefix l_."""
        of_language = table.select(F.col("group").alias("language"), *(F.col(c).alias(f"l_{c}") for c in columns))
        return groups.join(table.select("group", *columns), "group").join(of_language, "language")

    def blend(own: Column, language: Column) -> Column:
        return F.col("own") * own + (1 - F.col("own")) * language

    cores = cut_lineage(compact_cores(members, small))
    blended = both(cores, "centre", "products").select(
        "group", *(F.zip_with(c, f"l_{c}", blend).alias(c) for c in ("centre", "products")))
    languages = cores.join(groups.select(F.col("language").alias("group")).distinct(), "group", "left_semi")
    state = _described(blended.union(languages))
    middle = cut_lineage(members.join(small(state), "group").groupBy("group")
                         .agg(F.percentile_approx(_distance(), 0.5, 1000).alias("middle")))
    scales = both(middle, "middle").select("group", F.greatest(
        F.lit(1.0), blend(F.col("middle"), F.col("l_middle")) / chi_square(0, len(NAMES))).alias("scale"))
    return small(state.join(scales, "group").select("group", "centre", "inverse", "scale"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge ``docs`` (doc_id, text, lang, source; other columns are ignored).

    Returns for every row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer
    than 10 words, or more than a fifth of the words in repeated windows), distance (squared, from the group's
    core; null if base_failed) and kept.

    Null and blank texts have no words and fail. A null language or source counts as an empty one. Repeated rows
    are judged alike. Groups of equal documents have the tolerances as their only spread. An empty table gives an
    empty result.
    """
    counted = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"),
                                      F.col("source").cast("string").alias("source"))
                          .mapInArrow(_count, "doc_id long, lang string, source string, "
                                      + ", ".join(f"{c} long" for c in [*COUNTS, "capitals", "lines"])))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    lang, source = (F.coalesce(c, F.lit("")) for c in ("lang", "source"))
    judged = counted.filter(~failed).select(
        "doc_id", *COUNTS, "base_failed", F.to_json(F.array(lang, source)).alias("group"), F.to_json(F.array(lang)).alias("language"),
        *(c.alias(n) for n, c in statistics().items()))
    estimates = group_estimates(judged)
    distance = judged.join(estimates, "group").withColumn("distance", _distance() / F.col("scale"))
    columns = ["doc_id", *COUNTS, "base_failed"]
    return (distance.select(*columns, (F.col("distance") <= chi_square(DEVIATE, len(NAMES))).alias("kept"), "distance")
            .union(counted.filter(failed).select(*columns, F.lit(False), F.lit(None).cast("double"))))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and a verdict for every document."""
    return quality_verdicts(read_documents(spark, data_dir))
