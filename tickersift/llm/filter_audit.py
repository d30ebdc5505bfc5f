"""What each filter of a chain removes, in every order in which the chain could run.

A document's outcome in all orders depends only on the set of filters that it fails, its mask. Every mask has one wide
integer whose 64-bit fields hold, for each order and step, 1 if the document is removed there. Adding such integers counts
documents for all orders and steps at once, and no field can run over into the next below 2**64 documents. A part
of the corpus is summed in this way and then unpacked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.joins import join_spread
from tickersift.llm.tables import read_corpus_table, read_documents
from tickersift.session import cut_lineage

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
#: Few words, few distinct words, many capitals, a sign of markup or code, a copy of an earlier text.
FILTERS = "ABCDE"
COPIED = FILTERS.index("E")

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SIGNS = b"#$%&*|"


@lru_cache(maxsize=4)
def wide_counters(filters: int) -> list[int]:
    """One integer for each mask: a field for each order and step, and a last one that counts the document."""
    orders = np.array(list(permutations(range(filters))))
    wide = []
    for mask in range(1 << filters):
        failed = (mask >> orders) & 1
        first = failed & (failed.cumsum(axis=1) == 1)
        wide.append(int.from_bytes(np.append(first.ravel(), 1).astype("<u8").tobytes(), "little"))
    return wide


def unpack(total: int, filters: int) -> tuple[np.ndarray, int]:
    """The counts in a sum of :func:`wide_counters`, one row for each order, and the number of documents."""
    orders = len(list(permutations(range(filters))))
    fields = np.frombuffer(total.to_bytes(8 * (orders * filters + 1), "little"), "<u8").astype(np.int64)
    return fields[:-1].reshape(orders, filters), int(fields[-1])


def filter_interactions(documents: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Count what each filter removes, for each part of ``documents``, order of the filters and step.

    ``documents`` has the columns part, mask (bit ``i`` is set if the document fails filter ``i``), good and toxic. ``filters``
    names each filter with one letter; an audit of n filters has n! orders, so n should be 6 at most.

    Returns part, filter_order, step (from 1) and these counts: kept (after the step), removed (by it), redundant (failing its filter but
    removed earlier), unique_fails (failing no other filter), good_lost and toxic_lost (removed good and toxic documents) and shapley
    (removed by its filter, summed over all orders). Documents with equal masks are counted before anything is shuffled.
    """
    n = len(filters)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        wide = wide_counters(n)
        every, good, toxic = (sum(int(r.documents) * wide[r.mask] for r in some.itertuples())
                              for some in (rows, rows[rows["good"]], rows[rows["toxic"]]))
        removed, documents = unpack(every, n)
        orders = np.array(list(permutations(range(n))))
        at = np.arange(len(orders))[:, None], orders
        failing, alone, over_all = (np.zeros(n, np.int64) for _ in range(3))
        failing[orders[:, 0]] = removed[:, 0]    # the first filter of an order removes all that fail it
        alone[orders[:, -1]] = removed[:, -1]    # the last one only what no other filter removes
        np.add.at(over_all, orders, removed)
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
            "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
            "kept": (documents - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": unpack(good, n)[0].ravel(),
            "toxic_lost": unpack(toxic, n)[0].ravel(),
            "shapley": over_all[orders].ravel(),
        })

    counted = documents.groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("documents"))
    return counted.groupBy("part").applyInPandas(
        count, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")


def text_mask(text: str) -> int:
    """The filters that a text fails by itself."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    failed = (len(words) < LEAST_WORDS,
              100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
              100 * capitals > MOST_CAPITALS_PERCENT * len(text),
              len(raw.translate(None, _SIGNS)) < len(raw))
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, high, low = [], [], []
        for text in batch.column("text").to_pylist():
            digest = xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))
            masks.append(text_mask(text))
            high.append(int.from_bytes(digest[:8], "big", signed=True))
            low.append(int.from_bytes(digest[8:], "big", signed=True))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()),
                                          pa.array(high, pa.int64()), pa.array(low, pa.int64())],
                                         names=["doc_id", "part", "mask", "high", "low"])


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic) for each row of ``documents`` (doc_id, text, source), with ``labels`` (doc_id, quality, toxic).

    The part is the source. A null source or text is empty. A text is a copy if a smaller doc_id has the same; rows
    without doc_id are no copies, make no copies and have no label. If labels of a doc_id differ, one that says good or toxic counts.
    """
    read = cut_lineage(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                                        F.coalesce("text", F.lit("")).alias("text"))
                       .mapInArrow(_masks, "doc_id long, part string, mask int, high long, low long"))
    repeated = (read.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                .filter("first_id < last_id").drop("last_id"))
    marks = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    copied = F.when(F.col("doc_id") > F.col("first_id"), F.lit(1 << COPIED)).otherwise(0)
    return (join_spread(read, repeated, ["high", "low"], "doc_id", "left").join(marks, "doc_id", "left")
            .select("part", F.col("mask").bitwiseOR(copied).alias("mask"),
                    *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five filters over the documents table, for each source."""
    return filter_interactions(failed_filters(read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")))
