"""Near-duplicate documents by circulant MinHash.

Two permutations make a whole signature. The first sends each shingle to a place on a ring; the second gives
every place a rank. Coordinate ``k`` of the signature is the smallest rank found ``k`` places after the
places of the document's shingles: the same two permutations, one of them shifted step by step. The ranks
that one shingle adds to all coordinates therefore lie next to each other in memory.

Signatures are cut into bands, and documents that agree in a band are candidates. A link counts only when
the full shingle sets confirm it. Copies cost little: documents with equal shingle sets are one node; in a
bucket, all nodes are first compared with two of its members only; and what these links leave apart is
compared in blocks of bounded size, so no bucket is ever gathered in one task or written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.components import connected_components
from tickersift.llm.words import MULTIPLIERS, shingle_set
from tickersift.session import cut_lineage
from tickersift.llm.tables import read_documents

RING_BITS = 20
BANDS = 30
BAND_ROWS = 6
#: Blocks of this many members of a bucket are compared with each other.
BLOCK = 256
#: Standard errors by which a signature's estimate may fall short before a pair is left out.
MARGIN = 4.5


@lru_cache(maxsize=1)
def _ranks(coordinates: int) -> np.ndarray:
    """Row ``i`` holds the ranks of ring places ``i`` to ``i + coordinates - 1``, as a view of one permutation."""
    ranks = np.random.default_rng(7).permutation(1 << RING_BITS).astype(np.uint32)
    ring = np.concatenate([ranks, ranks[:coordinates]])
    return np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(shingles: np.ndarray, coordinates: int = BANDS * BAND_ROWS) -> bytes:
    """One byte for each coordinate: the low bits of the smallest rank, mixed. Needs at least one shingle."""
    places = ((shingles * MULTIPLIERS[3]) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    windows = _ranks(coordinates)
    low = windows[places[:4096]].min(axis=0)
    for at in range(4096, len(places), 4096):
        low = np.minimum(low, windows[places[at:at + 4096]].min(axis=0))
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, signs = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, shingle_words)
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                sizes.append(len(shingles))
                high.append(int.from_bytes(digest[:8], "big", signed=True))
                low.append(int.from_bytes(digest[8:], "big", signed=True))
                signs.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(low, pa.int64()), pa.array(signs, pa.binary())],
                names=["doc_id", "n_shingles", "high", "low", "signature"])
    return run


def _sets(shingle_words: int):
    """The shingle sets of the documents that stand for a node (other texts under the same id are left out)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for node, high, low, text in zip(*(batch.column(c).to_pylist() for c in ("node", "high", "low", "text"))):
                raw = shingle_set(text, shingle_words).tobytes()
                digest = xxhash.xxh3_128_digest(raw)
                if (int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)) \
                        == (high, low):
                    nodes.append(node)
                    sets.append(raw)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())],
                                             names=["node", "shingles"])
    return run


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether the shared shingles are at least ``percent`` per cent of all shingles of the two sets."""
    both = np.concatenate([x, y])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [linked(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), percent)
                    for x, y in zip(batch.column("set_a"), batch.column("set_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _node_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) for the ``wanted`` nodes, made from the text of one document each."""
    named = wanted.select("node").distinct().join(nodes.select("node", "high", "low", "first_id"), "node")
    texts = docs.join(named, F.col("doc_id").eqNullSafe(F.col("first_id")))
    return cut_lineage(texts.select("node", "high", "low", "text").mapInArrow(_sets(shingle_words), "node long, shingles binary")
                       .dropDuplicates(["node"]))


def _confirmed(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose full shingle sets are similar enough."""
    sets = _node_sets(docs, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")), shingle_words)
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return cut_lineage(both.select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), "a long, b long"))


def _link_blocks(threshold: float, percent: int):
    """Links between groups that two blocks of a bucket have in common, each confirmed on the full sets.

    Signatures say which members to compare, the most similar first; a confirmed link settles its two groups.
    Members that already met in an earlier band are left out.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["first"]], rows[~rows["first"]]
        right = right if len(right) else left  # a block compared with itself comes once
        links: set[tuple[int, int]] = set()
        if len(left):
            band = int(left["band"].iloc[0])
            x = np.frombuffer(b"".join(left["signature"]), np.uint8).reshape(len(left), -1)
            y = np.frombuffer(b"".join(right["signature"]), np.uint8).reshape(len(right), -1)
            sets_a = [np.frombuffer(b, np.uint64) for b in left["shingles"]]
            sets_b = [np.frombuffer(b, np.uint64) for b in right["shingles"]]
            sizes = np.array([len(b) for b in sets_b])
            ca, cb = left["component"].to_numpy(), right["component"].to_numpy()
            for i in range(len(x)):
                size = len(sets_a[i])
                same = y == x[i]
                shared = same.mean(axis=1)
                hit = (shared >= threshold) & (cb != ca[i]) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))
                if band and hit.any():
                    hit &= ~same[:, :band * BAND_ROWS].reshape(len(y), band, BAND_ROWS).all(axis=2).any(axis=1)
                at = np.flatnonzero(hit)
                for j in at[np.argsort(-shared[at])]:
                    pair = (min(ca[i], cb[j]), max(ca[i], cb[j]))
                    if pair not in links and linked(sets_a[i], sets_b[j], percent):
                        links.add(pair)
        return pd.DataFrame(list(links), columns=["a", "b"], dtype="int64")
    return run


def _regrouped(nodes: DataFrame, groups: DataFrame, joined: DataFrame) -> DataFrame:
    """(node, component) after the components of ``groups`` were ``joined``; nodes outside both stay out."""
    placed = nodes.select("node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = joined.select(F.col("node").alias("component"), F.col("component").alias("head"))
    return cut_lineage(placed.join(heads, "component", "left").select("node", F.coalesce("head", "component").alias("component")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents among ``docs`` (doc_id, text; other columns are ignored).

    Returns for every row: doc_id, n_shingles (distinct shingles of ``shingle_words`` words), component_id (the
    smallest doc_id that links reach, its own included) and kept (doc_id is component_id). Two documents are
    linked when ``100 * shared shingles >= percent * shingles of either``. At the default signature length a
    pair right at 0.8 is missed as a candidate with a probability of about 1 in 10,000, one at 0.85 with 1 in a million.

    Null and blank texts have no shingles and are linked with nothing. Rows with a null doc_id are compared
    like others; one that is linked with no numbered document gets a null component_id and is kept. Repeated
    rows come out as often as they went in. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(docs.mapInArrow(_signatures(shingle_words),
                                         "doc_id long, n_shingles long, high long, low long, signature binary"))
    nodes = cut_lineage(signed.filter("n_shingles > 0").groupBy("high", "low")
                        .agg(F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"))
                        .withColumn("node", F.monotonically_increasing_id()))

    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(
        b.alias("band"), F.xxhash64(b, F.substring("signature", b * BAND_ROWS + 1, F.lit(BAND_ROWS))).alias("bucket")))
    members = nodes.select("node", F.inline(keys))
    shared = (members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .filter(F.col("first") != F.col("last")))
    members = cut_lineage(members.join(shared, "bucket"))
    stars = (members.select(F.explode(F.array("first", "last")).alias("a"), F.col("node").alias("b"))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    links = _confirmed(docs, nodes, stars, shingle_words, percent)
    groups = connected_components(links)

    # Buckets that the first links have not joined up: compare what is still apart.
    level = percent / 100
    threshold = level - MARGIN * (level * (1 - level) / (BANDS * BAND_ROWS)) ** 0.5
    placed = (members.select("bucket", "band", "node").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    apart = (placed.groupBy("bucket").agg(F.min("component").alias("c1"), F.max("component").alias("c2"),
                                          F.count(F.lit(1)).alias("size"))
             .filter((F.col("c1") != F.col("c2")) & (F.col("size") > 2))
             .select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    unsettled = cut_lineage(placed.join(apart, "bucket"))
    rows = (unsettled.join(nodes.select("node", "signature"), "node")
            .join(_node_sets(docs, nodes, unsettled, shingle_words), "node")
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    turns = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))))
    late = (rows.select("bucket", "band", "component", "signature", "shingles", "own", turns.alias("pair"))
            .select(F.xxhash64("bucket", "pair.low", "pair.high").alias("pair"), "band", "component", "signature", "shingles",
                    (F.col("own") == F.col("pair.low")).alias("first"))
            .groupBy("pair").applyInPandas(_link_blocks(threshold, percent), "a long, b long"))
    groups = _regrouped(nodes, groups, connected_components(late))

    lowest = (groups.join(nodes.select("node", "first_id"), "node").groupBy("component")
              .agg(F.min("first_id").alias("component_id")))
    found = (nodes.join(groups, "node", "left").join(lowest, "component", "left")
             .select("high", "low", F.coalesce("component_id", "first_id").alias("component_id")))
    return (signed.join(found, ["high", "low"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, 85 per cent shared."""
    return near_duplicates(read_documents(spark, data_dir), shingle_words=3, percent=85)
