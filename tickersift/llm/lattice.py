"""Near-duplicate vectors by lattice hashing.

Each table projects the vectors at random onto a few groups of eight dimensions and rounds each group to the nearest point of the
E8 lattice, the densest packing there. A vector is filed under its own lattice cell and under the neighbouring cells that it lies closest
to, so near vectors on both sides of a border still meet. Vectors that meet are compared by cosine.

A pair may meet under many keys. It counts only under the smallest key that both have, so links are counted exactly once
without writing out pairs. Keys with many vectors are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, groupby, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.components import connected_components
from tickersift.llm.joins import join_spread
from tickersift.llm.tables import read_corpus_table
from tickersift.llm.words import MULTIPLIERS, mix
from tickersift.session import cut_lineage

#: At these settings two unit vectors with a cosine of 0.98 fail to meet about once in 2,000 times, at 0.985 once in 15,000, while
#: unrelated ones of 64 dimensions meet about 5 times in a million.
TABLES = 5
LATTICES = 2
PROBES = 4
#: The width of a cell for a cosine of 0.98; it grows with the distance of the vectors to be found.
CELL = 1.25
#: Blocks of this many vectors under a key are compared with each other.
BLOCK = 1024
_SLICE = 1024


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or all entries 1/2 or -1/2 with an even number of minus signs."""
    whole = []
    for (i, j), signs in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        point = np.zeros(8)
        point[[i, j]] = signs
        whole.append(point)
    return np.array(whole + [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum: where the sum is odd, the worst coordinate is rounded the other way."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=-1)[..., None]
    odd = near.sum(axis=-1, keepdims=True) % 2 != 0
    turned = np.take_along_axis(near, worst, -1) + np.where(np.take_along_axis(off, worst, -1) >= 0, 1, -1) * odd
    np.put_along_axis(near, worst, turned, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 for each row of eight coordinates."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=-1) <= ((x - half) ** 2).sum(axis=-1)
    return np.where(nearer[..., None], whole, half)


@lru_cache(maxsize=8)
def _projection(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).normal(size=(dimensions, TABLES * LATTICES * 8))


def lattice_keys(units: np.ndarray, label: int, least: float) -> np.ndarray:
    """The keys of unit vectors: for each table one for the own cell and one for each probed neighbour."""
    scale = CELL * ((1 - least) / 0.02) ** 0.5
    places = (units @ _projection(units.shape[1]) / scale).reshape(len(units), TABLES, LATTICES, 8)
    own = nearest_points(places)
    # How much nearer a neighbouring cell is than others depends only on the inner product with the step to it.
    steps = neighbours()
    closeness = ((places - own) @ steps.T).reshape(len(units), TABLES, -1)
    probed = np.argpartition(-closeness, PROBES, axis=-1)[..., :PROBES]
    weights = np.random.default_rng(8).integers(1, 1 << 62, (LATTICES, 8)).astype(np.uint64)
    with np.errstate(over="ignore"):
        # Doubled coordinates are whole. The hash is linear, so a step to a neighbour adds that step's own hash.
        home = ((2 * own).astype(np.int64).astype(np.uint64) * weights).sum(axis=(-1, -2), dtype=np.uint64)
        moves = ((2 * steps).astype(np.int64).astype(np.uint64) * weights[:, None, :]).sum(axis=-1, dtype=np.uint64).ravel()
        cells = np.concatenate([home[..., None], home[..., None] + moves[probed]], axis=-1)
        salt = np.arange(TABLES, dtype=np.uint64)[:, None] * MULTIPLIERS[1] + np.uint64(label % (1 << 64)) * MULTIPLIERS[2]
        return mix(mix(cells) + salt + np.uint64(units.shape[1])).reshape(len(units), -1).view(np.int64)


def unit_vector(values: list[float | None] | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    if not values or None in values:
        return None
    x = np.array(values, np.float64)
    largest = np.abs(x).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    x /= largest
    return x / np.sqrt(x @ x)


def _directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        high, low, units = [], [], []
        for values, label in zip(batch.column("embedding").to_pylist(), batch.column("label").to_pylist()):
            unit = None if label is None else unit_vector(values)
            units.append(None if unit is None else unit.tobytes())
            digest = None if unit is None else xxhash.xxh3_128_digest(units[-1] + str(label).encode())
            high.append(digest and int.from_bytes(digest[:8], "big", signed=True))
            low.append(digest and int.from_bytes(digest[8:], "big", signed=True))
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(units, pa.binary())],
            names=["vec_id", "label", "high", "low", "unit"])


def _keys(least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Lengths and labels come together, each group in slices, as the closeness of all neighbours takes room.
            for (label, _), same in batch.groupby(["label", batch["unit"].map(len)]):
                for at in range(0, len(same), _SLICE):
                    part = same[["node", "copies", "unit"]].iloc[at:at + _SLICE].copy()
                    units = np.frombuffer(b"".join(part["unit"]), np.float64).reshape(len(part), -1)
                    part["keys"] = list(lattice_keys(units, int(label), least))
                    yield part
    return run


def _clear_met(hits: np.ndarray, left: np.ndarray, right: np.ndarray, key: int) -> None:
    """Take out the pairs that share a smaller key than ``key``: they count there."""
    (rows, at), (columns, to) = np.nonzero(left < key), np.nonzero(right < key)
    mine, yours = left[rows, at], right[columns, to]
    by_mine, by_yours = np.argsort(mine, kind="stable"), np.argsort(yours, kind="stable")
    mine, rows, yours, columns = mine[by_mine], rows[by_mine], yours[by_yours], columns[by_yours]
    shared = np.intersect1d(mine, yours)
    for a, b, c, d in zip(*(np.searchsorted(keys, shared, side) for keys in (mine, yours) for side in ("left", "right"))):
        if left is not right or b - a > 1:
            hits[np.ix_(rows[a:b], columns[c:d])] = False


def local_heads(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` members the smallest one that the links between ``a`` and ``b`` reach."""
    head = np.arange(size)
    while True:
        low = np.minimum(head[a], head[b])
        nearer = head.copy()
        np.minimum.at(nearer, a, low)
        np.minimum.at(nearer, b, low)
        nearer = nearer[nearer]
        if (nearer == head).all():
            return head
        head = nearer


def _compare(key: int, same: bool, rows: list[dict], least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Compare two blocks under a key, or one with itself: (node, head, links) of the members that have links."""
    rows.sort(key=lambda r: not r["first"])
    split = sum(r["first"] for r in rows)
    units = np.frombuffer(b"".join(r["unit"] for r in rows), np.float64).reshape(len(rows), -1)
    keys = np.array([r["keys"] for r in rows], np.int64)
    copies = np.array([r["copies"] for r in rows], np.int64)
    nodes = np.array([r["node"] for r in rows], np.int64)
    left, right = (slice(None), slice(None)) if same else (slice(split), slice(split, None))
    hits = units[left] @ units[right].T >= least
    if same:
        np.fill_diagonal(hits, False)
    if not hits.any():
        return None
    mine = keys[left]
    _clear_met(hits, mine, mine if same else keys[right], key)
    a, b = np.nonzero(hits)
    b = b if same else b + split
    links = np.bincount(a, copies[b], len(rows))
    if not same:
        links += np.bincount(b, copies[a], len(rows))
    linked = links > 0
    return nodes[linked], nodes[local_heads(len(rows), a, b)][linked], links[linked].astype(np.int64)


def _links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found, size = [], 0
        for (key, low, high), members in groupby(rows, key=lambda r: (r["key"], r["low"], r["high"])):
            result = _compare(key, low == high, list(members), least)
            if result is not None:
                found.append(result)
                size += len(result[0])
            if size >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "head", "links"])
                found, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "head", "links"])
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding, label; other columns are ignored) with a cosine of at least ``least``.

    Returns for every row: vec_id, n_links (other rows that it is linked with), component_id (the smallest vec_id that links reach,
    its own included) and kept (vec_id is component_id). Only vectors of the same label and length are compared.

    A vector that is null, empty or zero or has a null, infinite or undefined component, and one without label, is linked with nothing. Rows
    without vec_id are compared like others; one that is linked with no numbered row gets a null component_id and is kept. Repeated rows
    are linked with each other. An empty table gives an empty result. Equal vectors are compared once and counted as often as they occur.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                             F.col("label").cast("long").alias("label"))
    read = cut_lineage(vectors.mapInArrow(_directions, "vec_id long, label long, high long, low long, unit binary"))
    nodes = cut_lineage(read.filter("high IS NOT NULL").groupBy("high", "low")
                        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min("label").alias("label"), F.min("unit").alias("unit"))
                        .withColumn("node", F.monotonically_increasing_id()))
    filed = cut_lineage(nodes.select("node", "copies", "label", "unit").mapInPandas(_keys(least), "node long, copies long, unit binary, keys array<long>"))

    members = filed.select("node", F.explode("keys").alias("key"))
    shared = (members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
              .select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")
    turns = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))))
    meeting = (join_spread(members, shared, ["key"], "node").select("node", "key", "blocks", own)
               .join(filed, "node").select("key", "node", "copies", "unit", "keys", "own", turns.alias("pair"))
               .select("key", "pair.low", "pair.high", (F.col("own") == F.col("pair.low")).alias("first"), "node", "copies", "unit", "keys")
               .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))
    links = cut_lineage(meeting.mapInArrow(_links(least), "node long, head long, links long"))

    groups = connected_components(links.filter("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct())
    linked = nodes.drop("unit", "label").join(groups, "node", "left").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    lowest = linked.filter("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = (linked.filter("component IS NOT NULL OR copies > 1").join(lowest, "component", "left")
             .select("high", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
                     F.lit(True).alias("linked")))
    component = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("vec_id"))
    return (join_spread(read.select("vec_id", "high", "low"), found, ["high", "low"], "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates in the embeddings table."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
