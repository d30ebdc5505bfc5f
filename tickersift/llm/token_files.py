"""Token ids in compressed shards: each shard has a grammar made by repeated replacement of frequent pairs.

Re-Pair replaces a frequent pair of neighbouring ids by a new symbol and goes on with the shortened sequence,
so later symbols stand for longer and longer runs. Here each pass replaces many pairs at once. Pairs never
cross a document's end, so a document is a run of symbols of its own; with the expansion length of every
symbol, a reader finds any token of it without decoding what stands before.

A file is a Parquet table with one row for each shard:

============  ====================================================================================
shard         order of the shard within the whole data set
width         bytes for each symbol, 2 or 4
first_rule    the first symbol that is not a token id
rules         pairs of symbols; rule i says what symbol first_rule + i stands for
lengths       tokens that each rule expands to, as unsigned 32-bit integers
symbols       the sequence
doc_ids       the documents of the shard, in order
doc_symbols   the number of symbols of each document
tokens        the number of tokens of the shard
============  ====================================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickersift.llm.tables import read_documents
from tickersift.llm.tokens import text_encoder, word_tokenizer
from tickersift.session import scratch_path

#: A shard is closed once it has this many tokens; only a single longer text makes a longer one.
SHARD_TOKENS = 2_000_000
PASSES = 8
RULES_PER_PASS = 1800
#: A pair must occur this often to be worth a rule.
LEAST = 6
_BUCKETS = 1 << 20

SCHEMA = ("shard long, width int, first_rule long, rules binary, lengths binary, symbols binary, doc_ids array<long>, "
          "doc_symbols array<long>, tokens long")


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(first rule's symbol, rules, symbols, ends) for ``ids``; ``ends`` are the places of each document's last one."""
    symbols, first = ids.astype(np.uint32), int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    following = first
    for _ in range(PASSES):
        if len(symbols) < 2:
            break
        a, b = symbols[:-1], symbols[1:]
        bucket = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B) >> np.uint32(12)).astype(np.intp)
        bucket[ends[:-1]] = _BUCKETS  # never chosen: these pairs cross the end of a document
        counts = np.bincount(bucket, minlength=_BUCKETS + 1)[:_BUCKETS]
        common = np.flatnonzero(counts >= LEAST)
        if len(common) > RULES_PER_PASS:
            common = common[np.argpartition(counts[common], -RULES_PER_PASS)[-RULES_PER_PASS:]]
        chosen = np.zeros(_BUCKETS + 1, bool)
        chosen[common] = True
        at = np.flatnonzero(chosen[bucket])
        # Different pairs may share a bucket; the one that comes last stands for it.
        own = bucket[at]
        owner = np.zeros(_BUCKETS, np.int64)
        owner[own] = at
        mine = owner[own]
        same = (a[at] == a[mine]) & (b[at] == b[mine])
        at, own = at[same], own[same]
        # Of overlapping pairs, every second one is replaced, from the left.
        starts = np.concatenate(([True], np.diff(at) > 1)) if len(at) else np.empty(0, bool)
        place = np.arange(len(at))
        every = (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0
        at, own = at[every], own[every]
        keep = np.flatnonzero(np.bincount(own, minlength=_BUCKETS) >= LEAST)
        if not len(keep):
            break
        number = np.full(_BUCKETS, -1, np.int64)
        number[keep] = np.arange(len(keep))
        new = number[own]
        at, new = at[new >= 0], new[new >= 0]
        rules.append(np.stack([a[owner[keep]], b[owner[keep]]], axis=1).astype(np.int64))
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols[at] = following + new
        symbols, ends = symbols[stay], ends - np.searchsorted(at + 1, ends, "right")
        following += len(keep)
    return first, (np.concatenate(rules) if rules else np.empty((0, 2), np.int64)), symbols, ends


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    lengths = np.ones(len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[i] = (lengths[a - first] if a >= first else 1) + (lengths[b - first] if b >= first else 1)
    return lengths


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    if not len(rules):
        return symbols.astype(np.int64)
    # What every symbol stands for, one after another; a rule names earlier symbols only.
    plain = np.arange(first, dtype="<u4").tobytes()
    texts = [plain[i:i + 4] for i in range(0, len(plain), 4)]
    for a, b in rules.tolist():
        texts.append(texts[a] + texts[b])
    sizes = np.array([len(t) // 4 for t in texts])
    begins = np.cumsum(sizes) - sizes
    own = sizes[symbols]
    ends = np.cumsum(own)
    at = np.repeat(begins[symbols] - ends + own, own)
    at += np.arange(len(at))
    return np.frombuffer(b"".join(texts), "<u4")[at]


def read_tokens(row: dict, document: int, start: int, count: int) -> np.ndarray:
    """``count`` tokens of the shard's ``document``-th text from its token ``start`` on, decoding only what they need."""
    kind = np.dtype("<u2" if row["width"] == 2 else "<u4")
    first, rules = row["first_rule"], np.frombuffer(row["rules"], kind).reshape(-1, 2).astype(np.int64)
    at = sum(row["doc_symbols"][:document])
    symbols = np.frombuffer(row["symbols"], kind, row["doc_symbols"][document], at * kind.itemsize).astype(np.int64)
    sizes = np.ones(len(symbols), np.int64)
    inner = symbols >= first
    sizes[inner] = np.frombuffer(row["lengths"], "<u4")[symbols[inner] - first]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + count, "left")
    skipped = start - (ends[low - 1] if low else 0)
    return expand(first, rules, symbols[low:high + 1])[skipped:skipped + count]


def _shards(tokenizer_file: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def shard(number: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        first, rules, symbols, ends = compress(ids, np.cumsum([len(t) // 4 for t in texts]) - 1)
        kind = "<u2" if first + len(rules) <= 1 << 16 else "<u4"
        sizes = np.diff(ends, prepend=-1)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([int(kind[-1])], pa.int32()), pa.array([first], pa.int64()),
             pa.array([rules.astype(kind).tobytes()], pa.binary()),
             pa.array([expansion_lengths(first, rules).astype("<u4").tobytes()], pa.binary()),
             pa.array([symbols.astype(kind).tobytes()], pa.binary()), pa.array([doc_ids], pa.list_(pa.int64())),
             pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64())],
            names=["shard", "width", "first_rule", "rules", "lengths", "symbols", "doc_ids", "doc_symbols", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        number, doc_ids, texts, size = None, [], [], 0
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("part", "doc_id", "text"))
            for part, doc_id, ids in zip(next(columns), next(columns), encoder.encode(next(columns))):
                number = part << 32 if number is None else number
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield shard(number, doc_ids, texts)
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if doc_ids:
            yield shard(number, doc_ids, texts)
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (doc_id, text; other columns are ignored) to the new folder ``path``.

    Documents come in ascending order of doc_id (null first, equal ids by text), each followed by ``end_id``. A null
    or empty text is its end id alone. An empty table makes a folder without shards.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id().cast("long")))
    ordered.mapInArrow(_shards(tokenizer_file, end_id), SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            kind = "<u2" if row["width"] == 2 else "<u4"
            first, rules = row["first_rule"], np.frombuffer(row["rules"], kind).reshape(-1, 2).astype(np.int64)
            symbols = np.frombuffer(row["symbols"], kind).astype(np.int64)
            sizes = np.ones(len(symbols), np.int64)
            inner = symbols >= first
            sizes[inner] = np.frombuffer(row["lengths"], "<u4")[symbols[inner] - first]
            ends = np.cumsum(sizes)[np.cumsum(row["doc_symbols"]) - 1]
            ids = memoryview(expand(first, rules, symbols).astype("<u4").tobytes())
            starts = np.concatenate(([0], ends[:-1]))
            checks = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * len(ends), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()), pa.array(checks, pa.int64())],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the files of :func:`write_token_files` and list their documents.

    Returns doc_id, start (tokens of all documents before it), n_tokens (with the end id) and ids_crc32 (of those ids
    as little-endian unsigned 32-bit integers).
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    # One small row for each shard of millions of tokens: a running total over them fits one task.
    before = files.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before"))
    found = files.mapInArrow(_documents, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(before, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and return the index that the files give."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path, word_tokenizer(tokenizer_dir))
    return read_token_index(spark, path)
