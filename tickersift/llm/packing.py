"""Best-fit packing of documents into sequences of fixed length, planned on the histogram of lengths.

Only longer documents are cut, into pieces of a whole sequence and a rest. The plan works on counts: there are
at most ``sequence_length`` different lengths, and equal sequences are one entry with a multiplicity, so the
driver's work does not grow with the number of documents. It says which slots the first, second, ... pieces of
each length take; the pieces then find their slots by a join on their rank within their length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickersift.llm.tables import read_documents
from tickersift.llm.tokens import text_encoder, word_tokenizer
from tickersift.session import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer_file: str, sequence_length: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids = text + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_length)):
                    own = ids[at:at + 4 * sequence_length]
                    out.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def plan_slots(histogram: dict[int, int], sequence_length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: (length, first rank, last rank, first sequence, pieces in each, offset).

    The pieces of a length with ranks from ``first rank`` to ``last rank`` fill sequences from ``first sequence``
    on, so many in each, from ``offset`` on. A piece goes to the fullest sequence with room for it, else to a new one.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first sequence, how many)
    rooms: list[int] = []
    slots, sequences = [], 0

    def put_back(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in free:
                free[room] = []
                bisect.insort(rooms, room)
            free[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first = sequence_length, sequences
                count = -(-left // (sequence_length // length))
                sequences += count
            each = room // length
            full, rest = min(count, left // each), 0
            if full < count:
                rest = left - full * each
            taken = full * each + rest
            slots.append((length, rank, rank + taken - 1, first, each, sequence_length - room))
            put_back(room - each * length, first, full)
            if rest:
                put_back(room - rest * length, first + full, 1)
            put_back(room, first + full + bool(rest), count - full - bool(rest))
            rank, left = rank + taken, left - taken
    return slots


def rank_within(rows: DataFrame, key: str, order: list[str], parts: int) -> DataFrame:
    """``rows`` with ``rank``, counted from 0 without gaps within ``key``; a common key is split into ``parts``."""
    split = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = split.groupBy(key, "part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select(key, "part", (F.sum("size").over(Window.partitionBy(key).orderBy("part")) - F.col("size"))
                          .alias("before"))
    local = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order)) - 1
    return split.withColumn("local", local).join(before, [key, "part"]).withColumn(
        "rank", F.col("before") + F.col("local")).drop("part", "local", "before")


def pack(docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into sequences of at most ``sequence_length`` tokens.

    Every document ends with ``end_id``. Returns for every piece: doc_id, piece (from 0), start (tokens of its
    document before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers), sequence_id
    and offset (its place there; a sequence has no gaps).

    A null or empty text is a document of its end id alone. Rows with a null or repeated doc_id are packed like
    all others, each on its own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(_cut(tokenizer_file, sequence_length, end_id), PIECES))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_slots(histogram, sequence_length),
                                  "slot_length long, low long, high long, first long, each long, offset long")
    parts = max(1, -(-sum(histogram.values()) // 100_000))
    ranked = rank_within(pieces, "length", ["doc_id", "piece", "start", "ids_crc32"], parts)
    # At most a few slots for each of the sequence_length different lengths: small enough to broadcast.
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                         & F.col("rank").between(F.col("low"), F.col("high")))
    step = F.col("rank") - F.col("low")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("first") + F.floor(step / F.col("each"))).alias("sequence_id"),
                         (F.col("offset") + step % F.col("each") * F.col("length")).alias("offset"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens of the word-level vocabulary."""
    return pack(read_documents(spark, data_dir), word_tokenizer(tokenizer_dir))
