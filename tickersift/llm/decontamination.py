"""Benchmark passages in documents, found in spite of small edits.

A benchmark item of n characters may differ from the text by a budget of k edits. Cut into k + 1 pieces, at least
one piece must then occur unchanged. One automaton looks for all pieces of all items at once; around each hit,
Myers' bit-parallel distance tells whether the whole item is there. Case, punctuation and white space do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.tables import read_corpus_table, read_documents

#: Items are searched in blocks of about this many characters, so a large benchmark needs more passes, not more memory.
BLOCK_CHARS = 20_000_000
_BETWEEN = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower case, with one space between runs of letters and digits."""
    return _BETWEEN.sub(" ", (text or "").lower()).strip()


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between ``pattern`` and any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    ones = (1 << len(pattern)) - 1
    last = 1 << (len(pattern) - 1)
    plus, minus, distance = ones, 0, len(pattern)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(diagonal | plus) & ones
        down = plus & diagonal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up, down = up << 1 & ones, down << 1 & ones
        plus = down | ~(vertical | up) & ones
        minus = up & vertical
        if distance < best:
            best, end = distance, at
    return best, end


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` in ``budget`` + 1 pieces of nearly equal length, each with its place."""
    cuts = [round(i * len(item) / (budget + 1)) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def _search(items: list[tuple[int, str]], edits_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not items:
            return
        places: dict[str, list[tuple[int, int]]] = {}
        budgets = [len(text) * edits_percent // 100 for _, text in items]
        for n, (_, text) in enumerate(items):
            for at, piece in pieces(text, budgets[n]):
                places.setdefault(piece, []).append((n, at))
        automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            automaton.add_word(piece, (len(piece), found))
        automaton.make_automaton()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = plain(raw)
                tried: set[tuple[int, int]] = set()
                best: dict[int, tuple[int, int]] = {}
                for end, (length, found) in automaton.iter(text):
                    for n, at in found:
                        start = end + 1 - length - at
                        if (n, start) in tried or n in best and best[n][0] == 0:
                            continue
                        tried.add((n, start))
                        item, low = items[n][1], max(0, start - budgets[n])
                        window = text[low:start + len(item) + budgets[n]]
                        distance, stop = (0, start + len(item) - low) if text.startswith(item, max(start, 0)) and start >= 0 \
                            else best_match(item, window)
                        if distance <= budgets[n] and (n not in best or distance < best[n][0]):
                            best[n] = (distance, low + stop)
                out += [(doc_id, items[n][0], distance, stop) for n, (distance, stop) in sorted(best.items())]
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                names=["doc_id", "item_id", "edits", "ends_at"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edits_percent: int = 6, min_chars: int = 40) -> DataFrame:
    """Which of ``docs`` (doc_id, text) contain which item of ``benchmark`` (item_id, text).

    Returns a row for each document and item: doc_id, item_id, edits (the smallest number found, at most
    ``edits_percent`` per cent of the item's characters) and ends_at (where that match ends in the plain text).

    Items with fewer than ``min_chars`` plain characters, null ones included, match nothing: so short a passage
    says nothing about its origin. A null text contains nothing. Repeated rows and null ids are reported as they
    come; an empty table on either side gives an empty result. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    usable = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.length("text") >= min_chars)
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    found = None
    for block in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        items = [(r["item_id"], text) for r in rows if len(text := plain(r["text"])) >= min_chars]
        part = docs.mapInArrow(_search(items, edits_percent), "doc_id long, item_id long, edits int, ends_at long")
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains, exactly or with small edits."""
    return benchmark_matches(read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark"))
