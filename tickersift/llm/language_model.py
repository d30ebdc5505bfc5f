"""Scoring texts with a bigram model whose counts live in a log-frequency Bloom filter.

The filter holds, for an n-gram seen c times, the items (n-gram, 1), (n-gram, 2), ... up to the logarithm of c. A
reader asks for level after level until one is missing; the last one found gives back the count, to within half a
step. So a bit array replaces a table of all n-grams.

The array grows with the texts and is cut into slices. Each chunk of texts sends its distinct n-grams to their slices, with how often
its training texts have them. One task builds a slice from all counts and answers each chunk with the levels of its n-grams there. So
neither the array nor the texts are ever sent around whole, and the work grows no faster than the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.language_id import held_out
from tickersift.llm.tables import read_documents
from tickersift.llm.words import MULTIPLIERS, hash_words, mix, split_words, word_hash
from tickersift.session import cut_lineage

#: Counts are kept as levels of this logarithm, exact up to 3.
STEP = 1.5
#: Bits set for each item.
PROBES = 4
#: The array has at least so many slices, and more when a slice would have more than ``SLICE_BITS``.
SLICES = 256
SLICE_BITS = 1 << 24
#: Texts that are scored together.
CHUNK = 1000
#: Common words, of 16 bytes each, that are sent to every worker with their exact counts; all other words are looked up by a join.
BROADCAST_BYTES = 4_800_000
#: Weight of the bigram estimate against the unigram estimate.
BIGRAM_WEIGHT = 0.2

_END = np.array([word_hash(b"", seed=1)], np.uint64)  # no word hashes with this seed


def in_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the memory that arrays over all tokens of a batch take."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``, in lower case, and of the end that follows them."""
    return np.concatenate([hash_words(split_words(text)), _END])


def bigrams(tokens: np.ndarray) -> np.ndarray:
    """For each token, the hash of the token before it (the end mark at the start) together with it."""
    return mix(np.concatenate([_END, tokens[:-1]]) * MULTIPLIERS[1] + tokens * MULTIPLIERS[2])


def _unigram_keys(tokens: np.ndarray) -> np.ndarray:
    return mix(tokens * MULTIPLIERS[4])


def slice_numbers(grams: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each n-gram: the first bits of its hash, so that sorted n-grams are sorted by slice."""
    return grams >> np.uint64(65 - slices.bit_length())


def in_slice(grams: np.ndarray, slices: int) -> np.ndarray:
    """The next 32 bits of the hash, which stand for the n-gram within its slice; two of a full slice share them once in 2,000 times."""
    return ((grams << np.uint64(slices.bit_length() - 1)) >> np.uint64(32)).astype(np.uint32)


def _places(grams: np.ndarray, level: int | np.ndarray, slice_bits: int) -> Iterator[np.ndarray]:
    """The bits, within its slice, that stand for each n-gram at ``level``."""
    x = mix(mix(grams.astype(np.uint64) * MULTIPLIERS[0]) + np.asarray(level, np.uint64) * MULTIPLIERS[3])
    other = (x >> np.uint64(32)) | np.uint64(1)
    for _ in range(PROBES):
        yield (x & np.uint64(slice_bits - 1)).astype(np.int64)
        x = x + other


def slice_of(grams: np.ndarray, counts: np.ndarray, slice_bits: int) -> np.ndarray:
    """The bits that stand for distinct n-grams seen ``counts`` times (1 or more)."""
    array = np.zeros(slice_bits // 8, np.uint8)
    levels = 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        grams, levels = grams[levels >= level], levels[levels >= level]
        for at in _places(grams, level, slice_bits):
            np.bitwise_or.at(array, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return array


def stored_levels(bits: np.ndarray, grams: np.ndarray, slice_bits: int) -> np.ndarray:
    """The highest level of each of ``grams`` that their slice holds; 0 for nearly all that were never seen."""
    level = np.zeros(len(grams), np.uint8)
    active = np.arange(len(grams))
    while len(active):
        g = grams[active]
        found = np.ones(len(g), bool)
        for at in _places(g, int(level[active[0]]) + 1, slice_bits):
            found &= (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        active = active[found]
        level[active] += 1
    return level


def level_counts(level: np.ndarray) -> np.ndarray:
    """About how often an n-gram of each level was seen: exact up to 3."""
    low, high = np.ceil(STEP ** (level - 1.0) - 1e-9), np.ceil(STEP ** level.astype(float) - 1e-9) - 1
    return np.where(level > 0, (low + np.maximum(low, high)) / 2, 0.0)


def filter_shape(tokens: int) -> tuple[int, int]:
    """Number of slices and bits in each, both powers of two, for at least 8 bits for each of ``tokens``."""
    size = 1 << max(20, (8 * tokens).bit_length())
    slices = max(SLICES, size // SLICE_BITS)
    return slices, size // slices


def _packed(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed, their lowest bytes first: the highest ones are mostly equal."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: np.dtype, count: int) -> np.ndarray:
    parts = np.frombuffer(pa.decompress(packed, count * kind.itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(parts.reshape(kind.itemsize, count).T).view(kind)[:, 0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of texts: their ids, their sizes, the distinct tokens and where each of them stands."""
    for batch in in_slices(batches, CHUNK):
        texts = [text_tokens(t) for t in batch.column("text").to_pylist()]
        words, index, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # common words get small numbers, which take less room compressed
        number = np.empty(len(words), np.min_scalar_type(len(words)))
        number[order] = np.arange(len(words))
        whole = pa.array([0, len(texts)], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*(pa.ListArray.from_arrays(whole, batch.column(c)) for c in ("doc_id", "held_out")),
             pa.ListArray.from_arrays(whole, pa.array([len(t) for t in texts], pa.int64())),
             pa.array([words[order].tobytes()]), pa.array([_packed(number[index])])],
            names=["doc_id", "held_out", "sizes", "words", "index"])


def _read_chunk(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The size of each text of a chunk, whether each of its tokens is learned from, the distinct tokens, and the number of each token."""
    sizes = batch.column("sizes")[row].values.to_numpy()
    learn = np.array([held is False for held in batch.column("held_out")[row].as_py()], bool)
    words = np.frombuffer(batch.column("words")[row].as_py(), np.uint64)
    index = _unpacked(batch.column("index")[row].as_py(), np.min_scalar_type(len(words)), int(sizes.sum()))
    return sizes, np.repeat(learn, sizes), words, index


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the training texts of each chunk have each token."""
    for batch in batches:
        for row in range(batch.num_rows):
            _, learn, words, index = _read_chunk(batch, row)
            counts = np.bincount(index[learn], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words[counts > 0].view(np.int64)), pa.array(counts[counts > 0])], names=["gram", "n"])


def _distinct_grams(words: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of a chunk in ascending order, and where in it the unigram of each word and the bigram that ends with each token are."""
    pairs, of_token = np.unique(bigrams(words[index]), return_inverse=True)  # an end stands before each text's first word
    grams = np.concatenate([_unigram_keys(words), pairs])
    order = np.argsort(grams)
    place = np.empty(len(grams), np.int64)
    place[order] = np.arange(len(grams))
    return grams[order], place[:len(words)], place[len(words):][of_token]


def _by_slice(slices: int):
    """One row for each chunk and slice: the chunk's n-grams there and their counts in training texts; places are stored as gaps, which are small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, learn, words, index = _read_chunk(batch, row)
                grams, alone, pairs = _distinct_grams(words, index)
                counts = np.bincount(pairs[learn], minlength=len(grams))
                counts[alone] += np.bincount(index[learn], minlength=len(words))
                number, first = np.unique(slice_numbers(grams, slices), return_index=True)
                parts = zip(np.split(in_slice(grams, slices), first[1:]), np.split(counts, first[1:]))
                packed = [(len(g), _packed(np.diff(g, prepend=np.uint32(0))), n.astype(np.min_scalar_type(n.max())).tobytes()) for g, n in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number.astype(np.int32)), pa.array(np.repeat(batch.column("chunk")[row].as_py(), len(number))),
                     *map(pa.array, zip(*packed), (pa.int32(), pa.binary(), pa.binary()))],
                    names=["slice", "chunk", "size", "gaps", "counts"])
    return run


def _slice_levels(slice_bits: int):
    """Build each slice from all rows for it, and look up the n-grams of each of these rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("slice", "chunk", "size", "gaps", "counts"))))
        for number, own in groupby(rows, key=lambda row: row[0]):
            _, chunks, sizes, gaps, counts = zip(*own)
            parts = [np.cumsum(_unpacked(g, np.dtype(np.uint32), n), dtype=np.uint32) for g, n in zip(gaps, sizes)]
            seen = np.concatenate([np.frombuffer(c, f"u{len(c) // n}") for c, n in zip(counts, sizes)])
            grams, back = np.unique(np.concatenate(parts), return_inverse=True)
            total = np.bincount(back, seen, len(grams))
            bits = slice_of(grams[total > 0], total[total > 0], slice_bits)
            levels = np.split(stored_levels(bits, grams, slice_bits)[back], np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array([number] * len(chunks), pa.int32()),
                                              pa.array([own.tobytes() for own in levels], pa.binary())], names=["chunk", "slice", "levels"])
    return run


def with_levels(chunks: DataFrame, slices: int, slice_bits: int) -> DataFrame:
    """``chunks`` with the levels that the log-frequency Bloom filter of all training texts has for their distinct n-grams."""
    sent = chunks.select("chunk", "held_out", "sizes", "words", "index").mapInArrow(_by_slice(slices), "slice int, chunk long, size int, gaps binary, counts binary")
    answers = sent.repartition("slice").sortWithinPartitions("slice").mapInArrow(_slice_levels(slice_bits), "chunk long, slice int, levels binary")
    levels = answers.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("slice", "levels"))).alias("found"))
    return chunks.join(levels.select("chunk", F.col("found.levels").alias("levels")), "chunk")


def _score(words: np.ndarray, counts: np.ndarray, total: int, distinct: int, once: int):
    """Score the texts of each chunk; also sum up the add-one estimate of common words and list the others."""
    unseen = max(once, 1) / (total + 1)
    add_one = np.log10((counts + 1) / (total + distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, _, own, index = _read_chunk(batch, row)
                _, of_word, of_token = _distinct_grams(own, index)
                seen = level_counts(np.frombuffer(b"".join(batch.column("levels")[row].as_py()), np.uint8))
                alone, pairs = seen[of_word][index], seen[of_token]
                starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
                context = np.concatenate((alone[-1:], alone[:-1]))
                single = np.where(alone > 0, (1 - unseen) * alone / max(total, 1), unseen)
                both = np.where(context > 0, np.minimum(1.0, pairs / np.maximum(context, 1)), 0.0)
                score = np.log10(np.where(context > 0, BIGRAM_WEIGHT * both + (1 - BIGRAM_WEIGHT) * single, single))
                at = np.minimum(np.searchsorted(words, own), max(0, len(words) - 1))
                is_common = words[at] == own if len(words) else np.zeros(len(own), bool)
                common = is_common[index]
                known = np.where(is_common, add_one[at], 0.0)[index] if len(words) else np.zeros(len(index))
                rare = own[index[~common]].view(np.int64)
                ends = np.cumsum(np.add.reduceat(~common, starts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row].values, batch.column("held_out")[row].values, pa.array(sizes, pa.int64()),
                     pa.array(np.add.reduceat(common.astype(np.int64), starts)), pa.array(np.add.reduceat(known, starts)),
                     pa.array(np.add.reduceat(score, starts)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(rare))],
                    names=["doc_id", "held_out", "n_tokens", "common", "common_score", "score", "rare"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, held_out) that are not held out, and score all rows.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-one unigram counts, exact) and score (by the bigram model, log10 too). Words
    never seen share the probability that words seen once suggest.

    A null text has only its end. With nothing to learn from, all tokens are unknown. Rows with null or repeated ids
    are scored each on their own. An empty table gives an empty result. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    chunks = cut_lineage(docs.mapInArrow(_chunks, "doc_id array<long>, held_out array<boolean>, sizes array<long>, words binary, index binary")
                         .withColumn("chunk", F.monotonically_increasing_id()))
    vocabulary = cut_lineage(chunks.select("held_out", "sizes", "words", "index").mapInArrow(_training_words, "gram long, n long")
                             .groupBy("gram").agg(F.sum("n").alias("n")))
    sizes = {r["n"]: r["count"] for r in vocabulary.groupBy("n").count().collect()}  # as many rows as different counts
    total, distinct = sum(n * c for n, c in sizes.items()), sum(sizes.values())
    least, room = 1 + max(sizes, default=0), BROADCAST_BYTES // 16
    for n in sorted(sizes, reverse=True):
        room -= sizes[n]
        if room < 0:
            break
        least = n
    common = vocabulary.filter(F.col("n") >= least).toPandas()
    words = common["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    tokens = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    scored = cut_lineage(with_levels(chunks, *filter_shape(tokens)).mapInArrow(
        _score(words[order], common["n"].to_numpy(np.int64)[order], total, distinct, sizes.get(1, 0)),
        "doc_id long, held_out boolean, n_tokens long, common long, common_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("gram"))
            .join(vocabulary.filter(F.col("n") < least), "gram", "left").groupBy("row")
            .agg(F.count("n").alias("found"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1))))
                 .alias("rare_score")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    return score_texts(read_documents(spark, data_dir).withColumn("held_out", held_out(2, 7)))
