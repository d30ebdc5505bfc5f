"""Packing and token files: exact ids, gapless sequences, random access."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickersift.llm.packing import pack, plan_slots
from tickersift.llm.token_files import SCHEMA, compress, expand, read_token_index, read_tokens, write_token_files
from tickersift.llm.tokens import TextEncoder
from tickersift.session import scratch_path


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_encode_like_whole_texts(tokenizer_file, ids_of, texts):
    odd = ["It's A TEST. <|ENDOFTEXT|><|endoftext|>. Straße!! 12.5, ,,a ΑΣ. ΑΣ", "a\x1cb\x85c.", "...", None, "É́. don't DON'T, x'S."]
    every = odd + [t for _, t in texts]
    assert list(TextEncoder(tokenizer_file).encode(every)) == [np.array(ids_of(t), "<u4").tobytes() for t in every]


def test_words_of_odd_characters(tokenizer_file, ids_of):
    characters = [chr(c) for c in range(0x21, 0x600)] + list("\u212b\u212a\u1e9e\u2126\u0301中\ufb01\u2160\u200d😀")
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(characters[:94] if i % 2 else characters, 5)) for i in range(4000)]
    assert list(TextEncoder(tokenizer_file).encode(words)) == [np.array(ids_of(w), "<u4").tobytes() for w in words]


@pytest.mark.parametrize("length", [16, 2048])
def test_packing(documents, texts, tokenizer_file, ids_of, length):
    want = Counter()
    for doc_id, text in texts:
        ids = ids_of(text) + [0]
        want.update((doc_id, n, at, len(ids[at:at + length]), crc(ids[at:at + length])) for n, at in enumerate(range(0, len(ids), length)))
    rows = pack(documents, tokenizer_file, length).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= length
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / length + 1


def test_plan_fills_fullest_sequences_first():
    assert plan_slots({6: 2, 4: 1, 3: 3}, 10) == [(6, 0, 1, 0, 1, 0), (4, 0, 0, 0, 1, 6), (3, 0, 0, 1, 1, 6), (3, 1, 2, 2, 3, 0)]


def test_token_files_read_back(spark, documents, texts, tokenizer_file, ids_of):
    path = scratch_path(spark, "files")
    write_token_files(documents, path, tokenizer_file)
    start, want = 0, []
    for doc_id, text in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, (x[1] or "").encode())):
        ids = ids_of(text) + [2]
        want.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert [tuple(r) for r in read_token_index(spark, path).orderBy("start").collect()] == want
    shard = next(r.asDict() for r in spark.read.schema(SCHEMA).parquet(path).collect() if 207 in r["doc_ids"])
    ids = ids_of("long " * 30_000) + [2]
    for at, count in ((0, 5), (12_345, 700), (len(ids) - 3, 3)):
        assert read_tokens(shard, shard["doc_ids"].index(207), at, count).tolist() == ids[at:at + count]


def test_compression_is_exact_and_keeps_documents_apart():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 20_000):
        ids = rng.zipf(1.3, size).clip(max=3000).astype(np.uint32)
        last = rng.random(size) < 0.05
        last[-1] = True
        first, rules, symbols, ends = compress(ids, np.flatnonzero(last))
        assert (expand(first, rules, symbols) == ids).all()
        sizes = np.array([len(expand(first, rules, s)) for s in np.split(symbols, ends + 1)[:-1]])
        assert (np.cumsum(sizes) - 1 == np.flatnonzero(last)).all()


def test_no_documents(spark, nothing, tokenizer_file):
    assert pack(nothing, tokenizer_file).collect() == []
    path = scratch_path(spark, "files")
    write_token_files(nothing, path, tokenizer_file)
    assert read_token_index(spark, path).collect() == []
