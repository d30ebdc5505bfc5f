"""Filter counts against running each order step by step. All documents are made up for the tests."""

import random
import re
from itertools import permutations

from tickersift.llm.filter_audit import failed_filters, filter_interactions, unpack, wide_counters

DOCUMENTS = "doc_id long, text string, source string, part string, mask string, good string"


def failures(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows)}


def test_counts_equal_those_of_single_runs(spark):
    rng = random.Random(8)
    rows = []
    for doc_id in range(150):
        words = [rng.choice(["Word", "word", "é", "日本"]) + str(rng.randrange(rng.choice([20, 2000]))) for _ in range(rng.choice([10, 49, 50, 80]))]
        rows.append((doc_id, " ".join(words) + rng.choice(["", "", " #tag", "\t\n"]), rng.choice(["a", "a", "b", None, ""])))
    rows += [(n, rows[7][1], "a") for n in range(200, 230)] + [(300, None, "b"), (301, "", "b"), (None, rows[3][1], "b"), (5, rows[5][1], "a")]
    labels = [(n, rng.choice([0, 1, None]), rng.choice([0, 0, 1])) for n in range(0, 320, 2)] + [(4, 1, 1), (None, 1, 1)]
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    parts = {}
    for doc_id, text, source in rows:
        parts.setdefault(source or "", []).append((doc_id, failures(text or "", doc_id, rows)))
    want = {}
    for part, docs in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                shapley[f] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), sum(d[1][f] for d in docs) - len(gone),
                                                    sum(d[1][f] and sum(d[1].values()) == 1 for d in docs),
                                                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone), f]
        for key, counts in want.items():
            if key[0] == part:
                counts[-1] = shapley[counts[-1]]
    documents = spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], DOCUMENTS).repartition(4)
    found = filter_interactions(failed_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    assert len(found) == 600 * len(parts)
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == want


def test_fields_do_not_overflow():
    huge = 10 ** 18
    counts, documents = unpack(huge * wide_counters(3)[0b111] + 3 * wide_counters(3)[0], 3)
    assert documents == huge + 3 and (counts[:, 0] == huge).all() and not counts[:, 1:].any()


def test_no_documents(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert filter_interactions(failed_filters(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).collect() == []
