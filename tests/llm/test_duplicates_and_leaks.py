"""Near duplicates and benchmark passages against brute force."""

import random
from itertools import combinations

import pytest

from tickersift.llm.decontamination import benchmark_matches, best_match, pieces, plain
from tickersift.llm.minhash import near_duplicates


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set())


@pytest.mark.parametrize("n, percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(documents, texts, n, percent):
    sets = [shingles(t, n) for _, t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((d for (d, _), h in zip(texts, group) if h == g and d is not None), default=None) for g in group}
    want = sorted((repr(d), len(s), repr(lowest[g]), d == lowest[g]) for (d, _), s, g in zip(texts, sets, group))
    got = near_duplicates(documents, n, percent).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id), r.kept) for r in got) == want


def test_no_documents(nothing, spark):
    assert near_duplicates(nothing).collect() == []
    item = spark.createDataFrame([(1, "a benchmark item that is long enough to be looked for")], "item_id long, text string")
    assert benchmark_matches(nothing, item).collect() == []


def edit_distance_to_part(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, c in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != c), row[j] + 1, new[-1] + 1))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance_equals_dynamic_programming():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 120)))
        assert best_match(pattern, text) == edit_distance_to_part(pattern, text)


def test_pieces_cover_the_item():
    assert "".join(p for _, p in pieces("abcdefghijk", 3)) == "abcdefghijk"
    assert len(pieces("abcdefghijk", 3)) == 4


def test_passages_with_few_edits_are_found(spark):
    # The item and the edited passages are made up for the test.
    item = "The quick brown fox jumps over the lazy dog, while seven wizards quietly box five jugs."
    texts = {1: f"before {item} after", 2: item.upper().replace(" ", "\n"), 3: item.replace("wizards", "wizzards").replace("jugs", "jug"),
             4: "The quick brown fox jumps over something else entirely and goes home to sleep for a week.", 5: None, 6: "", 7: item + item}
    docs = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(9, item), (10, "dog"), (11, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_matches(docs, bench).collect()}
    assert got == {(1, 9): 0, (2, 9): 0, (3, 9): 2, (7, 9): 0}
    assert plain("  A-b\n c_D ") == "a b c d"
    assert benchmark_matches(docs, bench.filter("false")).collect() == []
