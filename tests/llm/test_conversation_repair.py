"""Repaired conversations against every possible repair. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from tickersift.llm.conversation_repair import repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, edit string"
PATTERN = re.compile(r"(s?(ua)+)?")


def order(turn):
    return [(v is not None, v) for v in turn[:1]] + [" " if v is None else v for v in turn[1:]]


def every_repair(turns):
    """All repairs with one insertion before each turn and two at the end, as (cost, edits, repaired turns)."""
    options, seen = [], set()
    for role, text in turns:
        blank, repeated = not text.strip(" \t\n\r\x0b\x0c"), (role, text) in seen
        seen.add((role, text))
        extra = 0 if text.rstrip(" \t\n\r\x0b\x0c")[-1:] in (".", "!", "?") else 5
        ways = [(2, "D", [])]
        if not blank and not repeated:
            ways += [(extra, "K", [(role, text)])] + [(1 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(ways)
    added = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    for way in product(*(part for ways in options for part in (added[:3], ways)), added):
        repaired = [turn for _, _, kept in way for turn in kept]
        if PATTERN.fullmatch("".join(role[:1] or "-" for role, _ in repaired)):
            yield sum(w[0] for w in way), "".join(w[1] for w in way), repaired


def wanted(turns):
    turns = [(t, r, x) for t, r, x in sorted(turns, key=order)]
    said = [(" " if r is None else r, " " if x is None else x) for _, r, x in turns]
    cost, audit, repaired = min(every_repair(said), key=lambda w: w[:2])
    numbers = {t for t, _, _ in turns if t is not None}
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for n, (role, text) in enumerate(said):
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in said[:n] else "truncated" if text.rstrip()[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    text = "\n".join(f"{r}:{x}" for r, x in repaired)
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    conversations = {}
    for conv in range(200):
        turns = [(rng.choice([0, 1, 2, 3, 5, None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                  rng.choice(["Hello.", "Why?", "cut off", "cut", "Yes! \n", "日本。", "", " \t", None])) for _ in range(rng.randint(1, 3))]
        conversations[conv if conv else None] = turns
    rows = [(conv, *turn, "clash") for conv, turns in conversations.items() for turn in turns]
    got = repair_report(repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5))).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {conv: wanted(turns) for conv, turns in conversations.items()}
    assert len(got) == len(conversations)


def least_edits(kinds):
    """The same edits by a plain table of (cost, edits so far) for each state."""
    from tickersift.llm.conversation_repair import _END, START, STATES, _moves

    best = {START: (0, "")}
    for kind in [*kinds, _END]:
        best = {after: min((best[b][0] + _moves(kind)[b][after][0], best[b][1] + _moves(kind)[b][after][1]) for b in best)
                for after in STATES}
    return best[START][1]


def test_long_conversations_are_divided_rightly():
    from tickersift.llm.conversation_repair import _solve

    rng = random.Random(5)
    for length in (0, 1, 2, 50, 333, 1000):
        kinds = bytes(rng.choices(range(12), k=length))
        assert "".join(_solve(kinds)) == least_edits(kinds)


def test_long_texts_and_no_turns(spark):
    long = "word " * 200_000 + "."
    turns = spark.createDataFrame([(1, 0, "user", long, "x"), (1, 1, "assistant", "Fine.", "x")], TURNS)
    edits = repair_conversations(turns)
    assert [(r.edit, r.role, r.text) for r in edits.collect()] == [("K", "user", long), ("K", "assistant", "Fine.")]
    assert repair_report(repair_conversations(turns.filter("false"))).collect() == []
