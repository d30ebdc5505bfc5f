"""Conversations put back into the order of a chat: an optional system turn, then user and assistant in turn.

Each turn is kept, given the other role or deleted, and missing turns are inserted empty, at the least total cost.
What may follow depends only on the last turn kept, so four states and their costs describe any point of a
conversation. The edits are found by divide and conquer: costs from the start and costs from the end meet in the middle,
which fixes the state there, and both halves are solved in the same way. Only cost vectors are held, never a table of
all turns and states, so memory grows with the number of turns alone.
"""

from __future__ import annotations

import pickle
import re
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs on top if it stays.
TRUNCATED_COST = 5

#: The state is the last turn that stays: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_END = 255
_NEVER = 1 << 60
#: Rows and characters of one output batch.
_BATCH_ROWS, _BATCH_CHARS = 5000, 1 << 24
#: Conversations above this size are kept in a temporary file while their edits are sought.
_IN_MEMORY = 1 << 25

_LAST_SIGN = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
_OUT = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()),
                  ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])


def _next(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _kind(role: str, fault: str | None) -> int:
    """All that the edits of a turn depend on: its role's initial, and whether it must go or costs more if it stays."""
    weight = 0 if fault is None else 1 if fault == TRUNCATED else 2
    return _INITIALS.get(role[:1], START) * 3 + weight


@lru_cache(maxsize=None)
def _moves(kind: int) -> tuple[tuple[tuple[int, str], ...], ...]:
    """``[before][after]``: the least cost of one turn between two states, with its edits (the ASCII-least of equals)."""
    best = [[(_NEVER, "")] * 4 for _ in STATES]
    for before in STATES:
        if kind == _END:  # what is still missing at the end
            missing = {START: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}[before]
            best[before][START] = (missing * COSTS[INSERT], INSERT * missing)
            continue
        role, weight = divmod(kind, 3)
        for inserted in range(2):
            at = _next(before) if inserted else before
            ways = [(at, DELETE, 0)]
            if weight < 2:
                ways.append((_next(at), REROLE, weight * TRUNCATED_COST))
                if role != START and (role == _next(at) or role == SYSTEM and at == START):
                    ways.append((role, KEEP, weight * TRUNCATED_COST))
            for after, edit, extra in ways:
                way = (inserted * COSTS[INSERT] + COSTS[edit] + extra, INSERT * inserted + edit)
                best[before][after] = min(best[before][after], way)
    return tuple(map(tuple, best))


def _forward(kinds: bytes, lo: int, hi: int, start: int) -> tuple[list[int], list[int]]:
    """The cost of reaching each state after turns ``lo`` to ``hi``, and the ASCII order of the edits that do it.

    Edits of equally many turns never begin one another (each turn ends in a letter other than an insertion), and
    different states come from different edits, so an order of four is enough to compare them.
    """
    cost = [_NEVER] * 4
    cost[start] = 0
    order = [0] * 4
    for at in range(lo, hi):
        moves = _moves(kinds[at])
        reached = [min((cost[b] + moves[b][after][0], order[b], moves[b][after][1]) for b in STATES) for after in STATES]
        cost = [min(r[0], _NEVER) for r in reached]
        ranks = sorted({r[1:] for r in reached})
        order = [ranks.index(r[1:]) for r in reached]
    return cost, order


def _backward(kinds: bytes, lo: int, hi: int, end: int) -> list[int]:
    cost = [_NEVER] * 4
    cost[end] = 0
    for at in range(hi - 1, lo - 1, -1):
        moves = _moves(kinds[at])
        cost = [min(min(moves[b][after][0] + cost[after] for after in STATES), _NEVER) for b in STATES]
    return cost


def _solve(kinds: bytes) -> list[str]:
    """The cheapest edits for each turn, and last those at the end; of equally cheap ones the ASCII-least."""
    kinds += bytes([_END])
    edits = [""] * len(kinds)
    parts = [(0, len(kinds), START, START)]
    while parts:
        lo, hi, start, end = parts.pop()
        if hi - lo == 1:
            edits[lo] = _moves(kinds[lo])[start][end][1]
            continue
        mid = (lo + hi) // 2
        before, order = _forward(kinds, lo, mid, start)
        after = _backward(kinds, mid, hi, end)
        crossing = min(STATES, key=lambda s: (before[s] + after[s], order[s]))
        parts += [(lo, mid, start, crossing), (mid, hi, crossing, end)]
    return edits


_solve_short = lru_cache(maxsize=1 << 16)(_solve)


def find_fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; ``seen`` holds the role and text of the turns before and takes up this one."""
    last = _LAST_SIGN.search(text)
    said = xxhash.xxh3_128_digest(f"{role}\0{text}".encode("utf-8", "surrogatepass"))
    repeated = said in seen
    seen.add(said)
    if last is None:
        return BLANK
    if repeated:
        return DUPLICATE
    return None if last[0] in ".!?" else TRUNCATED


def _edit(conv_id: int | None, turns: Iterable[tuple]) -> Iterator[tuple]:
    """The rows of one conversation with their edits, in order."""
    kinds, seen = bytearray(), set()
    with tempfile.SpooledTemporaryFile(max_size=_IN_MEMORY) as kept:
        for turn, role, text in turns:
            fault = find_fault(role, text, seen)
            kinds.append(_kind(role, fault))
            pickle.dump((turn, role, text, fault), kept)
        kept.seek(0)
        state = START
        for edits in (_solve_short if len(kinds) < 100 else _solve)(bytes(kinds)):
            for edit in edits:
                turn, role, text, fault = (None, None, "", None) if edit == INSERT else pickle.load(kept)
                new = role
                if edit == KEEP:
                    state = _INITIALS[role[:1]]
                elif edit != DELETE:
                    state = _next(state)
                    new = _ROLES[state]
                yield conv_id, edit, turn, role, new, text, fault


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from itertools import groupby

    rows, chars = [], 0
    for conv_id, turns in groupby(_read(batches), key=lambda row: row[0]):
        for row in _edit(conv_id, (t[1:] for t in turns)):
            rows.append(row)
            chars += len(row[5])
            if len(rows) >= _BATCH_ROWS or chars >= _BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _OUT)], schema=_OUT)
                rows, chars = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _OUT)], schema=_OUT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit ``turns`` (conv_id, turn, role, text; other columns are ignored) into well-formed conversations.

    Returns one row for each edit: conv_id, edit (K keep, R give the role that is due, D delete, I insert), turn,
    old_role, role, text and fault (blank; duplicate, when the conversation had the same role and text before; or
    truncated, when the text does not end in a full stop, exclamation or question mark). The repaired conversation is what
    remains without the deleted rows. All rows of a conversation lie in one partition, next to each other and in order.

    Turns are taken in the order of ``turn``, equal ones by role and text; nulls come first. A null role or text counts as one space, so
    such a text is blank and such a role can't stay. Repeated rows are duplicates. Rows with a null conv_id form one
    conversation. An empty table gives an empty result. Texts stream through: of a long conversation a task
    holds one byte and one hash for each turn.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair, "conv_id long, edit string, turn long, old_role string, role string, text string, fault string"))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib
    from itertools import groupby

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in _OUT.names))

    def summary(conv_id: int | None, edits: Iterable[tuple]) -> tuple:
        faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        low = high = last_turn = last_role = None
        turns = illegal = cost = stayed = 0
        audit, digest = [], hashlib.sha256()
        for _, edit, turn, old_role, role, text, fault in edits:
            audit.append(edit)
            cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            if edit != INSERT:
                if fault:
                    faults[fault] += 1
                illegal += last_role is not None and last_role[:1] + old_role[:1] not in ("su", "ua", "au")
                last_role = old_role
                if turn is not None:
                    low, high, turns = turn if low is None else low, turn, turns + (turn != last_turn)
                    last_turn = turn
            if edit != DELETE:
                digest.update(f"{chr(10) * (stayed > 0)}{role}:{text}".encode("utf-8", "surrogatepass"))
                stayed += 1
        gaps = high - low + 1 - turns if turns else 0
        return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    names = ["conv_id", "gaps", *(BLANK, DUPLICATE, TRUNCATED), "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    done = []
    for conv_id, edits in groupby(rows(), key=lambda row: row[0]):
        done.append(summary(conv_id, edits))
        if len(done) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of a :func:`repair_conversations` result, which must come straight from there.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the number of blank, duplicate and truncated
    turns, illegal (neighbouring roles that can't follow each other), cost, audit (the edits' letters in order) and repaired_sha256
    (of the repaired turns as ``role:text``, one below the other).
    """
    return edits.mapInArrow(_summarise, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                        "cost long, audit string, repaired_sha256 string")
