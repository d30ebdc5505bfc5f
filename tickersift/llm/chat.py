"""Chat formatting with a template that is only ever called, never read.

To learn which part of the output belongs to which turn, each conversation is rendered again after every turn,
and each output is compared with the one before. What was added is the new turn's span. If the earlier output is
no longer a prefix, the template rewrites history (for example, by dropping old turns) and spans would be wrong;
such conversations are marked instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A template turns a list of (role, text) into one string.
Template = Callable[[list[tuple[str, str]]], str]

_CONTROL = re.compile(r"<(?=[|\\])")


def escape(text: str) -> str:
    r"""Texts may contain control strings. ``<|`` becomes ``<\|``, and ``<\`` becomes ``<\\``, which keeps them apart."""
    return _CONTROL.sub(r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=[|\\])", "<", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The library's own template: ``<|turn|>role<|text|>text<|end|>`` for each turn."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>" for role, text in turns)


def turn_spans(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The output for all ``turns`` and the span of each, or None in their place if the template rewrites history."""
    before, spans = template([]) if turns else "", []
    for n in range(1, len(turns) + 1):
        after = template(turns[:n])
        if not after.startswith(before):
            return template(turns), None
        spans.append((len(before), len(after)))
        before = after
    return before, spans


def text_span(formatted: str, span: tuple[int, int]) -> tuple[int, int]:
    """Where the text of a turn stands within its span of a :func:`marked_turns` output."""
    start = formatted.index("<|text|>", *span) + len("<|text|>")
    return start, span[1] - len("<|end|>")


def read_turn(formatted: str, span: tuple[int, int]) -> tuple[str, str]:
    """Role and text of a turn, read back from a :func:`marked_turns` output."""
    start, end = text_span(formatted, span)
    return unescape(formatted[span[0] + len("<|turn|>"):start - len("<|text|>")]), unescape(formatted[start:end])


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text; other columns are ignored), one row for each conversation.

    Returns conv_id, formatted, roles, starts and ends (the span of each turn, in code points) and rewrites
    (whether the template changes earlier output when turns are added; there are no spans then).

    Turns come in the order of ``turn``, equal ones by role and text; nulls come first. A null role or text is
    empty. Repeated rows are turns like others. Turns with a null conv_id form one conversation. A conversation must
    fit into a task, as its template needs all of it at once.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for said in batch["said"]:
                own = [(t["role"], t["text"]) for t in said]
                formatted, spans = turn_spans(own, template)
                out.append((formatted, [r for r, _ in own], [a for a, _ in spans or []], [b for _, b in spans or []], spans is None))
            found = pd.DataFrame(out, columns=["formatted", "roles", "starts", "ends", "rewrites"])
            yield pd.concat([batch[["conv_id"]].reset_index(drop=True), found], axis=1)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    said = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), *text)))
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said.alias("said")).mapInPandas(
        run, "conv_id long, formatted string, roles array<string>, starts array<long>, ends array<long>, rewrites boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read :func:`marked_turns` outputs back and sum them up.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline of each turn), loss_chars and loss_sha256
    (of the texts that the assistant said, which are all that a model is trained on) and formatted_chars.
    """
    import hashlib

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                turns = [read_turn(row.formatted, span) for span in zip(row.starts, row.ends)]
                loss = "".join(text for role, text in turns if role == "assistant")
                out.append((row.conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss),
                            len(row.formatted)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                      "formatted_chars long")
