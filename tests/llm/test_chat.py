"""Chat formatting: exact spans and round trips for texts that imitate control strings."""

import hashlib

from tickersift.llm.chat import conversation_digests, escape, format_conversations, marked_turns, turn_spans, unescape


def test_escaping_is_reversible_and_hides_control_strings():
    for text in ("<|end|>", r"<\|end|>", r"<\\|x", "<", "a<|<|", r"<\<|", "</s>[INST]", ""):
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text)


def test_templates_that_rewrite_history_are_detected():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert turn_spans(turns, lambda t: "".join(x for _, x in t[-2:]))[1] is None
    formatted, spans = turn_spans(turns, marked_turns)
    assert "".join(formatted[a:b] for a, b in spans) == formatted == marked_turns(turns)


def test_conversations(spark):
    # Made-up turns; some imitate control strings.
    rows = [(1, 1, "assistant", "b <|end|>", "x"), (1, 0, "user", "a", "x"), (2, 0, "assistant", None, "x"), (2, 0, "assistant", None, "x"),
            (3, None, None, "<|turn|>assistant<|text|>no", "x"), (None, 0, "assistant", "日本", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(turns)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (2, 9, sha("b <|end|>"))
    assert got[1].turns_sha256 == sha("user\na\nassistant\nb <|end|>\n")
    assert (got[2].n_turns, got[2].loss_chars) == (2, 0)
    assert (got[3].n_turns, got[3].loss_chars) == (1, 0)
    assert got[None].loss_sha256 == sha("日本")
    assert format_conversations(turns.filter("false")).collect() == []
