"""The configurable cleaning chain, folded into one Column expression.

``clean_text`` lower-cases, runs the named steps in order and collapses whitespace at the end. Steps that
work on tokens pass token arrays to each other directly when re-tokenising their joined output would
give the same tokens (pure ASCII after ``unicode``, tokens from the punctuation rules), so the default
chain tokenises once instead of three times; otherwise each step starts again from the joined text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickersift.functions import text as tx
from tickersift.sources.word_resources import WordResources

DEFAULT_STEPS = ("urls", "mentions", "hashtags", "contractions", "unicode", "numbers",
                 "punctuation", "stopwords", "lemmatize")

KNOWN_STEPS = ("html", "urls", "mentions", "hashtags", "hashtags_drop", "emojis", "money", "contractions",
               "unicode", "numbers", "numbers_drop_prices", "punctuation", "stopwords", "lemmatize", "stem")


def validate_steps(steps) -> tuple[str, ...]:
    steps = tuple(steps)
    unknown = [s for s in steps if s not in KNOWN_STEPS]
    if unknown:
        raise ValueError(f"unknown cleaning step(s) {unknown}; known steps are {list(KNOWN_STEPS)}")
    return steps


def clean_text(col, resources: WordResources, steps=DEFAULT_STEPS, min_stem: int = 2) -> Column:
    """Lower-case, apply ``steps`` in order, collapse whitespace. Unknown step names raise ``ValueError``."""
    steps = validate_steps(steps)
    s: Column | None = F.lower(tx._c(col))
    toks: Column | None = None
    ascii_only = False
    stable = False

    def as_text() -> Column:
        return s if toks is None else F.array_join(toks, " ")

    for step, following in zip(steps, (*steps[1:], None)):
        if step in ("punctuation", "stopwords", "lemmatize", "stem"):
            if step == "punctuation":
                toks = tx.strip_punctuation_token_array(as_text())
                stable = ascii_only
            elif step == "stopwords":
                base = F.transform(toks, F.lower) if (toks is not None and stable) else tx.tokenize(F.lower(as_text()))
                toks = tx.drop_stop_tokens(base, resources.stop_words)
                stable = ascii_only
            else:
                base = F.transform(toks, F.lower) if (toks is not None and stable) else tx.tokenize(F.lower(as_text()))
                if step == "lemmatize":
                    toks = tx.lemmatize_tokens(base, resources.lexicon, resources.lemma_exceptions)
                else:
                    toks = tx.stem_tokens(base, resources.stem_suffixes, min_stem)
                stable = False
            continue
        cur = as_text()
        toks = None
        # These take whitespace of any kind and length as it comes, so it is collapsed once, after the last of them.
        collapse = following not in ("urls", "mentions", "hashtags", "contractions", "punctuation")
        if step == "html":
            s = tx.strip_markup(cur)
        elif step == "urls":
            s = tx.remove_urls(cur, collapse)
        elif step == "mentions":
            s = tx.remove_mentions(cur, collapse)
        elif step == "hashtags":
            s = tx.strip_hashtags(cur, keep_text=True, collapse=collapse)
        elif step == "hashtags_drop":
            s = tx.strip_hashtags(cur, keep_text=False)
        elif step == "emojis":
            s = tx.remove_emojis(cur)
        elif step == "money":
            s = tx.mark_money_amounts(cur)
        elif step == "contractions":
            s = tx.expand_contractions(cur, resources.contractions)
        elif step == "unicode":
            s = tx.fold_to_ascii(cur)
            ascii_only = True
        elif step == "numbers":
            s = tx.replace_prices_and_numbers(cur, keep_prices=True, collapse=collapse)
        elif step == "numbers_drop_prices":
            s = tx.replace_prices_and_numbers(cur, keep_prices=False)
    return tx.collapse_whitespace(as_text())


# The single steps measured by the step-impact profile, each applied alone to raw text.
IMPACT_STEPS = ("strip_markup", "remove_urls", "remove_mentions", "strip_hashtags", "remove_emojis",
                "expand_contractions", "fold_to_ascii", "replace_prices_and_numbers",
                "strip_punctuation_tokens", "remove_stop_words", "lemmatize_tokens")


def single_step(name: str, col, resources: WordResources) -> Column:
    """One cleaning step exactly as its stand-alone job applies it (no initial lower-casing)."""
    c = tx._c(col)
    if name == "strip_markup":
        return tx.strip_markup(c)
    if name == "remove_urls":
        return tx.remove_urls(c)
    if name == "remove_mentions":
        return tx.remove_mentions(c)
    if name == "strip_hashtags":
        return tx.strip_hashtags(c, keep_text=True)
    if name == "remove_emojis":
        return tx.remove_emojis(c)
    if name == "expand_contractions":
        return tx.expand_contractions(c, resources.contractions)
    if name == "fold_to_ascii":
        return tx.fold_to_ascii(c)
    if name == "replace_prices_and_numbers":
        return tx.replace_prices_and_numbers(c, keep_prices=True)
    if name == "strip_punctuation_tokens":
        return tx.strip_punctuation_tokens(c)
    if name == "remove_stop_words":
        return tx.remove_stop_words(c, resources.stop_words)
    if name == "lemmatize_tokens":
        return tx.lemmatize(c, resources.lexicon, resources.lemma_exceptions)
    raise ValueError(f"unknown step {name}")
