"""Column -> Column text cleaning steps.

All steps are built-in Spark expressions (regular expressions, array lambdas, literal sets) and stay
inside the JVM, except :func:`fold_to_ascii`, whose NFKD decomposition has no Spark SQL function and
runs as an Arrow-batched pandas UDF.

Spark's regular expressions are Java's. ``(?U)`` makes ``\\s`` Unicode-aware; word characters are
spelled ``[\\p{L}\\p{N}_]`` (Unicode letters, digits, underscore) so the classes do not depend on flags,
and whitespace also covers the separators U+001C..U+001F, as Python's ``str.split`` does.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Named patterns (Java regular expressions).
WS = r"[\s\x1c-\x1f]"
NOT_WS = r"[^\s\x1c-\x1f]"
WCHAR = r"[\p{L}\p{N}_]"
NOT_WORD_AHEAD = r"(?![\p{L}\p{N}_])"
WS_RUN = "(?U)" + WS + "+"
URL = "(?U)https?://" + NOT_WS + r"+|www\." + NOT_WS + "+"
MENTION = "@" + WCHAR + "+"
HASHTAG = "#(" + WCHAR + "+)"
CASHTAG = r"\$[A-Za-z]+"
NUMBER = r"\p{Nd}+(?:\.\p{Nd}*)?"
NUMBER_COUNTED = r"\p{Nd}+(?:\.\p{Nd}+)?"
PRICE = r"\$" + NUMBER
MONEY = r"[$€£]\p{Nd}+"
# Emoji and pictographs removed by the cleaning step; the last range also covers CJK text.
EMOJI = r"[\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{24C2}-\x{1F251}]"
# Emoji counted by the special-character profile (no CJK).
EMOJI_COUNTED = r"[\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F900}-\x{1F9FF}\x{2600}-\x{27BF}]"
TOKEN = (WCHAR + r"+(?:[-./]" + WCHAR + r"+)*|'\p{L}+|--|[^\p{L}\p{N}_\p{Z}\s\x1c-\x1f]")
TOKEN = "(?U)" + TOKEN
TERM = WCHAR + "{2,}"
SCRIPT_STYLE = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
COMMENT = r"(?s)<!--.*?-->"
TAG = r"<[\p{L}/!][^>]*>"
OPENING_TAG = r"<\p{L}[^>]*>"
ENTITY_PIECES = r"&(?:lt|gt|quot|apos|nbsp|amp|#[0-9]{1,7});|[^&]+|&"

# ASCII punctuation except the hyphen (Python's string.punctuation without '-').
PUNCT_NO_HYPHEN = "!\"#$%&'()*+,./:;<=>?@[\\]^_`{|}~"
# One-character tokens the punctuation step keeps.
KEPT_SINGLE_CHARS = ("q", "a", "b", "c")
# Apostrophe suffixes deleted after contraction expansion, in this order.
APOSTROPHE_SUFFIXES = ("s", "t", "m", "re", "ve", "ll", "d")
# Noun plural rewrites tried by the lemmatiser: (suffix, replacement).
LEMMA_SUFFIX_RULES = (("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
                      ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def collapse_whitespace(col) -> Column:
    """Runs of Unicode whitespace become one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(_c(col), WS_RUN, " "))


def lower_case(col) -> Column:
    return F.lower(_c(col))


def _decode_entity(p: Column) -> Column:
    n = F.regexp_extract(p, r"^&#([0-9]{1,7});$", 1).cast("int")
    cp_ok = (n >= 1) & (n <= 0x10FFFF) & ~((n >= 0xD800) & (n <= 0xDFFF))
    as_char = F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")
    return (F.when(p == "&lt;", "<").when(p == "&gt;", ">").when(p == "&quot;", '"')
            .when(p == "&apos;", "'").when(p == "&nbsp;", " ").when(p == "&amp;", "&")
            .when(p.startswith("&#") & cp_ok, as_char)
            .otherwise(p))


def decode_entities(col) -> Column:
    """Decode &lt; &gt; &quot; &apos; &nbsp; &amp; and decimal &#N; once, in a single left-to-right pass."""
    c = _c(col)
    pieces = F.regexp_extract_all(c, F.lit(ENTITY_PIECES), 0)
    decoded = F.array_join(F.transform(pieces, _decode_entity), "")
    return F.when(c.contains("&"), decoded).otherwise(c)


def strip_markup(col) -> Column:
    """Delete script/style elements, comments and tags, decode entities once, collapse whitespace."""
    c = F.regexp_replace(_c(col), SCRIPT_STYLE, "")
    c = F.regexp_replace(c, COMMENT, "")
    c = F.regexp_replace(c, TAG, "")
    return collapse_whitespace(decode_entities(c))


def remove_urls(col, collapse: bool = True) -> Column:
    c = F.regexp_replace(_c(col), URL, "")
    return collapse_whitespace(c) if collapse else c


def remove_mentions(col, collapse: bool = True) -> Column:
    c = F.regexp_replace(_c(col), MENTION, "")
    return collapse_whitespace(c) if collapse else c


def strip_hashtags(col, keep_text: bool = True, collapse: bool = True) -> Column:
    c = F.regexp_replace(_c(col), HASHTAG, "$1" if keep_text else "")
    return collapse_whitespace(c) if collapse else c


def replace_prices_and_numbers(col, keep_prices: bool = True, collapse: bool = True) -> Column:
    c = _c(col)
    if keep_prices:
        c = F.regexp_replace(c, PRICE, "price")
    c = F.regexp_replace(c, NUMBER, "")
    return collapse_whitespace(c) if collapse else c


def mark_money_amounts(col) -> Column:
    return collapse_whitespace(F.regexp_replace(_c(col), MONEY, "#COST"))


def remove_emojis(col) -> Column:
    return collapse_whitespace(F.regexp_replace(_c(col), EMOJI, ""))


def whitespace_tokens(col) -> Column:
    """Non-empty pieces between runs of whitespace (Python's ``str.split()``)."""
    return F.filter(F.split(_c(col), WS_RUN), lambda w: w != "")


def literal_map(mapping: dict) -> Column | None:
    if not mapping:
        return None
    kv = []
    for k in sorted(mapping):
        v = mapping[k]
        kv.append(F.lit(k))
        kv.append(F.array(*[F.lit(x) for x in v]) if isinstance(v, tuple) else F.lit(v))
    return F.create_map(*kv)


def _without_apostrophe_suffixes(c: Column) -> Column:
    for suf in APOSTROPHE_SUFFIXES:
        c = F.regexp_replace(c, "(?U)'" + WS + "*" + suf + NOT_WORD_AHEAD, "")
    return c


def expand_contractions(col, contractions: dict[str, str]) -> Column:
    """Whole whitespace words found (lower-cased) in the contraction map are replaced, then
    apostrophe suffixes before a word end are deleted, one suffix at a time."""
    words = whitespace_tokens(col)
    cmap = literal_map(contractions)
    if cmap is not None:
        # A map is searched entry by entry, a set by hash; few words are in either.
        words = F.transform(words, lambda w: F.when(F.lower(w).isin(*contractions), F.try_element_at(cmap, F.lower(w))).otherwise(w))
    # An array of one holds the joined text, so that it is made once and not for each use.
    joined = F.array(F.array_join(words, " "))
    return F.transform(joined, lambda c: F.when(c.contains("'"), _without_apostrophe_suffixes(c)).otherwise(c))[0]


def _fold_value(s):
    if s is None:
        return None
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


@pandas_udf(T.StringType())
def _nfkd_ascii(s: pd.Series) -> pd.Series:
    return s.map(_fold_value, na_action="ignore")


def fold_to_ascii(col) -> Column:
    """NFKD-decompose, drop every code point above U+007F, collapse whitespace."""
    return collapse_whitespace(_nfkd_ascii(_c(col)))


def tokenize(col) -> Column:
    """Word and punctuation tokens: word runs joined by inner - . /, 'letters, --, or one symbol."""
    return F.regexp_extract_all(_c(col), F.lit(TOKEN), 0)


def strip_punctuation_token_array(col) -> Column:
    """Token array after the punctuation rules (before joining)."""
    c = F.regexp_replace(_c(col), "'s" + NOT_WORD_AHEAD, "")
    c = F.regexp_replace(c, "s'(?=" + WCHAR + ")", "s")
    toks = tokenize(c)
    toks = F.filter(toks, lambda t: F.translate(t, PUNCT_NO_HYPHEN, "") != "")
    toks = F.filter(toks, lambda t: (F.length(t) != 1) | t.isin(*KEPT_SINGLE_CHARS))
    return F.transform(toks, lambda t: F.btrim(t, F.lit("'")))


def strip_punctuation_tokens(col) -> Column:
    return F.array_join(strip_punctuation_token_array(col), " ")


def drop_stop_tokens(tokens: Column, stop_words) -> Column:
    stop = list(stop_words)
    if not stop:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(*stop))


def remove_stop_words(col, stop_words) -> Column:
    """Lower-case, tokenise, drop stop words (order and repeats kept), join with spaces."""
    return F.array_join(drop_stop_tokens(tokenize(F.lower(_c(col))), stop_words), " ")


def lemma_of(t: Column, lexicon, exceptions: dict) -> Column:
    """Shortest lexicon member among the token, its irregular forms or else its plural rewrites."""
    lex = list(lexicon)
    if not lex:
        return t
    rule_cands = F.array(*[
        F.when(t.endswith(suf), F.concat(t.substr(F.lit(1), F.length(t) - len(suf)), F.lit(rep)))
        for suf, rep in LEMMA_SUFFIX_RULES])
    emap = literal_map(exceptions)
    extra = rule_cands if emap is None else F.coalesce(F.try_element_at(emap, t), rule_cands)
    cands = F.concat(F.array(t), extra)
    found = F.filter(cands, lambda c: c.isNotNull() & c.isin(*lex))
    best = F.array_min(F.transform(found, lambda c: F.struct(F.length(c).alias("n"), c.alias("w"))))
    return F.coalesce(best.getField("w"), t)


def inflected_forms(lexicon, exceptions: dict) -> list[str]:
    """Every token that may have another lemma than itself: irregular forms, and the plurals of ``lexicon`` by all rules."""
    plurals = {w[:len(w) - len(rep)] + suf for w in lexicon for suf, rep in LEMMA_SUFFIX_RULES if w.endswith(rep)}
    return sorted(plurals | set(exceptions))


def lemmatize_tokens(tokens: Column, lexicon, exceptions: dict) -> Column:
    forms = inflected_forms(lexicon, exceptions)
    if not forms:
        return tokens
    return F.transform(tokens, lambda t: F.when(t.isin(*forms), lemma_of(t, lexicon, exceptions)).otherwise(t))


def lemmatize(col, lexicon, exceptions: dict) -> Column:
    return F.array_join(lemmatize_tokens(tokenize(F.lower(_c(col))), lexicon, exceptions), " ")


def stem_of(t: Column, suffixes, min_stem: int = 2) -> Column:
    """Rewrite by the longest listed suffix that leaves at least ``min_stem`` characters."""
    out = None
    for suf, rep in sorted(suffixes, key=lambda sr: (-len(sr[0]), sr[0])):
        cond = t.endswith(suf) & (F.length(t) - len(suf) >= min_stem)
        val = F.concat(t.substr(F.lit(1), F.length(t) - len(suf)), F.lit(rep))
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return t if out is None else out.otherwise(t)


def stem_tokens(tokens: Column, suffixes, min_stem: int = 2) -> Column:
    return F.transform(tokens, lambda t: stem_of(t, suffixes, min_stem))


def stem(col, suffixes, min_stem: int = 2) -> Column:
    return F.array_join(stem_tokens(tokenize(F.lower(_c(col))), suffixes, min_stem), " ")


def letters_only_words(col, stop_words) -> Column:
    """Lower-case, anything outside a-z becomes a space, drop empty pieces and stop words."""
    c = F.regexp_replace(F.lower(_c(col)), "[^a-z]", " ")
    words = F.filter(F.split(c, " "), lambda w: w != "")
    return drop_stop_tokens(words, stop_words)


def letters_only_clean(col, stop_words) -> Column:
    return F.array_join(letters_only_words(col, stop_words), " ")
