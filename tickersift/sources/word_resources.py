"""Word resources: stop lists, contractions, lexicon, irregular lemmas and stem suffixes.

``word_lists`` is a fixed-size resource table (a few thousand rows). Jobs turn each list into a literal
of the query plan: membership tests become hash-set lookups (``InSet``) and small maps become
literal maps, so cleaning stays one narrow, shuffle-free projection over the corpus. The collected size
is checked against ``MAX_LITERAL_ENTRIES``; a resource beyond it is refused rather than silently shipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.sources.tables import read_table

MAX_LITERAL_ENTRIES = 200_000


def _norm(col: str):
    return F.lower(F.trim(F.col(col)))


def list_entries(word_lists: DataFrame, name: str) -> DataFrame:
    return word_lists.filter(F.col("list_name") == name)


def stop_list_table(word_lists: DataFrame) -> DataFrame:
    """Distinct words of stop_base and stop_extra, trimmed and lower-cased, minus stop_protected."""
    base = (word_lists.filter(F.col("list_name").isin("stop_base", "stop_extra"))
            .select(_norm("entry").alias("word")))
    protected = list_entries(word_lists, "stop_protected").select(_norm("entry").alias("word"))
    return (base.filter(F.col("word") != "").distinct()
            .join(protected, "word", "left_anti"))


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_LITERAL_ENTRIES + 1).collect()
    if len(rows) > MAX_LITERAL_ENTRIES:
        raise ValueError(f"{what} holds more than {MAX_LITERAL_ENTRIES} entries; too large for a plan literal")
    return rows


@dataclass(frozen=True)
class WordResources:
    """The word lists as plain Python values, ready to become plan literals."""

    stop_words: tuple[str, ...] = ()
    contractions: dict[str, str] = field(default_factory=dict)
    lexicon: tuple[str, ...] = ()
    lemma_exceptions: dict[str, tuple[str, ...]] = field(default_factory=dict)
    stem_suffixes: tuple[tuple[str, str], ...] = ()


def load_word_resources(word_lists: DataFrame) -> WordResources:
    """Read the lists in one bounded collect (trimmed, distinct rows of the lists in use) and build the
    plan literals on the driver; the size check runs before anything is shipped."""
    wanted = ("stop_base", "stop_extra", "stop_protected", "contraction", "lexicon", "lemma_exception", "stem_suffix")
    rows = _collect_bounded(
        word_lists.filter(F.col("list_name").isin(*wanted))
        .select("list_name", F.trim(F.col("entry")).alias("entry"), F.trim(F.col("replacement")).alias("r"),
                F.col("replacement").alias("raw_r"))
        .distinct(), "word lists")
    by_list: dict[str, list] = {}
    for r in rows:
        by_list.setdefault(r.list_name, []).append(r)

    def entries(name):
        return by_list.get(name, [])

    base = {r.entry.lower() for n in ("stop_base", "stop_extra") for r in entries(n) if r.entry}
    protected = {r.entry.lower() for r in entries("stop_protected") if r.entry}
    stop = sorted(base - protected)

    contractions: dict[str, str] = {}
    for r in entries("contraction"):
        k = r.entry.lower()
        if k and r.raw_r is not None and (k not in contractions or r.raw_r < contractions[k]):
            contractions[k] = r.raw_r

    lex = sorted({r.entry.lower() for r in entries("lexicon") if r.entry})

    exc: dict[str, set] = {}
    for r in entries("lemma_exception"):
        k, v = r.entry.lower(), (r.r or "").lower()
        if k and v:
            exc.setdefault(k, set()).add(v)
    exceptions = {k: tuple(sorted(v)) for k, v in exc.items()}

    suf: dict[str, str] = {}
    for r in entries("stem_suffix"):
        if r.entry:
            rep = r.r or ""
            if r.entry not in suf or rep < suf[r.entry]:
                suf[r.entry] = rep
    suffixes = tuple(sorted(suf.items(), key=lambda sr: (-len(sr[0]), sr[0])))

    return WordResources(tuple(stop), contractions, tuple(lex), exceptions, suffixes)


def read_word_resources(spark: SparkSession, data_dir: str) -> WordResources:
    return load_word_resources(read_table(spark, data_dir, "word_lists"))
