"""Profile, vocabulary and word-pair jobs against plain Python over the same posts."""

import re
import statistics
from collections import Counter

import numpy as np
import pytest

from tests.conftest import _norm
from tickersift.plans import cleaning, embeddings, profiles, reports
from tickersift.sources.tables import read_table

STAGES = ("raw", "clean")


def same_rows(frame, expected, places=6):
    got = Counter(_norm(tuple(r), places) for r in frame.collect())
    want = Counter(_norm(tuple(r), places) for r in expected)
    assert got == want, (list((want - got))[:3], list((got - want))[:3])


def ranked(counts, size=None):
    return sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:size]


@pytest.fixture(scope="module")
def posts(spark, tiny_dir):
    """The current row of every post: latest, then smallest text with null first."""
    newest = {}
    for r in read_table(spark, tiny_dir, "market_posts").collect():
        order = (-r.received_at.timestamp(), r.text is not None, r.text or "")
        if r.post_id not in newest or order < newest[r.post_id][0]:
            newest[r.post_id] = (order, r)
    return [r for _, r in newest.values()]


@pytest.fixture(scope="module")
def corpus(spark, tiny_dir, posts):
    """(post_id, label, text, cleaned text) of the posts with a text and a valid label."""
    clean = {r.post_id: r.text_clean for r in cleaning.clean_posts_default(spark, tiny_dir).collect()}
    return [(r.post_id, r.label, r.text, clean[r.post_id]) for r in posts if r.text is not None and r.label in (0, 1, 2)]


@pytest.fixture(scope="module")
def words(corpus):
    """Words of each stage and label, with repeats."""
    found = {(stage, label): Counter() for stage in STAGES for label in (0, 1, 2)}
    for _, label, text, clean in corpus:
        found["raw", label].update(text.lower().split())
        found["clean", label].update(clean.split())
    return found


def test_labels_and_pages(spark, tiny_dir, posts, corpus):
    names = {r.code: r.name for r in read_table(spark, tiny_dir, "class_names").collect()}
    same_rows(profiles.label_with_names(spark, tiny_dir), [(r.post_id, r.label, names.get(r.label)) for r in posts])
    sizes = Counter(label for _, label, _, _ in corpus)
    same_rows(profiles.class_distribution(spark, tiny_dir),
              [(c, n, sizes[c], 100 * sizes[c] / len(corpus)) for c, n in names.items()])
    for exclude in (False, True):
        same_rows(profiles.posts_of_class(spark, tiny_dir, 1, exclude), [(i, t, c) for i, c, t, _ in corpus if (c == 1) != exclude])
    ordered = sorted((r.post_id, r.text, r.label) for r in posts)
    assert [tuple(r) for r in profiles.posts_page(spark, tiny_dir, 7, 4).collect()] == ordered[7:11]
    assert profiles.posts_page(spark, tiny_dir, len(posts)).count() == 0


def test_nulls(spark, tiny_dir):
    table = read_table(spark, tiny_dir, "market_posts")
    rows = table.collect()
    same_rows(profiles.null_counts(spark, tiny_dir), [(c, sum(r[c] is None for r in rows)) for c in table.columns]
              + [("text_blank", sum(r.text is not None and not r.text.strip() for r in rows))])


def test_recoded_labels(spark, tiny_dir):
    reviews = {r.review_id: r.score for r in read_table(spark, tiny_dir, "reviews").collect()}
    same_rows(profiles.recode_review_labels(spark, tiny_dir), [(i, s, None if s is None else int(s == 5)) for i, s in reviews.items()])
    scores = [s for s in reviews.values() if s is not None]
    same_rows(profiles.review_score_summary(spark, tiny_dir), [(
        len(scores), statistics.mean(scores), statistics.stdev(scores), min(scores), *np.percentile(scores, (25, 50, 75)).tolist(), max(scores))])
    same_rows(profiles.recode_sentiment_labels(spark, tiny_dir), [
        (r.row_id, r.sentiment, None if r.sentiment is None else int(r.sentiment.strip().lower() in ("positive", "extremely positive")))
        for r in read_table(spark, tiny_dir, "sentiment_posts").collect()])


def test_lengths(spark, tiny_dir, posts, corpus):
    same_rows(profiles.document_lengths(spark, tiny_dir), [
        (r.post_id, *((None,) * 3 if r.text is None else (len(r.text), len(r.text.split()), len(r.text.split(" "))))) for r in posts])
    measures = {"characters": [len(t) for _, _, t, _ in corpus], "words": [len(t.split()) for _, _, t, _ in corpus]}
    same_rows(profiles.length_statistics(spark, tiny_dir), [
        (m, statistics.mean(x), statistics.median(x), statistics.stdev(x), min(x), max(x)) for m, x in measures.items()])
    same_rows(profiles.corpus_overview(spark, tiny_dir), [(
        len(corpus), *map(statistics.mean, measures.values()), len({w for _, _, t, _ in corpus for w in t.split()}))])
    boxes = []
    for label in (0, 1, 2):
        x = np.array([len(t.split()) for _, c, t, _ in corpus if c == label])
        q1, middle, q3 = np.percentile(x, (25, 50, 75))
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        boxes.append((label, float(q1), float(middle), float(q3), float(x.mean()), float(low), float(high), int(((x < low) | (x > high)).sum())))
    same_rows(profiles.length_box_outliers(spark, tiny_dir), boxes)
    same_rows(profiles.length_change_by_cleaning(spark, tiny_dir), [
        (stage, n, posts) for at, stage in enumerate(STAGES, 2) for n, posts in Counter(len(r[at].split()) for r in corpus).items()])


def test_patterns(spark, tiny_dir, corpus):
    link, mention, hashtag = r"https?://\S+|www\.\S+", r"@\w+", r"#\w+"
    rows = []
    for name, pattern in {"hashtag": hashtag, "mention": mention, "url": link, "cashtag": r"\$[A-Za-z]+", "number": r"\d+(?:\.\d+)?"}.items():
        found = [len(re.findall(pattern, t)) for _, _, t, _ in corpus]
        having = sum(n > 0 for n in found)
        rows.append((name, sum(found), having, 100 * having / len(corpus), sum(found) / len(corpus)))
    same_rows(profiles.special_pattern_counts(spark, tiny_dir), rows)
    emoji = "[\U0001F300-\U0001F64F\U0001F680-\U0001F6FF\U0001F900-\U0001F9FF☀-➿]"
    patterns = {"emoji": emoji, "html": r"<[^\W\d_][^>]*>", "url": link, "mention": mention, "hashtag": hashtag, "apostrophe": r"\S*'\S*"}
    totals = {name: sum(len(re.findall(p, t)) for _, _, t, _ in corpus) for name, p in patterns.items()}
    same_rows(profiles.special_character_totals(spark, tiny_dir), [(k, n, 100 * n / sum(totals.values())) for k, n in totals.items()])


def test_frequent_words(spark, tiny_dir, corpus, words):
    cased = Counter(w for _, _, t, _ in corpus for w in t.split())
    same_rows(profiles.common_terms(spark, tiny_dir), [(i, *pair) for i, pair in enumerate(ranked(cased, 20), 1)])
    tops = [(stage, label, i, *pair) for (stage, label), found in words.items() for i, pair in enumerate(ranked(found, 20), 1)]
    same_rows(profiles.common_terms_before_after(spark, tiny_dir), tops)
    same_rows(profiles.common_terms_by_class(spark, tiny_dir), [row[1:] for row in tops if row[0] == "clean"])
    whole = {stage: sum((words[stage, label] for label in (0, 1, 2)), Counter()) for stage in STAGES}
    same_rows(profiles.rank_frequency_curve(spark, tiny_dir), [(stage, i, *pair) for stage in STAGES for i, pair in enumerate(ranked(whole[stage]))])
    sizes = [(sum(c.values()), len(c), sum(len(w) * n for w, n in c.items()) / sum(c.values())) for c in whole.values()]
    change = [100 * (after - before) / before for before, after in zip(*sizes)]
    same_rows(profiles.vocabulary_change(spark, tiny_dir), [(s, *map(float, row)) for s, row in zip((*STAGES, "change_pct"), (*sizes, change))])


def test_term_weights_leave_out_the_stop_list(spark, tiny_dir, words):
    lists = {}
    for r in read_table(spark, tiny_dir, "word_lists").collect():
        lists.setdefault(r.list_name, set()).add((r.entry or "").strip().lower())
    stop = (lists["stop_base"] | lists["stop_extra"]) - lists["stop_protected"] - {""}
    same_rows(cleaning.build_stop_list(spark, tiny_dir), [(w,) for w in stop])
    groups = {str(label): words["raw", label] for label in (0, 1, 2)}
    groups["all"] = sum(groups.values(), Counter())
    rows = []
    for name, found in groups.items():
        top = ranked({w: n for w, n in found.items() if w not in stop}, 200)
        rows += [(name, w, n, n / top[0][1]) for w, n in top]
    same_rows(profiles.term_weights(spark, tiny_dir), rows)


def test_impact_of_each_step_alone(spark, tiny_dir, corpus):
    rows = []
    for step in profiles.IMPACT_STEPS:
        cleaned = {r[0]: r[1] for r in getattr(cleaning, step)(spark, tiny_dir).collect()}
        counts = [(len(t.split()), len(cleaned[i].split())) for i, _, t, _ in corpus]
        rows.append((step, statistics.mean(o - p for o, p in counts), statistics.mean(100 * (o - p) / o if o else 0 for o, p in counts)))
    same_rows(profiles.cleaning_step_impact(spark, tiny_dir), rows)


def test_word_pairs(spark, tiny_dir, corpus):
    tokens = {i: clean.split() for i, _, _, clean in corpus}
    same_rows(embeddings.context_pairs(spark, tiny_dir), [
        (i, p, o, t[p], t[p + o]) for i, t in tokens.items() for p in range(len(t)) for o in (-2, -1, 1, 2) if 0 <= p + o < len(t)])
    vectors = {r.word: np.array(r.vector, float) for r in embeddings.word_vectors_clean(spark, tiny_dir).collect()}

    def cosine(a, b):
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return float(a @ b / size) if size else 0.0

    pairs = {(a, b) for t in tokens.values() for a, b in zip(t, t[1:]) if a != b and a in vectors and b in vectors}
    same_rows(embeddings.word_pair_similarity(spark, tiny_dir), [
        (a, b, cosine(vectors[a], vectors[b]), float(np.linalg.norm(vectors[a] - vectors[b]))) for a, b in pairs])
    odd = []
    for i, t in tokens.items():
        units = {w: vectors[w] / (np.linalg.norm(vectors[w]) or 1) for w in set(t) if w in vectors}
        if len(units) > 1:
            middle = np.mean(list(units.values()), axis=0)
            least, word = min((round(cosine(u, middle), 9), w) for w, u in units.items())
            odd.append((i, word, least))
    same_rows(embeddings.odd_word_out(spark, tiny_dir), odd)


def test_the_report_cleans_the_corpus_once(spark, tiny_dir, monkeypatch):
    cleaned = []
    clean = profiles.clean_text
    monkeypatch.setattr(profiles, "clean_text", lambda *args: cleaned.append(args) or clean(*args))
    sections = {r.section for r in reports.preprocessing_analysis_report(spark, tiny_dir).select("section").distinct().collect()}
    assert len(cleaned) == 1 and {"length_change_by_cleaning", "rank_frequency_curve"} <= sections
