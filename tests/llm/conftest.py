"""Small document tables that the tests of the corpus operators share. All texts are made up for the tests."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, score string"


def sentence(rng: random.Random, words: int, syllables: str = "ka lo mi ren tu sha vel dor") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text): copies, near copies, unrelated, odd and repeated rows."""
    rng = random.Random(4)
    base = sentence(rng, 120).split()
    rows = [(n, " ".join(base)) for n in (5, 3)]
    for n in range(10, 40):  # each copy differs from the base in a few words
        own = list(base)
        for at in rng.sample(range(120), rng.randint(1, 6)):
            own[at] = f"other{n}x{at}"
        rows.append((n, " ".join(own)))
    rows += [(n, sentence(rng, rng.randint(5, 400))) for n in range(100, 160)]
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "one"), (204, "ONE"), (205, "two words"), (206, "日本語 ÄÖ é"),
             (207, "long " * 30_000), (None, "no id at all here"), (None, " ".join(base)), (100, rows[32][1]), (100, rows[32][1])]
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names clash with those of results."""
    rows = [(d, t, ["en", "xx", None][i % 3], ["a", None][i % 2], len(t or ""), "clash", "clash") for i, (d, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    from tickersift.llm.tokens import word_tokenizer

    return word_tokenizer()
