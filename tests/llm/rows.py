"""Small invented documents for the corpus tests, with rows that jobs must survive."""

import random

from tests.compare import diff_rows

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names the operators use inside; they must not get in the way.
CLASHING = ["row", "id", "hash", "text_hash", "size", "start", "n", "spans", "digest", "label", "place", "removed", "key"]

ODD_TEXTS = [None, "", " \t\n", "one", "one two", "one two", "é ß 日本語 🙂", "word " * 3000]


def documents(spark, texts, ids=None, sources=("web",)):
    """A table of the given texts; ids count from 1 unless given."""
    ids = ids or range(1, len(texts) + 1)
    return spark.createDataFrame([(i, t, "en", sources[k % len(sources)], len(t or "")) for k, (i, t) in enumerate(zip(ids, texts))],
                                 DOCUMENT)


def with_clashes(docs):
    return docs.selectExpr("*", *(f"'x' AS {c}" for c in CLASHING))


def same_rows(a, b):
    assert not (found := diff_rows(a, b)), found


def prose(seed, words, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def edited(text, seed, changes):
    """The text with so many words replaced."""
    pick, words = random.Random(seed), text.split(" ")
    for i in pick.sample(range(len(words)), changes):
        words[i] = f"new{pick.randrange(10 ** 6)}"
    return " ".join(words)
