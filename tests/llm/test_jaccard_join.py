import re

import pytest

from tallyspark.llm.jaccard_join import keep_first, near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, edited, prose, same_rows, with_clashes


def expected(texts, size, near):
    sets = []
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(1, len(texts) + 1))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= near * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return [(i, len(s), c) for i, s, c in zip(range(1, len(texts) + 1), sets, component)]


@pytest.mark.parametrize("size, near", [(3, 90), (5, 80)])
def test_equals_comparing_all_pairs(spark, size, near):
    texts = []
    for base in range(8):
        text = prose(base, 40 + 45 * base, 3000)
        # From plain copies to texts just below the threshold.
        texts += [edited(text, 10 * base + k, min(k, 6)) for k in range(8)] + [text.upper(), text + " end"]
    drift = prose(77, 300, 3000)
    for k in range(25):  # each is close to the one before, the last is far from the first
        texts.append(drift)
        drift = edited(drift, k, 3)
    texts += [*ODD_TEXTS, "One", "ONE TWO"]
    same_rows(near_duplicates(with_clashes(documents(spark, texts)), size, near).collect(), expected(texts, size, near))


def test_first_of_each_group_stays(spark):
    text = prose(5, 200)
    docs = with_clashes(documents(spark, [text, edited(text, 1, 1), prose(6, 50), None, None, ""], ids=[9, 3, 4, None, 7, 8]))
    found = keep_first(docs)
    assert found.columns == docs.columns
    assert {r.doc_id for r in found.collect()} == {3, 4, None, 7, 8}
    assert keep_first(docs.where("false")).count() == 0
