import re
from collections import Counter

import pytest

from tallyspark.llm.substring_dedup import remove_repeats
from tests.llm.rows import ODD_TEXTS, documents, prose, same_rows, with_clashes


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i: i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for i, w in enumerate(words, 1):
        gone = {k + j for k in range(len(w) - window + 1) if times[tuple(w[k: k + window])] > 1 for j in range(window)}
        out.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


@pytest.mark.parametrize("window, vocabulary", [(3, 12), (35, 2000), (35, 2)])
def test_equals_counting_all_windows(spark, window, vocabulary):
    passages = [prose(100 + i, window + i, vocabulary) for i in range(5)]
    texts = [prose(i, 80, vocabulary) + " " + passages[i % 5] + "\n" + prose(50 + i, i, vocabulary) for i in range(25)]
    texts += [*ODD_TEXTS, texts[0], passages[1], prose(999, window, vocabulary)]
    found = remove_repeats(with_clashes(documents(spark, texts)), window)
    same_rows(found.collect(), expected(texts, window))


def test_repeated_rows_lose_their_windows(spark):
    docs = documents(spark, [prose(1, 40, 5000)] * 2 + [prose(2, 40, 5000)], ids=[None, None, 3])
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 40, 40]
    assert remove_repeats(docs.where("false")).count() == 0
