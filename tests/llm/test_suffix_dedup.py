from collections import Counter

import pytest

from tallyspark.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.rows import ODD_TEXTS, documents, prose, with_clashes


def expected(texts, window):
    data = [(t or "").encode() for t in texts]
    times = Counter(x[i: i + window] for x in data for i in range(len(x) - window + 1))
    out = []
    for k, x in enumerate(data, 1):
        gone = bytearray(len(x))
        for i in range(len(x) - window + 1):
            if times[x[i: i + window]] > 1:
                gone[i: i + window] = b"\1" * window
        runs = sum(b and not (i and gone[i - 1]) for i, b in enumerate(gone))
        out.append((k, bytes(b for b, g in zip(x, gone) if not g), len(x), sum(gone), runs))
    return out


@pytest.mark.parametrize("window, seed, crowd, batch_size", [(12, 4, 4000, 16_000), (12, 4, 3, 16_000), (40, 8, 4000, 7), (200, 48, 4000, 50), (200, 48, 2, 50)])
def test_equals_counting_all_strings(spark, window, seed, crowd, batch_size):
    passages = [prose(100 + i, window // 3 + i, 2000) for i in range(5)]
    texts = [prose(i, 60, 2000) + " " + passages[i % 5] + "\n" + prose(50 + i, i, 2000) for i in range(25)]
    # Texts made up for this test: runs of one letter, short periods, halves of passages.
    texts += [*ODD_TEXTS, "-" * 500, "x" + "-" * 201, "-=" * 150, "é" * 130, texts[0], texts[1][:-3], passages[1],
              prose(7, 90, 3), passages[2][5:] + "!" + passages[3][:-4], prose(999, 90, 2000)]
    found = remove_repeated_bytes(with_clashes(documents(spark, texts)), window, seed, crowd, batch_size)
    rows = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found.collect()]
    assert sorted(rows) == expected(texts, window)


def test_repeated_rows_lose_their_strings(spark):
    docs = documents(spark, [prose(1, 80, 5000)] * 2 + [prose(2, 80, 5000)], ids=[None, None, 3])
    found = [(r.n_removed == r.n_bytes, r.n_spans) for r in remove_repeated_bytes(docs).orderBy("doc_id").collect()]
    assert found == [(True, 1), (True, 1), (False, 0)]
    assert remove_repeated_bytes(docs.where("false")).count() == 0
