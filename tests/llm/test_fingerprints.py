from hashlib import sha256

import numpy as np
import pyarrow as pa

from tallyspark.llm.fingerprints import containment, fingerprint_documents, likeness, sketches
from tests.llm.rows import ODD_TEXTS, documents, edited, prose, same_rows, with_clashes


def test_edited_texts_and_neighbours(spark):
    texts = [prose(i, 1 + i * 7) for i in range(60)] + ODD_TEXTS
    found = sorted(fingerprint_documents(with_clashes(documents(spark, texts).repartition(5))).collect())
    assert [r.doc_id for r in found] == list(range(1, len(texts) + 1))
    texts = [t or "" for t in texts]
    for i, r in enumerate(found):
        own, following = texts[i], texts[(i + 1) % len(texts)]
        half = len(own) // 2
        new = own[: len(own) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), sha256(new.encode()).hexdigest())
        a, b, c = sketches(pa.array([own, new, following]))
        assert (r.near_edited, r.near_next) == (likeness(a, b), likeness(a, c))
    by_text = {}
    for text, r in zip(texts, found):
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint


def test_sketches_merge_and_estimate():
    long = prose(1, 40_000, 5000)
    part = " ".join(long.split(" ")[5000:15_000])
    near = edited(long, 2, 1000)
    a, b, c = sketches(pa.array([long, part, near]))
    assert containment(b, a) > 0.99 and abs(containment(a, b) - 0.25) < 0.03
    words = [set(zip(*(t.split(" ")[i:] for i in range(5)))) for t in (long, near)]
    assert abs(likeness(a, c) - len(words[0] & words[1]) / len(words[0] | words[1])) < 0.03
    joined = sketches(pa.array([long + " " + prose(9, 5000)]))[0]
    assert np.isin(a, joined).all()


def test_few_rows(spark):
    one = documents(spark, ["a b c d"])
    assert fingerprint_documents(one).first().near_next == 1
    assert fingerprint_documents(one.where("false")).count() == 0
    same_rows(fingerprint_documents(documents(spark, ["x", "x", None], ids=[None, 2, 2])).select("doc_id").collect(), [(None,), (2,), (2,)])
