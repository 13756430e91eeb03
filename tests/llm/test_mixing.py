import re

import pytest

from tallyspark.llm.mixing import mix_sources, mixed_documents, source_mix, split_quotas, target_words
from tests.llm.rows import ODD_TEXTS, documents, prose, same_rows, with_clashes


def shared_by_weight(sizes, weights, most):
    """Share the sum by weight; who passes the limit gives the rest back, again and again."""
    open_, fixed = dict(enumerate(sizes)), {}
    while open_:
        unit = (sum(sizes) - sum(fixed.values())) / sum(weights[i % len(weights)] for i in open_)
        over = [i for i, s in open_.items() if weights[i % len(weights)] * unit > most * s]
        if not over:
            return [fixed.get(i, weights[i % len(weights)] * unit) for i in range(len(sizes))]
        for i in over:
            fixed[i] = most * open_.pop(i)
    return [fixed[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 10, 1, 50], [5], [3, 10_000, 2, 1, 700, 0]])
def test_targets_share_all_words_and_stop_at_the_limit(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", n, 1) for i, n in enumerate(sizes)], "source string, source_size long, documents long")
    found = {r.source: r.target for r in target_words(table).collect()}
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(shared_by_weight(sizes, (1, 2, 3), 3))


def test_mix_meets_targets_and_reruns_agree(spark):
    texts = [prose(i, 20 + i % 90) for i in range(300)] + ODD_TEXTS + [prose(1, 21)]
    docs = documents(spark, texts, sources=("a", "b", None, "b", "b", "b"))
    rows = mix_sources(docs, shard_words=2000).collect()
    by_source = {}
    for r in rows:
        taken, target = by_source.get(r.source_size, (0, 0))
        by_source[r.source_size] = taken + r.taken, r.target
    assert len(by_source) == 3
    for taken, target in by_source.values():
        assert abs(taken - target) <= 1
    used = {}
    for r in rows:
        used[r.row] = used.get(r.row, 0) + r.taken
        assert r.taken == 0 or r.shard is not None
    assert len(used) == len(texts)
    assert all(used[r.row] <= 3 * r.size for r in rows)
    same_rows(mix_sources(docs, shard_words=2000).drop("row").collect(), [tuple(r)[1:] for r in rows])


def test_each_document_names_its_uses(spark, tmp_path):
    docs = documents(spark, [prose(i, 20 + i) for i in range(60)], sources=("a", "b", "b", "b"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mix(spark, str(tmp_path)).collect()
    assert len(rows) == 60 and max(len(r.uses) for r in rows) in (2, 3)
    for r in rows:
        assert sum(u.taken for u in r.uses) == r.taken
        assert [u.repeat for u in r.uses] == list(range(len(r.uses)))
        assert all(u.shard is not None and u.place is not None for u in r.uses)


def test_splitting_tree_loses_no_block(spark):
    quotas = spark.createDataFrame([(1, 1000), (2, 37), (3, 0), (4, 5)], "rank int, blocks long")
    rows = split_quotas(quotas, 13).collect()
    by_rank, by_shard = {}, {}
    for r in rows:
        assert r.blocks >= 0
        by_rank[r["rank"]] = by_rank.get(r["rank"], 0) + r.blocks
        by_shard[r.shard] = by_shard.get(r.shard, 0) + r.blocks
    assert by_rank == {1: 1000, 2: 37, 3: 0, 4: 5}
    assert len(by_shard) == 13 and max(by_shard.values()) - min(by_shard.values()) <= 2


def test_mixed_texts_have_the_taken_words(spark):
    docs = with_clashes(documents(spark, [prose(i, 50) for i in range(40)] + ODD_TEXTS, sources=("a", "b")))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed.collect())
    assert words == sum(r.taken for r in mix_sources(docs).collect())


def test_nothing_to_mix(spark):
    assert mix_sources(documents(spark, ["x"]).where("false")).count() == 0
    assert [r.taken for r in mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]
