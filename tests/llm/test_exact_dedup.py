import re
from hashlib import sha256

from tallyspark.llm.exact_dedup import DigestIndex, digests, exact_groups, winners
from tests.llm.rows import ODD_TEXTS, documents, prose, same_rows, with_clashes


def expected(texts):
    groups = {}
    for i, text in enumerate(texts, 1):
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), i))
    out = []
    for key, rows in groups.items():
        keep = min(rows)[1]
        out += [(i, keep, len(rows), i == keep, sha256(key.encode()).hexdigest()) for _, i in rows]
    return out


def test_equals_grouping_in_memory(spark):
    texts = [prose(i % 40, 5) + " " * (i % 3) for i in range(150)] + [prose(1000 + i, 5) for i in range(50)] + ODD_TEXTS
    same_rows(exact_groups(with_clashes(documents(spark, texts))).collect(), expected(texts))


def test_index_holds_every_digest_in_a_slot_of_its_own(spark):
    known = winners(digests(documents(spark, [prose(i, 8, 10 ** 6) for i in range(3000)])))
    index = DigestIndex(known)
    slots = [(r.shard, r.slot) for r in index.slots.select("shard", "slot").collect()]
    assert len(set(slots)) == len(slots) == 3000
    assert {s for _, s in slots} == set(range(3000))
    found = index.look_up(known.select("digest", "keep_id").withColumnRenamed("keep_id", "own")).collect()
    assert all(r.own == r.keep_id for r in found)


def test_texts_outside_the_history_are_grouped_among_themselves(spark):
    history = winners(digests(documents(spark, ["a b", "c"], ids=[100, 101])))
    found = exact_groups(documents(spark, ["ab", "d", " d", None]), history).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found) == [(1, 100, False), (2, 3, False), (3, 3, True), (4, 4, True)]
    assert exact_groups(documents(spark, ["a"]).where("false")).count() == 0


def test_digests_that_agree_modulo_the_size_get_slots_of_their_own(spark):
    # Made-up digests: one shard and bucket, and numbers that differ by its size of 3.
    numbers = [(7, 11), (7 + 3, 11 + 6), (7 + 30, 11 + 3)]
    rows = [(bytearray(8) + x.to_bytes(4) + y.to_bytes(4) + bytes(16), i, 2) for i, (x, y) in enumerate(numbers)]
    known = spark.createDataFrame(rows, "digest binary, keep_id long, group_size long")
    index = DigestIndex(known)
    assert sorted(r.slot for r in index.slots.collect()) == [0, 1, 2]
    assert all(r.own == r.keep_id for r in index.look_up(known.selectExpr("digest", "keep_id AS own")).collect())
