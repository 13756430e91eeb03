import os

from tallyspark.llm.quality import document_quality, keep_accepted, model_from_labels, score, train
from tests.llm.rows import ODD_TEXTS, documents, prose, with_clashes


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality IS NOT NULL")
    rows = document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(good) > 20 and len(bad) > 5
    pairs = [(a > b) + (a == b) / 2 for a in good for b in bad]
    assert sum(pairs) / len(pairs) > 0.9
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.85


def test_copies_do_not_crowd_out_other_texts(spark):
    rows = [(prose(i, 30) if i % 2 else "### !!! 000 " * i, float(i % 2)) for i in range(1, 13)]
    docs = documents(spark, [text for text, _ in rows])
    plain, crowded = (train(spark.createDataFrame(r, "text string, label double"), max_documents=8) for r in (rows, [x for x in rows for _ in range(9)]))
    assert [r.quality_score for r in score(docs, plain).collect()] == [r.quality_score for r in score(docs, crowded).collect()]


def test_odd_texts_get_a_score(spark):
    docs = with_clashes(documents(spark, ODD_TEXTS))
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 9)], "doc_id long, quality int")
    model = model_from_labels(docs, labels)
    scores = {r.doc_id: r.quality_score for r in score(docs, model).collect()}
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2]
    assert keep_accepted(docs, model, 0).columns == docs.columns
    assert score(docs.where("false"), model).count() == 0


def test_without_labels_nothing_is_rejected(spark):
    docs = documents(spark, ["some text"])
    model = model_from_labels(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model is None and keep_accepted(docs, model).count() == 1
