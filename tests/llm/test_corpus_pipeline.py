import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, edited, prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [f"The {prose(i, 200)}.\nA line of some length that all share." for i in range(30)]
    texts += [edited(texts[0], 1, 1), *ODD_TEXTS, *("###!!! $$$ 000 " * 40 + str(i) for i in range(20))]
    docs = documents(spark, texts, sources=("web", "book", None))
    docs.write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "IF(text LIKE 'The%', 1, 0) AS quality", "0 AS toxic").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert good.where("text LIKE 'The%'").count() == 31
    assert good.where("text LIKE '###%'").count() == 0
    plain = corpus_pipeline.drop_repeated_lines(spark, good, folder)
    assert plain.where("text LIKE '%all share%'").count() == 1
    distinct = corpus_pipeline.keep_one_of_near_copies(spark, plain, folder)
    assert good.columns == plain.columns == distinct.columns == docs.columns
    assert {r.doc_id for r in distinct.collect()} & {1, 31} == {1}


def test_whole_run_ends_in_tokens(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) > 20 and all(r.token_ids for r in rows)
