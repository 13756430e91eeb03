from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyspark.operators.erasure import erased_names, erasure_report, mark_erased, without_erased
from tallyspark.plans import jobs
from tallyspark.plans.storage import read_snapshot, warehouse_for
from tallyspark.sources.tables import INPUT_SCHEMAS, FeedTables
from tests.conftest import data_dir

IDS = ("C00001", " c00002 ")


def small_tables(spark):
    """Made up for the test: Ann Ø is C00001, Bo is C00002 and also C00003."""
    rows = {
        "client_feed_v1": [("a", 2, "c00001 ", "Ann  Ø", None, None, None), ("a", 3, "C00003", "Bo", None, None, None),
                           ("a", 4, "TBD", "ann ø", None, None, None), ("a", 5, "C00001", "C00009", None, None, None),
                           ("b", 2, None, None, None, None, None)],
        "client_feed_v2": [("c", 2, "C00002", "BO", None, None), ("c", 3, "C00002", "NA", None, None), ("c", 4, "x", "NA", None, None)],
        "invoice_feed_v1": [("i", 2, "1", "C00001", None, "5", None, None), ("i", 3, "2", "C00003", None, "6", None, None)],
        "invoice_feed_v2": [("j", 2, "1", "c00002", None, None, "7", None, None)],
        "invoice_feed_v3": [("k", 2, "1", "bo", None, "8", None), ("k", 3, "2", "C00001", None, "9", None), ("k", 4, "3", "Old Ann", None, "1", None)],
        "client_documents": [("d", 1, "Title\n C00001\nOld Ann\nACTIVE"), ("d", 2, "2024-01-01\n\nOther"), ("e", 1, "Other"), ("e", 2, None)],
        "client_master": [("C00004", "BO") + (None,) * 7, (None, "BO") + (None,) * 7],
    }
    return FeedTables(**{t: spark.createDataFrame(rows.get(t, []), schema) for t, schema in INPUT_SCHEMAS.items()
                         if t in FeedTables.__dataclass_fields__})


def test_ids_and_names_go_and_amounts_stay(spark):
    tables = small_tables(spark)
    names = erased_names(tables, IDS)
    assert {r[0] for r in names.collect()} == {"ANN Ø", "BO", "OLD ANN"}
    marked = mark_erased(tables, names, IDS)
    assert sorted(map(tuple, erasure_report(marked).collect()), key=str) == sorted([
        ("client_feed_v1", "a", 3, 0, 1), ("client_feed_v2", "c", 2, 0, 1), ("client_master", None, 1, 0, 1),
        ("invoice_feed_v1", "i", 0, 1, 2), ("invoice_feed_v2", "j", 0, 1, 1), ("invoice_feed_v3", "k", 0, 2, 3),
        ("client_documents", "d", 0, 1, 2)], key=str)
    left = without_erased(tables, marked)
    assert {(r.line_no, r.client_ref, r.amount_usd) for r in left.invoice_feed_v3.collect()} == {
        (2, None, "8"), (3, "C00001", "9"), (4, None, "1")}
    assert [r.page_text for r in left.client_documents.orderBy("doc_path", "page_no").collect()] == [
        "Title\n\n\nACTIVE", "2024-01-01\n\nOther", "Other", None]
    assert left.client_feed_v1.columns == tables.client_feed_v1.columns


def test_stored_tables_forget_the_clients(spark):
    folder = data_dir("odd")
    hot = jobs.fact_table_build(spark, folder).where("client_id IS NOT NULL").groupBy("client_id").count().orderBy(F.desc("count")).first()[0]
    before = jobs.invoice_load(spark, folder).agg(F.count("*"), F.sum("amount")).first()
    lost = defaultdict(Counter)
    for r in jobs.client_erasure(spark, folder, (hot,)).collect():
        lost[r.table_name].update(removed=r.rows_removed, blanked=r.rows_blanked)
    assert lost["invoice_feed_v1"]["blanked"] > 0 == lost["invoice_feed_v1"]["removed"]
    clients, invoices, facts, master = (read_snapshot(spark, f"{warehouse_for(spark, folder)}/{t}")
                                        for t in ("golden_clients", "invoices", "invoice_facts", "clients"))
    for df in (clients, invoices, facts, master):
        assert df.where(F.col("client_id") == hot).isEmpty()
    assert invoices.agg(F.count("*"), F.sum("amount")).first() == before
