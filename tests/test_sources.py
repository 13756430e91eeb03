import datetime as dt

from tallyspark.sources.documents import extract_document_records
from tallyspark.sources.manifest import detect_layouts, skipped_source_files, source_manifest
from tallyspark.sources.scan import scan_invoices
from tallyspark.sources.tables import FeedTables
from tests.conftest import data_dir

LISTING = "path string, size_bytes long, modified_at timestamp, header_line string"
T = dt.datetime(2025, 1, 1)


def listing(spark):
    return spark.createDataFrame([
        ("landing/clients_v1_a.csv", 10, T, "Client_ID,Client_Name,Status,Created_At,tier"),
        ("landing/clients_v2_a.csv", 10, T, "ID,Name,Tier,Acct_Open_Date"),
        ("landing/clients_v3_a.csv", 10, T, "customer_key,display_name,active_flag,signup_ts,currency"),
        ("landing/clients_empty.csv", 0, T, None),
        ("landing/invoices_q1_v2.csv", 10, T, "Inv No,Customer Key,Inv Dt,Subtotal,Curr,Ship Type"),
        ("landing/invoices_q2_v2.csv", 10, T, "inv_no,customer_key,inv_dt,subtotal,total,curr,ship_type"),
        ("landing/invoices_q1_v3.csv", 10, T, "invoice_uid,client_ref,issued_on,amount_usd,shipment_category"),
        ("landing/invoices_q1_v1.csv", 10, T, "invoice_id,client_id,invoice_date,amount,currency,shipment_type"),
        ("landing/invoices_part.csv.tmp", 10, T, "invoice_id,client_id"),
        ("landing/clients_register_1.pdf", 10, T, None),
        ("landing/invoices_scan.pdf", 10, T, None),
        ("landing/Clients_upper.csv", 10, T, "id,tier"),
        ("landing/README.md", 10, T, "# readme"),
    ], LISTING)


def test_manifest_kinds_and_precedence(spark):
    rows = {r.path: (r.kind, r.source_rank) for r in source_manifest(listing(spark)).collect()}
    assert rows["landing/clients_empty.csv"] == ("clients_csv", 1)
    assert rows["landing/clients_v3_a.csv"] == ("clients_csv", 4)
    assert rows["landing/invoices_q1_v1.csv"] == ("invoices_csv", 5)
    assert rows["landing/clients_register_1.pdf"] == ("client_pdfs", 9)
    assert rows["landing/invoices_scan.pdf"] == ("invoice_pdfs", 10)
    assert rows["landing/invoices_part.csv.tmp"] == (None, None)
    assert rows["landing/Clients_upper.csv"] == (None, None)


def test_layouts(spark):
    rows = {r.path: r for r in detect_layouts(listing(spark)).collect()}
    assert rows["landing/clients_v1_a.csv"].layout == "v1"
    assert rows["landing/clients_v1_a.csv"].passthrough_columns == ["tier"]
    assert rows["landing/clients_v2_a.csv"].layout == "v2"
    assert rows["landing/clients_v3_a.csv"].passthrough_columns == []
    assert (rows["landing/invoices_q1_v2.csv"].layout, rows["landing/invoices_q1_v2.csv"].amount_column) == (
        "v2", "subtotal")
    assert rows["landing/invoices_q2_v2.csv"].amount_column == "total"
    assert rows["landing/invoices_q1_v3.csv"].amount_column == "amount_usd"
    assert rows["landing/clients_empty.csv"].layout is None


def test_skipped_files(spark):
    rows = {r.path: r.reason for r in skipped_source_files(listing(spark)).collect()}
    assert rows == {"landing/clients_empty.csv": "empty", "landing/invoices_part.csv.tmp": "no_pattern",
                    "landing/invoices_scan.pdf": "no_reader", "landing/Clients_upper.csv": "no_pattern",
                    "landing/README.md": "no_pattern"}


def test_document_records(spark):
    # Made-up register pages for the test.
    pages = spark.createDataFrame([
        ("d.pdf", 2, "C00003\n  Third Co\nyes\n2020-01-01\nC00004\nC00005\n"),
        ("d.pdf", 1, "REGISTER\n\n  C00001 \nC00002\nactive\n2020-01-01\n----\nC00006\nSix\tCo\n"),
        ("d.pdf", 1, "REGISTER\n\n  C00001 \nC00002\nactive\n2020-01-01\n----\nC00006\nSix\tCo\n"),
        ("e.pdf", 1, "C12345\nName\nno"),
    ], "doc_path string, page_no int, page_text string")
    rows = [(r.doc_path, r.record_no, r.client_id, r.client_name, r.status, r.created_at)
            for r in extract_document_records(pages).orderBy("doc_path", "record_no").collect()]
    # The id in the name slot is the name; a record runs across the page
    # break; the final id has too few lines after it.
    assert rows == [("d.pdf", 1, "C00001", "C00002", "active", "2020-01-01"),
                    ("d.pdf", 2, "C00006", "Six\tCo", "C00003", "Third Co")]


def test_invoice_rows_find_their_amount_column_without_a_shuffle(spark):
    t = FeedTables.load(spark, data_dir("sf0.001"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "256k")
    try:
        scanned = scan_invoices(t.landing_files, t.invoice_feed_v1, t.invoice_feed_v2, t.invoice_feed_v3)
        plan = scanned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
