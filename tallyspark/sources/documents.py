"""Client records in the text of client register documents.

A register document arrives as one row per page. Its pages are joined in
page order, split into trimmed non-blank lines, and scanned from the top: a
line that is a well-formed client id with at least three lines after it
starts a four-line record (id, name, status, date) and scanning resumes after
the record, so an id-like line in a record's name slot starts nothing.
Records may run across page breaks.

The scan is a left fold over one document's lines, written with Spark's
``aggregate`` higher-order function so it runs inside the JVM. A document
(one file) is the unit of work; the fold needs its lines in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import null_if_missing
from tallyspark.operators.normalize import CLIENT_COLUMNS, normalize_clients
from tallyspark.operators.survivorship import merge_clients
from tallyspark.sources.manifest import source_kind
from tallyspark.sources.scan import scan_clients

CLIENT_ID_LINE = r"^C[0-9]{5}$"


def document_lines(client_documents: DataFrame) -> DataFrame:
    """``(doc_path, lines)``: the document's trimmed, non-blank lines in order."""
    pages = client_documents.dropDuplicates(["doc_path", "page_no"])
    docs = pages.groupBy("doc_path").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "page_text"))).alias("pages"))
    text = F.array_join(F.transform(F.col("pages"), lambda p: p["page_text"]), "\n")
    lines = F.transform(F.split(text, "\n"), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return docs.select("doc_path", F.filter(lines, lambda x: x != "").alias("lines"))


def extract_document_records(client_documents: DataFrame) -> DataFrame:
    """One row per four-line client record found in each document."""
    docs = document_lines(client_documents)
    n = F.size("lines")
    indexed = F.transform(F.col("lines"), lambda x, i: F.struct(x.alias("line"), i.alias("i")))
    init = F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("starts"))

    def step(acc, item):
        starts_here = ((item["i"] >= acc["next"]) & item["line"].rlike(CLIENT_ID_LINE)
                       & (item["i"] + 3 < n))
        return F.when(starts_here, F.struct((item["i"] + 4).alias("next"),
                                            F.concat(acc["starts"], F.array(item["i"])).alias("starts"))
                      ).otherwise(acc)

    starts = F.aggregate(indexed, init, step)["starts"]
    records = F.transform(starts, lambda s, k: F.struct(
        (k + 1).alias("record_no"), F.col("lines")[s].alias("client_id"),
        F.col("lines")[s + 1].alias("client_name"), F.col("lines")[s + 2].alias("status"),
        F.col("lines")[s + 3].alias("created_at")))
    return docs.select("doc_path", F.explode(records).alias("r")).select(
        "doc_path", F.col("r.record_no").cast("int").alias("record_no"),
        "r.client_id", "r.client_name", "r.status", "r.created_at")


def document_client_rows(records: DataFrame) -> DataFrame:
    """Document records as raw client rows (tier missing, currency USD)."""
    return records.select(
        F.col("doc_path").alias("source_file"), F.col("record_no").cast("long").alias("line_no"),
        F.lit("document").alias("layout"),
        *[null_if_missing(F.col(c)).alias(c) for c in ("client_id", "client_name", "status")],
        F.lit(None).cast("string").alias("tier"),
        null_if_missing(F.col("created_at")).alias("created_at"),
        F.lit("USD").alias("currency"))


def document_client_ingest(tables) -> DataFrame:
    """Golden client records from the client CSV feeds and register documents.

    Documents count as one more client file each and rank after every CSV
    file. Only files the landing listing classifies as client CSVs (with a
    header) or client register documents contribute.
    """
    lf = tables.landing_files
    kinds = lf.select(F.col("path").alias("source_file"), source_kind(F.col("path")).alias("kind"),
                      (F.col("header_line").isNotNull() & (F.col("size_bytes") != 0)).alias("readable"))
    csv_files = kinds.where((F.col("kind") == "clients_csv") & F.col("readable")).select("source_file")
    pdf_files = kinds.where(F.col("kind") == "client_pdfs").select(F.col("source_file").alias("doc_path"))
    csv_rows = scan_clients(tables.client_feed_v1, tables.client_feed_v2, tables.client_feed_v3) \
        .join(csv_files, "source_file", "left_semi")
    docs = tables.client_documents.join(pdf_files, "doc_path", "left_semi")
    doc_rows = document_client_rows(extract_document_records(docs))
    normalized = normalize_clients(csv_rows.unionByName(doc_rows.select(*csv_rows.columns)))
    # Documents rank after every CSV file whatever their paths.
    normalized = normalized.join(doc_rows.select("source_file").distinct()
                                 .withColumn("source_group", F.lit(1)), "source_file", "left") \
        .withColumn("source_group", F.coalesce("source_group", F.lit(0)))
    return merge_clients(normalized).select("merge_key", *CLIENT_COLUMNS, "row_hash")
