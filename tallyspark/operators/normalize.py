"""Row cleaning and per-file de-duplication of client and invoice rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    match_name,
    normalize_shipment_type,
    normalize_status,
    parse_amount,
    status_rank,
)
from tallyspark.functions.dates import epoch_seconds_to_date, parse_feed_date, parse_feed_epoch_seconds

CLIENT_COLUMNS = ("client_id", "client_name", "status", "tier", "created_at", "currency")
INVOICE_COLUMNS = ("invoice_id", "client_id", "client_name", "invoice_date", "amount",
                   "currency", "shipment_type")


def clean_client_rows(raw: DataFrame) -> DataFrame:
    """Clean each raw client row.

    Ids, tiers and currencies are upper-cased but not trimmed; names take
    their upper-case matching form; the date keeps its time of day as UTC
    epoch seconds (``created_ts``) for ordering within a file.
    """
    rows = raw.select(
        "source_file", "line_no", "layout",
        F.upper("client_id").alias("client_id"),
        match_name(F.col("client_name")).alias("client_name"),
        normalize_status(F.col("status")).alias("status"),
        F.coalesce(F.upper("tier"), F.lit("UNKNOWN")).alias("tier"),
        F.coalesce(F.upper("currency"), F.lit("USD")).alias("currency"),
        parse_feed_epoch_seconds(F.col("created_at")).alias("created_ts"),
    )
    return rows.select("source_file", "line_no", "layout", "client_id", "client_name", "status",
                       "tier", epoch_seconds_to_date(F.col("created_ts")).alias("created_at"),
                       "currency", "created_ts")


def normalize_clients(raw: DataFrame) -> DataFrame:
    """Best cleaned row per client within each file.

    Rows share a key when their id is equal, or their name when the id is
    missing. The kept row has the highest status rank, then the latest
    timestamp, then the smallest line number.
    """
    rows = clean_client_rows(raw)
    key = F.coalesce("client_id", "client_name")
    best = Window.partitionBy("source_file", key).orderBy(
        status_rank(F.col("status")).desc(), F.col("created_ts").desc_nulls_last(),
        F.col("line_no").asc())
    return (rows.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
            .select("source_file", "line_no", *CLIENT_COLUMNS))


def clean_invoice_rows(raw: DataFrame, keep_raw_date: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean each raw invoice row (no de-duplication). With ``keep_raw_date``
    the raw date text is carried along as ``raw_invoice_date``; the columns in
    ``keep`` are carried along as they are."""
    extra = [F.col("invoice_date").alias("raw_invoice_date")] if keep_raw_date else []
    return raw.select(
        "source_file", "line_no", "layout",
        F.upper("invoice_id").alias("invoice_id"),
        F.upper("client_id").alias("client_id"),
        match_name(F.col("client_name")).alias("client_name"),
        parse_feed_date(F.col("invoice_date")).alias("invoice_date"),
        parse_amount(F.col("amount")).alias("amount"),
        F.coalesce(F.upper("currency"), F.lit("USD")).alias("currency"),
        normalize_shipment_type(F.col("shipment_type")).alias("shipment_type"),
        *extra, *keep,
    )


def normalize_invoices(raw: DataFrame) -> DataFrame:
    """First cleaned row per invoice id within each file; rows without an id
    are all kept."""
    rows = clean_invoice_rows(raw)
    no_id = rows.where(F.col("invoice_id").isNull())
    first = Window.partitionBy("source_file", "invoice_id").orderBy("line_no")
    with_id = (rows.where(F.col("invoice_id").isNotNull())
               .withColumn("_rn", F.row_number().over(first))
               .where(F.col("_rn") == 1).drop("_rn"))
    return with_id.unionByName(no_id).select("source_file", "line_no", "layout", *INVOICE_COLUMNS)
