"""Raw scans of the client and invoice feeds in one schema per record kind.

Each feed table holds the data lines of CSV files of one layout as text, with
``source_file`` and ``line_no`` provenance. A scan renames the layout's
columns to canonical names and turns missing-value tokens into NULL; the text
is otherwise untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import null_if_missing
from tallyspark.sources.manifest import detect_layouts

RAW_CLIENT_COLUMNS = ("client_id", "client_name", "status", "tier", "created_at", "currency")
RAW_INVOICE_COLUMNS = ("invoice_id", "client_id", "client_name", "invoice_date", "amount",
                       "currency", "shipment_type")

# Canonical column -> column of the feed, per layout. The amount of invoice
# layout v2 depends on the file's header.
CLIENT_SOURCES = {
    "v1": {"client_id": "client_id", "client_name": "client_name", "status": "status", "created_at": "created_at",
           "tier": "tier"},
    "v2": {"client_id": "id", "client_name": "name", "tier": "tier", "created_at": "acct_open_date"},
    "v3": {"client_id": "customer_key", "client_name": "display_name", "status": "active_flag",
           "created_at": "signup_ts", "currency": "currency"},
}
INVOICE_SOURCES = {
    "v1": {"invoice_id": "invoice_id", "client_id": "client_id", "invoice_date": "invoice_date", "amount": "amount",
           "currency": "currency", "shipment_type": "shipment_type"},
    "v2": {"invoice_id": "inv_no", "client_id": "customer_key", "invoice_date": "inv_dt", "amount": "amount_text",
           "currency": "curr", "shipment_type": "ship_type"},
    "v3": {"invoice_id": "invoice_uid", "client_name": "client_ref", "invoice_date": "issued_on",
           "amount": "amount_usd", "shipment_type": "shipment_category"},
}


def _project(df: DataFrame, layout: str, mapping: dict[str, str], canonical: tuple[str, ...]) -> DataFrame:
    exprs = [F.col("source_file"), F.col("line_no").cast("long"), F.lit(layout).alias("layout")]
    for col in canonical:
        source = mapping.get(col)
        value = null_if_missing(F.col(source)) if source is not None else F.lit(None).cast("string")
        exprs.append(value.alias(col))
    return df.select(*exprs)


def scan_clients(v1: DataFrame, v2: DataFrame, v3: DataFrame) -> DataFrame:
    """All client feed rows in the raw client schema."""
    parts = [_project(df, layout, CLIENT_SOURCES[layout], RAW_CLIENT_COLUMNS)
             for layout, df in (("v1", v1), ("v2", v2), ("v3", v3))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def scan_invoices(landing_files: DataFrame, v1: DataFrame, v2: DataFrame, v3: DataFrame) -> DataFrame:
    """All invoice feed rows in the raw invoice schema.

    Layout v2 takes its amount from ``total``, except in files whose header has
    no total column, where ``subtotal`` is used; a blank total in a file with
    the column stays blank. The per-file choice comes from the header listing,
    a table with one row per file.
    """
    amount_source = detect_layouts(landing_files).select(
        F.col("path").alias("source_file"), "amount_column")
    v2_amount = v2.join(amount_source, "source_file", "left").withColumn(
        "amount_text", F.when(F.col("amount_column") == "subtotal", F.col("subtotal"))
        .otherwise(F.col("total")))
    parts = [_project(df, layout, INVOICE_SOURCES[layout], RAW_INVOICE_COLUMNS)
             for layout, df in (("v1", v1), ("v2", v2_amount), ("v3", v3))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
