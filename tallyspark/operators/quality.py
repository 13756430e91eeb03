"""Validation of golden clients, canonical invoices and facts against the
stored tables' rules, plus audits of stored hashes and raw parse failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import amount_failed, null_if_missing
from tallyspark.functions.dates import parse_feed_epoch_seconds
from tallyspark.operators.normalize import CLIENT_COLUMNS, INVOICE_COLUMNS
from tallyspark.operators.survivorship import client_hash

# Column length limits of the stored tables, in Unicode code points.
CLIENT_LIMITS = (("long_id", "client_id", 10), ("long_name", "client_name", 255),
                 ("long_status", "status", 20), ("long_tier", "tier", 20),
                 ("long_currency", "currency", 3))
INVOICE_LIMITS = (("long_id", "invoice_id", 50), ("long_client_id", "client_id", 10),
                  ("long_client_name", "client_name", 255), ("long_currency", "currency", 3),
                  ("long_shipment_type", "shipment_type", 20))


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the reasons whose check holds, in the order given."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(arr, lambda r: r.isNotNull())


def check_clients(merged: DataFrame) -> DataFrame:
    """Merged client entities with ``reasons``: every rule of the client table
    they break (empty when valid).

    An id held by more than one entity rejects every holder. Entities without
    an id are spread over the window by their merge key instead of forming
    one partition of NULL ids.
    """
    holder_key = F.when(F.col("client_id").isNull(), F.col("merge_key"))
    holders = F.when(F.col("client_id").isNotNull(),
                     F.count(F.lit(1)).over(Window.partitionBy("client_id", holder_key)))
    checks = [("missing_id", F.col("client_id").isNull()),
              ("duplicate_id", F.coalesce(holders > 1, F.lit(False)))]
    checks += [(name, F.length(col) > limit) for name, col, limit in CLIENT_LIMITS]
    return merged.withColumn("reasons", _reasons(checks))


def client_rejects(checked: DataFrame) -> DataFrame:
    """Checked client entities that break at least one rule."""
    return checked.where(F.size("reasons") > 0).select("merge_key", *CLIENT_COLUMNS, "reasons")


def check_invoices(rows: DataFrame) -> DataFrame:
    """Cleaned invoice rows with ``reasons``: every rule of the invoices table
    they break (empty when valid)."""
    checks = [("missing_id", F.col("invoice_id").isNull())]
    checks += [(name, F.length(col) > limit) for name, col, limit in INVOICE_LIMITS]
    return rows.withColumn("reasons", _reasons(checks))


def invoice_rejects(checked: DataFrame) -> DataFrame:
    """Checked invoice rows that break at least one rule."""
    return checked.where(F.size("reasons") > 0).select(
        "source_file", "line_no", *INVOICE_COLUMNS, "reasons")


def fact_rejects(kept_invoices: DataFrame) -> DataFrame:
    """Stored invoices that cannot become facts because their date is missing
    or unreadable. Expects the kept rows with ``raw_invoice_date``."""
    return kept_invoices.where(F.col("invoice_date").isNull()).select(
        "invoice_id", "source_file", "line_no", "raw_invoice_date",
        F.lit("bad_date").alias("reason"))


def master_hash_audit(master: DataFrame) -> DataFrame:
    """Recompute each stored client's row hash from its stored values."""
    computed = client_hash({c: F.col(c) for c in CLIENT_COLUMNS})
    return master.select(
        "client_id", F.col("row_hash").alias("stored_hash"), computed.alias("computed_hash")
    ).withColumn("matches", F.coalesce(F.col("stored_hash") == F.col("computed_hash"), F.lit(False)))


# Raw date and amount columns of the feed tables, as (table, column, kind).
RAW_PARSED_COLUMNS = (
    ("client_feed_v1", "created_at", "date"),
    ("client_feed_v2", "acct_open_date", "date"),
    ("client_feed_v3", "signup_ts", "date"),
    ("invoice_feed_v1", "invoice_date", "date"),
    ("invoice_feed_v2", "inv_dt", "date"),
    ("invoice_feed_v3", "issued_on", "date"),
    ("invoice_feed_v1", "amount", "amount"),
    ("invoice_feed_v2", "subtotal", "amount"),
    ("invoice_feed_v2", "total", "amount"),
    ("invoice_feed_v3", "amount_usd", "amount"),
)


def parse_failure_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing and unreadable cells per raw date and amount column, in one pass
    over each table."""
    out = None
    for table in dict.fromkeys(t for t, _, _ in RAW_PARSED_COLUMNS):
        counts = []
        for col, kind in [(c, k) for t, c, k in RAW_PARSED_COLUMNS if t == table]:
            value = null_if_missing(F.col(col))
            failed = amount_failed(value) if kind == "amount" else value.isNotNull() & parse_feed_epoch_seconds(value).isNull()
            counts.append(F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                                   F.count_if(value.isNull()).alias("missing"), F.count_if(failed).alias("failed")))
        part = tables[table].agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
        out = part if out is None else out.unionByName(part)
    return out
