"""Compositions that turn the landing inputs into golden clients and
canonical invoices. Every attribute is a lazy DataFrame; nothing runs until a
result is written or collected."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.normalize import (
    CLIENT_COLUMNS,
    INVOICE_COLUMNS,
    clean_invoice_rows,
    normalize_clients,
    normalize_invoices,
)
from tallyspark.operators.quality import (
    check_clients,
    check_invoices,
    client_rejects,
    fact_rejects,
    invoice_rejects,
)
from tallyspark.operators.survivorship import first_invoice_rows, invoice_hash, merge_clients
from tallyspark.sources.scan import scan_clients, scan_invoices
from tallyspark.sources.tables import FeedTables


@dataclass
class ClientLoad:
    """Client feeds -> per-file best rows -> golden records -> validated clients."""

    tables: FeedTables

    @cached_property
    def scanned(self) -> DataFrame:
        t = self.tables
        return scan_clients(t.client_feed_v1, t.client_feed_v2, t.client_feed_v3)

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize_clients(self.scanned)

    @cached_property
    def merged(self) -> DataFrame:
        return merge_clients(self.normalized)

    @cached_property
    def checked(self) -> DataFrame:
        return check_clients(self.merged)

    @cached_property
    def rejects(self) -> DataFrame:
        return client_rejects(self.checked)

    @cached_property
    def golden(self) -> DataFrame:
        """One validated row per client id (rejected entities removed)."""
        return self.checked.where(F.size("reasons") == 0).select(*CLIENT_COLUMNS, "row_hash")


@dataclass
class InvoiceLoad:
    """Invoice feeds -> cleaned rows -> first row per id -> validated invoices."""

    tables: FeedTables

    @cached_property
    def scanned(self) -> DataFrame:
        t = self.tables
        return scan_invoices(t.landing_files, t.invoice_feed_v1, t.invoice_feed_v2, t.invoice_feed_v3)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Every scanned row cleaned, raw date text kept, nothing removed."""
        return clean_invoice_rows(self.scanned, keep_raw_date=True)

    @cached_property
    def file_deduped(self) -> DataFrame:
        return normalize_invoices(self.scanned)

    @cached_property
    def kept(self) -> DataFrame:
        """First row per invoice id by source file then line number, cleaned.

        Only the id is cleaned before the de-duplication shuffle; the costly
        cleaning of dates, amounts and names runs after it, on the surviving
        rows only and spread over all shuffle partitions.
        """
        keyed = self.scanned.withColumn("invoice_id", F.upper("invoice_id"))
        return clean_invoice_rows(first_invoice_rows(keyed), keep_raw_date=True)

    @cached_property
    def kept_checked(self) -> DataFrame:
        return check_invoices(self.kept)

    @cached_property
    def missing_id_checked(self) -> DataFrame:
        """Rows without an invoice id, with the reasons that reject them."""
        return check_invoices(clean_invoice_rows(self.scanned.where(F.col("invoice_id").isNull()), keep_raw_date=True))

    @cached_property
    def rejects(self) -> DataFrame:
        """Rows without an id plus kept rows that break a rule."""
        return invoice_rejects(self.missing_id_checked.unionByName(self.kept_checked))

    @cached_property
    def kept_valid(self) -> DataFrame:
        """Kept rows that pass every check, with provenance and raw date."""
        return self.kept_checked.where(F.size("reasons") == 0).drop("reasons")

    @cached_property
    def invoices(self) -> DataFrame:
        """The canonical invoices table: one row per invoice id."""
        return invoices_table(self.kept_valid)

    @cached_property
    def fact_rejects(self) -> DataFrame:
        return fact_rejects(self.kept_valid)


def invoices_table(kept: DataFrame) -> DataFrame:
    """Canonical invoice columns plus the row hash."""
    return kept.select(*INVOICE_COLUMNS,
                       invoice_hash({c: F.col(c) for c in INVOICE_COLUMNS}).alias("row_hash"))
