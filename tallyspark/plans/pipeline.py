"""The billing pipeline as one object of lazy stages.

``BillingPipeline(spark, data_dir)`` wires the landing inputs through
client and invoice loading into the fact table. Each stage is a lazy
DataFrame built once per object; analyses take the stages they need.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.facts import RateSheet, build_facts
from tallyspark.plans.loads import ClientLoad, InvoiceLoad
from tallyspark.sources.tables import FeedTables

INVOICE_FEEDS = ("invoice_feed_v1", "invoice_feed_v2", "invoice_feed_v3")
CLIENT_FEEDS = ("client_feed_v1", "client_feed_v2", "client_feed_v3")


class BillingPipeline:
    """Lazy stages of one load over the tables in ``data_dir`` (or given tables)."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 tables: FeedTables | None = None):
        if tables is None and data_dir is None:
            raise ValueError("give data_dir or tables")
        self.spark = spark
        self.tables = tables if tables is not None else FeedTables.load(spark, data_dir)

    @cached_property
    def clients(self) -> ClientLoad:
        return ClientLoad(self.tables)

    @cached_property
    def invoices(self) -> InvoiceLoad:
        return InvoiceLoad(self.tables)

    @cached_property
    def rates(self) -> RateSheet:
        return RateSheet(self.tables.rate_sheet)

    @cached_property
    def facts(self) -> DataFrame:
        return build_facts(self.invoices.invoices, self.clients.golden, self.rates)

    def restricted_to_files(self, paths: DataFrame) -> "BillingPipeline":
        """The same pipeline over feed rows of the given files only
        (``paths`` has one column ``source_file``)."""
        feeds = {n: getattr(self.tables, n).join(paths, "source_file", "left_semi")
                 for n in (*INVOICE_FEEDS, *CLIENT_FEEDS)}
        return BillingPipeline(self.spark, tables=replace(self.tables, **feeds))

    def files_modified(self, after: dt.datetime | None = None,
                       at_or_before: dt.datetime | None = None) -> DataFrame:
        """Landing paths (as ``source_file``) by modification time."""
        lf = self.tables.landing_files
        ts = F.col("modified_at").cast("timestamp")
        if after is not None:
            lf = lf.where(ts > F.lit(after))
        if at_or_before is not None:
            lf = lf.where(ts <= F.lit(at_or_before))
        return lf.select(F.col("path").alias("source_file"))
