"""Profiles of raw values and of delivery: how spellings map, where copies
disagree, which layouts carry which invoices, and how late files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    amount_failed,
    display_name,
    match_name,
    normalize_shipment_type,
    normalize_status,
    parse_amount,
    parse_feed_date,
)
from tallyspark.operators.survivorship import merge_key, usable


def status_mapping(scanned_clients: DataFrame) -> DataFrame:
    """Each raw status spelling (layouts that carry one), its mapping and frequency."""
    rows = scanned_clients.where(F.col("layout").isin("v1", "v3"))
    return rows.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("raw_status", normalize_status(F.col("raw_status")).alias("status"), "rows")


def shipment_type_mapping(scanned_invoices: DataFrame) -> DataFrame:
    """Each raw shipment spelling, its billed type and frequency."""
    return scanned_invoices.groupBy(F.col("shipment_type").alias("raw_shipment_type")).agg(
        F.count(F.lit(1)).alias("rows")).select(
        "raw_shipment_type", normalize_shipment_type(F.col("raw_shipment_type")).alias("shipment_type"),
        "rows")


def parse_feed_dates(scanned_clients: DataFrame, scanned_invoices: DataFrame) -> DataFrame:
    """Each distinct raw date text and the date it reads as (or NULL)."""
    texts = scanned_clients.select(F.col("created_at").alias("raw_date")).unionByName(
        scanned_invoices.select(F.col("invoice_date").alias("raw_date")))
    return texts.where(F.col("raw_date").isNotNull()).distinct().select(
        "raw_date", parse_feed_date(F.col("raw_date")).alias("parsed_date"))


def parse_invoice_amounts(scanned_invoices: DataFrame) -> DataFrame:
    """Each distinct raw amount text (NULL included), its amount and whether it failed."""
    raw = scanned_invoices.select(F.col("amount").alias("raw_amount")).distinct()
    return raw.select("raw_amount", parse_amount(F.col("raw_amount")).alias("amount"),
                      amount_failed(F.col("raw_amount")).alias("failed"))


def clean_client_names(scanned_clients: DataFrame, scanned_invoices: DataFrame) -> DataFrame:
    """Each distinct raw client name with its display and matching forms."""
    names = scanned_clients.select(F.col("client_name").alias("raw_name")).unionByName(
        scanned_invoices.where(F.col("layout") == "v3").select(F.col("client_name").alias("raw_name")))
    return names.where(F.col("raw_name").isNotNull()).distinct().select(
        "raw_name", display_name(F.col("raw_name")).alias("display_name"),
        match_name(F.col("raw_name")).alias("match_name"))


CONFLICT_COLUMNS = ("client_name", "status", "tier", "created_at", "currency")


def client_source_conflicts(normalized: DataFrame, merged: DataFrame) -> DataFrame:
    """Client attributes on which source rows disagree, with the merged value.

    Rows are unpivoted to (merge_key, column, value) so one aggregation
    counts distinct usable values for all five attributes.
    """
    keyed = normalized.withColumn("merge_key", merge_key(F.col("client_id"), F.col("client_name"))) \
        .where(F.col("merge_key").isNotNull())
    cells = keyed.select("merge_key", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(usable(F.col(c)), F.col(c).cast("string")).alias("value"))
        for c in CONFLICT_COLUMNS])).alias("cell")).select("merge_key", "cell.*")
    counts = cells.groupBy("merge_key", "column_name").agg(
        F.countDistinct("value").cast("int").alias("distinct_values")).where(F.col("distinct_values") >= 2)
    chosen = merged.select("merge_key", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("chosen_value"))
        for c in CONFLICT_COLUMNS])).alias("cell")).select("merge_key", "cell.*")
    return counts.join(chosen, ["merge_key", "column_name"], "left").select(
        "merge_key", "column_name", "distinct_values", "chosen_value")


def duplicate_invoice_conflicts(cleaned: DataFrame) -> DataFrame:
    """Invoice ids delivered more than once and whether the copies disagree."""
    rows = cleaned.where(F.col("invoice_id").isNotNull())

    def values(name: str) -> Column:
        # An id has few copies, and several distinct counts would multiply every row.
        return F.size(F.collect_set(name)).cast("long")

    agg = rows.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("copies"),
        values("source_file").alias("files"),
        F.array_sort(F.collect_set("layout")).alias("layouts"),
        values("amount").alias("amount_values"),
        values("invoice_date").alias("date_values"),
        values("shipment_type").alias("type_values"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.min_by("amount", F.struct("source_file", "line_no")).alias("kept_amount"))
    agg = agg.where(F.col("copies") >= 2)
    return agg.withColumn("conflicting", (F.col("amount_values") > 1) | (F.col("date_values") > 1)
                          | (F.col("type_values") > 1))


def invoice_layout_overlap(cleaned: DataFrame) -> DataFrame:
    """Distinct invoice ids per combination of layouts that deliver them."""
    per_id = cleaned.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        *[F.max(F.col("layout") == v).alias(f"in_{v}") for v in ("v1", "v2", "v3")])
    return per_id.groupBy("in_v1", "in_v2", "in_v3").agg(F.count(F.lit(1)).alias("invoices"))


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_invoice_arrivals(kept: DataFrame, landing_files: DataFrame, max_lag_days: int = 120) -> DataFrame:
    """Invoices whose file landed more than ``max_lag_days`` after the invoice date."""
    arrivals = landing_files.select(F.col("path").alias("source_file"),
                                    utc_date(F.col("modified_at").cast("timestamp")).alias("arrived_on"))
    rows = kept.where(F.col("invoice_date").isNotNull()).join(arrivals, "source_file")
    rows = rows.withColumn("lag_days", F.datediff("arrived_on", "invoice_date"))
    return rows.where(F.col("lag_days") > max_lag_days).select(
        "invoice_id", "invoice_date", "source_file", "arrived_on", "lag_days")


def currency_exposure(invoices: DataFrame) -> DataFrame:
    """Invoiced amount per currency as stated (no conversion)."""
    return invoices.groupBy("currency").agg(
        F.count(F.lit(1)).alias("invoices"), F.countDistinct("client_id").alias("clients"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount")).withColumn(
        "non_usd", F.col("currency") != "USD")


def in_dollars(facts: DataFrame, invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Amount and cost of every fact in US dollars at the rate of its invoice date.

    ``rates`` (currency, valid_from, rate_to_usd) hold until the currency's next
    one. They are laid out by day, so a fact finds its rate by equality; the
    newest rate of a currency has no end. Facts without a rate stay, with NULLs.
    """
    until = F.lead("valid_from").over(Window.partitionBy("currency").orderBy("valid_from"))
    spans = rates.dropDuplicates(["currency", "valid_from"]).withColumn("until", until)
    days = spans.where("until IS NOT NULL").selectExpr(
        "currency", "explode(sequence(valid_from, date_sub(until, 1))) AS invoice_date", "rate_to_usd AS day_rate")
    newest = spans.where("until IS NULL").selectExpr("currency", "valid_from", "rate_to_usd AS newest_rate")
    rate = (F.when(F.col("currency") == "USD", F.lit(1))
            .when(F.col("invoice_date") >= F.col("valid_from"), F.col("newest_rate")).otherwise(F.col("day_rate")))
    rows = (facts.join(invoices.select("invoice_id", "currency"), "invoice_id")
            .join(days, ["currency", "invoice_date"], "left").join(newest, "currency", "left")
            .withColumn("rate_to_usd", rate.cast("decimal(12,6)")))
    return rows.select(
        "invoice_id", "client_id", "client_name", "invoice_date", "shipment_type", "currency", "invoice_amount",
        "calculated_cost", "rate_to_usd",
        (F.col("invoice_amount") * F.col("rate_to_usd")).cast("decimal(28,2)").alias("amount_usd"),
        (F.col("calculated_cost") * F.col("rate_to_usd")).cast("decimal(28,2)").alias("cost_usd"))
