"""Runnable jobs: one function per analysis or load, each taking a session
and the folder holding the input tables and returning a DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``tallyspark.operators`` and ``tallyspark.sources``.
"""

from __future__ import annotations

import datetime as dt
import secrets
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import (analytics, approx, dashboard, facts, history, matching, monitoring, profiling, quality, restatement,
                                  survivorship, upsert)
from tallyspark.operators.erasure import erased_names, erasure_report, mark_erased, without_erased
from tallyspark.operators.facts import build_facts
from tallyspark.operators.facts import price_invoices as _price
from tallyspark.operators.masking import mask_clients
from tallyspark.operators.normalize import CLIENT_COLUMNS, clean_invoice_rows
from tallyspark.plans import metrics
from tallyspark.plans.loads import invoices_table
from tallyspark.plans.pipeline import BillingPipeline
from tallyspark.plans.storage import publish_snapshot, read_snapshot, stage_snapshot, store_table, warehouse_for, write_snapshot
from tallyspark.session import read_table
from tallyspark.sources import documents, manifest

UTC = dt.timezone.utc


def _p(spark: SparkSession, data_dir: str) -> BillingPipeline:
    return BillingPipeline(spark, data_dir)


# Sources and manifest ---------------------------------------------------------

def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing file classified by source pattern with its precedence."""
    return manifest.source_manifest(_p(spark, data_dir).tables.landing_files)


def detect_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout and amount column of each client and invoice CSV file."""
    return manifest.detect_layouts(_p(spark, data_dir).tables.landing_files)


def skipped_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files a load does not read, with the reason."""
    return manifest.skipped_source_files(_p(spark, data_dir).tables.landing_files)


def scan_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """All client feed rows in one raw schema with provenance."""
    return _p(spark, data_dir).clients.scanned


def scan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoice feed rows in one raw schema with provenance."""
    return _p(spark, data_dir).invoices.scanned


def extract_document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-line client records found in register documents."""
    return documents.extract_document_records(_p(spark, data_dir).tables.client_documents)


def document_client_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden client records merged from CSV feeds and register documents."""
    return documents.document_client_ingest(_p(spark, data_dir).tables)


# Cleaning profiles --------------------------------------------------------------

def clean_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display and matching forms of every raw client name."""
    p = _p(spark, data_dir)
    return profiling.clean_client_names(p.clients.scanned, p.invoices.scanned)


def status_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping and frequency of every raw status spelling."""
    return profiling.status_mapping(_p(spark, data_dir).clients.scanned)


def shipment_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping and frequency of every raw shipment spelling."""
    return profiling.shipment_type_mapping(_p(spark, data_dir).invoices.scanned)


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date read from every distinct raw date text."""
    p = _p(spark, data_dir)
    return profiling.parse_feed_dates(p.clients.scanned, p.invoices.scanned)


def parse_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount read from every distinct raw amount text."""
    return profiling.parse_invoice_amounts(_p(spark, data_dir).invoices.scanned)


def parse_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unreadable cells per raw date and amount column."""
    t = _p(spark, data_dir).tables
    return quality.parse_failure_counts({n: getattr(t, n) for n in (
        "client_feed_v1", "client_feed_v2", "client_feed_v3",
        "invoice_feed_v1", "invoice_feed_v2", "invoice_feed_v3")})


# Client loading -----------------------------------------------------------------

def normalize_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best cleaned client row per key within each file."""
    return _p(spark, data_dir).clients.normalized


def client_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key each cleaned client row merges on."""
    return survivorship.client_merge_keys(_p(spark, data_dir).clients.normalized)


def merge_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden record per client entity, gaps filled from other rows."""
    return _p(spark, data_dir).clients.merged


def client_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged client entities that break the client table's rules, put in quarantine."""
    return store_table(_p(spark, data_dir).clients.rejects, data_dir, "client_rejects")


def client_golden_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the golden client records, one per client id, and quarantine the rejects."""
    entities = store_table(_p(spark, data_dir).clients.checked, data_dir, "client_entities")
    store_table(quality.client_rejects(entities), data_dir, "client_rejects")
    golden = entities.where(F.size("reasons") == 0).select(*CLIENT_COLUMNS, "row_hash")
    return store_table(golden, data_dir, "golden_clients")


def client_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client attributes on which source rows disagree."""
    c = _p(spark, data_dir).clients
    return profiling.client_source_conflicts(c.normalized, c.merged)


def shared_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by more than one golden client."""
    p = _p(spark, data_dir)
    return matching.shared_client_names(p.clients.golden, p.invoices.invoices)


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client entities linked transitively by ids, names and invoices."""
    p = _p(spark, data_dir)
    return matching.client_identity_clusters(p.clients.merged, p.invoices.invoices)


def master_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored client row hashes checked against the stored values."""
    return quality.master_hash_audit(_p(spark, data_dir).tables.client_master)


def upsert_clients(spark: SparkSession, data_dir: str,
                   run_time: dt.datetime | None = None) -> DataFrame:
    """Store and return the client master after upserting the golden clients at ``run_time``."""
    p = _p(spark, data_dir)
    t = run_time or dt.datetime.now(UTC)
    return store_table(upsert.upsert_clients(p.tables.client_master, p.clients.golden, F.lit(t)), data_dir, "clients")


def client_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an upsert would insert, update, keep or leave unchanged."""
    p = _p(spark, data_dir)
    return upsert.client_upsert_changes(p.tables.client_master, p.clients.golden)


def client_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each client over the daily loads, with the time it held."""
    p = _p(spark, data_dir)
    return store_table(history.client_master_history(p.tables.client_master, p.tables.landing_files, p.clients.normalized),
                       data_dir, "client_master_history")


# Invoice loading ----------------------------------------------------------------

def normalize_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned invoice rows, first per id within each file."""
    return _p(spark, data_dir).invoices.file_deduped


def invoice_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows that cannot be stored, with reasons, put in quarantine."""
    return store_table(_p(spark, data_dir).invoices.rejects, data_dir, "invoice_rejects")


def invoice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the canonical invoices table and quarantine the rejects."""
    load = _p(spark, data_dir).invoices
    candidates = store_table(load.kept_checked, data_dir, "invoice_candidates")
    store_table(quality.invoice_rejects(load.missing_id_checked.unionByName(candidates)), data_dir, "invoice_rejects")
    return store_table(invoices_table(candidates.where(F.size("reasons") == 0)), data_dir, "invoices")


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored invoices without a readable date."""
    return _p(spark, data_dir).invoices.fact_rejects


def duplicate_invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids delivered more than once and whether copies disagree."""
    return profiling.duplicate_invoice_conflicts(_p(spark, data_dir).invoices.cleaned)


def invoice_layout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices per combination of delivering layouts."""
    return profiling.invoice_layout_overlap(_p(spark, data_dir).invoices.cleaned)


def late_invoice_arrivals(spark: SparkSession, data_dir: str, max_lag_days: int = 120) -> DataFrame:
    """Invoices whose file landed long after the invoice date."""
    p = _p(spark, data_dir)
    return profiling.late_invoice_arrivals(p.invoices.kept_valid, p.tables.landing_files, max_lag_days)


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced amount per currency, unconverted."""
    return profiling.currency_exposure(_p(spark, data_dir).invoices.invoices)


def invoice_currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact in US dollars at the exchange rate of its invoice date."""
    p = _p(spark, data_dir)
    return profiling.in_dollars(p.facts, p.invoices.invoices, read_table(spark, data_dir, "exchange_rates"))


def invoice_date_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month start and year-month of every invoice."""
    return analytics.invoice_date_buckets(_p(spark, data_dir).invoices.invoices)


DEFAULT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def incremental_invoice_load(spark: SparkSession, data_dir: str,
                             cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Invoices loaded from files up to ``cutoff``, then replaced per id by
    a load of the files modified after it."""
    p = _p(spark, data_dir)
    old = p.restricted_to_files(p.files_modified(at_or_before=cutoff)).invoices.invoices
    batch = p.restricted_to_files(p.files_modified(after=cutoff)).invoices.invoices
    return upsert.apply_invoice_batch(old, batch)


# Matching and facts ---------------------------------------------------------------

def invoice_client_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client each invoice matches by id or by name."""
    p = _p(spark, data_dir)
    return matching.invoice_client_matches(p.invoices.invoices, p.clients.golden)


def invoice_client_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one client per invoice."""
    p = _p(spark, data_dir)
    return matching.invoice_client_best_match(p.invoices.invoices, p.clients.golden)


def orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that match no golden client."""
    p = _p(spark, data_dir)
    return matching.orphan_invoices(p.invoices.invoices, p.clients.golden)


def clients_without_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden clients that no invoice bills."""
    p = _p(spark, data_dir)
    return matching.clients_without_invoices(p.clients.golden, p.invoices.invoices)


def price_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and cost of every canonical invoice."""
    p = _p(spark, data_dir)
    return _price(p.invoices.invoices, p.rates)


def fact_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the priced invoice fact table; invoices without a date go to the fact rejects."""
    p = _p(spark, data_dir)
    valid = store_table(p.invoices.kept_valid, data_dir, "valid_invoices")
    store_table(quality.fact_rejects(valid), data_dir, "fact_rejects")
    return store_table(build_facts(invoices_table(valid), p.clients.golden, p.rates), data_dir, "invoice_facts")


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed file and line behind each fact's invoice, client name, status and tier."""
    p = _p(spark, data_dir)
    merged = p.clients.checked.where(F.size("reasons") == 0)
    sources = survivorship.client_value_sources(p.clients.normalized)
    return facts.fact_lineage(p.invoices.kept_valid, merged.join(sources, "merge_key"))


def suspected_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments that were probably billed twice, with the cost at stake."""
    p = _p(spark, data_dir)
    return matching.suspected_double_billing(p.invoices.invoices, p.clients.golden, p.rates)


def invoice_amount_outliers(spark: SparkSession, data_dir: str, at_least: int = 20, factor: int = 20) -> DataFrame:
    """Invoices far above or below the client's usual amount for the shipment type."""
    p = _p(spark, data_dir)
    first = survivorship.first_invoice_rows(p.invoices.scanned.withColumn("invoice_id", F.upper("invoice_id")))
    cleaned = clean_invoice_rows(first.withColumn("raw_amount", F.col("amount")), keep=("raw_amount",))
    invoices = store_table(quality.check_invoices(cleaned).where(F.size("reasons") == 0).drop("reasons"), data_dir, "invoices_with_texts")
    billed = matching.invoice_client_best_match(invoices, p.clients.golden).select("invoice_id", "client_id")
    rows = store_table(invoices.drop("client_id").join(billed, "invoice_id"), data_dir, "billed_amounts")
    return monitoring.invoice_amount_outliers(rows, at_least, factor)


def feed_quality_alerts(spark: SparkSession, data_dir: str, at_least: int = 10) -> DataFrame:
    """Failed rows of every feed file and check, compared with earlier files."""
    p = _p(spark, data_dir)
    return monitoring.feed_quality_alerts(p.tables.landing_files, p.clients.scanned, p.invoices.scanned, p.clients.golden, at_least)


def refresh_facts(spark: SparkSession, facts: DataFrame, table_dir: str, log_dir: str) -> DataFrame:
    """Bring the fact table in ``table_dir`` up to ``facts`` and return the changes.

    The new table is complete before it replaces the old one, and the changes
    become the newest snapshot in ``log_dir`` first. Without changes nothing is
    replaced.
    """
    old = read_snapshot(spark, table_dir)
    staged = stage_snapshot(facts, table_dir)
    new = spark.read.parquet(staged)
    changes = restatement.fact_changes(new.limit(0) if old is None else old, new)
    changes = spark.read.parquet(write_snapshot(changes, log_dir))
    if old is None or not changes.isEmpty():
        publish_snapshot(spark, staged)
    return changes


def incremental_fact_refresh(spark: SparkSession, data_dir: str,
                             cutoff: dt.datetime = dt.datetime(2025, 12, 8, tzinfo=UTC)) -> DataFrame:
    """Store the facts known at ``cutoff``, refresh them from all files and return
    every fact that was added, removed or changed."""
    p, root = _p(spark, data_dir), warehouse_for(spark, data_dir)
    known = p.files_modified(at_or_before=cutoff)
    invoices = store_table(restatement.invoices_before_and_after(p.invoices.scanned, known), data_dir, "invoices_before_and_after")

    def facts_of(load: BillingPipeline, when: str) -> DataFrame:
        clients = store_table(load.clients.golden, data_dir, f"golden_clients_{when}")
        return build_facts(invoices.where(when), clients, p.rates, facts.with_fact_ids_in_place)

    write_snapshot(facts_of(p.restricted_to_files(known), "before"), f"{root}/refreshed_facts")
    return refresh_facts(spark, facts_of(p, "after"), f"{root}/refreshed_facts", f"{root}/fact_changes")


def cost_development_by_closing(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2023, 10, 10),
                                last: dt.date = dt.date(2026, 1, 10)) -> DataFrame:
    """Billed cost of each quarter as known at every quarterly closing and at present."""
    p = _p(spark, data_dir)
    return restatement.cost_development_by_closing(p.invoices.scanned, p.tables.landing_files, p.clients.golden, p.rates,
                                                   restatement.quarter_closings(first, last))


def masked_data_export(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Store clients, invoices and facts with tokens for client ids and names;
    returns the masked facts. The three tables share their tokens. Give the same
    ``secret`` again for the same tokens; without one a new secret is drawn and
    forgotten."""
    p, secret = _p(spark, data_dir), secret or secrets.token_hex(32)
    clients = store_table(p.clients.golden, data_dir, "golden_clients")
    invoices = store_table(p.invoices.invoices, data_dir, "invoices")
    store_table(mask_clients(clients, secret), data_dir, "masked_clients")
    store_table(mask_clients(invoices, secret), data_dir, "masked_invoices")
    return store_table(mask_clients(build_facts(invoices, clients, p.rates), secret), data_dir, "masked_facts")


def client_erasure(spark: SparkSession, data_dir: str, ids: tuple[str, ...] = ("C00003", "C00007")) -> DataFrame:
    """Erase clients from copies of the raw tables, and rebuild the stored clients,
    invoices and facts from the copies.

    Returns what each file lost. The eight copies (``erased_<table>`` in the
    warehouse) appear together once all are complete; the tables in ``data_dir``
    are left for their owner to replace, and so are older snapshots, which still
    hold the clients.
    """
    p = _p(spark, data_dir)
    names = erased_names(p.tables, ids).persist()  # not stored: it holds what is to be forgotten
    marked = mark_erased(p.tables, names, ids)
    copies = without_erased(p.tables, marked)
    warehouse = warehouse_for(spark, data_dir)
    paths = {t: stage_snapshot(getattr(copies, t), f"{warehouse}/erased_{t}") for t in marked}
    for path in paths.values():
        publish_snapshot(spark, path)
    left = BillingPipeline(spark, tables=replace(copies, **{
        t: spark.read.schema(getattr(copies, t).schema).parquet(path) for t, path in paths.items()}))
    clients = store_table(left.clients.golden, data_dir, "golden_clients")
    invoices = store_table(left.invoices.invoices, data_dir, "invoices")
    now = F.lit(dt.datetime.now(UTC))
    store_table(upsert.upsert_clients(left.tables.client_master, clients, now), data_dir, "clients")
    store_table(build_facts(invoices, clients, left.rates), data_dir, "invoice_facts")
    report = store_table(erasure_report(marked), data_dir, "erasure_report")
    names.unpersist()
    return report


# Analyses -------------------------------------------------------------------------

def top_clients(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The clients with the highest total calculated cost."""
    return analytics.top_clients(_p(spark, data_dir).facts, k)


def client_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, count and mean cost per billed client."""
    return analytics.client_cost_totals(_p(spark, data_dir).facts)


def client_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and invoices per client and month in the reporting range."""
    return analytics.client_monthly_totals(_p(spark, data_dir).facts)


def month_over_month_growth(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Monthly cost change per client."""
    return analytics.month_over_month_growth(_p(spark, data_dir).facts, limit)


def discount_scenario(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Clients ranked by spend after scenario discounts."""
    p = _p(spark, data_dir)
    return analytics.discount_scenario(p.facts, p.rates, k)


def express_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savings per client from billing EXPRESS at the GROUND rate."""
    p = _p(spark, data_dir)
    return analytics.express_reclassification(p.facts, p.rates)


def reclassification_flag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged clients of the reclassification analysis."""
    return analytics.reclassification_flag_lists(express_reclassification(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the fact table."""
    return analytics.summary_statistics(_p(spark, data_dir).facts)


def shipment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean cost per shipment type."""
    return analytics.shipment_breakdown(_p(spark, data_dir).facts)


def reconcile_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against recomputed cost per shipment type."""
    p = _p(spark, data_dir)
    return analytics.reconcile_costs(p.facts, p.rates)


def top_client_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leader and totals of the top five clients."""
    return analytics.top_client_insights(top_clients(spark, data_dir, 5))


def growth_insights(spark: SparkSession, data_dir: str, limit: int | None = 20) -> DataFrame:
    """Rising and falling client-months among the first growth rows."""
    return analytics.growth_insights(month_over_month_growth(spark, data_dir, limit))


def discount_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savings summary of the discount scenario's top ten."""
    return analytics.discount_insights(discount_scenario(spark, data_dir, 10))


def reclassification_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savings summary of the reclassification analysis."""
    return analytics.reclassification_insights(express_reclassification(spark, data_dir))


def cost_by_tier_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed cost per client tier and status."""
    return analytics.cost_by_tier_status(_p(spark, data_dir).facts)


def client_shipment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per client and shipment type with shares."""
    return analytics.client_shipment_mix(_p(spark, data_dir).facts)


def monthly_shipment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per shipment type with running cost."""
    return analytics.monthly_shipment_trend(_p(spark, data_dir).facts)


def client_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last invoice, active months and totals per client id."""
    return analytics.client_activity_span(_p(spark, data_dir).facts)


def dashboard_cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cost, invoices and clients for every mix of month, type, tier and status.

    The facts are stored before they get their ids, so that these are given in place
    instead of in a shuffle of all facts.
    """
    p = _p(spark, data_dir)

    def with_ids(rows: DataFrame) -> DataFrame:
        return facts.with_fact_ids_in_place(store_table(rows, data_dir, "facts_without_ids"),
                                            keep=lambda few: store_table(few, data_dir, "shared_fact_ids"))

    stored = store_table(build_facts(p.invoices.invoices, p.clients.golden, p.rates, with_ids), data_dir, "invoice_facts")
    return store_table(dashboard.dashboard_cost_cube(stored), data_dir, "dashboard_cost_cube")


def monthly_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What new, returning, growing, shrinking and lost clients did to each month's cost."""
    return dashboard.monthly_cost_bridge(_p(spark, data_dir).facts)


def ranked_report_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, capped slices of the four analyses.

    All four read the same facts, which are stored once with the columns that they need.
    """
    p = _p(spark, data_dir)
    stored = store_table(p.facts.select("client_id", "client_name", "client_status", "invoice_date", "shipment_type", "calculated_cost"),
                         data_dir, "report_facts")
    return analytics.ranked_report_slices(
        analytics.top_clients(stored, 5), analytics.month_over_month_growth(stored, 20),
        analytics.discount_scenario(stored, p.rates, 10),
        analytics.express_reclassification(stored, p.rates))


def approx_monthly_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients and invoices per month."""
    return approx.approx_monthly_distinct_clients(_p(spark, data_dir).facts)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated cost percentiles per shipment type."""
    return approx.approx_cost_quantiles(_p(spark, data_dir).facts)


def approx_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with the most fact rows."""
    return approx.approx_top_clients(_p(spark, data_dir).facts)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at every stage of a load, stored with the time of the run."""
    counts = metrics.stage_counts(_p(spark, data_dir)).withColumn("run_time", F.lit(dt.datetime.now(UTC)).cast("timestamp"))
    return store_table(counts, data_dir, "stage_counts").drop("run_time")

