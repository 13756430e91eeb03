import datetime as dt
import re
import tempfile
from dataclasses import replace

import pytest

from tallyspark.plans import jobs, metrics, storage
from tallyspark.plans.pipeline import CLIENT_FEEDS, INVOICE_FEEDS, BillingPipeline
from tallyspark.plans.reports import analysis_report, facts_by_month_export, full_load
from tallyspark.plans.storage import read_snapshot
from tests.conftest import data_dir


def test_full_load_is_idempotent(spark):
    folder = data_dir("odd")
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    t1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    first = {r.table_name: r.row_count for r in full_load(BillingPipeline(spark, folder), warehouse, t1).collect()}
    master1 = sorted(read_snapshot(spark, f"{warehouse}/clients").collect())
    facts1 = sorted(read_snapshot(spark, f"{warehouse}/invoice_facts").collect())
    second = {r.table_name: r.row_count for r in full_load(
        BillingPipeline(spark, folder), warehouse, t1 + dt.timedelta(days=1)).collect()}
    assert first == second
    assert first["invoices"] == jobs.invoice_load(spark, folder).count()
    assert first["invoice_facts"] == jobs.fact_table_build(spark, folder).count()
    assert sorted(read_snapshot(spark, f"{warehouse}/clients").collect()) == master1
    assert sorted(read_snapshot(spark, f"{warehouse}/invoice_facts").collect()) == facts1
    stages = {r.stage for r in read_snapshot(spark, f"{warehouse}/stage_counts").collect()}
    assert len(stages) == 13


def test_month_partitions_hold_their_facts(spark):
    folder = data_dir("sf0.001")
    facts = BillingPipeline(spark, folder).facts
    out_dir = tempfile.mkdtemp(prefix="by-month-") + "/facts"
    stored = facts_by_month_export(facts, out_dir)
    assert stored.count() == facts.count()
    month = stored.select("invoice_month").first()[0]
    one = stored.where(stored.invoice_month == month)
    assert one.where(one.invoice_date < month).count() == 0
    assert one.count() == facts.where(facts.invoice_date >= month).where(
        facts.invoice_date < (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)).count()


def test_report_sections(spark):
    p = BillingPipeline(spark, data_dir("sf0.001"))
    sections = {r.section for r in analysis_report(p.facts, p.rates).select("section").distinct().collect()}
    assert {"q1_top_clients", "q2_month_over_month_growth", "q3_discount_scenario",
            "q4_express_reclassification", "summary_statistics", "shipment_breakdown"} <= sections


def test_full_load_with_register_documents(spark):
    folder = data_dir("sf0.001")
    warehouse = tempfile.mkdtemp(prefix="warehouse-docs-")
    out = {r.table_name: r.row_count for r in full_load(
        BillingPipeline(spark, folder), warehouse, include_documents=True).collect()}
    golden = read_snapshot(spark, f"{warehouse}/golden_clients")
    merged = jobs.document_client_ingest(spark, folder)
    assert golden.count() <= merged.count()
    assert golden.where("client_id is null").count() == 0
    assert out["invoices"] == jobs.invoice_load(spark, folder).count()


@pytest.mark.parametrize("stop_at", ["invoices", "clients", "stage_counts"])
def test_a_stopped_load_goes_on_where_it_was(spark, monkeypatch, stop_at):
    folder, warehouse = data_dir("odd"), tempfile.mkdtemp(prefix="warehouse-stop-")
    write, written = storage.write_snapshot, []

    def stopping(df, table_dir, **kw):
        name = table_dir.rsplit("/", 1)[1]
        if name == stop_at and name not in written:
            written.append(name)
            raise RuntimeError("stopped by the test")
        written.append(name)
        return write(df, table_dir, **kw)

    monkeypatch.setattr(storage, "write_snapshot", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        full_load(BillingPipeline(spark, folder), warehouse)
    before = set(written)
    full_load(BillingPipeline(spark, folder), warehouse)
    assert sorted(written) == sorted([*set(written), stop_at])  # nothing else was written twice
    assert before < set(written) or stop_at == "stage_counts"
    facts = read_snapshot(spark, f"{warehouse}/invoice_facts")
    assert sorted(facts.collect()) == sorted(jobs.fact_table_build(spark, folder).collect())
    master = read_snapshot(spark, f"{warehouse}/clients")
    assert master.where("updated_timestamp IS NULL").count() == 0


def test_rows_of_unlisted_files_are_loaded(spark):
    p = BillingPipeline(spark, data_dir("odd"))
    files = p.tables.landing_files
    fewer = files.where(~files.path.contains("invoices"))
    out = {r.table_name: r.row_count for r in full_load(
        BillingPipeline(spark, tables=replace(p.tables, landing_files=fewer)), tempfile.mkdtemp(prefix="warehouse-few-")).collect()}
    assert out["invoices"] == jobs.invoice_load(spark, data_dir("odd")).count()


def test_the_load_reports_the_counts_that_it_took(spark):
    folder, warehouse = data_dir("odd"), tempfile.mkdtemp(prefix="warehouse-counts-")
    load = full_load(BillingPipeline(spark, folder), warehouse)
    assert not [f for f in load.inputFiles() if "/invoices/" in f or "/invoice_facts/" in f]
    assert {tuple(r) for r in load.collect()} == {
        (t, read_snapshot(spark, f"{warehouse}/{t}").count()) for t in ("clients", "invoices", "invoice_facts")}


def test_a_load_without_feed_rows_counts_nothing(spark):
    p = BillingPipeline(spark, data_dir("odd"))
    empty = {n: getattr(p.tables, n).limit(0) for n in (*INVOICE_FEEDS, *CLIENT_FEEDS)}
    warehouse = tempfile.mkdtemp(prefix="warehouse-empty-")
    out = {r.table_name: r.row_count for r in full_load(BillingPipeline(spark, tables=replace(p.tables, **empty)), warehouse).collect()}
    assert out == {"clients": p.tables.client_master.count(), "invoices": 0, "invoice_facts": 0}
    assert {r.row_count for r in read_snapshot(spark, f"{warehouse}/stage_counts").collect()} == {0}


def test_stage_counts_scan_the_feeds_once_per_kind_of_count(spark):
    p = BillingPipeline(spark, data_dir("odd"))
    stored = {"client_entities": p.clients.checked, "invoice_candidates": p.invoices.kept_checked, "facts": p.facts}
    counts = metrics.stage_counts(p, {k: spark.createDataFrame([], df.schema) for k, df in stored.items()})
    scans = re.findall(r"FileScan parquet \[[^\]]*(?:invoice_uid|issued_on|amount_usd)", counts._jdf.queryExecution().executedPlan().toString())
    assert len(scans) == 3  # rows with their ids and amounts, ids per file, dates
    found, rows = {r.stage: r.row_count for r in counts.collect()}, p.invoices.scanned
    without_id = rows.where("invoice_id IS NULL").count()
    assert without_id > 0
    assert found["invoice_rows_read"] == rows.count()
    assert found["invoices_rejected"] == without_id
    assert found["invoice_rows_file_deduped"] == p.invoices.file_deduped.count()
