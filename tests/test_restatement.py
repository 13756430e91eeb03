import datetime as dt
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.facts import FACT_COLUMNS
from tallyspark.operators.normalize import INVOICE_COLUMNS
from tallyspark.operators.restatement import invoices_before_and_after
from tallyspark.plans import jobs
from tallyspark.plans.pipeline import BillingPipeline
from tallyspark.plans.storage import current_snapshot, read_snapshot
from tests.conftest import data_dir

CUTOFF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
COST = FACT_COLUMNS.index("calculated_cost")


def keyed(facts):
    return {(r.invoice_id, r.client_id): tuple(r[c] for c in FACT_COLUMNS) for r in facts.collect()}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_changes_lead_from_the_old_facts_to_the_new(spark, name):
    p = BillingPipeline(spark, data_dir(name))
    old = keyed(p.restricted_to_files(p.files_modified(at_or_before=CUTOFF)).facts)
    new = keyed(p.facts)
    expected = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            change = "added" if a is None else "removed" if b is None else "changed"
            columns = sorted(c for c, x, y in zip(FACT_COLUMNS, a, b) if x != y) if change == "changed" else []
            expected[key] = (change, columns, a and a[COST], b and b[COST])
    rows = jobs.incremental_fact_refresh(spark, data_dir(name), CUTOFF).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.invoice_id, r.client_id): (r.change, r.changed_columns, r.old_cost, r.new_cost) for r in rows} == expected


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_one_pass_over_the_feeds_gives_the_invoices_of_both_loads(spark, name):
    p = BillingPipeline(spark, data_dir(name))
    known = p.files_modified(at_or_before=CUTOFF)
    both = invoices_before_and_after(p.invoices.scanned, known)
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    for when, load in (("before", p.restricted_to_files(known)), ("after", p)):
        expected = load.invoices.invoices.select(*INVOICE_COLUMNS).collect()
        assert sorted(both.where(when).select(*INVOICE_COLUMNS).collect(), key=repr) == sorted(expected, key=repr) != []


def test_a_repeated_refresh_changes_nothing(spark, tmp_path):
    p = BillingPipeline(spark, data_dir("odd"))
    table, log = f"{tmp_path}/facts", f"{tmp_path}/log"
    assert jobs.refresh_facts(spark, p.facts.where("shipment_type = 'GROUND'"), table, log).where("change != 'added'").isEmpty()
    assert not jobs.refresh_facts(spark, p.facts, table, log).isEmpty()
    stored = current_snapshot(spark, table)
    assert jobs.refresh_facts(spark, p.facts, table, log).isEmpty()
    assert current_snapshot(spark, table) == stored and keyed(read_snapshot(spark, table)) == keyed(p.facts)


def test_closings_equal_a_load_at_each(spark):
    folder = data_dir("sf0.001")
    first, last = dt.date(2024, 7, 10), dt.date(2026, 1, 10)
    p = BillingPipeline(spark, folder)
    clients = spark.createDataFrame(p.clients.golden.collect(), p.clients.golden.schema)
    expected, before = {}, {}
    for closing in [*(d for d in [dt.date(2024 + m // 12, m % 12 + 1, 10) for m in range(6, 25, 3)]), None]:
        files = p.tables.landing_files
        if closing:
            files = files.where(F.col("modified_at").cast("timestamp") < F.lit(closing).cast("timestamp"))
        paths = files.select(F.col("path").alias("source_file"))
        feeds = {f: getattr(p.tables, f) for f in ("invoice_feed_v1", "invoice_feed_v2", "invoice_feed_v3")}
        known = BillingPipeline(spark, tables=replace(p.tables, **{
            k: v.join(paths, "source_file", "left_semi") if closing else v for k, v in feeds.items()}))
        known.clients.__dict__["golden"] = clients
        now = defaultdict(lambda: defaultdict(int))
        for r in known.facts.collect():
            quarter = dt.date(r.invoice_date.year, (r.invoice_date.month - 1) // 3 * 3 + 1, 1)
            now[quarter][r.invoice_id] += r.calculated_cost or 0
        had = {i for q in before.values() for i in q}
        for quarter in now.keys() | before.keys():
            new = now.get(quarter, {})
            late = sum(c for i, c in new.items() if i not in had)
            total = sum(new.values())
            expected[closing, quarter] = (len(new), total, late, total - sum(before.get(quarter, {}).values()) - late)
        before = now
    rows = jobs.cost_development_by_closing(spark, folder, first, last).collect()
    assert len(rows) == len(expected) > 20
    assert {(r.closed_at, r.invoice_quarter): (r.invoices, r.total_cost, r.late_cost, r.corrected_cost) for r in rows} == expected
    assert any(r.corrected_cost for r in rows)
