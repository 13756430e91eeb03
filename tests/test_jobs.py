"""Jobs without a SQL statement, checked against brute force or laws."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import analytics
from tallyspark.plans import jobs
from tallyspark.plans.pipeline import BillingPipeline
from tests.compare import diff_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_shipment_breakdown_sums_to_summary(spark, odd):
    b = jobs.shipment_breakdown(spark, odd).collect()
    s = jobs.summary_statistics(spark, odd).first()
    assert sum(r.shipment_costs or 0 for r in b) == s.total_costs
    assert sum(r.shipment_count for r in b) == jobs.fact_table_build(spark, odd).count()


def test_reconcile_difference_zero_for_rated_types(spark, odd):
    for r in jobs.reconcile_costs(spark, odd).collect():
        if r.shipment_type != "UNKNOWN":
            assert r.difference == Decimal("0.00")


def test_identity_clusters_match_union_find(spark, odd):
    p = BillingPipeline(spark, odd)
    nodes = p.clients.merged.select("merge_key", "client_id", "client_name").collect()
    inv = p.invoices.invoices.select("client_id", "client_name").distinct().collect()
    parent = {n.merge_key: n.merge_key for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_id, by_name = defaultdict(list), defaultdict(list)
    for n in nodes:
        if n.client_id is not None:
            by_id[n.client_id].append(n.merge_key)
        if n.client_name is not None:
            by_name[n.client_name].append(n.merge_key)
    for group in list(by_id.values()) + list(by_name.values()):
        for k in group[1:]:
            union(group[0], k)
    for i in inv:
        for a in by_id.get(i.client_id, []):
            for b in by_name.get(i.client_name, []):
                union(a, b)
    sizes = defaultdict(int)
    for k in parent:
        sizes[find(k)] += 1
    got = {r.merge_key: (r.cluster_id, r.cluster_size) for r in jobs.client_identity_clusters(spark, odd).collect()}
    assert got == {k: (find(k), sizes[find(k)]) for k in parent}


def test_approximations_within_bounds(spark, odd):
    facts = jobs.fact_table_build(spark, odd)
    exact = {r.m: (r.c, r.i) for r in facts.where("invoice_date is not null").groupBy(
        F.trunc("invoice_date", "month").alias("m")).agg(
        F.countDistinct("client_id").alias("c"), F.countDistinct("invoice_id").alias("i")).collect()}
    for r in jobs.approx_monthly_distinct_clients(spark, odd).collect():
        c, i = exact[r.invoice_month]
        assert abs(r.approx_clients - c) <= 0.05 * c and abs(r.approx_invoices - i) <= 0.05 * i
    costs = defaultdict(list)
    for r in facts.where("calculated_cost is not null").select("shipment_type", "calculated_cost").collect():
        costs[r.shipment_type].append(float(r.calculated_cost))
    for r in jobs.approx_cost_quantiles(spark, odd).collect():
        values = sorted(costs[r.shipment_type])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            frac = sum(1 for x in values if x <= v) / len(values)
            assert abs(frac - q) <= 0.01 + 1 / len(values)
    counts = defaultdict(int)
    for r in facts.where("client_id is not null").select("client_id").collect():
        counts[r.client_id] += 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.client_id, r.approx_invoices) for r in jobs.approx_top_clients(spark, odd).collect()]
    assert got == [(k, float(v)) for k, v in top]


def test_stage_counts_are_complete(spark, odd):
    rows = {r.stage: r.row_count for r in jobs.stage_counts(spark, odd).collect()}
    assert len(rows) == 13
    assert rows["invoices_loaded"] == jobs.invoice_load(spark, odd).count()
    assert rows["facts"] == jobs.fact_table_build(spark, odd).count()
    assert rows["invoice_rows_file_deduped"] == jobs.normalize_invoices(spark, odd).count()
    assert rows["client_rows_file_deduped"] == jobs.normalize_clients(spark, odd).count()
    assert rows["clients_merged"] == jobs.merge_clients(spark, odd).count()


def test_best_match_is_one_of_the_matches(spark, odd):
    matches = defaultdict(set)
    for r in jobs.invoice_client_matches(spark, odd).collect():
        if r.client_id is not None:
            matches[r.invoice_id].add((r.client_id, r.matched_by))
    for r in jobs.invoice_client_best_match(spark, odd).collect():
        m = matches.get(r.invoice_id, set())
        assert r.candidates == len(m)
        if not m:
            assert r.client_id is None and r.matched_by == "none"
        else:
            by_id = [c for c, how in m if how in ("id", "both")]
            assert r.client_id == (by_id[0] if by_id else min(c for c, _ in m))


def test_incremental_load_with_early_cutoff_is_the_batch(spark, odd):
    import datetime as dt
    out = jobs.incremental_invoice_load(spark, odd, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert out.where("origin = 'old'").count() == 0
    assert out.count() == jobs.invoice_load(spark, odd).count()


def test_report_analyses_over_facts(spark, odd):
    p = BillingPipeline(spark, odd)
    top = analytics.top_clients(p.facts).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    slices = jobs.ranked_report_slices(spark, odd).collect()
    assert {r.section for r in slices} <= {"q1", "q2", "q3", "q4"}


def test_report_slices_load_the_feeds_once(spark, odd):
    p = BillingPipeline(spark, odd)
    expected = analytics.ranked_report_slices(
        analytics.top_clients(p.facts, 5), analytics.month_over_month_growth(p.facts, 20),
        analytics.discount_scenario(p.facts, p.rates, 10), analytics.express_reclassification(p.facts, p.rates))
    slices = jobs.ranked_report_slices(spark, odd)
    assert slices.schema == expected.schema
    assert diff_rows(slices.collect(), expected.collect()) == ""
    assert not [f for f in slices.inputFiles() if "_feed_" in f]
