import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators import analytics
from tallyspark.operators.facts import RateSheet, build_facts, match_clients
from tests.compare import diff_rows

CLIENTS = "client_id string, client_name string, status string, tier string"
INVOICES = ("invoice_id string, client_id string, client_name string, invoice_date date, "
            "amount decimal(18,2), shipment_type string")
FACTS = ("client_id string, client_name string, client_status string, client_tier string, invoice_id string, "
         "invoice_date date, invoice_amount decimal(18,2), shipment_type string, rate_per_unit decimal(10,2), "
         "calculated_cost decimal(18,2)")


def rate_sheet(spark):
    return RateSheet(spark.createDataFrame([
        ("GROUND", Decimal("1.00"), Decimal("0.20")), ("2DAY", Decimal("5.00"), Decimal("0.50")),
        ("EXPRESS", Decimal("10.00"), None), ("FREIGHT", Decimal("20.00"), Decimal("0.30"))],
        "shipment_type string, rate_per_unit decimal(10,2), scenario_discount decimal(4,2)"))


def test_matching_fans_out_on_shared_names(spark):
    clients = spark.createDataFrame([
        ("C00001", "ACME", "ACTIVE", "GOLD"), ("C00002", "ACME", "INACTIVE", "SILVER"),
        ("C00003", "BETA", "ACTIVE", "UNKNOWN"), ("C00004", None, "ACTIVE", "UNKNOWN")], CLIENTS)
    d = dt.date(2024, 1, 1)
    invoices = spark.createDataFrame([
        ("I1", None, "ACME", d, Decimal("10"), "GROUND"),      # name-only, two holders
        ("I2", "C00003", "BETA", d, Decimal("10"), "GROUND"),  # id and name, same client
        ("I3", "C00009", "NOPE", d, Decimal("10"), "UNKNOWN"),  # nothing matches
        ("I4", "C00001", "BETA", d, Decimal("10"), "EXPRESS"),  # id and name, different clients
        ("I5", None, None, d, Decimal("10"), "GROUND"),          # no reference at all
    ], INVOICES)
    got = {(r.invoice_id, r.c_client_id, r.matched_by) for r in match_clients(invoices, clients).collect()}
    assert got == {("I1", "C00001", "name"), ("I1", "C00002", "name"), ("I2", "C00003", "both"),
                   ("I3", None, "none"), ("I4", "C00001", "id"), ("I4", "C00003", "name"),
                   ("I5", None, "none")}
    facts = build_facts(invoices.withColumnRenamed("amount", "amount"), clients, rate_sheet(spark))
    i3 = facts.where("invoice_id = 'I3'").first()
    assert (i3.client_id, i3.client_status, i3.rate_per_unit, i3.calculated_cost) == ("C00009", None, None, None)
    assert facts.select("fact_id").distinct().count() == facts.count() == 7


def test_matching_equals_literal_or_join(spark):
    rnd = random.Random(7)
    names = ["A", "B", "C", None]
    clients = spark.createDataFrame(
        [(f"C{i:05d}", rnd.choice(names), "ACTIVE", "GOLD") for i in range(12)], CLIENTS)
    invoices = spark.createDataFrame(
        [(f"I{i}", rnd.choice([f"C{j:05d}" for j in range(15)] + [None]), rnd.choice(names + ["Z"]),
          dt.date(2024, 1, 1), Decimal("1"), "GROUND") for i in range(300)], INVOICES)
    ours = match_clients(invoices, clients).select("invoice_id", "c_client_id").collect()
    i, c = invoices.alias("i"), clients.alias("c")
    literal = i.join(c, (F.col("i.client_id") == F.col("c.client_id"))
                     | (F.col("i.client_name") == F.col("c.client_name")), "left") \
        .select("i.invoice_id", F.col("c.client_id")).distinct().collect()
    assert diff_rows(ours, literal) == ""


def facts_df(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def fact(client, day, cost, stype="GROUND", amount=None):
    cost = None if cost is None else Decimal(str(cost))
    return (client, client, "ACTIVE", "GOLD", f"{client}-{day}-{stype}", day,
            Decimal(str(amount if amount is not None else cost or 0)), stype, Decimal("1.00"), cost)


def test_month_over_month_example(spark):
    f = facts_df(spark, [fact("C1", dt.date(2024, 1, 5), 100), fact("C1", dt.date(2024, 3, 5), 150),
                         fact("C1", dt.date(2024, 4, 5), 0), fact("C1", dt.date(2024, 5, 5), 10)])
    got = {r.invoice_month.month: r.growth_percentage for r in analytics.month_over_month_growth(f).collect()}
    assert got == {3: 50.0, 4: -100.0, 5: None}


def test_discount_example(spark):
    d = dt.date(2024, 1, 1)
    f = facts_df(spark, [fact("C1", d, 100, t) for t in ("GROUND", "2DAY", "EXPRESS", "FREIGHT")])
    r = analytics.discount_scenario(f, rate_sheet(spark)).first()
    assert (r.total_original, r.total_discounted, r.total_savings, r.savings_percentage) == (
        Decimal("400.00"), Decimal("300.0000"), Decimal("100.0000"), 25.0)


def test_reclassification_threshold_is_strict(spark):
    d = dt.date(2024, 1, 1)
    f = facts_df(spark, [fact("C1", d, 100, "EXPRESS"), fact("C1", d, 80, "GROUND"),
                         fact("C2", d, 600000, "EXPRESS"), fact("C3", d, 5, "GROUND")])
    rows = {r.client_id: r for r in analytics.express_reclassification(f, rate_sheet(spark)).collect()}
    assert set(rows) == {"C1", "C2"}
    c1 = rows["C1"]
    assert (c1.total_savings, c1.savings_percentage, c1.over_50_percent_savings) == (
        Decimal("90.000"), 50.0, "NO")
    assert (rows["C2"].over_50_percent_savings, rows["C2"].over_500k_savings) == ("YES", "YES")


def test_unrated_costs_are_counted_not_summed(spark):
    d = dt.date(2024, 1, 1)
    f = facts_df(spark, [fact("C1", d, None, "UNKNOWN", amount=7), fact("C1", d, 10)])
    t = analytics.top_clients(f).first()
    assert (t.total_invoice_cost, t.invoice_count, t.avg_invoice_cost) == (Decimal("10.00"), 2, 10.0)
    rec = {r.shipment_type: r for r in analytics.reconcile_costs(f, rate_sheet(spark)).collect()}
    assert rec["UNKNOWN"].recomputed_cost == Decimal("7.00") and rec["UNKNOWN"].stored_cost is None
    assert rec["GROUND"].difference == Decimal("0.00")


def test_top_clients_ties_and_limit(spark):
    d = dt.date(2024, 1, 1)
    f = facts_df(spark, [fact(f"C{i}", d, 100 if i % 2 else 50) for i in range(9)])
    rows = analytics.top_clients(f, 3).collect()
    assert [(r.rank, r.client_id) for r in rows] == [(1, "C1"), (2, "C3"), (3, "C5")]
