"""Small results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyspark.operators import analytics, profiling, quality
from tallyspark.operators.survivorship import client_merge_keys
from tallyspark.sources.tables import INPUT_SCHEMAS
from tests.compare import diff_rows

FACTS = ("client_id string, client_name string, client_status string, client_tier string, invoice_id string, invoice_date date, "
         "invoice_amount decimal(18,2), shipment_type string, rate_per_unit decimal(10,2), calculated_cost decimal(28,2)")
CLIENT = "source_file string, line_no long, layout string, client_id string, client_name string, status string"


def same(df, rows):
    assert not (found := diff_rows([tuple(r) for r in df.collect()], rows)), found


def facts(spark):
    def row(client, tier, day, kind, cost):
        return (client, client and f"N{client}", client and "ACTIVE", tier, f"I{day}{kind}", dt.date.fromisoformat(day), D(10), kind, D(1), cost)
    return spark.createDataFrame([
        row("1", "GOLD", "2024-01-05", "GROUND", D(30)), row("1", "GOLD", "2024-01-06", "EXPRESS", D(10)),
        row("2", "GOLD", "2024-03-01", "GROUND", D(20)), row(None, None, "2024-03-02", "GROUND", D(40)),
        row("2", "GOLD", "2024-03-31", "UNKNOWN", None)], FACTS)


def test_costs_by_group(spark):
    df = facts(spark)
    same(analytics.cost_by_tier_status(df), [("GOLD", "ACTIVE", 2, 4, D("60.00"), 60.0), (None, None, 0, 1, D("40.00"), 40.0)])
    same(analytics.client_shipment_mix(df.where("client_id = '1'")),
         [("1", "N1", "GROUND", 1, D("30.00"), 75.0), ("1", "N1", "EXPRESS", 1, D("10.00"), 25.0)])
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    same(analytics.monthly_shipment_trend(df), [
        (january, "GROUND", 1, D("10.00"), D("30.00"), D("30.00")), (january, "EXPRESS", 1, D("10.00"), D("10.00"), D("10.00")),
        (march, "GROUND", 2, D("20.00"), D("60.00"), D("90.00")), (march, "UNKNOWN", 1, D("10.00"), None, D("0.00"))])


def test_insights(spark):
    growth = spark.createDataFrame([(5.0,), (-2.5,), (0.0,), (None,), (80.0,)], "growth_percentage double")
    same(analytics.growth_insights(growth), [(2, 1, -2.5, 80.0)])
    scenario = spark.createDataFrame([(2, "b", "B", D(100), D(90), D(10)), (1, "a", "A", D(300), D(210), D(90))],
                                     "rank int, client_id string, client_name string, total_original decimal(28,2), "
                                     "total_discounted decimal(38,4), total_savings decimal(38,4)")
    same(analytics.discount_insights(scenario), [(D("100.0000"), 25.0, "a", "A", D("210.0000"))])
    same(analytics.discount_insights(scenario.where("false")), [(None, None, None, None, None)])


def test_mappings_and_names(spark):
    clients = spark.createDataFrame([("a", 1, "v1", "C00001", "ACME  co", "Yes"), ("a", 2, "v1", "C-1", "o'neil", "Yes"),
                                     ("b", 1, "v2", None, None, None), ("c", 1, "v3", None, "ACME  co", "0")], CLIENT)
    invoices = spark.createDataFrame([("v3", "Straße", " gnd"), ("v1", "unseen", "Drone"), ("v1", None, None)],
                                     "layout string, client_name string, shipment_type string")
    same(profiling.status_mapping(clients), [("Yes", "ACTIVE", 2), ("0", "INACTIVE", 1)])
    same(profiling.shipment_type_mapping(invoices), [(" gnd", "GROUND", 1), ("Drone", "UNKNOWN", 1), (None, "UNKNOWN", 1)])
    same(profiling.clean_client_names(clients, invoices), [
        ("ACME  co", "Acme Co", "ACME CO"), ("o'neil", "O'Neil", "O'NEIL"), ("Straße", "Straße", "STRASSE")])
    same(client_merge_keys(clients).select("line_no", "source_file", "key_kind"),
         [(1, "a", "id"), (2, "a", "name"), (1, "b", "none"), (1, "c", "name")])


def test_arrivals_and_layouts(spark):
    kept = spark.createDataFrame([("1", dt.date(2024, 1, 1), "x", "v1"), ("2", dt.date(2024, 1, 2), "x", "v1"), ("3", None, "x", "v1"),
                                  ("1", dt.date(2024, 1, 1), "y", "v3")], "invoice_id string, invoice_date date, source_file string, layout string")
    files = spark.createDataFrame([("x", 1, dt.datetime(2024, 4, 30, 23), None)], INPUT_SCHEMAS["landing_files"])
    same(profiling.late_invoice_arrivals(kept, files, 119), [("1", dt.date(2024, 1, 1), "x", dt.date(2024, 4, 30), 120)])
    same(profiling.invoice_layout_overlap(kept), [(True, False, True, 1), (True, False, False, 2)])


def test_unreadable_cells(spark):
    tables = {t: spark.createDataFrame([], INPUT_SCHEMAS[t]) for t in INPUT_SCHEMAS if "feed" in t}
    tables["invoice_feed_v1"] = spark.createDataFrame(
        [("f", 1, "1", None, "2024-02-30", "$5", None, None), ("f", 2, "2", None, "NA", "five", None, None),
         ("f", 3, "3", None, "2024-02-29", None, None, None)], INPUT_SCHEMAS["invoice_feed_v1"])
    found = quality.parse_failure_counts(tables)
    assert found.count() == len(quality.RAW_PARSED_COLUMNS)
    same(found.where("rows > 0"), [("invoice_feed_v1", "invoice_date", 3, 1, 1), ("invoice_feed_v1", "amount", 3, 1, 1)])


def test_changed_master_row_is_found(spark):
    master = spark.createDataFrame([("C00001", "ACME") + (None,) * 7], INPUT_SCHEMAS["client_master"])
    good = master.withColumn("row_hash", F.lit(quality.master_hash_audit(master).first().computed_hash))
    changed = good.withColumn("client_name", F.lit("ACME CO"))
    assert [quality.master_hash_audit(df).first().matches for df in (master, good, changed)] == [False, True, False]


def test_sources_that_disagree(spark):
    columns = "client_id string, client_name string, status string, tier string, created_at date, currency string"
    rows = [("C00001", "ACME", "ACTIVE", None, None, "USD"), ("C00001", "ACME", "INACTIVE", "GOLD", None, "USD"),
            (None, "BO", "ACTIVE", "GOLD", None, "USD"), (None, "BO", "ACTIVE", "", None, "EUR")]
    clients = spark.createDataFrame(rows, columns)
    merged = clients.where("status = 'INACTIVE' OR currency = 'EUR'").withColumn("merge_key", F.coalesce("client_id", "client_name"))
    same(profiling.client_source_conflicts(clients, merged).select("column_name", "distinct_values", "chosen_value").where("column_name = 'status'"),
         [("status", 2, "INACTIVE")])
    assert profiling.client_source_conflicts(clients, merged).count() == 2
