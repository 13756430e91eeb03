import random
import statistics
from decimal import Decimal

from tallyspark.operators import monitoring
from tallyspark.operators.monitoring import exact_medians, feed_quality_alerts, invoice_amount_outliers


def test_medians_of_small_large_and_repeated_amounts(spark):
    pick = random.Random(5)
    groups = {"one": [Decimal("0.01")], "two": [Decimal("0.01"), Decimal("0.02")], "same": [Decimal("7.00")] * 9,
              "wide": [Decimal(pick.randrange(1, 10 ** pick.randrange(1, 18))) / 100 for _ in range(400)],
              "largest": [Decimal("9999999999999999.99")] * 2 + [Decimal("0.01")]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "client string, amount decimal(18,2)")
    found = {r.client: (r.group_size, r.median_amount) for r in exact_medians(rows, ["client"], "amount").collect()}
    assert found == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_outliers_in_groups_that_are_large_enough(spark):
    rows = [(f"{c}{i}", c, "GROUND", a) for c, amounts in {
        "A": ["10.00"] * 5 + ["40.00", "2.50", "39.99", "2.51", "0.00", "-1.00"], "B": ["10.00"] * 3 + ["900.00"]}.items()
        for i, a in enumerate(amounts)] + [("x", None, "GROUND", "900.00")]
    invoices = spark.createDataFrame([(i, c, t, Decimal(a), "f.csv", n, f"${a}") for n, (i, c, t, a) in enumerate(rows)],
                                     "invoice_id string, client_id string, shipment_type string, amount decimal(18,2), "
                                     "source_file string, line_no long, raw_amount string")
    found = invoice_amount_outliers(invoices, at_least=9, factor=4).collect()
    assert {(r.invoice_id, r.direction, r.median_amount, r.raw_amount) for r in found} == {
        ("A5", "high", Decimal(10), "$40.00"), ("A6", "low", Decimal(10), "$2.50")}


def test_alert_when_a_file_is_much_worse_than_earlier_ones(spark):
    files = spark.createDataFrame([("a.csv", "2024-01-01"), ("b.csv", "2024-01-02"), ("c.csv", "2024-01-02")],
                                  "path string, modified_at string").selectExpr("path", "timestamp(modified_at) AS modified_at")
    clients = spark.createDataFrame([("C1", "ACME")], "client_id string, client_name string")
    schema = "source_file string, line_no long, layout string, client_id string, client_name string, created_at string"
    no_clients = spark.createDataFrame([], schema)
    rows = [("a.csv", i, "v1", f"a{i}" if i else None, "C1", None, "2024-01-01", "5", "GROUND") for i in range(10)]
    rows += [("b.csv", i, "v1", f"b{i}" if i > 2 else None, None, "acme", "2024-01-01", "5", "GROUND") for i in range(10)]
    rows += [("c.csv", i, "v1", "same", "C2", "Other", "never", "?", "sled") for i in (4, 4, 7)]
    invoices = spark.createDataFrame(rows, "source_file string, line_no long, layout string, invoice_id string, client_id string, "
                                           "client_name string, invoice_date string, amount string, shipment_type string")
    found = {(r.source_file, r.check_name): (r.failed, r.earlier_rows, r.earlier_failed, r.alert)
             for r in feed_quality_alerts(files, no_clients, invoices, clients, at_least=3).collect()}
    assert len(found) == 18
    assert found["a.csv", "missing_id"] == (1, 0, 0, False)
    assert found["b.csv", "missing_id"] == (3, 10, 1, True)
    assert found["b.csv", "unknown_client"] == (0, 10, 0, False)
    assert found["c.csv", "repeated_id"] == (1, 10, 0, False)
    assert all(found["c.csv", c] == (3, 10, 0, True) for c in ("bad_date", "bad_amount", "unknown_type", "unknown_client"))


def test_repeated_ids_are_sorted_in_more_tasks_when_there_are_more_rows(spark, monkeypatch):
    monkeypatch.setattr(monitoring, "TASK_ROWS", 10)
    rows = spark.createDataFrame([("t", "a.csv", f"i{n % 80}" if n else None, n) for n in range(101)],
                                 "table_name string, source_file string, invoice_id string, line_no long")
    found = monitoring._failures(rows, "invoice_id", {"missing_id": rows["invoice_id"].isNull()})
    assert {r.check_name: (r.row_count, r.failed) for r in found.collect()} == {"missing_id": (101, 1), "repeated_id": (101, 20)}
    assert monitoring._dealt_out(rows, ["invoice_id"]).rdd.getNumPartitions() == 11
