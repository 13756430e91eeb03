import datetime as dt
from decimal import Decimal

from tallyspark.operators.profiling import duplicate_invoice_conflicts, in_dollars


def day(text):
    return dt.date.fromisoformat(text)


def test_dollars_at_the_rate_of_the_invoice_date(spark):
    rates = spark.createDataFrame(
        [("EUR", day("2024-01-05"), Decimal("1.100000")), ("EUR", day("2024-01-05"), Decimal("1.100000")),
         ("EUR", day("2024-01-08"), Decimal("1.250000")), ("USD", day("2024-01-01"), Decimal("9"))],
        "currency string, valid_from date, rate_to_usd decimal(12,6)")
    invoices = [("before", "EUR", "2024-01-04", None), ("weekend", "EUR", "2024-01-07", "1.1"),
                ("change", "EUR", "2024-01-08", "1.25"), ("later", "EUR", "2031-05-01", "1.25"),
                ("dollars", "USD", "2024-01-07", "1"), ("unknown", "eur", "2024-01-07", None)]
    facts = spark.createDataFrame(
        [(i, "C00001", "ACME", day(d), "GROUND", Decimal("0.50"), Decimal("-0.50")) for i, _, d, _ in invoices]
        + [("change", "C00002", "ACME", day("2024-01-08"), "GROUND", Decimal("0.02"), None)],
        "invoice_id string, client_id string, client_name string, invoice_date date, shipment_type string, "
        "invoice_amount decimal(18,2), calculated_cost decimal(18,2)")
    found = {(r.invoice_id, r.client_id): (r.rate_to_usd, r.amount_usd, r.cost_usd) for r in in_dollars(
        facts, spark.createDataFrame([x[:2] for x in invoices], "invoice_id string, currency string"), rates).collect()}
    dollars = {None: None, "1": "0.50", "1.1": "0.55", "1.25": "0.63"}  # 0.625 is rounded away from zero
    assert found == {(i, "C00001"): (rate and Decimal(rate), rate and Decimal(dollars[rate]), rate and -Decimal(dollars[rate]))
                     for i, _, _, rate in invoices} | {("change", "C00002"): (Decimal("1.25"), Decimal("0.03"), None)}


def test_copies_of_an_invoice_that_disagree(spark):
    rows = [("I1", "a.csv", 2, "v1", Decimal("5.00"), day("2024-01-01"), "GROUND"),
            ("I1", "b.csv", 2, "v2", Decimal("7.00"), None, "GROUND"),
            ("I2", "a.csv", 3, "v1", Decimal("5.00"), day("2024-01-01"), "2DAY"),
            ("I2", "a.csv", 4, "v1", Decimal("5.00"), day("2024-01-01"), "2DAY"),
            ("I3", "a.csv", 5, "v1", Decimal("5.00"), day("2024-01-01"), "2DAY"),
            (None, "a.csv", 6, "v1", None, None, None), (None, "a.csv", 7, "v1", None, None, None)]
    found = duplicate_invoice_conflicts(spark.createDataFrame(
        rows, "invoice_id string, source_file string, line_no long, layout string, amount decimal(18,2), "
              "invoice_date date, shipment_type string"))
    assert dict(found.dtypes)["files"] == "bigint"
    assert {(r.invoice_id, r.copies, r.files, tuple(r.layouts), r.amount_values, r.date_values, r.type_values,
             r.kept_amount, r.conflicting) for r in found.collect()} == {
        ("I1", 2, 2, ("v1", "v2"), 2, 1, 1, Decimal("5.00"), True), ("I2", 2, 1, ("v1",), 1, 1, 1, Decimal("5.00"), False)}
