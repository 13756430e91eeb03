import datetime as dt
from decimal import Decimal

from tallyspark.operators.normalize import normalize_clients, normalize_invoices
from tallyspark.operators.quality import check_clients, client_rejects
from tallyspark.operators.survivorship import first_invoice_rows, merge_clients
from tallyspark.operators.normalize import clean_invoice_rows

RAW_CLIENT = ("source_file string, line_no long, layout string, client_id string, client_name string, "
              "status string, tier string, created_at string, currency string")
RAW_INVOICE = ("source_file string, line_no long, layout string, invoice_id string, client_id string, "
               "client_name string, invoice_date string, amount string, currency string, shipment_type string")


def test_best_row_within_a_file(spark):
    raw = spark.createDataFrame([
        ("a.csv", 2, "v1", "C00001", "Acme", "active", None, "2019-01-01", None),
        ("a.csv", 3, "v1", "C00001", "Acme", "inactive", None, "2021-01-01", None),
        ("a.csv", 4, "v1", None, "Nameless  Co", "yes", None, None, None),
        ("a.csv", 5, "v1", None, "NAMELESS CO", "yes", None, "2020-01-01", None),
        ("a.csv", 6, "v1", None, None, "no", None, None, None),
        ("a.csv", 7, "v1", None, None, "yes", None, None, None),
    ], RAW_CLIENT)
    rows = {(r.line_no) for r in normalize_clients(raw).collect()}
    # ACTIVE beats a newer INACTIVE row; rows keyed by name when the id is
    # missing; rows with neither share one key.
    assert rows == {2, 5, 7}


def test_merge_newest_first_with_gap_filling(spark):
    raw = spark.createDataFrame([
        ("a.csv", 2, "v1", "C00001", "Acme", "active", "GOLD", "2019-01-01", "EUR"),
        ("b.csv", 2, "v3", "C00001", "Acme", "inactive", None, "2021-01-01", None),
        ("b.csv", 3, "v3", "c-1", "Beta", "yes", None, "2021-01-01", None),
        ("c.csv", 3, "v3", "TBD", "Beta", "yes", "silver", "2022-01-01", None),
    ], RAW_CLIENT)
    merged = {r.merge_key: r for r in merge_clients(normalize_clients(raw)).collect()}
    acme = merged["C00001"]
    # The newer INACTIVE row wins across files; its missing tier is filled
    # from the older row, but its defaulted USD beats the older EUR.
    assert (acme.status, acme.tier, acme.currency, acme.created_at) == (
        "INACTIVE", "GOLD", "USD", dt.date(2021, 1, 1))
    beta = merged["BETA"]
    assert (beta.client_id, beta.tier) == ("TBD", "SILVER")


def test_rejects_duplicate_and_missing_ids(spark):
    raw = spark.createDataFrame([
        ("a.csv", 2, "v1", "TBD", "One", "active", None, None, None),
        ("b.csv", 3, "v1", "TBD", "Two", "active", None, None, None),
        ("a.csv", 4, "v1", None, "Three", "active", None, None, None),
        ("a.csv", 5, "v1", "C00009", "x" * 300, "active", None, None, None),
    ], RAW_CLIENT)
    rejects = {r.merge_key: r.reasons for r in client_rejects(check_clients(
        merge_clients(normalize_clients(raw)))).collect()}
    # Ids that are not well formed key by name, so both 'TBD' holders are
    # separate entities sharing an id.
    assert rejects == {"ONE": ["duplicate_id"], "TWO": ["duplicate_id"], "THREE": ["missing_id"],
                       "C00009": ["long_name"]}


def test_first_invoice_row_across_files(spark):
    raw = spark.createDataFrame([
        ("b.csv", 2, "v1", "inv-1", None, None, "2024-01-01", "20", None, "GND"),
        ("a.csv", 9, "v1", "INV-1", None, None, "2024-01-01", "10", None, "GND"),
        ("a.csv", 3, "v1", "INV-1 ", None, None, "2024-01-01", "30", None, "GND"),
        ("a.csv", 4, "v1", None, None, None, "2024-01-01", "40", None, "GND"),
    ], RAW_INVOICE)
    kept = {r.invoice_id: r.amount for r in first_invoice_rows(clean_invoice_rows(raw)).collect()}
    # Case does not matter, a trailing blank does; rows without an id drop.
    assert kept == {"INV-1": Decimal("10.00"), "INV-1 ": Decimal("30.00")}
    per_file = normalize_invoices(raw).collect()
    assert len(per_file) == 4


def test_result_independent_of_partitioning(spark):
    raw = spark.createDataFrame([
        (f"f{i % 3}.csv", i, "v1", f"C{i % 7:05d}", f"name {i % 5}", ["yes", "no", None][i % 3],
         ["gold", None][i % 2], f"2020-01-{1 + i % 28:02d}", None) for i in range(200)], RAW_CLIENT)
    a = sorted(merge_clients(normalize_clients(raw.repartition(1))).collect())
    b = sorted(merge_clients(normalize_clients(raw.repartition(7))).collect())
    assert a == b
