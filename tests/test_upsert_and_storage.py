import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyspark.operators.upsert import apply_invoice_batch, client_upsert_changes, upsert_clients
from tallyspark.plans.storage import read_snapshot, write_snapshot

MASTER = ("client_id string, client_name string, status string, tier string, created_at date, "
          "currency string, row_hash string, created_timestamp timestamp, updated_timestamp timestamp")
BATCH = ("client_id string, client_name string, status string, tier string, created_at date, "
         "currency string, row_hash string")
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2025, 6, 1)


def test_upsert_audit_and_idempotence(spark):
    master = spark.createDataFrame([
        ("C1", "A", "ACTIVE", "GOLD", None, "USD", "h1", T0, T0),
        ("C2", "B", "ACTIVE", "GOLD", None, "USD", "h2", T0, T0),
        ("C3", "C", "ACTIVE", "GOLD", None, "USD", "h3", T0, T0)], MASTER)
    batch = spark.createDataFrame([
        ("C1", "A", "ACTIVE", "GOLD", None, "USD", "h1"),
        ("C2", None, "INACTIVE", "GOLD", None, "USD", "h2x"),
        ("C4", "D", "ACTIVE", "UNKNOWN", None, "USD", "h4")], BATCH)
    out = {r.client_id: r for r in upsert_clients(master, batch, F.lit(T1)).collect()}
    assert (out["C1"].created_timestamp, out["C1"].updated_timestamp) == (T0, T0)
    assert (out["C2"].client_name, out["C2"].created_timestamp, out["C2"].updated_timestamp) == (None, T0, T1)
    assert (out["C3"].updated_timestamp, out["C4"].created_timestamp, out["C4"].updated_timestamp) == (T0, T1, T1)
    again = upsert_clients(upsert_clients(master, batch, F.lit(T1)), batch, F.lit(dt.datetime(2026, 1, 1)))
    assert sorted(again.collect()) == sorted(out.values())
    changes = {r.client_id: (r.action, r.changed_columns) for r in client_upsert_changes(master, batch).collect()}
    assert changes == {"C1": ("unchanged", []), "C2": ("updated", ["client_name", "status"]),
                       "C3": ("kept", []), "C4": ("inserted", [])}
    empty = spark.createDataFrame([], BATCH)
    assert sorted(upsert_clients(master, empty, F.lit(T1)).collect()) == sorted(master.collect())


def test_invoice_batch_replaces_whole_rows(spark):
    schema = "invoice_id string, amount int, note string"
    old = spark.createDataFrame([("I1", 1, "x"), ("I2", 2, "y")], schema)
    batch = spark.createDataFrame([("I2", 3, None), ("I3", 4, "z")], schema)
    out = {r.invoice_id: (r.amount, r.note, r.origin) for r in apply_invoice_batch(old, batch).collect()}
    assert out == {"I1": (1, "x", "old"), "I2": (3, None, "batch"), "I3": (4, "z", "batch")}


def test_snapshots_replace_only_when_complete(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    assert read_snapshot(spark, folder) is None
    write_snapshot(spark.range(3), folder)
    assert read_snapshot(spark, folder).count() == 3
    write_snapshot(spark.range(5), folder)
    assert read_snapshot(spark, folder).count() == 5
    failing = spark.range(5).select((F.lit(1) / (F.col("id") - 2)).cast("int").alias("x"))
    try:
        write_snapshot(failing.select(F.assert_true(F.col("x") < 0).alias("x")), folder)
    except Exception:
        pass
    assert read_snapshot(spark, folder).count() == 5
