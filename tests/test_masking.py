import hashlib
import hmac

from pyspark.sql import functions as F

from tallyspark.operators.masking import keyed_token, mask_clients
from tallyspark.plans import jobs
from tallyspark.plans.storage import read_snapshot, warehouse_for
from tests.conftest import data_dir


def test_tokens_are_keyed_hashes(spark):
    df = spark.createDataFrame([("C00001", "ÆRØ"), (None, None), ("", "C00001")], "client_id string, client_name string")

    def token(value, purpose):
        key = hashlib.sha256(f"{purpose}:s3".encode()).digest()
        return None if value is None else hmac.new(key, value.encode(), "sha256").hexdigest()

    rows = df.select("client_id", keyed_token(F.col("client_id"), "s3", "client_id")).collect()
    assert all(masked == token(value, "client_id") for value, masked in rows)
    masked = mask_clients(df.withColumn("row_hash", F.lit("h")), "s3")
    assert masked.columns == ["client_token", "name_token"]
    assert masked.collect()[2] == (token("", "client_id"), token("C00001", "client_name"))


def test_joins_and_totals_survive(spark):
    folder = data_dir("odd")
    masked = jobs.masked_data_export(spark, folder, "one")
    facts = jobs.fact_table_build(spark, folder)
    total = F.sum("calculated_cost").alias("total")

    def totals(df, key):
        return sorted(r.total for r in df.where(F.col(key).isNotNull()).groupBy(key).agg(total).where("total IS NOT NULL").collect())

    assert masked.columns == ["client_token", "name_token", *facts.columns[3:]]
    assert totals(masked, "client_token") == totals(facts, "client_id")
    clients, invoices = (read_snapshot(spark, f"{warehouse_for(spark, folder)}/masked_{t}") for t in ("clients", "invoices"))
    assert "row_hash" not in clients.columns + invoices.columns
    matched = facts.where("client_status IS NOT NULL").count()
    assert masked.join(clients, ["client_token", "name_token"]).count() == matched > 0
    tokens = {r.client_token for r in masked.select("client_token").distinct().collect()} - {None}
    again = {r.client_token for r in jobs.masked_data_export(spark, folder, "one").select("client_token").distinct().collect()}
    other = {r.client_token for r in jobs.masked_data_export(spark, folder).select("client_token").distinct().collect()}
    assert tokens == again - {None} and not tokens & other
