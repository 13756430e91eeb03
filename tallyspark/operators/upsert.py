"""Keyed upserts with audit timestamps, change reports and incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPSERT_VALUE_COLUMNS = ("client_name", "status", "tier", "created_at", "currency", "row_hash")
COMPARED_COLUMNS = ("client_name", "status", "tier", "created_at", "currency")
MASTER_COLUMNS = ("client_id", *UPSERT_VALUE_COLUMNS, "created_timestamp", "updated_timestamp")


def upsert_clients(master: DataFrame, batch: DataFrame, run_time: Column) -> DataFrame:
    """Apply a batch of golden clients to the client master by id.

    A batch row replaces the stored values, NULLs included; stored rows absent
    from the batch are kept. A new id is stamped created and updated at
    ``run_time``; a changed row hash stamps only the update time; an equal
    hash keeps both stamps, so re-applying the same batch changes nothing.
    The merge is one full outer join on the key.
    """
    m = master.select(*[F.col(c).alias(f"m_{c}") for c in MASTER_COLUMNS]).withColumn("_in_m", F.lit(True))
    b = batch.select("client_id", *UPSERT_VALUE_COLUMNS).select(
        *[F.col(c).alias(f"b_{c}") for c in ("client_id", *UPSERT_VALUE_COLUMNS)]).withColumn("_in_b", F.lit(True))
    j = m.join(b, F.col("m_client_id") == F.col("b_client_id"), "full")
    in_m, in_b = F.col("_in_m").isNotNull(), F.col("_in_b").isNotNull()
    changed = ~F.col("m_row_hash").eqNullSafe(F.col("b_row_hash"))
    ts = run_time.cast("timestamp")
    cols = [F.coalesce("b_client_id", "m_client_id").alias("client_id")]
    cols += [F.when(in_b, F.col(f"b_{c}")).otherwise(F.col(f"m_{c}")).alias(c) for c in UPSERT_VALUE_COLUMNS]
    cols.append(F.when(in_m, F.col("m_created_timestamp").cast("timestamp")).otherwise(ts)
                .alias("created_timestamp"))
    cols.append(F.when(~in_m, ts).when(in_b & changed, ts)
                .otherwise(F.col("m_updated_timestamp").cast("timestamp")).alias("updated_timestamp"))
    return j.select(*cols)


def client_upsert_changes(master: DataFrame, batch: DataFrame) -> DataFrame:
    """What an upsert of ``batch`` into ``master`` does to each client id and
    which compared columns change."""
    m = master.select(*[F.col(c).alias(f"m_{c}") for c in ("client_id", *UPSERT_VALUE_COLUMNS)]) \
        .withColumn("_in_m", F.lit(True))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in ("client_id", *UPSERT_VALUE_COLUMNS)]) \
        .withColumn("_in_b", F.lit(True))
    j = m.join(b, F.col("m_client_id") == F.col("b_client_id"), "full")
    in_m, in_b = F.col("_in_m").isNotNull(), F.col("_in_b").isNotNull()
    action = (F.when(~in_m, F.lit("inserted")).when(~in_b, F.lit("kept"))
              .when(F.col("m_row_hash").eqNullSafe(F.col("b_row_hash")), F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    diffs = F.filter(F.array(*[F.when(~F.col(f"m_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c))
                               for c in sorted(COMPARED_COLUMNS)]), lambda x: x.isNotNull())
    return j.select(F.coalesce("b_client_id", "m_client_id").alias("client_id"), action.alias("action"),
                    F.when(action == "updated", diffs).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"))


def apply_invoice_batch(old: DataFrame, batch: DataFrame, key: str = "invoice_id") -> DataFrame:
    """Batch rows replace old rows with the same key in full; other old rows
    stay. Marks each row's ``origin`` ('batch' or 'old')."""
    kept_old = old.join(batch.select(key), key, "left_anti").withColumn("origin", F.lit("old"))
    return batch.withColumn("origin", F.lit("batch")).unionByName(kept_old)
