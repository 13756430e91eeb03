"""Every version of each client, as successive daily loads would have stored it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.normalize import CLIENT_COLUMNS
from tallyspark.operators.quality import CLIENT_LIMITS
from tallyspark.operators.survivorship import client_hash, keyed_clients, merge_rank, usable
from tallyspark.operators.upsert import UPSERT_VALUE_COLUMNS


def _entity_states(normalized: DataFrame, loads: DataFrame) -> DataFrame:
    """What each client entity looks like from each load on that brings it rows.

    A value is the first usable one in merge order among all rows so far: a
    running minimum over the loads, of which each contributes one row per entity.
    """
    keyed = keyed_clients(normalized).join(loads, "source_file")
    rank = merge_rank(keyed)
    found = keyed.groupBy("merge_key", "load").agg(*[
        F.min(F.when(usable(F.col(c)), F.struct(rank.alias("rank"), F.col(c).alias("value")))).alias(c) for c in CLIENT_COLUMNS])
    so_far = Window.partitionBy("merge_key").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = found.select("merge_key", "load", *[F.min(c).over(so_far)["value"].alias(c) for c in CLIENT_COLUMNS])
    return (states.withColumn("status", F.coalesce("status", F.lit("UNKNOWN"))).withColumn("tier", F.coalesce("tier", F.lit("UNKNOWN")))
            .withColumn("until", F.lead("load").over(Window.partitionBy("merge_key").orderBy("load"))))


def _batches(states: DataFrame) -> DataFrame:
    """The valid client of each id after every load that changed its holders.

    An id that several entities hold rejects them all, so holders are counted over
    the loads: one more where a state begins, one less where it ends.
    """
    held = states.where(F.col("client_id").isNotNull())
    changes = held.select("client_id", F.explode(F.array(
        F.struct(F.col("load").alias("load"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("load"), F.lit(-1).alias("change")))).alias("c")).where("c.load IS NOT NULL")
    per_load = changes.groupBy("client_id", "c.load").agg(F.sum("c.change").alias("change"))
    so_far = Window.partitionBy("client_id").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alone = per_load.withColumn("holders", F.sum("change").over(so_far)).where("holders = 1").select(
        F.col("client_id").alias("id"), F.col("load").alias("batch"))
    too_long = F.greatest(*[F.length(column) > limit for _, column, limit in CLIENT_LIMITS])
    valid = held.where(~too_long)
    current = (F.col("client_id") == F.col("id")) & (F.col("batch") >= F.col("load")) \
        & (F.col("until").isNull() | (F.col("batch") < F.col("until")))
    return valid.join(alone, current).select(F.col("batch").alias("valid_from"), *CLIENT_COLUMNS,
                                             client_hash({c: F.col(c) for c in CLIENT_COLUMNS}).alias("row_hash"))


def client_master_history(master: DataFrame, landing_files: DataFrame, normalized: DataFrame) -> DataFrame:
    """One row per client and version, with the time from which it held.

    Version 1 of a stored client is its row in ``master``. A load runs at the
    midnight after each day on which files arrived, over all files so far, and
    adds a version where the client's row hash has changed. Values that return to an
    earlier state make a new version; a client missing from a load keeps its last.
    All loads are computed in one pass over the feed rows.
    """
    loads = landing_files.where(F.col("modified_at").isNotNull()).select(
        F.col("path").alias("source_file"), F.date_add(F.to_date("modified_at"), 1).cast("timestamp").alias("load"))
    stored = master.select("client_id", *UPSERT_VALUE_COLUMNS, F.col("updated_timestamp").cast("timestamp").alias("valid_from"),
                           F.lit(0).alias("_order"))
    loaded = _batches(_entity_states(normalized, loads)).withColumn("_order", F.lit(1))
    w = Window.partitionBy("client_id").orderBy("_order", "valid_from")
    first = F.row_number().over(w) == 1
    same = F.coalesce(F.col("row_hash") == F.lag("row_hash").over(w), F.lit(False))
    versions = stored.unionByName(loaded).withColumn("_new", first | ~same).where("_new")
    until = F.lead("valid_from").over(w)
    return versions.select("client_id", F.row_number().over(w).cast("int").alias("version"), "client_name", "status", "tier",
                           "created_at", "currency", "row_hash", "valid_from", until.alias("valid_to"), until.isNull().alias("is_current"))
