"""Checks that find bad input: mistyped amounts and feed files of falling quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import amount_failed, match_name, normalize_shipment_type
from tallyspark.functions.dates import parse_feed_date

TASK_ROWS = 500_000  # ids that one task sorts; its memory so stays the same for any input
STEP_BITS = 20  # of an amount in cents that one step of the median search settles


def exact_medians(rows: DataFrame, by: list[str], amount: str) -> DataFrame:
    """Number and exact median of the positive amounts in each group.

    The two middle amounts are searched from their high bits down. Each step
    counts the amounts of a group by their next bits, so no task holds more than
    2^20 counters of a group, however large it is. Returns the ``by`` columns, group_size and
    median_amount.
    """
    counts = rows.groupBy(*by, (F.col(amount) * 100).cast("long").alias("cents")).agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy(*by).agg(F.sum("n").alias("group_size"))
    sought = sizes.select(*by, "group_size", F.lit(0).cast("long").alias("prefix"), F.explode(F.array(
        F.struct(F.lit("low").alias("side"), F.expr("(group_size + 1) DIV 2").alias("rank")),
        F.struct(F.lit("high").alias("side"), F.expr("group_size DIV 2 + 1").alias("rank")))).alias("s")).select(
            *by, "group_size", "prefix", "s.*")
    for shift in (2 * STEP_BITS, STEP_BITS, 0):
        bits = counts.groupBy(*by, F.shiftright("cents", shift).alias("next")).agg(F.sum("n").alias("n"))
        bits = bits.withColumn("prefix", F.shiftright("next", STEP_BITS))
        upto = F.sum("n").over(Window.partitionBy(*by, "prefix").orderBy("next"))
        sought = (sought.join(bits.withColumn("upto", upto), [*by, "prefix"]).where("rank <= upto AND rank > upto - n")
                  .select(*by, "group_size", "side", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), F.col("next").alias("prefix")))
    return sought.groupBy(*by, "group_size").agg((F.sum("prefix") * F.lit(0.005).cast("decimal(4,3)")).cast("decimal(20,3)").alias("median_amount"))


def invoice_amount_outliers(invoices: DataFrame, at_least: int = 20, factor: int = 20) -> DataFrame:
    """Invoices at least ``factor`` times above or below the client's median for the
    shipment type, among clients with ``at_least`` such invoices.

    ``invoices`` has invoice_id, client_id (the client billed), shipment_type,
    amount, and the row that the amount was read from: source_file, line_no and
    raw_amount, its text. Amounts of 0 or less and invoices without a client are left out.
    """
    by = ["client_id", "shipment_type"]
    rows = invoices.where("amount > 0 AND client_id IS NOT NULL")
    usual = exact_medians(rows, by, "amount").where(F.col("group_size") >= at_least).drop("group_size")
    direction = (F.when(F.col("amount") >= F.col("median_amount") * factor, "high")
                 .when(F.col("amount") * factor <= F.col("median_amount"), "low"))
    return rows.join(usual, by).withColumn("direction", direction).where("direction IS NOT NULL").select(
        "invoice_id", "client_id", "shipment_type", "amount", "median_amount", "direction", "source_file", "line_no", "raw_amount")


def _dealt_out(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows with equal ``by`` in one partition each, in as many partitions as keep
    a task near TASK_ROWS rows. Spark's own number of partitions is the least."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-rows.count() // TASK_ROWS)), *by)


def _failures(rows: DataFrame, record_id: str, checks: dict) -> DataFrame:
    """Rows and failed rows of each file and check. A repeated id fails on every line after its first."""
    file = ["table_name", "source_file"]
    counted = rows.groupBy(*file).agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    # The rank of a line among those of its id: lines that come twice share one.
    in_turn = Window.partitionBy(*file, record_id).orderBy("line_no")
    named = rows.where(F.col(record_id).isNotNull()).select(*file, record_id, "line_no")
    repeated = (_dealt_out(named, [*file, record_id]).withColumn("place", F.rank().over(in_turn))
                .groupBy(*file).agg(F.count_if(F.col("place") > 1).alias("repeated_id")))
    found = counted.join(repeated, file, "left").fillna(0, ["repeated_id"])
    return found.unpivot([*file, "row_count"], [*checks, "repeated_id"], "check_name", "failed")


def _unknown_clients(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Failed rows of each file whose client is known neither by id nor by name.
    Rows that name the same client are counted together before the joins."""
    file = ["table_name", "source_file"]
    named = rows.groupBy(*file, "client_id", "client_name").agg(F.count(F.lit(1)).alias("n"))
    ids = clients.select("client_id").distinct().withColumn("by_id", F.lit(True))
    names = clients.where("client_name IS NOT NULL").select("client_name").distinct().withColumn("by_name", F.lit(True))
    known = named.join(ids, "client_id", "left").join(names, "client_name", "left")
    return known.groupBy(*file).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.coalesce("by_id", "by_name").isNull(), F.col("n")).otherwise(0)).alias("failed")
    ).select(*file, "row_count", F.lit("unknown_client").alias("check_name"), "failed")


def feed_quality_alerts(landing_files: DataFrame, scanned_clients: DataFrame, scanned_invoices: DataFrame,
                        clients: DataFrame, at_least: int = 10) -> DataFrame:
    """One row per feed file and check: the file's failed rows, those of the files
    of its layout that arrived earlier, and whether to raise an alert.

    An alert needs ``at_least`` failed rows and more than twice the earlier share
    of failures. Files without earlier ones, or without an arrival time, raise none.
    """
    client_rows = scanned_clients.select(
        F.concat(F.lit("client_feed_"), "layout").alias("table_name"), "source_file", "line_no",
        F.upper("client_id").alias("client_id"), parse_feed_date(F.col("created_at")).alias("day"))
    invoice_rows = scanned_invoices.select(
        F.concat(F.lit("invoice_feed_"), "layout").alias("table_name"), "source_file", "line_no",
        F.upper("invoice_id").alias("invoice_id"), F.upper("client_id").alias("client_id"),
        match_name(F.col("client_name")).alias("client_name"), parse_feed_date(F.col("invoice_date")).alias("day"),
        "amount", normalize_shipment_type(F.col("shipment_type")).alias("shipment_type"))
    parts = [
        _failures(client_rows, "client_id", {"missing_id": F.col("client_id").isNull(), "bad_date": F.col("day").isNull()}),
        _failures(invoice_rows, "invoice_id", {
            "missing_id": F.col("invoice_id").isNull(), "bad_date": F.col("day").isNull(),
            "bad_amount": F.col("amount").isNull() | amount_failed(F.col("amount")),
            "unknown_type": F.col("shipment_type") == "UNKNOWN"}),
        _unknown_clients(invoice_rows, clients)]
    arrived = landing_files.select(F.col("path").alias("source_file"), F.unix_micros(F.col("modified_at").cast("timestamp")).alias("arrived"))
    files = reduce(DataFrame.unionByName, parts).join(arrived, "source_file", "left")
    # One row per file and check, so a window holds no more than the listing of a layout.
    earlier = Window.partitionBy("table_name", "check_name").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)

    def before(column: str):
        total = F.sum(F.when(F.col("arrived").isNotNull(), F.col(column))).over(earlier)
        return F.when(F.col("arrived").isNotNull(), F.coalesce(total, F.lit(0))).otherwise(0)

    wide = "decimal(19,0)"  # products of two counts exceed a long
    worse = F.col("failed").cast(wide) * F.col("earlier_rows") > F.col("earlier_failed").cast(wide) * F.col("row_count") * 2
    return (files.withColumn("earlier_rows", before("row_count")).withColumn("earlier_failed", before("failed"))
            .select("table_name", "source_file", "check_name", "row_count", "failed", "earlier_rows", "earlier_failed",
                    ((F.col("failed") >= at_least) & (F.col("earlier_rows") > 0) & worse).alias("alert")))
