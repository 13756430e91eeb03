"""Tables that a reporting dashboard reads: the cost cube and the monthly bridge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.analytics import DEFAULT_RANGE, TOTAL_TYPE, billed

DIMENSIONS = ("invoice_month", "shipment_type", "client_tier", "client_status")


def _grouped_by(level: Column) -> Column:
    """Names of the dimensions that a grouping id keeps: its bit is 0."""
    n = len(DIMENSIONS)
    return F.array_join(F.filter(F.array(*[
        F.when(level.bitwiseAND(1 << (n - 1 - i)) == 0, name) for i, name in enumerate(DIMENSIONS)]), lambda x: x.isNotNull()), ",")


def _distinct_invoices(rows: DataFrame) -> DataFrame:
    """Exact number of invoices for every combination of dimensions.

    An invoice has one fact for each client that holds its name, so it may stand in
    several cells. Invoices that stand in the same cells are counted together
    first; only these counts are spread over the subtotals, never the facts.
    """
    cells = rows.groupBy("invoice_id").agg(F.array_sort(F.collect_set(F.struct(*DIMENSIONS))).alias("cells"))
    alike = cells.groupBy("cells").agg(F.count("invoice_id").alias("invoices"))
    levels = alike.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))))

    def subtotal(cell: Column) -> Column:
        return F.struct(*[F.when(F.col("level").bitwiseAND(1 << (len(DIMENSIONS) - 1 - i)) == 0, cell[name]).alias(name)
                          for i, name in enumerate(DIMENSIONS)])

    return (levels.select("level", "invoices", F.explode(F.array_distinct(F.transform("cells", subtotal))).alias("cell"))
            .select("level", "cell.*", "invoices").groupBy("level", *DIMENSIONS).agg(F.sum("invoices").alias("invoices")))


def dashboard_cost_cube(facts: DataFrame) -> DataFrame:
    """Facts, distinct invoices, distinct clients and cost for every combination of
    month, shipment type, tier and status, with all subtotals.

    ``grouped_by`` names the dimensions that a row is grouped by; the others are
    NULL. A NULL in a named dimension is a value of its own. The cube is taken over
    one row per client and cell, so a client with many invoices is not multiplied.
    """
    rows = facts.withColumn("invoice_month", F.trunc("invoice_date", "month"))
    clients = rows.groupBy(*DIMENSIONS, "client_id").agg(F.count(F.lit(1)).alias("facts"), F.sum("calculated_cost").alias("cost"))
    cube = clients.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("facts").alias("facts"), F.count_distinct("client_id").alias("clients"),
        F.sum("cost").cast(TOTAL_TYPE).alias("total_cost")).where("facts > 0")  # a cube of nothing has a grand total
    invoices = _distinct_invoices(rows).select("invoices", *[F.col(c).alias(f"_{c}") for c in ("level", *DIMENSIONS)])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("level", *DIMENSIONS)]
    return cube.join(invoices, same).select(
        _grouped_by(F.col("level")).alias("grouped_by"), *DIMENSIONS, "facts", "invoices", "clients", "total_cost")


def monthly_cost_bridge(facts: DataFrame, lo: dt.date = DEFAULT_RANGE[0], hi: dt.date = DEFAULT_RANGE[1]) -> DataFrame:
    """What moved the billed cost from one month to the next, for every month
    in [lo, hi), also those without facts.

    opening + new + returned + increased - decreased - lost = closing. A client is
    new in its first month, returned after a pause and lost in the month after one
    it was billed in. Each client's month knows the client's months before and
    after it, so clients are compared with themselves only.
    """
    monthly = billed(facts).groupBy("client_id", F.trunc("invoice_date", "month").alias("month")).agg(
        F.coalesce(F.sum("calculated_cost"), F.lit(0)).cast(TOTAL_TYPE).alias("cost"))
    w = Window.partitionBy("client_id").orderBy("month")
    following = F.add_months("month", 1).cast("date")
    rows = monthly.select("month", "cost", following.alias("next_month"), F.lag("month").over(w).alias("before"),
                          F.lag("cost").over(w).alias("cost_before"), F.lead("month").over(w).alias("after"))
    first, stayed = F.col("before").isNull(), F.add_months("before", 1) == F.col("month")
    change = F.when(stayed, F.col("cost") - F.col("cost_before"))
    lost = F.col("after").isNull() | (F.col("after") != F.col("next_month"))
    cost = F.col("cost")
    measures = {  # in the month itself, in the month after it
        "opening_cost": (None, cost),
        "new_cost": (F.when(first, cost), None),
        "returned_cost": (F.when(~first & ~stayed, cost), None),
        "increased_cost": (F.greatest(change, F.lit(0)), None),
        "decreased_cost": (F.greatest(-change, F.lit(0)), None),
        "lost_cost": (None, F.when(lost, cost)),
        "closing_cost": (cost, None),
        "new_clients": (F.when(first, 1), None),
        "lost_clients": (None, F.when(lost, 1)),
    }

    def side(month: str, i: int) -> Column:
        return F.struct(F.col(month).alias("invoice_month"), *[
            F.coalesce(values[i] if values[i] is not None else F.lit(None), F.lit(0)).cast(
                "long" if name.endswith("clients") else TOTAL_TYPE).alias(name) for name, values in measures.items()])

    moves = rows.select(F.explode(F.array(side("month", 0), side("next_month", 1))).alias("m")).select("m.*")
    sums = moves.groupBy("invoice_month").agg(*[F.sum(c).alias(c) for c in measures])
    last = hi - dt.timedelta(days=1)
    months = facts.sparkSession.range(1).select(F.explode(F.sequence(
        F.trunc(F.lit(lo), "month"), F.lit(last), F.expr("interval 1 month"))).alias("invoice_month"))
    return months.join(sums, "invoice_month", "left").select("invoice_month", *[
        F.coalesce(c, F.lit(0)).cast("long" if c.endswith("clients") else TOTAL_TYPE).alias(c) for c in measures])
