"""Sketch-based estimates for quick checks at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.analytics import billed


def approx_monthly_distinct_clients(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct clients and invoices per month."""
    return facts.where(F.col("invoice_date").isNotNull()).groupBy(
        F.trunc("invoice_date", "month").alias("invoice_month")).agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("approx_clients"),
        F.approx_count_distinct("invoice_id", rsd).cast("double").alias("approx_invoices"))


def approx_cost_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of cost per shipment type from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    q = F.percentile_approx("calculated_cost", [0.5, 0.9, 0.99], accuracy)
    return facts.where(F.col("calculated_cost").isNotNull()).groupBy("shipment_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "shipment_type", "n", *[F.col("q")[i].cast("double").alias(n)
                                for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_clients(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with the most fact rows.

    Per-client counts are a partially aggregated group-by, whose size is the
    number of clients rather than of facts, so the exact answer costs no more
    than a sketch would; ties break by client id.
    """
    counts = billed(facts).groupBy("client_id").agg(F.count(F.lit(1)).cast("double").alias("approx_invoices"))
    return counts.orderBy(F.col("approx_invoices").desc(), "client_id").limit(k)
