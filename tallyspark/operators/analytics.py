"""Billing analyses over the invoice fact table.

All of these are grouped aggregations (partial aggregation before the
shuffle), small windows over already-aggregated rows, or top-k selections
that Spark plans as a per-task top-k followed by a final merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.facts import RateSheet

TOTAL_TYPE = "decimal(28,2)"

# Default reporting range of the monthly analyses: [2024-01-01, 2026-01-01).
DEFAULT_RANGE = (dt.date(2024, 1, 1), dt.date(2026, 1, 1))


def _mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n.cast("double"))


def _cost_aggs() -> list[Column]:
    return [F.sum("calculated_cost").cast(TOTAL_TYPE).alias("total_invoice_cost"),
            F.count(F.lit(1)).alias("invoice_count"),
            _mean(F.sum("calculated_cost"), F.count("calculated_cost")).alias("avg_invoice_cost")]


def billed(facts: DataFrame) -> DataFrame:
    """Facts attributed to a client (non-NULL client id)."""
    return facts.where(F.col("client_id").isNotNull())


def client_cost_totals(facts: DataFrame) -> DataFrame:
    """Total, count and mean cost per (client_id, client_name, client_status)."""
    return billed(facts).groupBy("client_id", "client_name", "client_status").agg(*_cost_aggs())


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """The first k rows in ``order`` numbered from 1 as ``rank``."""
    limited = df.orderBy(*order).limit(k) if k is not None else df
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_clients(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k clients with the highest total calculated cost."""
    totals = client_cost_totals(facts)
    order = [F.col("total_invoice_cost").desc_nulls_last(), F.col("client_id").asc(),
             F.col("client_name").asc_nulls_first()]
    return top_k(totals, order, k).select(
        "rank", "client_id", "client_name", "client_status", "total_invoice_cost",
        "invoice_count", "avg_invoice_cost")


def client_monthly_totals(facts: DataFrame, lo: dt.date | None = DEFAULT_RANGE[0],
                          hi: dt.date | None = DEFAULT_RANGE[1]) -> DataFrame:
    """Cost and invoice count per client and calendar month within [lo, hi)."""
    rows = billed(facts)
    if lo is not None:
        rows = rows.where(F.col("invoice_date") >= F.lit(lo))
    if hi is not None:
        rows = rows.where(F.col("invoice_date") < F.lit(hi))
    return rows.groupBy("client_id", "client_name",
                        F.trunc("invoice_date", "month").alias("invoice_month")).agg(
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("monthly_amount"),
        F.count(F.lit(1)).alias("monthly_invoices"))


def month_over_month_growth(facts: DataFrame, limit: int | None = None,
                            lo: dt.date | None = DEFAULT_RANGE[0],
                            hi: dt.date | None = DEFAULT_RANGE[1]) -> DataFrame:
    """Change of each client's monthly cost against its previous billed month.

    Months without invoices are skipped, a client's first month has no row,
    and a NULL previous amount drops the row. Growth is NULL on a zero base.
    The window runs over monthly aggregates, so a hot client contributes at
    most one row per month and name.
    """
    monthly = client_monthly_totals(facts, lo, hi)
    w = Window.partitionBy("client_id").orderBy(F.col("invoice_month"),
                                                F.col("client_name").asc_nulls_first())
    prev_amount = F.lag("monthly_amount").over(w)
    prev_count = F.lag("monthly_invoices").over(w)
    rows = monthly.select("client_id", "client_name", "invoice_month", "monthly_amount",
                          prev_amount.alias("prev_month_amount"), "monthly_invoices",
                          prev_count.alias("prev_month_invoices"))
    rows = rows.where(F.col("prev_month_amount").isNotNull())
    growth = F.when(F.col("prev_month_amount") != 0,
                    (F.col("monthly_amount") - F.col("prev_month_amount")).cast("double")
                    / F.col("prev_month_amount").cast("double") * 100)
    rows = rows.withColumn("growth_percentage", growth)
    if limit is not None:
        rows = rows.orderBy("client_id", "invoice_month", F.col("client_name").asc_nulls_first()) \
            .limit(limit)
    return rows


def discount_scenario(facts: DataFrame, rates: RateSheet, k: int | None = 10) -> DataFrame:
    """Each client's cost repriced with the scenario discount of its shipment
    types, ranked by discounted spend. EXPRESS is never discounted."""
    rows = rates.with_discount(billed(facts))
    discount = F.when(F.col("shipment_type") == "EXPRESS", None).otherwise(F.col("discount"))
    discounted = F.col("calculated_cost") * (F.lit(1) - F.coalesce(discount, F.lit(0)))
    agg = rows.groupBy("client_id", "client_name").agg(
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("total_original"),
        F.sum(discounted).cast("decimal(38,4)").alias("total_discounted"),
        F.count(F.lit(1)).alias("total_shipments"))
    agg = agg.withColumn("total_savings", (F.col("total_original") - F.col("total_discounted"))
                         .cast("decimal(38,4)"))
    agg = agg.withColumn("savings_percentage", F.when(
        F.col("total_original") != 0,
        F.col("total_savings").cast("double") / F.col("total_original").cast("double") * 100))
    order = [F.col("total_discounted").desc_nulls_last(), F.col("client_id").asc(),
             F.col("client_name").asc_nulls_first()]
    return top_k(agg, order, k).select(
        "rank", "client_id", "client_name", "total_original", "total_discounted",
        "total_savings", "savings_percentage", "total_shipments")


def express_reclassification(facts: DataFrame, rates: RateSheet) -> DataFrame:
    """Savings per client if EXPRESS shipments were billed at the GROUND rate.

    Flags compare exact decimals, never rounded percentages: savings above
    half of the client's total cost, and savings above 500,000.
    """
    ground, express = rates.rate_of("GROUND"), rates.rate_of("EXPRESS")
    is_exp = F.col("shipment_type") == "EXPRESS"
    agg = billed(facts).groupBy("client_id", "client_name").agg(
        F.count_if(is_exp).alias("express_shipments"),
        F.sum(F.when(is_exp, F.col("calculated_cost"))).cast(TOTAL_TYPE).alias("express_cost"),
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("total_cost"))
    agg = agg.where(F.col("express_shipments") > 0)
    ground, express = (F.lit(x).cast("decimal(10,2)") for x in (ground, express))
    agg = agg.withColumn("ground_equivalent_cost", F.try_divide(F.col("express_cost") * ground, express).cast("decimal(38,3)"))
    agg = agg.withColumn("total_savings", (F.col("express_cost") - F.col("ground_equivalent_cost"))
                         .cast("decimal(38,3)"))
    total, savings = F.col("total_cost"), F.col("total_savings")
    agg = agg.withColumn("savings_percentage", F.when(
        total != 0, savings.cast("double") / total.cast("double") * 100))
    over_half = F.when(total > 0, savings * 2 > total).when(total < 0, savings * 2 < total)
    agg = agg.withColumn("over_50_percent_savings",
                         F.when(F.coalesce(over_half, F.lit(False)), "YES").otherwise("NO"))
    agg = agg.withColumn("over_500k_savings",
                         F.when(F.coalesce(savings > 500000, F.lit(False)), "YES").otherwise("NO"))
    return agg.select("client_id", "client_name", "express_shipments", "express_cost",
                      "ground_equivalent_cost", "total_savings", "savings_percentage",
                      "over_50_percent_savings", "over_500k_savings", "total_cost")


def reclassification_flag_lists(reclass: DataFrame) -> DataFrame:
    """Clients flagged by the reclassification analysis, per flag, with the
    total savings opportunity."""
    order = F.struct((-F.col("total_savings")).alias("s"), F.col("client_id").alias("c"))
    flags = ("over_50_percent_savings", "over_500k_savings")
    agg = reclass.agg(
        F.sum("total_savings").cast("decimal(38,3)").alias("total_cost_savings_opportunity"),
        *[F.array_sort(F.collect_list(F.when(F.col(f) == "YES",
                                             F.struct(order.alias("o"), F.col("client_name").alias("n")))))
          .alias(f) for f in flags])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.transform(F.col(f), lambda x: x["n"]).alias("client_names"))
        for f in flags]))
    return agg.select(rows.alias("r"), "total_cost_savings_opportunity").select(
        "r.flag", "r.client_names", F.size("r.client_names").alias("client_count"),
        "total_cost_savings_opportunity")


def summary_statistics(facts: DataFrame) -> DataFrame:
    """One-row overview of the fact table."""
    return facts.agg(
        F.countDistinct("client_id").alias("unique_clients"),
        F.countDistinct("invoice_id").alias("unique_invoices"),
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("total_costs"),
        _mean(F.sum("calculated_cost"), F.count("calculated_cost")).alias("avg_invoice_cost"),
        F.min("invoice_date").alias("earliest_invoice"),
        F.max("invoice_date").alias("latest_invoice"),
        F.countDistinct("shipment_type").alias("unique_shipment_types"))


def shipment_breakdown(facts: DataFrame) -> DataFrame:
    """Count, total and mean cost per shipment type."""
    return facts.groupBy("shipment_type").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("shipment_costs"),
        _mean(F.sum("calculated_cost"), F.count("calculated_cost")).alias("avg_shipment_cost"))


def reconcile_costs(facts: DataFrame, rates: RateSheet) -> DataFrame:
    """Stored cost per type next to cost recomputed from the amounts, with
    types lacking a rate counted at rate 1."""
    rows = rates.with_rate(facts.drop("rate_per_unit"), out="_rate")
    recomputed = F.col("invoice_amount") * F.coalesce(F.col("_rate"), F.lit(1).cast("decimal(10,2)"))
    agg = rows.groupBy("shipment_type").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("stored_cost"),
        F.sum(recomputed).cast(TOTAL_TYPE).alias("recomputed_cost"))
    return agg.withColumn("difference", (F.col("recomputed_cost")
                                         - F.coalesce(F.col("stored_cost"), F.lit(0))).cast(TOTAL_TYPE))


def top_client_insights(top: DataFrame) -> DataFrame:
    """Leader, combined cost and mean invoice count of the top clients."""
    leader = F.min_by(F.struct("client_id", "client_name", "total_invoice_cost"), F.col("rank"))
    return top.agg(leader.alias("l"),
                   F.sum("total_invoice_cost").cast(TOTAL_TYPE).alias("top_total"),
                   F.avg(F.col("invoice_count").cast("double")).alias("avg_invoice_count")).select(
        F.col("l.client_id").alias("leader_client_id"),
        F.col("l.client_name").alias("leader_client_name"),
        F.col("l.total_invoice_cost").alias("leader_total"), "top_total", "avg_invoice_count")


def growth_insights(growth: DataFrame) -> DataFrame:
    """Rising and falling client-months and the range of non-zero growth."""
    g = F.col("growth_percentage")
    nonzero = F.when(g != 0, g)
    return growth.agg(F.count_if(g > 0).alias("positive_periods"),
                      F.count_if(g < 0).alias("negative_periods"),
                      F.min(nonzero).alias("min_growth"), F.max(nonzero).alias("max_growth"))


def discount_insights(scenario: DataFrame) -> DataFrame:
    """Total savings, savings ratio and new leader of the discount scenario."""
    leader = F.min_by(F.struct("client_id", "client_name", "total_discounted"), F.col("rank"))
    agg = scenario.agg(F.sum("total_savings").cast("decimal(38,4)").alias("total_savings"),
                       F.sum("total_original").alias("_orig"), leader.alias("l"))
    ratio = F.when(F.col("_orig") != 0,
                   F.col("total_savings").cast("double") / F.col("_orig").cast("double") * 100)
    return agg.select("total_savings", ratio.alias("savings_ratio_percentage"),
                      F.col("l.client_id").alias("new_leader_client_id"),
                      F.col("l.client_name").alias("new_leader_client_name"),
                      F.col("l.total_discounted").alias("new_leader_discounted"))


def reclassification_insights(reclass: DataFrame) -> DataFrame:
    """Total potential savings, flagged-client counts and the biggest opportunity."""
    biggest = F.min_by(F.struct("client_id", "client_name", "total_savings"),
                       F.struct((-F.col("total_savings")).alias("s"), F.col("client_id").alias("c")))
    return reclass.agg(
        F.sum("total_savings").cast("decimal(38,3)").alias("total_potential_savings"),
        F.count_if(F.col("over_50_percent_savings") == "YES").alias("clients_over_50_percent"),
        F.count_if(F.col("over_500k_savings") == "YES").alias("clients_over_500k"),
        biggest.alias("b")).select(
        "total_potential_savings", "clients_over_50_percent", "clients_over_500k",
        F.col("b.client_id").alias("biggest_client_id"),
        F.col("b.client_name").alias("biggest_client_name"),
        F.col("b.total_savings").alias("biggest_savings"))


def cost_by_tier_status(facts: DataFrame) -> DataFrame:
    """Billed cost per client tier and status, unmatched invoices included,
    with each group's share of all cost."""
    groups = facts.groupBy("client_tier", "client_status").agg(
        F.countDistinct("client_id").alias("clients"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("total_cost"))
    grand = F.sum("total_cost").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total_cost").cast("double") / grand.cast("double") * 100)
    return groups.withColumn("share_of_cost", share)


def client_shipment_mix(facts: DataFrame) -> DataFrame:
    """Shipments and cost per client and type with the type's share of the
    client's cost."""
    groups = billed(facts).groupBy("client_id", "client_name", "shipment_type").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("cost"))
    client_total = F.sum("cost").over(Window.partitionBy("client_id", "client_name"))
    share = F.when(client_total != 0, F.col("cost").cast("double") / client_total.cast("double") * 100)
    return groups.withColumn("share_of_client_cost", share)


def monthly_shipment_trend(facts: DataFrame) -> DataFrame:
    """Monthly shipments, amounts and costs per type with running cost totals."""
    groups = facts.groupBy(F.trunc("invoice_date", "month").alias("invoice_month"),
                           "shipment_type").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("invoice_amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("total_cost"))
    w = Window.partitionBy("shipment_type").orderBy("invoice_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return groups.withColumn("cumulative_cost",
                             F.sum(F.coalesce("total_cost", F.lit(0))).over(w).cast("decimal(38,2)"))


def client_activity_span(facts: DataFrame) -> DataFrame:
    """First and last invoice date, active months, invoices and cost per client id."""
    return billed(facts).groupBy("client_id").agg(
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
        F.countDistinct(F.trunc("invoice_date", "month")).cast("int").alias("active_months"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("calculated_cost").cast(TOTAL_TYPE).alias("total_cost"))


def invoice_date_buckets(invoices: DataFrame) -> DataFrame:
    """Day, month start and year-month label of each invoice."""
    d = F.col("invoice_date")
    return invoices.select("invoice_id", d.alias("invoice_day"),
                           F.trunc(d, "month").alias("month_start"),
                           F.date_format(d, "yyyy-MM").alias("year_month"))


def ranked_report_slices(top: DataFrame, growth20: DataFrame, scenario10: DataFrame,
                         reclass: DataFrame) -> DataFrame:
    """Numbered, capped slices of the four analyses as a report shows them."""
    def numbered(df: DataFrame, section: str, order: list[Column], n: int, value: str) -> DataFrame:
        w = Window.orderBy(*order)
        return (df.orderBy(*order).limit(n)
                .select(F.lit(section).alias("section"),
                        F.row_number().over(w).cast("int").alias("position"),
                        "client_id", "client_name", F.col(value).cast("double").alias("value")))

    q1 = numbered(top, "q1", [F.col("rank")], 5, "total_invoice_cost")
    q2 = numbered(growth20, "q2", [F.col("client_id"), F.col("invoice_month"),
                                   F.col("client_name").asc_nulls_first()], 10, "growth_percentage")
    q3 = numbered(scenario10, "q3", [F.col("rank")], 5, "total_discounted")
    q4 = numbered(reclass, "q4", [F.col("total_savings").desc_nulls_last(), F.col("client_id")],
                  10, "total_savings")
    return q1.unionByName(q2).unionByName(q3).unionByName(q4)
