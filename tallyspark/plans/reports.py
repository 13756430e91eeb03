"""End-to-end jobs: the full load into stored tables, the analysis report
and the month-partitioned fact export."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import analytics
from tallyspark.operators.facts import FACT_COLUMNS, build_facts
from tallyspark.operators.quality import check_clients, client_rejects
from tallyspark.operators.quality import fact_rejects as fact_rejects_of
from tallyspark.operators.quality import invoice_rejects as invoice_rejects_of
from tallyspark.plans.loads import invoices_table
from tallyspark.operators.upsert import MASTER_COLUMNS, upsert_clients
from tallyspark.plans.metrics import stage_counts
from tallyspark.plans.pipeline import BillingPipeline
from tallyspark.plans.storage import Journal, input_fingerprint, read_snapshot, store_table, warehouse_for, write_snapshot
from tallyspark.sources.documents import document_client_ingest
from tallyspark.operators.normalize import CLIENT_COLUMNS

UTC = dt.timezone.utc


def full_load(p: BillingPipeline, warehouse: str, run_time: dt.datetime | None = None,
              include_documents: bool = False) -> DataFrame:
    """Load the landing inputs into stored tables and analyses.

    Writes, each as a complete snapshot under ``warehouse``: golden clients
    and their rejects, the client master after the upsert, invoices and their
    rejects, the fact table and its rejects, the four analyses and the stage
    counts stamped with the run time. Facts are rebuilt only when the new
    clients or invoices have at least one row. Later stages read the stored
    tables back, which cuts the lineage. A run that stopped goes on after its
    last finished table when it starts again on the same input. Rerunning
    on the same input rewrites the same tables, and an unchanged client keeps
    its audit timestamps. Returns the row counts of the three main tables.
    """
    spark = p.spark
    inputs = [getattr(p.tables, f.name) for f in fields(p.tables)]
    journal = Journal(spark, warehouse, f"{input_fingerprint(inputs)}.{include_documents}.{run_time and run_time.timestamp()}",
                      run_time or dt.datetime.now(UTC))
    run_time, store = journal.time, journal.table

    def table(name: str) -> str:
        return f"{warehouse}/{name}"

    # Each stage is stored once; later stages read it back, so the raw
    # feeds are scanned and cleaned only once per table they feed. Writes
    # that do not depend on each other run as concurrent Spark jobs.
    def entities_df() -> DataFrame:
        if include_documents:
            return check_clients(document_client_ingest(p.tables))
        return p.clients.checked

    entities, candidates, no_id_rejects = _concurrently(
        lambda: store("client_entities", entities_df),
        lambda: store("invoice_candidates", lambda: p.invoices.kept_checked),
        lambda: store("missing_id_rejects", lambda: invoice_rejects_of(p.invoices.missing_id_checked)))
    valid = candidates.where(F.size("reasons") == 0).drop("reasons")
    previous_master = read_snapshot(spark, table("clients"))
    target = previous_master if previous_master is not None else p.tables.client_master

    golden, invoices, _, _, _ = _concurrently(
        lambda: store("golden_clients", lambda: entities.where(F.size("reasons") == 0).select(*CLIENT_COLUMNS, "row_hash")),
        lambda: store("invoices", lambda: invoices_table(valid)),
        lambda: store("client_rejects", lambda: client_rejects(entities)),
        lambda: store("invoice_rejects", lambda: invoice_rejects_of(candidates).unionByName(no_id_rejects)),
        lambda: store("fact_rejects", lambda: fact_rejects_of(valid)))

    facts = read_snapshot(spark, table("invoice_facts"))
    rebuild = golden.limit(1).count() > 0 or invoices.limit(1).count() > 0
    master, new_facts = _concurrently(
        lambda: store("clients", lambda: upsert_clients(target.select(*MASTER_COLUMNS), golden, F.lit(run_time))
                      .select(*MASTER_COLUMNS)),
        lambda: store("invoice_facts", lambda: build_facts(invoices, golden, p.rates)) if rebuild else None)
    facts = new_facts if new_facts is not None else facts

    stored = {"client_entities": entities, "invoice_candidates": candidates}
    tasks = [lambda: store("stage_counts", lambda: stage_counts(p, {**stored, **({"facts": facts} if facts is not None else {})})
                           .withColumn("run_time", F.lit(run_time).cast("timestamp")))]
    if facts is not None:
        tasks += [lambda: store("top_clients", lambda: analytics.top_clients(facts)),
                  lambda: store("month_over_month_growth", lambda: analytics.month_over_month_growth(facts)),
                  lambda: store("discount_scenario", lambda: analytics.discount_scenario(facts, p.rates)),
                  lambda: store("express_reclassification", lambda: analytics.express_reclassification(facts, p.rates))]
    counts, *_ = _concurrently(*tasks)
    journal.finish()

    # The stages were counted above; only the client master was not.
    table_name = F.when(F.col("stage") == "invoices_loaded", "invoices").when(F.col("stage") == "facts", "invoice_facts")
    loaded = counts.select(table_name.alias("table_name"), "row_count").where("table_name IS NOT NULL")
    return master.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("clients").alias("table_name"), "row_count").unionByName(loaded)


def _concurrently(*steps):
    """Run independent steps as concurrent Spark jobs; return their results
    in order. Any failure is raised after all steps finish."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def full_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load of ``data_dir`` into its warehouse; returns table row counts."""
    return full_load(BillingPipeline(spark, data_dir), warehouse_for(spark, data_dir))


def _report_section(df: DataFrame, section: str, order: list, metrics: list[str]) -> DataFrame:
    """Rows of a small, already limited result as (section, position, metric, value)."""
    from pyspark.sql import Window

    numbered = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                                for m in metrics]))
    return numbered.select(F.lit(section).alias("section"), "position", cells.alias("c")).select(
        "section", "position", "c.metric", "c.value")


def analysis_report(facts: DataFrame, rates) -> DataFrame:
    """Every billing analysis as one long table (section, position, metric, value).

    Sections: q1 top five clients, q2 first twenty growth rows, q3 discount
    top ten, q4 reclassification top ten by savings, their insight figures,
    the fact-table summary and the shipment breakdown. Each section is a
    bounded result, so numbering its rows is cheap.
    """
    top = analytics.top_clients(facts, 5)
    growth = analytics.month_over_month_growth(facts, 20)
    scenario = analytics.discount_scenario(facts, rates, 10)
    reclass = analytics.express_reclassification(facts, rates)
    reclass_top = reclass.orderBy(F.col("total_savings").desc_nulls_last(), "client_id").limit(10)
    parts = [
        _report_section(top, "q1_top_clients", ["rank"], [c for c in top.columns if c != "rank"]),
        _report_section(growth, "q2_month_over_month_growth",
                        ["client_id", "invoice_month", F.col("client_name").asc_nulls_first()], growth.columns),
        _report_section(scenario, "q3_discount_scenario", ["rank"], [c for c in scenario.columns if c != "rank"]),
        _report_section(reclass_top, "q4_express_reclassification",
                        [F.col("total_savings").desc_nulls_last(), "client_id"], reclass.columns),
    ]
    singles = {
        "q1_insights": analytics.top_client_insights(top),
        "q2_insights": analytics.growth_insights(growth),
        "q3_insights": analytics.discount_insights(scenario),
        "q4_insights": analytics.reclassification_insights(reclass),
        "summary_statistics": analytics.summary_statistics(facts),
    }
    for name, df in singles.items():
        parts.append(_report_section(df, name, [F.lit(1)], df.columns))
    breakdown = analytics.shipment_breakdown(facts)
    parts.append(_report_section(breakdown, "shipment_breakdown",
                                 [F.col("shipment_costs").desc_nulls_last(), "shipment_type"], breakdown.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis report over the stored facts of ``data_dir``'s warehouse,
    building and storing the facts first when the warehouse has none."""
    p = BillingPipeline(spark, data_dir)
    facts = read_snapshot(spark, f"{warehouse_for(spark, data_dir)}/invoice_facts")
    if facts is None:
        facts = store_table(p.facts, data_dir, "invoice_facts")
    return analysis_report(facts, p.rates)


def facts_by_month_export(facts: DataFrame, table_dir: str) -> DataFrame:
    """Store facts partitioned by invoice month and return the stored table.

    A rebalance on the month lets adaptive execution split a heavy month into
    several writers instead of funnelling it through one task. The new
    snapshot replaces the old one only once complete.
    """
    rows = facts.select(*FACT_COLUMNS).withColumn("invoice_month", F.trunc("invoice_date", "month"))
    path = write_snapshot(rows.hint("rebalance", "invoice_month"), table_dir, partition_by=["invoice_month"])
    schema = rows.schema
    return facts.sparkSession.read.schema(schema).parquet(path)


def facts_by_month_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts of ``data_dir`` partitioned by month; returns the stored rows."""
    p = BillingPipeline(spark, data_dir)
    return facts_by_month_export(p.facts, f"{warehouse_for(spark, data_dir)}/facts_by_month")
