"""Row counts per load stage as a metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import amount_failed, match_name
from tallyspark.functions.dates import unreadable_date_counts
from tallyspark.operators.facts import build_facts
from tallyspark.plans.loads import invoices_table
from tallyspark.plans.pipeline import BillingPipeline
from tallyspark.session import shared_dir

STAGES = (
    "client_rows_read", "client_rows_file_deduped", "clients_merged", "clients_rejected",
    "clients_loaded", "invoice_rows_read", "invoice_rows_file_deduped", "invoices_rejected",
    "invoices_loaded", "facts", "facts_rejected", "dates_unparsed", "amounts_failed",
)


def _count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")


def _per_file_keys(rows: DataFrame) -> DataFrame:
    """Distinct (source_file, key) pairs: the rows a per-file de-duplication
    keeps, counted with a hash aggregation instead of a sorted window."""
    return rows.distinct()


def stage_counts(p: BillingPipeline, stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Thirteen (stage, row_count) rows from rows read to facts stored.

    ``stored`` may supply the already written checked client entities
    ('client_entities') and checked kept invoice rows ('invoice_candidates')
    of a load, plus its stored facts ('facts'). Missing ones are computed
    and checkpointed to the shared checkpoint folder, so every count below
    reads them once instead of recomputing the load per count. Scans are
    counted together with their amount failures and missing ids; unreadable
    dates are counted once per distinct text.
    """
    stored = dict(stored or {})
    c, i = p.clients, p.invoices
    if "client_entities" not in stored or "invoice_candidates" not in stored:
        shared_dir(p.spark)
    entities = stored.get("client_entities")
    if entities is None:
        entities = c.checked.checkpoint()
    candidates = stored.get("invoice_candidates")
    if candidates is None:
        candidates = i.kept_checked.checkpoint()
    facts = stored.get("facts")
    if facts is None:
        valid = candidates.where(F.size("reasons") == 0).drop("reasons")
        golden = entities.where(F.size("reasons") == 0)
        facts = build_facts(invoices_table(valid), golden, p.rates)

    def rows(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(stage).alias("stage"), F.col(col).cast("long").alias("row_count"))
            for stage, col in pairs])).alias("r")).select("r.*")

    client_scan = c.scanned.agg(F.count(F.lit(1)).alias("read"))
    invoice_scan = i.scanned.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("invoice_id").isNull()).alias("no_id"),
        F.count_if(amount_failed(F.col("amount"))).alias("bad_amounts"))
    bad_dates = unreadable_date_counts(c.scanned.select(F.col("created_at").alias("d")).unionByName(
        i.scanned.select(F.col("invoice_date").alias("d"))), "d")
    client_deduped = _per_file_keys(c.scanned.select(
        "source_file", F.coalesce(F.upper("client_id"), match_name(F.col("client_name"))).alias("key")))
    invoice_deduped = _per_file_keys(i.scanned.where(F.col("invoice_id").isNotNull()).select(
        "source_file", F.upper("invoice_id").alias("key")))
    entity_counts = entities.agg(
        F.count(F.lit(1)).alias("merged"), F.count_if(F.size("reasons") > 0).alias("rejected"),
        F.count_if(F.size("reasons") == 0).alias("loaded"))
    candidate_counts = candidates.agg(
        F.count_if(F.size("reasons") > 0).alias("rejected"),
        F.count_if(F.size("reasons") == 0).alias("loaded"),
        F.count_if((F.size("reasons") == 0) & F.col("invoice_date").isNull()).alias("no_date"))
    # Rows without an invoice id are kept by the per-file step and all rejected,
    # so they count for both stages; the last step adds up the counts of a stage.
    parts = [
        rows(client_scan, [("client_rows_read", "read")]),
        rows(client_deduped.agg(F.count(F.lit(1)).alias("n")), [("client_rows_file_deduped", "n")]),
        rows(entity_counts, [("clients_merged", "merged"), ("clients_rejected", "rejected"),
                             ("clients_loaded", "loaded")]),
        rows(invoice_scan, [("invoice_rows_read", "read"), ("amounts_failed", "bad_amounts"),
                            ("invoice_rows_file_deduped", "no_id"), ("invoices_rejected", "no_id")]),
        rows(invoice_deduped.agg(F.count(F.lit(1)).alias("n")), [("invoice_rows_file_deduped", "n")]),
        rows(candidate_counts, [("invoices_loaded", "loaded"), ("invoices_rejected", "rejected"),
                                ("facts_rejected", "no_date")]),
        rows(facts.agg(F.count(F.lit(1)).alias("n")), [("facts", "n")]),
        rows(bad_dates, [("dates_unparsed", "unreadable")]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("stage").agg(F.sum("row_count").cast("long").alias("row_count"))
