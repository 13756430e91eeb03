"""How figures change after they were first reported: fact changes between two
loads, and the cost of each quarter at successive closings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.facts import FACT_COLUMNS, COST_TYPE, RateSheet, cost, match_clients
from tallyspark.operators.normalize import INVOICE_COLUMNS, clean_invoice_rows
from tallyspark.operators.quality import check_invoices

FACT_KEY = ("invoice_id", "client_id")


def invoices_before_and_after(scanned: DataFrame, known_files: DataFrame) -> DataFrame:
    """The invoices of two loads, one of the ``known_files`` and one of all files,
    from one pass over the feeds.

    ``before`` and ``after`` say which of the loads has the row; most rows are in
    both. ``known_files`` has one column ``source_file``. Rows of a client stand
    together in each task's output, which makes them and what is built from them
    compress well.
    """
    row = F.struct("source_file", "line_no", *[c for c in scanned.columns if c not in ("source_file", "line_no", "invoice_id")])
    rows = scanned.where("invoice_id IS NOT NULL").join(known_files.withColumn("known", F.lit(True)), "source_file", "left")
    firsts = rows.groupBy(F.upper("invoice_id").alias("invoice_id")).agg(
        F.min(F.when(F.col("known"), row)).alias("known"), F.min(F.when(F.col("known").isNull(), row)).alias("later"))
    stays = F.col("known").isNotNull() & (F.col("later").isNull() | (F.col("known") < F.col("later")))
    versions = F.array(F.struct(F.col("known").alias("row"), F.lit(True).alias("before"), stays.alias("after")),
                       F.struct(F.col("later").alias("row"), F.lit(False).alias("before"), (~stays).alias("after")))
    kept = firsts.select("invoice_id", F.inline(versions)).where("row IS NOT NULL AND (before OR after)")
    cleaned = clean_invoice_rows(kept.select("invoice_id", "row.*", "before", "after"), keep=("before", "after"))
    return check_invoices(cleaned).where(F.size("reasons") == 0).select(*INVOICE_COLUMNS, "before", "after").sortWithinPartitions(
        "client_id", "client_name", "shipment_type", "invoice_date")


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The facts that differ between two fact tables, one row per invoice and client.

    ``change`` is added, removed or changed; changed_columns names the differing
    columns of a changed fact in alphabetical order. A NULL client equals a NULL
    client, and fact ids are not compared.
    """
    values = sorted(set(FACT_COLUMNS) - set(FACT_KEY))

    def side(facts: DataFrame, name: str) -> DataFrame:
        return facts.select(*[F.col(c).alias(f"{name}_{c}") for c in FACT_KEY], F.struct(*values).alias(name))

    both = side(old, "old").join(side(new, "new"), (F.col("old_invoice_id") == F.col("new_invoice_id"))
                                 & F.col("old_client_id").eqNullSafe(F.col("new_client_id")), "full")
    differ = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in values]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *[F.coalesce(f"new_{c}", f"old_{c}").alias(c) for c in FACT_KEY], "change",
        F.when(F.col("change") == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.calculated_cost").alias("old_cost"), F.col("new.calculated_cost").alias("new_cost"))


def quarter_closings(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every third month's date from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month, 3)
    return [dt.date(m // 12, m % 12 + 1, first.day) for m in months]


def _versions(scanned: DataFrame, landing_files: DataFrame, closings: list[dt.date]) -> DataFrame:
    """The row that each invoice id is loaded from, for every closing at which it
    is another one: cleaned columns, ``since`` and ``until`` (numbers of closings,
    the present being the last) and whether the row before made facts.

    A load takes the first row by file and line among those that have arrived,
    which is a running minimum over the closings.
    """
    arrived = landing_files.select(F.col("path").alias("source_file"), F.col("modified_at").cast("timestamp").alias("arrived"))
    seen_at = F.lit(len(closings))
    for i, day in reversed(list(enumerate(closings))):
        seen_at = F.when(F.col("arrived") < F.lit(day).cast("timestamp"), i).otherwise(seen_at)
    columns = [c for c in scanned.columns if c not in ("source_file", "line_no", "invoice_id")]
    rows = scanned.withColumn("invoice_id", F.upper("invoice_id")).where("invoice_id IS NOT NULL").join(arrived, "source_file", "left")
    firsts = rows.groupBy("invoice_id", seen_at.alias("since")).agg(F.min(F.struct("source_file", "line_no", *columns)).alias("row"))
    in_turn = Window.partitionBy("invoice_id").orderBy("since")
    place = F.struct("row.source_file", "row.line_no")
    best = F.min(place).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    kept = firsts.withColumn("best", best).where(F.col("best").isNull() | (place < F.col("best"))).select("invoice_id", "since", "row.*")
    makes_facts = (F.size("reasons") == 0) & F.col("invoice_date").isNotNull()
    return (check_invoices(clean_invoice_rows(kept, keep=("since",))).withColumn("makes_facts", makes_facts)
            .withColumn("until", F.lead("since").over(in_turn))
            .withColumn("known", F.coalesce(F.lag("makes_facts").over(in_turn), F.lit(False))))


def cost_development_by_closing(scanned: DataFrame, landing_files: DataFrame, clients: DataFrame, rates: RateSheet,
                                closings: list[dt.date]) -> DataFrame:
    """Invoices and billed cost of each quarter as known at each closing, and at
    present (closed_at NULL), with the change split into late and corrected cost.

    A closing knows the invoice files that arrived before its midnight. Late cost
    comes from invoices that had no fact at the closing before. Each version of an
    invoice is priced once: it adds its cost at the closing where it appears and
    takes it back where another replaces it, so the feeds are read once for all closings.
    """
    versions = _versions(scanned, landing_files, closings).where("makes_facts")
    matched = match_clients(versions.select("invoice_id", "client_id", "client_name", "invoice_date", "amount", "shipment_type",
                                            "since", "until", "known"), clients.select("client_id", "client_name"))
    priced = rates.with_rate(matched).withColumn("cost", F.coalesce(cost(F.col("amount"), F.col("rate_per_unit")), F.lit(0).cast(COST_TYPE)))
    quarter = F.trunc("invoice_date", "quarter").alias("invoice_quarter")
    invoices = priced.groupBy("invoice_id", quarter, "since", "until", "known").agg(F.sum("cost").alias("cost"))
    late = F.when(F.col("known"), 0).otherwise(F.col("cost"))
    changes = invoices.select("invoice_quarter", F.explode(F.array(
        F.struct(F.col("since").alias("closing"), F.lit(1).alias("n"), F.col("cost").alias("cost"), late.alias("late")),
        F.struct(F.col("until").alias("closing"), F.lit(-1).alias("n"), (-F.col("cost")).alias("cost"), F.lit(0).alias("late")))).alias("c")
    ).select("invoice_quarter", "c.*").where("closing IS NOT NULL").groupBy("invoice_quarter", "closing").agg(
        *[F.sum(c).alias(c) for c in ("n", "cost", "late")])
    grid = changes.select("invoice_quarter").distinct().withColumn("closing", F.explode(F.sequence(F.lit(0), F.lit(len(closings)))))
    in_turn = Window.partitionBy("invoice_quarter").orderBy("closing")
    totals = grid.join(changes, ["invoice_quarter", "closing"], "left").fillna(0, ["n", "cost", "late"]).select(
        "invoice_quarter", "closing", "late", F.sum("n").over(in_turn).alias("invoices"), F.sum("cost").over(in_turn).alias("total"))
    compared = totals.withColumn("before", F.coalesce(F.lag("total").over(in_turn), F.lit(0))).withColumn(
        "had", F.coalesce(F.lag("invoices").over(in_turn), F.lit(0)))
    closed_at = F.get(F.array(*[F.lit(d) for d in closings]), F.col("closing"))
    money = "decimal(28,2)"
    return compared.where("invoices > 0 OR had > 0").select(
        closed_at.alias("closed_at"), "invoice_quarter", F.col("invoices").cast("long").alias("invoices"),
        F.col("total").cast(money).alias("total_cost"), F.col("late").cast(money).alias("late_cost"),
        (F.col("total") - F.col("before") - F.col("late")).cast(money).alias("corrected_cost"))
