"""Removal of given clients from the raw tables on a privacy request.

A client is known by its id and by every name that stands beside the id in a
feed, the client master or a register document. Client rows go; invoices stay
for the books, without the cells that name the client.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import null_if_missing
from tallyspark.functions.text import match_name, trim_whitespace
from tallyspark.sources.documents import CLIENT_ID_LINE, extract_document_records
from tallyspark.sources.tables import FeedTables

CLIENT_KEYS = {"client_feed_v1": ("client_id", "client_name"), "client_feed_v2": ("id", "name"),
               "client_feed_v3": ("customer_key", "display_name"), "client_master": ("client_id", "client_name")}
# The one cell of an invoice row that refers to its client: an id or a name.
INVOICE_IDS = {"invoice_feed_v1": "client_id", "invoice_feed_v2": "customer_key"}
INVOICE_NAMES = {"invoice_feed_v3": "client_ref"}


def _id(cell: Column) -> Column:
    return F.upper(trim_whitespace(cell))


def _is_erased(cell: Column, ids: list[str]) -> Column:
    return F.coalesce(_id(cell).isin(ids), F.lit(False))


def erased_names(tables: FeedTables, ids: Iterable[str]) -> DataFrame:
    """Every name (``erased_name``, in matching form) found beside one of ``ids``."""
    ids = sorted({i.strip().upper() for i in ids})
    sources = [(getattr(tables, t), *keys) for t, keys in CLIENT_KEYS.items()]
    sources.append((extract_document_records(tables.client_documents), "client_id", "client_name"))
    names = None
    for df, key, name in sources:
        found = df.where(_is_erased(F.col(key), ids)).select(match_name(null_if_missing(name)).alias("erased_name"))
        names = found if names is None else names.unionByName(found)
    return names.where((F.col("erased_name") != "") & ~F.col("erased_name").rlike(CLIENT_ID_LINE)).distinct()


def _with_named(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``df`` with ``_named``: whether ``column`` holds an erased name."""
    keyed = df.withColumn("_name", match_name(null_if_missing(column)))
    return keyed.join(names, F.col("_name") == F.col("erased_name"), "left").withColumn(
        "_named", F.col("erased_name").isNotNull()).drop("_name", "erased_name")


def _marked_documents(pages: DataFrame, names: DataFrame, ids: list[str]) -> DataFrame:
    lines = pages.select("doc_path", "page_no", F.posexplode(F.split("page_text", "\n")).alias("_line", "_text"))
    hits = (lines.withColumn("_name", match_name(F.col("_text")))
            .join(names, F.col("_name") == F.col("erased_name"), "left")
            .where(F.col("erased_name").isNotNull() | _is_erased(F.col("_text"), ids))
            .groupBy("doc_path", "page_no").agg(F.collect_set("_line").alias("_gone")))
    kept = F.transform(F.split("page_text", "\n"), lambda x, i: F.when(F.array_contains("_gone", i), "").otherwise(x))
    return (pages.join(hits, ["doc_path", "page_no"], "left")
            .withColumn("_blanked", F.col("_gone").isNotNull()).withColumn("_removed", F.lit(False))
            .withColumn("page_text", F.when(F.col("_blanked"), F.array_join(kept, "\n")).otherwise(F.col("page_text"))).drop("_gone"))


def mark_erased(tables: FeedTables, names: DataFrame, ids: Iterable[str]) -> dict[str, DataFrame]:
    """The eight tables that can name a client, with the cells of ``ids`` and
    ``names`` blanked and two flags for each row: ``_removed`` and ``_blanked``.

    A client row is removed if it has one of the ids, or one of the names and no
    well-formed id of its own. A name that another client shares is erased too.
    """
    ids = sorted({i.strip().upper() for i in ids})
    marked = {}
    for table, (key, name) in CLIENT_KEYS.items():
        own_id = F.coalesce(_id(F.col(key)).rlike(CLIENT_ID_LINE), F.lit(False))
        marked[table] = (_with_named(getattr(tables, table), name, names)
                         .withColumn("_removed", _is_erased(F.col(key), ids) | (F.col("_named") & ~own_id))
                         .withColumn("_blanked", F.lit(False)).drop("_named"))
    for table, key in INVOICE_IDS.items():
        marked[table] = getattr(tables, table).withColumn("_blanked", _is_erased(F.col(key), ids))
    for table, name in INVOICE_NAMES.items():
        marked[table] = _with_named(getattr(tables, table), name, names).withColumnRenamed("_named", "_blanked")
    for table, cell in (INVOICE_IDS | INVOICE_NAMES).items():
        marked[table] = marked[table].withColumn(cell, F.when(~F.col("_blanked"), F.col(cell))).withColumn("_removed", F.lit(False))
    marked["client_documents"] = _marked_documents(tables.client_documents, names, ids)
    return marked


def without_erased(tables: FeedTables, marked: dict[str, DataFrame]) -> FeedTables:
    """``tables`` with only the rows and cells that an erasure leaves."""
    columns = {f.name: getattr(tables, f.name).columns for f in fields(tables)}
    return replace(tables, **{t: df.where(~F.col("_removed")).select(*columns[t]) for t, df in marked.items()})


def erasure_report(marked: dict[str, DataFrame]) -> DataFrame:
    """Rows removed, blanked and left, for each file that loses anything."""
    file_of = {"client_documents": F.col("doc_path"), "client_master": F.lit(None).cast("string")}
    rows = None
    for table, df in marked.items():
        part = df.select(F.lit(table).alias("table_name"), file_of.get(table, F.col("source_file")).alias("source_file"),
                         "_removed", "_blanked")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("table_name", "source_file").agg(
        F.count_if("_removed").alias("rows_removed"), F.count_if("_blanked").alias("rows_blanked"),
        F.count_if(~F.col("_removed")).alias("rows_left")).where("rows_removed + rows_blanked > 0")
