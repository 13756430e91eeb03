"""Choosing surviving rows: merge keys, golden client records, first invoice rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import row_hash, status_rank
from tallyspark.operators.normalize import CLIENT_COLUMNS, INVOICE_COLUMNS

# A well-formed client id: 'C' and exactly five ASCII digits, nothing else.
CLIENT_ID_PATTERN = r"^C[0-9]{5}\z"

# Placeholder texts that never count as a real attribute value in a merge.
UNUSABLE_VALUES = ("NONE", "NAN", "nan", "UNKNOWN")


def merge_key(client_id: Column, client_name: Column) -> Column:
    """The id when well formed, else the name."""
    return F.when(client_id.rlike(CLIENT_ID_PATTERN), client_id).otherwise(client_name)


def client_merge_keys(normalized: DataFrame) -> DataFrame:
    """Merge key and its kind ('id', 'name' or 'none') of each cleaned client row."""
    key = merge_key(F.col("client_id"), F.col("client_name"))
    kind = (F.when(F.col("client_id").rlike(CLIENT_ID_PATTERN), F.lit("id"))
            .when(F.col("client_name").isNotNull(), F.lit("name")).otherwise(F.lit("none")))
    return normalized.select("source_file", "line_no", "client_id", "client_name",
                             key.alias("merge_key"), kind.alias("key_kind"))


def usable(value: Column) -> Column:
    """True for a value that may fill a golden record: not NULL, not blank and
    not a placeholder text."""
    text = value.cast("string")
    return (value.isNotNull() & (F.regexp_replace(text, r"(?U)\s", "") != "")
            & ~text.isin(*UNUSABLE_VALUES))


def client_hash(cols: dict[str, Column]) -> Column:
    """Row hash over the six client business columns."""
    return row_hash({c: cols[c] for c in CLIENT_COLUMNS})


def keyed_clients(normalized: DataFrame) -> DataFrame:
    """Cleaned client rows with the key they merge on; rows without one are left out."""
    return normalized.withColumn("merge_key", merge_key(F.col("client_id"), F.col("client_name"))) \
        .where(F.col("merge_key").isNotNull())


def merge_rank(keyed: DataFrame) -> Column:
    """The order in which the rows of an entity supply its values, as a struct
    that ends with the row's source file and line."""
    group = F.col("source_group") if "source_group" in keyed.columns else F.lit(0)
    return F.struct(
        F.col("created_at").isNull().alias("no_date"),
        (-F.coalesce(F.unix_date("created_at"), F.lit(0))).alias("newest"),
        (-status_rank(F.col("status"))).alias("status_rank"),
        group.alias("source_group"),
        F.col("source_file").alias("source_file"),
        F.col("line_no").alias("line_no"),
    )


def merge_clients(normalized: DataFrame) -> DataFrame:
    """One golden record per merge key.

    Rows rank newest date first (NULL last), then by status rank, source file
    and line number. Each column takes the first usable value in that order,
    so gaps in the winning row are filled from the others. An optional
    ``source_group`` column ranks whole groups of files before the file path.
    This is a single
    grouped aggregation (``min_by`` with a rank struct), which Spark combines
    partially before the shuffle, so a very large group does not pile up in
    one task.
    """
    keyed = keyed_clients(normalized)
    rank = merge_rank(keyed)
    aggs = [F.min_by(F.col(c), F.when(usable(F.col(c)), rank)).alias(c) for c in CLIENT_COLUMNS]
    merged = keyed.groupBy("merge_key").agg(*aggs)
    merged = merged.withColumn("status", F.coalesce("status", F.lit("UNKNOWN"))) \
        .withColumn("tier", F.coalesce("tier", F.lit("UNKNOWN")))
    return merged.select("merge_key", *CLIENT_COLUMNS,
                         client_hash({c: F.col(c) for c in CLIENT_COLUMNS}).alias("row_hash"))


def client_value_sources(normalized: DataFrame, columns: tuple[str, ...] = ("client_name", "status", "tier")) -> DataFrame:
    """Where ``merge_clients`` took the values of each entity from: merge_key and,
    for each column, the row as ``<column>_row`` (source_file, line_no), NULL when
    no row has a usable value."""
    keyed = keyed_clients(normalized)
    rank = merge_rank(keyed)
    first = keyed.groupBy("merge_key").agg(*[F.min(F.when(usable(F.col(c)), rank)).alias(c) for c in columns])
    return first.select("merge_key", *[
        F.when(F.col(c).isNotNull(), F.struct(f"{c}.source_file", f"{c}.line_no")).alias(f"{c}_row") for c in columns])


def invoice_hash(cols: dict[str, Column]) -> Column:
    """Row hash over the seven invoice business columns."""
    return row_hash({c: cols[c] for c in INVOICE_COLUMNS})


def first_invoice_rows(cleaned: DataFrame) -> DataFrame:
    """The first cleaned row per invoice id over all files, ordering by source
    file (code-point order) and line number. Rows without an id are dropped.

    A ``row_number() == 1`` filter lets Spark keep only each task's local
    first row before the shuffle (window group limit).
    """
    first = Window.partitionBy("invoice_id").orderBy("source_file", "line_no")
    return (cleaned.where(F.col("invoice_id").isNotNull())
            .withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") == 1).drop("_rn"))
