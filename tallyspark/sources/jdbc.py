"""Relational staging over JDBC.

Writes a DataFrame to a staging table through a JDBC connection, replacing
its previous content, and reads the table back so that database-side work
can use it. This needs a database reachable from every executor; the URL,
table and connection properties are the caller's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types for the canonical invoices table in the staging database.
INVOICE_STAGING_TYPES = (
    "invoice_id VARCHAR(50), client_id VARCHAR(10), client_name VARCHAR(255), "
    "currency VARCHAR(3), shipment_type VARCHAR(20), row_hash VARCHAR(64)"
)


def write_staging(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  column_types: str | None = None, batch_size: int = 10000) -> None:
    """Replace ``table`` with the rows of ``df``, written in parallel batches."""
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_staging(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                 predicates: list[str] | None = None) -> DataFrame:
    """Read ``table`` back; ``predicates`` split the read into parallel parts."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def staging_round_trip(invoices: DataFrame, url: str, table: str,
                       properties: dict | None = None) -> DataFrame:
    """Write canonical invoices to a staging table and return the rows read
    back, cast to the canonical types."""
    write_staging(invoices, url, table, properties, INVOICE_STAGING_TYPES)
    back = read_staging(invoices.sparkSession, url, table, properties)
    return back.select(*[back[c].cast(invoices.schema[c].dataType).alias(c) for c in invoices.columns])
