"""The stored input tables a load reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import read_table

# Layout of each input table. Feed cells are text; provenance is typed.
_FEED = "source_file string, line_no bigint"
INPUT_SCHEMAS = {
    "landing_files": "path string, size_bytes bigint, modified_at timestamp, header_line string",
    "client_feed_v1": f"{_FEED}, client_id string, client_name string, status string, created_at string, "
                      "tier string",
    "client_feed_v2": f"{_FEED}, id string, name string, tier string, acct_open_date string",
    "client_feed_v3": f"{_FEED}, customer_key string, display_name string, active_flag string, "
                      "signup_ts string, currency string",
    "invoice_feed_v1": f"{_FEED}, invoice_id string, client_id string, invoice_date string, amount string, "
                       "currency string, shipment_type string",
    "invoice_feed_v2": f"{_FEED}, inv_no string, customer_key string, inv_dt string, subtotal string, "
                       "total string, curr string, ship_type string",
    "invoice_feed_v3": f"{_FEED}, invoice_uid string, client_ref string, issued_on string, "
                       "amount_usd string, shipment_category string",
    "client_documents": "doc_path string, page_no int, page_text string",
    "client_master": "client_id string, client_name string, status string, tier string, created_at date, "
                     "currency string, row_hash string, created_timestamp timestamp, "
                     "updated_timestamp timestamp",
    "rate_sheet": "shipment_type string, rate_per_unit decimal(10,2), scenario_discount decimal(4,2)",
}


@dataclass(frozen=True)
class FeedTables:
    """Landing-folder inputs: file listing, feeds, documents, master, rates."""

    landing_files: DataFrame
    client_feed_v1: DataFrame
    client_feed_v2: DataFrame
    client_feed_v3: DataFrame
    invoice_feed_v1: DataFrame
    invoice_feed_v2: DataFrame
    invoice_feed_v3: DataFrame
    client_documents: DataFrame
    client_master: DataFrame
    rate_sheet: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "FeedTables":
        """Read every input table from ``<data_dir>/<table>.parquet``.

        The tables have a fixed layout, so their schemas are given rather
        than inferred (inference costs a Spark job per table).
        """
        names = cls.__dataclass_fields__.keys()
        return cls(**{n: read_table(spark, data_dir, n, INPUT_SCHEMAS.get(n)) for n in names})
