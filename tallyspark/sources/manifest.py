"""Landing-folder manifest: which files are loaded, in which layout and order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# File-name patterns of the four source kinds, in precedence order
# (case-sensitive; '*' stands for any text).
SOURCE_PATTERNS = (
    ("clients_csv", r"^clients.*\.csv$"),
    ("invoices_csv", r"^invoices.*\.csv$"),
    ("client_pdfs", r"^clients.*\.pdf$"),
    ("invoice_pdfs", r"^invoices.*\.pdf$"),
)

# Canonical columns of each record kind.
CLIENT_COLUMNS = ("client_id", "client_name", "status", "tier", "created_at", "currency")
INVOICE_COLUMNS = ("invoice_id", "client_id", "client_name", "invoice_date", "amount",
                   "currency", "shipment_type")

# Raw header name -> canonical column, per layout.
CLIENT_LAYOUTS = {
    "v1": {"client_id": "client_id", "client_name": "client_name", "status": "status",
           "created_at": "created_at"},
    "v2": {"id": "client_id", "name": "client_name", "tier": "tier",
           "acct_open_date": "created_at"},
    "v3": {"customer_key": "client_id", "display_name": "client_name", "active_flag": "status",
           "signup_ts": "created_at", "currency": "currency"},
}
INVOICE_LAYOUTS = {
    "v1": {"invoice_id": "invoice_id", "client_id": "client_id", "invoice_date": "invoice_date",
           "amount": "amount", "currency": "currency", "shipment_type": "shipment_type"},
    "v2": {"inv_no": "invoice_id", "customer_key": "client_id", "inv_dt": "invoice_date",
           "total": "amount", "subtotal": "amount", "curr": "currency",
           "ship_type": "shipment_type"},
    "v3": {"invoice_uid": "invoice_id", "client_ref": "client_name", "issued_on": "invoice_date",
           "amount_usd": "amount", "shipment_category": "shipment_type"},
}


def file_name(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def source_kind(path: Column) -> Column:
    """First source pattern the file name matches, else NULL."""
    name = file_name(path)
    expr = F.lit(None).cast("string")
    for kind, pattern in reversed(SOURCE_PATTERNS):
        expr = F.when(name.rlike(pattern), F.lit(kind)).otherwise(expr)
    return expr


def source_manifest(landing_files: DataFrame) -> DataFrame:
    """Classify every landing file and number matched files by precedence:
    pattern order, then path in code-point order.

    The listing holds one row per file (metadata only), so the precedence
    number is a single ordered window over file names.
    """
    kinds = F.array(*[F.lit(k) for k, _ in SOURCE_PATTERNS])
    df = landing_files.select("path", source_kind(F.col("path")).alias("kind"),
                              "size_bytes", "modified_at")
    order = Window.partitionBy(F.col("kind").isNull()).orderBy(
        F.array_position(kinds, F.col("kind")), F.col("path"))
    return df.select(
        "path", "kind",
        F.when(F.col("kind").isNotNull(), F.row_number().over(order)).cast("int").alias("source_rank"),
        "size_bytes", F.col("modified_at").cast("timestamp").alias("modified_at"))


def _underscored(names: Column) -> Column:
    """Invoice header names may be written with spaces."""
    return F.transform(names, lambda n: F.replace(n, F.lit(" "), F.lit("_")))


def _header_names(header_line: Column, invoice: bool) -> Column:
    names = F.split(F.lower(header_line), ",")
    return _underscored(names) if invoice else names


def _layout_expr(names: Column, rules: list[tuple[str, tuple[str, ...]]], fallback: str) -> Column:
    expr = F.lit(fallback)
    for layout, required in reversed(rules):
        cond = None
        for col in required:
            c = F.array_contains(names, col)
            cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(layout)).otherwise(expr)
    return expr


def client_layout(names: Column) -> Column:
    """Layout of a client file by its header names."""
    return _layout_expr(names, [("v2", ("id", "tier")), ("v3", ("customer_key", "display_name"))], "v1")


def invoice_layout(names: Column) -> Column:
    """Layout of an invoice file by its header names."""
    return _layout_expr(names, [("v2", ("inv_no", "customer_key")), ("v3", ("invoice_uid", "client_ref"))], "v1")


def amount_column(names: Column, layout: Column) -> Column:
    """The column that holds the amount of an invoice file."""
    return (F.when(layout == "v1", F.lit("amount")).when(layout == "v3", F.lit("amount_usd"))
            .when(F.array_contains(names, "total"), F.lit("total")).otherwise(F.lit("subtotal")))


def _passthrough(names: Column, layout: Column, canonical: tuple[str, ...],
                 layouts: dict[str, dict[str, str]]) -> Column:
    canon = F.array(*[F.lit(c) for c in canonical])
    mapped = F.lit(None).cast("array<string>")
    for name, mapping in layouts.items():
        mapped = F.when(layout == name, F.array(*[F.lit(s) for s in mapping])).otherwise(mapped)
    return F.array_sort(F.array_distinct(F.array_except(F.array_intersect(names, canon), mapped)))


def detect_layouts(landing_files: DataFrame) -> DataFrame:
    """Layout of each client or invoice CSV file, read from its header line.

    No join or window stands in between, so Spark knows how small the result is
    and broadcasts it to the feeds instead of shuffling them by file.
    """
    files = landing_files.withColumn("kind", source_kind(F.col("path"))).where(F.col("kind").isin("clients_csv", "invoices_csv"))
    is_inv = F.col("kind") == "invoices_csv"
    readable = F.col("header_line").isNotNull() & (F.col("size_bytes") != 0)
    client_names = _header_names(F.col("header_line"), invoice=False)
    invoice_names = _header_names(F.col("header_line"), invoice=True)
    names = F.when(is_inv, invoice_names).otherwise(client_names)
    layout = F.when(~readable, F.lit(None).cast("string")).when(is_inv, invoice_layout(invoice_names)) \
        .otherwise(client_layout(client_names))
    amount = F.when(is_inv & readable, amount_column(names, layout))
    passthrough = F.when(~readable, F.array().cast("array<string>")).when(
        is_inv, _passthrough(names, layout, INVOICE_COLUMNS, INVOICE_LAYOUTS)).otherwise(
        _passthrough(names, layout, CLIENT_COLUMNS, CLIENT_LAYOUTS))
    return files.select("path", "kind", layout.alias("layout"), amount.alias("amount_column"),
                        passthrough.alias("passthrough_columns"))


def skipped_source_files(landing_files: DataFrame) -> DataFrame:
    """Landing files a load does not read, with the reason."""
    m = source_manifest(landing_files).join(
        landing_files.select("path", "header_line"), "path", "left")
    empty = F.col("kind").isin("clients_csv", "invoices_csv") & (
        (F.col("size_bytes") == 0) | F.col("header_line").isNull())
    reason = (F.when(F.col("kind").isNull(), F.lit("no_pattern"))
              .when(empty, F.lit("empty"))
              .when(F.col("kind") == "invoice_pdfs", F.lit("no_reader")))
    return m.select("path", "kind", reason.alias("reason")).where(F.col("reason").isNotNull())
