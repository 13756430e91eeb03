"""Pricing, client matching and the invoice fact table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import null_salt

COST_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(10,2)"

# Low bits of a fact id: the place of a fact among those whose hashes agree in all higher bits.
PLACE_BITS = 20

FACT_COLUMNS = ("client_id", "client_name", "client_status", "client_tier", "invoice_id",
                "invoice_date", "invoice_amount", "shipment_type", "rate_per_unit",
                "calculated_cost")


class RateSheet:
    """Shipment rates and scenario discounts, one row per shipment type.

    Rows find their rate by a join; Spark broadcasts the sheet when its size
    allows that.
    """

    def __init__(self, rate_sheet: DataFrame):
        self.df = rate_sheet.select("shipment_type", F.col("rate_per_unit").cast(RATE_TYPE),
                                    F.col("scenario_discount").cast("decimal(4,2)"))

    def _with(self, df: DataFrame, value: str, type_col: str, out: str) -> DataFrame:
        found = self.df.select(F.col("shipment_type").alias("_type"), F.col(value).alias("_value"))
        return df.join(found, F.col(type_col) == F.col("_type"), "left").withColumn(out, F.col("_value")).drop("_type", "_value")

    def with_rate(self, df: DataFrame, type_col: str = "shipment_type",
                  out: str = "rate_per_unit") -> DataFrame:
        return self._with(df, "rate_per_unit", type_col, out)

    def with_discount(self, df: DataFrame, type_col: str = "shipment_type",
                      out: str = "discount") -> DataFrame:
        return self._with(df, "scenario_discount", type_col, out)

    def rate_of(self, shipment_type: str):
        """The rate of one type, or None."""
        return self.df.where(F.col("shipment_type") == shipment_type).agg(F.max("rate_per_unit")).first()[0]


def cost(amount: Column, rate: Column) -> Column:
    """Exact amount times rate, NULL without a rate."""
    return (amount * rate).cast(COST_TYPE)


def price_invoices(invoices: DataFrame, rates: RateSheet) -> DataFrame:
    """Rate and calculated cost of every canonical invoice."""
    priced = rates.with_rate(invoices.select("invoice_id", "shipment_type", "amount"))
    return priced.select("invoice_id", "shipment_type", "amount", "rate_per_unit",
                         cost(F.col("amount"), F.col("rate_per_unit")).alias("calculated_cost"))


def match_clients(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join of invoices to clients on 'ids equal OR names equal'.

    Spark cannot hash-join on a disjunction (it falls back to a nested loop),
    so this is two left equi-joins in one pipeline: one on the id (client ids
    are unique, so at most one match), then one on the name (a shared name
    fans out to every holder). Each joined row then yields its matches:
    the id match (emitted once per invoice, on the row of the name's first
    holder), a name match unless it is the id-matched client again, or one
    'none' row when nothing matched. The invoices are read once, with no
    union and no anti-join. Small client tables are broadcast by adaptive
    execution from their measured size; large ones shuffle, with hot client
    ids split by the skew-join handling and NULL keys salted.

    Returns the invoice columns, ``matched_by`` ('id', 'name', 'both' or
    'none') and the matched client's columns prefixed ``c_`` (NULL for none).
    """
    inv_cols = invoices.columns
    ccols = clients.columns
    inv = (invoices.withColumn("_id_salt", null_salt(F.col("client_id"), F.col("invoice_id")))
           .withColumn("_name_salt", null_salt(F.col("client_name"), F.col("invoice_id"))))
    by_id = clients.select(*[F.col(c).alias(f"i_{c}") for c in ccols], F.lit(0).alias("_i_salt"))
    first_holder = F.min("client_id").over(Window.partitionBy("client_name"))
    by_name = clients.where(F.col("client_name").isNotNull()).select(
        *[F.col(c).alias(f"n_{c}") for c in ccols], first_holder.alias("_n_first"),
        F.lit(0).alias("_n_salt"))
    j = inv.join(by_id, (F.col("client_id") == F.col("i_client_id"))
                 & (F.col("_id_salt") == F.col("_i_salt")), "left")
    j = j.join(by_name, (F.col("client_name") == F.col("n_client_name"))
               & (F.col("_name_salt") == F.col("_n_salt")), "left")
    has_id = F.col("i_client_id").isNotNull()
    has_name = F.col("n_client_id").isNotNull()

    def match(prefix: str | None, how: Column) -> Column:
        fields = [(F.col(f"{prefix}_{c}") if prefix else F.lit(None).cast(clients.schema[c].dataType))
                  .alias(f"c_{c}") for c in ccols]
        return F.struct(*fields, how.alias("matched_by"))

    id_row = F.when(has_id & (~has_name | (F.col("n_client_id") == F.col("_n_first"))),
                    match("i", F.when(F.col("client_name") == F.col("i_client_name"), F.lit("both"))
                          .otherwise(F.lit("id"))))
    name_row = F.when(has_name & (~has_id | (F.col("n_client_id") != F.col("i_client_id"))),
                      match("n", F.lit("name")))
    none_row = F.when(~has_id & ~has_name, match(None, F.lit("none")))
    rows = F.filter(F.array(id_row, name_row, none_row), lambda x: x.isNotNull())
    return j.select(*inv_cols, F.explode(rows).alias("_m")).select(*inv_cols, "_m.*")


def with_fact_ids(facts: DataFrame, place_bits: int = PLACE_BITS) -> DataFrame:
    """Put a unique ``fact_id`` before the columns of ``facts``.

    The high bits are those of a hash of (invoice_id, client_id); the low bits
    number the facts that share them, in the order of the two ids. Facts built
    anew from the same input so keep their ids.
    """
    bucket = F.shiftright(F.xxhash64("invoice_id", "client_id"), place_bits)
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("invoice_id", "client_id")) - 1
    return facts.withColumn("_bucket", bucket).select(
        (F.shiftleft("_bucket", place_bits) + place).alias("fact_id"), *facts.columns)


def with_fact_ids_in_place(facts: DataFrame, place_bits: int = PLACE_BITS,
                           keep: Callable[[DataFrame], DataFrame] = F.broadcast) -> DataFrame:
    """The same ids as ``with_fact_ids``, for facts that are cheap to read again.

    Nearly every fact is alone with the high bits of its hash. Only these bits are
    shuffled, to find the few that facts share; the facts stay where they are.
    ``keep`` gets the small tables that the facts are joined to. One that stores
    them lets Spark choose the joins by their real size.
    """
    bucket = F.shiftright(F.xxhash64("invoice_id", "client_id"), place_bits)
    keys = facts.select("invoice_id", "client_id", bucket.alias("_bucket"))
    shared = keep(keys.groupBy("_bucket").count().where("count > 1"))
    placed = with_fact_ids(keys.join(shared, "_bucket", "left_semi").select("invoice_id", "client_id"), place_bits)
    placed = keep(placed.select("fact_id", F.col("invoice_id").alias("_invoice"), F.col("client_id").alias("_client")))
    found = facts.join(placed, (F.col("invoice_id") == F.col("_invoice")) & F.col("client_id").eqNullSafe(F.col("_client")), "left")
    return found.select(F.coalesce("fact_id", F.shiftleft(bucket, place_bits)).alias("fact_id"), *facts.columns)


def build_facts(invoices: DataFrame, clients: DataFrame, rates: RateSheet,
                with_ids: Callable[[DataFrame], DataFrame] = with_fact_ids) -> DataFrame:
    """The invoice fact table: one row per (invoice, matching client), or one
    row with NULL client status and tier for an invoice that matches nothing.

    Invoices without a date are left out (they are fact rejects). The matched
    client's id and name override the invoice's own. ``fact_id`` is
    unique and equal across rebuilds of the same input.
    """
    dated = invoices.where(F.col("invoice_date").isNotNull()).select(
        "invoice_id", "client_id", "client_name", "invoice_date", "amount", "shipment_type")
    joined = match_clients(dated, clients.select("client_id", "client_name", "status", "tier"))
    facts = joined.select(
        F.coalesce("c_client_id", "client_id").alias("client_id"),
        F.when(F.col("c_client_id").isNotNull(), F.col("c_client_name"))
        .otherwise(F.col("client_name")).alias("client_name"),
        F.col("c_status").alias("client_status"),
        F.col("c_tier").alias("client_tier"),
        "invoice_id", "invoice_date",
        F.col("amount").alias("invoice_amount"),
        "shipment_type")
    facts = rates.with_rate(facts)
    facts = facts.withColumn("calculated_cost", cost(F.col("invoice_amount"), F.col("rate_per_unit")))
    return with_ids(facts.select(*FACT_COLUMNS))


def fact_lineage(kept_invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """The feed rows behind each fact: one row per (invoice_id, client_id) with
    the file and line of the invoice and of the matched client's name, status and
    tier.

    ``kept_invoices`` are the stored invoices with source_file and line_no;
    ``clients`` are golden clients with the rows of ``client_value_sources``.
    Values that no feed row supplied, and clients that an invoice only names, have
    NULL for both. Invoices are matched once, with the sources carried along.
    """
    dated = kept_invoices.where(F.col("invoice_date").isNotNull()).select(
        "invoice_id", "client_id", "client_name", "source_file", "line_no")
    sources = {"name": "client_name_row", "status": "status_row", "tier": "tier_row"}
    matched = match_clients(dated, clients.select("client_id", "client_name", *sources.values()))
    return matched.select(
        "invoice_id", F.coalesce("c_client_id", "client_id").alias("client_id"),
        F.col("source_file").alias("invoice_file"), F.col("line_no").alias("invoice_line"),
        *[F.col(f"c_{row}.{field}").alias(f"{name}_{part}") for name, row in sources.items()
          for part, field in (("file", "source_file"), ("line", "line_no"))])
