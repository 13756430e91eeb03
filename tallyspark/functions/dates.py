"""Reading the mixed date shapes found in the feeds.

Each accepted shape is an anchored regular expression (which fixes the
digit counts, e.g. four-digit years) paired with a Spark datetime pattern,
which checks that the date and time of day really exist. The first shape
that yields a real date wins, so ``03/04/2018`` reads month first and
``25/04/2018`` falls through to day first. Texts without an offset are read
as UTC and ISO texts with an offset are converted to UTC; the session time
zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import trim_whitespace

# Accepted shapes in the order they are tried: (guard regex, Spark pattern).
# Month abbreviations are English and matched in any letter case.
DATE_SHAPES = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "MMM d, yyyy"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}:\d{2}$", "yyyy/M/d H:mm:ss"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}$", "yyyy-M-d H:mm:ss"),
)
# ISO date and time with an optional offset (Z or +HH:MM / -HH:MM).
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


def parse_feed_epoch_seconds(col: Column) -> Column:
    """UTC epoch seconds of a raw date text (time of day kept), or NULL."""
    text = trim_whitespace(col)
    readings = [
        F.when(text.rlike(guard), F.unix_seconds(
            F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(pattern + " XXX"))))
        for guard, pattern in DATE_SHAPES]
    iso = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    readings.append(F.when(text.rlike(ISO_SHAPE),
                           F.unix_seconds(F.try_to_timestamp(iso, F.lit(ISO_PATTERN)))))
    return F.coalesce(*readings)


def epoch_seconds_to_date(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def parse_feed_date(col: Column) -> Column:
    """Calendar date (UTC) of a raw date text, or NULL when it cannot be read."""
    return epoch_seconds_to_date(parse_feed_epoch_seconds(col))


def unreadable_date_counts(df: DataFrame, column: str) -> DataFrame:
    """One row ``(texts, unreadable)``: non-NULL texts of ``column`` and how
    many of them cannot be read as a date. Texts are counted per distinct
    value first (combined before the shuffle), then each is read once."""
    counts = df.groupBy(F.col(column).alias("raw_date_text")).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("raw_date_text").isNotNull())
    read = counts.withColumn("seconds", parse_feed_epoch_seconds(F.col("raw_date_text")))
    return read.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("texts"),
                    F.coalesce(F.sum(F.when(F.col("seconds").isNull(), F.col("n"))), F.lit(0))
                    .cast("long").alias("unreadable"))
