"""Removal of lines that repeat an earlier line, exactly or but for one edit.

One edit (a character replaced, added or left out) touches at most one of two
segments of a line, its first or its last characters. Every line is therefore
indexed by both segments, whose size follows from the line's length, and a line
that a near copy one character longer would cut differently is also probed that
way. Lines that meet are verified with a banded edit distance.

Where many lines meet, as in form letters that differ in one place, they are not
compared in pairs. The part of the line that may differ is narrowed step by step
to one character; lines that agree in all others are near copies of each other,
so the earliest of them stands for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.session import read_table

SHORTEST = 20  # characters; one edit turns shorter lines into others of their own, so only exact repeats of them go
STEP = 8  # lengths that share a segment size
CROWD = 16  # lines that may be compared in pairs where they meet
PIECES = 8  # into which the open part of a crowded line is divided at each step


def _occurrences(docs: DataFrame) -> DataFrame:
    """All lines that are not blank: one and two (a 128-bit name), their text,
    and where they stand. ``at`` orders them by doc_id, then position."""
    text = F.col("text").cast("string")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n")).alias("line", "text"))
            .selectExpr("*", "length(text) AS length").where(F.col("text").rlike(r"\S"))
            .selectExpr("*", "xxhash64(text) AS one", "xxhash64(1, text) AS two",
                        "struct(doc_id IS NULL AS unknown, doc_id, text_hash, line) AS at"))


def _probes(lines: DataFrame) -> DataFrame:
    """(probe, one) for each segment under which a line is indexed or sought."""
    return (lines.selectExpr("one", "text", "length", f"explode(IF(length % {STEP} = {STEP - 1}, array(length DIV {STEP}, "
                             f"length DIV {STEP} + 1), array(length DIV {STEP}))) AS size")
            .selectExpr("one", f"""explode(array(
                xxhash64(size, 0, substring(text, 1, CAST(size * {STEP // 2} AS INT))),
                xxhash64(size, 1, substring(text, CAST(length - size * {STEP // 2} + 1 AS INT))))) AS probe"""))


def _shared(rows: DataFrame, by: str, name: str) -> DataFrame:
    """The rows whose ``by`` occurs with at least two different names."""
    met = rows.groupBy(by).agg(F.min(name).alias("low"), F.max(name).alias("high")).where("low < high").select(by)
    return rows.join(met, by)


def _crowded_copies(lines: DataFrame) -> DataFrame:
    """Of lines (one, two, at, text) those with an earlier near copy, without
    comparing pairs. A line stands for itself and, if ``longer`` is 1, for a
    line with one more character somewhere in its open part."""
    state = lines.selectExpr("one", "explode(array(0, 1)) AS longer", "0 AS begin", "length(text) AS end").selectExpr(
        "one", "longer", "begin", "end + longer AS end")
    found = None
    texts = lines.select("one", "two", "at", "text")
    while True:
        pieces = f"least({PIECES}, end - begin)"
        divided = (state.join(texts, "one").selectExpr("*", f"explode(sequence(0, {pieces} - 1)) AS i")
                   .selectExpr("one", "two", "at", "text", "longer", f"begin + CAST((end - begin) * i DIV {pieces} AS INT) AS begin",
                               f"begin + CAST((end - begin) * (i + 1) DIV {pieces} AS INT) AS end")
                   .selectExpr("one", "two", "at", "longer", "begin", "end",
                               "xxhash64(begin, end, length(text) + longer, substring(text, 1, begin), 0,"
                               " substring(text, end - longer + 1)) AS probe"))
        state = stored(_shared(divided, "probe", "at"))
        done = state.where("end - begin <= 1")
        first = done.groupBy("probe").agg(F.min("at").alias("first"))
        new = done.join(first, "probe").where("first < at").select("one", "two").distinct()
        found = found.unionByName(new) if found else new
        state = state.where("end - begin > 1").select("one", "longer", "begin", "end")
        if state.isEmpty():
            return found.distinct()


def near_copies(lines: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Names (one, two) of distinct lines with an earlier near copy."""
    met = stored(_shared(_probes(lines.where(f"length >= {SHORTEST}")), "probe", "one").distinct())
    named = firsts.join(met.select("one").distinct(), "one", "left_semi")
    places = named.groupBy(F.col("at.doc_id").alias("id"), F.col("at.text_hash").alias("hash")).agg(
        F.collect_list(F.struct("at", "one", "two")).alias("wanted"))
    text = F.col("text").cast("string")
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
                   .join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
                   .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
                   .selectExpr("w.one", "w.two", "w.at", "lines[w.at.line] AS text").dropDuplicates(["one"]))
    sizes = met.groupBy("probe").agg(F.count(F.lit(1)).alias("n"))
    sized = met.join(sizes, "probe")
    few = sized.where(f"n <= {CROWD}").select("probe", "one")
    pairs = few.join(few.withColumnRenamed("one", "other"), "probe").where("one < other").select("one", "other").distinct()
    other = texts.selectExpr("one AS other", "two AS other_two", "at AS other_at", "text AS other_text")
    close = (pairs.join(texts, "one").join(other, "other")
             .where("abs(length(text) - length(other_text)) <= 1 AND levenshtein(text, other_text, 1) BETWEEN 0 AND 1")
             .selectExpr("IF(at < other_at, other, one) AS one", "IF(at < other_at, other_two, two) AS two"))
    crowd = texts.join(sized.where(f"n > {CROWD}").select("one").distinct(), "one", "left_semi")
    return close.unionByName(_crowded_copies(crowd)).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Positions of the lines to remove: (doc_id, text_hash, removed), for
    documents that have any."""
    lines = _occurrences(docs)
    firsts = stored(lines.groupBy("one", "two").agg(F.min("at").alias("at")))
    near = stored(near_copies(lines, firsts, docs)).withColumn("near", F.lit(True))
    kept = firsts.withColumnRenamed("at", "first").join(near, ["one", "two"], "left")
    return (lines.select("one", "two", "at").join(kept, ["one", "two"]).where("near OR at != first")
            .groupBy("at.doc_id", "at.text_hash").agg(F.array_sort(F.collect_set("at.line")).alias("removed")))


def _with_removed(docs: DataFrame, *columns) -> DataFrame:
    gone = repeated_lines(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("removed"))
    base = docs.select(*columns, F.col("doc_id").cast("long").alias("key"), F.xxhash64(F.col("text").cast("string")).alias("key_hash"))
    return base.join(gone, F.col("key").eqNullSafe(F.col("id")) & (F.col("key_hash") == F.col("hash")), "left").drop(
        "key", "key_hash", "id", "hash")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop every line that an earlier line equals or, from 20 characters on,
    nearly equals (one edit).

    Returns all rows and columns of ``docs`` with the lines gone from ``text``
    (and ``n_chars`` to match, if there is one). Earlier means a smaller doc_id,
    then a smaller position; rows without a doc_id come last. Blank lines stay
    where others do. A null text stays null, and a text that loses all its lines
    but blank ones is empty. Rows repeated as a whole count as one document and keep the same lines.
    """
    row = _with_removed(docs, F.struct("*").alias("row"))
    text = F.col("row.text").cast("string")
    gone = F.map_from_arrays(F.col("removed"), F.col("removed"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.map_contains_key(gone, i)), "\n")
    text = F.when(F.col("removed").isNull(), text).otherwise(F.when(left.rlike(r"\S"), left).otherwise(""))
    return row.select(*(text.alias(c) if c == "text" else F.length(text).cast("long").alias(c) if c == "n_chars"
                        else F.col("row").getField(c).alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its number of lines and the positions (from 0) of those
    that repeat an earlier line."""
    docs = read_table(spark, data_dir, "documents")
    found = _with_removed(docs, "doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return found.select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
                        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
