"""Licence scans: whole passages looked up among known licence texts.

A text is brought into a canonical form (case, punctuation, copyright lines
and equivalent spellings do not count), and its digest is joined with the
digests of known licence texts. The whole document, its lines and its paragraphs
are looked up, so a notice is found wherever it stands and however it is wrapped.
A longer licence inside a document is found by its paragraphs, which must all be there.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import read_table

# Statements by which texts name their licence: SPDX identifier and wording.
STATEMENTS = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
]

# Wordings that mean the same, applied in this order to lower-case words of
# texts that speak of a licence at all.
ABOUT_LICENSES = r"\blicen[sc]e|\bcc|\bcreative commons|\bpermission|\bredistribution|\bcontributors"
SPELLINGS = [
    (r"\blicence", "license"),
    (r"\b(this (work|software|project|file|text|document|program) is )?"
     r"(released|distributed|available|licensed) under( the terms of)?( the)?\b", "licensed under"),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\b(version|v) ?(?=[0-9])", ""),
    (r"^((the )?(mit|isc|(new |modified |simplified )?bsd( [23] clause)?) license )?((mit|isc) )?(all rights reserved )?"
     r"(?=permission |redistribution )", ""),
    (r"\b[1-3a-c] (?=redistributions |neither the name)", ""),
    (r"\bneither the names? of .{1,100}? nor the names of (its |any )?(other )?contributors", "neither holder nor contributors"),
    (r"\bthe (regents|authors?|copyright (holders?|owners?)) (and|or) contributors", "holders and contributors"),
    (r"\bhttps\b", "http"),
    (" +", " "),
]

# Lines that state a copyright, as opposed to wrapped sentences about copyright
# and to items that are numbered (c).
COPYRIGHT = (r"(?m)^\W*(copyright\b(?!\W+(holders?|owners?|notices?|laws?|licen[sc]es?|interests?|statements?|disclaimers?|rights?|permission"
             r"|treaty|and|or|in|on|as|to|is|the software|resulting|doctrines?|status|protection|also|line)\b)|\(c\)(?!\s+(you|under|representations)\b)|©).*$")

END_OF_TERMS = "END OF TERMS AND CONDITIONS"  # what follows tells how to apply the licence, and is often left out
HEADING = 8  # words; paragraphs up to this length are headings, which copies of a licence may lack


def canonical(text: Column) -> Column:
    """The form in which equal licence texts are equal. Lines that only state a
    copyright vanish; a null stays null."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT, " ")
    plain = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    alike = plain
    for pattern, form in SPELLINGS:
        alike = F.regexp_replace(alike, pattern, form)
    return F.when(plain.rlike(ABOUT_LICENSES), F.trim(alike)).otherwise(plain)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def license_texts() -> list[tuple[str, str]]:
    """(license, text) of all statements, file headers and full licences that
    come with the package. A file is named by its licence, up to a "_"."""
    folder = files("tallyspark.llm") / "license_texts"
    texts = [(f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    return STATEMENTS + sorted(texts)


def _paragraphs(text: Column) -> Column:
    """Blocks between lines without letters or digits, as in comments."""
    return F.split(text, r"\n[^\p{L}\p{N}]*\n")


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """What to look up, one row for each digest: the license that a text with
    this digest states, if any, and the longer texts that it is a paragraph of
    (their number, license, and count of paragraphs)."""
    texts = texts or license_texts()
    terms = [(name, text.split(END_OF_TERMS)[0]) for name, text in texts]
    whole = spark.createDataFrame(sorted({*texts, *terms}), "license string, text string").select(
        digest(F.col("text")).alias("digest"), "license", F.lit(None).cast("struct<text:int,license:string,n:int>").alias("part"))
    parts = (spark.createDataFrame([(i, *t) for i, t in enumerate(terms)], "number int, license string, text string")
             .select("number", "license", F.explode(_paragraphs(F.col("text"))).alias("text"))
             .where((F.size(F.split(canonical(F.col("text")), " ")) > HEADING) & ~F.lower("text").rlike(COPYRIGHT))
             .groupBy("number", "license").agg(F.collect_set(digest(F.col("text"))).alias("digests"))
             .select(F.explode("digests").alias("digest"), F.lit(None).cast("string").alias("license"),
                     F.struct(F.col("number").alias("text"), "license", F.size("digests").alias("n")).alias("part")))
    return whole.unionByName(parts).groupBy("digest").agg(F.min("license").alias("license"), F.collect_set("part").alias("parts"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: doc_id, licenses (sorted, each once), the number of
    lines and wrapped paragraphs that state one, and whether the whole text is a
    licence.

    ``known`` is a table as from ``known_licenses``. Null and empty texts have
    no licence. Rows are scanned one by one, so repeated rows give repeated results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    wrapped = F.filter(_paragraphs(text), lambda x: F.contains(x, F.lit("\n")))
    units = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.array(text).alias("text"),
                         F.split(text, "\n").alias("lines"), wrapped.alias("wrapped"))
             .select("doc_id", "row", F.posexplode(F.concat("text", "lines", "wrapped")).alias("unit", "text"))
             .select("doc_id", "row", "unit", digest(F.col("text")).alias("digest")))
    part = (F.col("unit") > 0) & F.col("license").isNotNull()
    found = (units.join(known, "digest", "left").groupBy("row", "doc_id")
             .agg(F.collect_set("license").alias("stated"), F.count_if(part).alias("n_statements"),
                  F.coalesce(F.bool_or((F.col("unit") == 0) & F.col("license").isNotNull()), F.lit(False)).alias("is_license"),
                  F.collect_set(F.when(F.size("parts") > 0, F.struct("digest", "parts"))).alias("found"))
             .withColumn("parts", F.expr("flatten(found.parts)")))
    found = found.withColumn("complete", F.expr("array_distinct(filter(parts, p -> size(filter(parts, q -> q.text = p.text)) = p.n))"))
    # A licence whose paragraphs all belong to a longer one that is there is not stated itself.
    own = F.expr("""filter(complete, p -> NOT exists(complete, q -> q.n > p.n AND size(filter(found, f ->
        array_contains(f.parts, p) AND array_contains(f.parts, q))) = p.n))""")
    return found.select("doc_id", F.array_sort(F.array_union("stated", own.getField("license"))).alias("licenses"),
                        "n_statements", "is_license")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    return scan_licenses(read_table(spark, data_dir, "documents"), known_licenses(spark))
