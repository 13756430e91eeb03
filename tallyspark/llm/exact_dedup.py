"""Exact deduplication against an index of digests seen more than once.

The index is a minimal perfect hash: n digests occupy n slots, and a slot
holds the full digest and where its best copy is. Digests are dealt to shards
and, within a shard, to buckets of a few; each bucket has two displacements
that send its digests to free slots. Searching them is the only Python step and
sees one shard of bounded size at a time. Looking a digest up takes two joins:
bucket to displacements, slot to digest. The digest found there is compared in
full, so a text that is not in the index is never mistaken for one that is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.session import read_table

SHARD = 20_000  # digests a shard holds on average
BUCKET = 4  # digests a bucket holds on average
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, code points of the text, and the SHA-256 of the text without
    white space (a null text is empty)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("length"),
                       F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"))


def winners(rows: DataFrame) -> DataFrame:
    """For each digest the copy that stays (longest text, then smallest doc_id)
    and the number of copies."""
    return rows.groupBy("digest").agg(
        F.min(F.struct((-F.col("length")).alias("short"), F.col("doc_id").isNull().alias("unknown"),
                       F.col("doc_id").alias("doc_id"))).alias("best"),
        F.count(F.lit(1)).alias("group_size")).select("digest", F.col("best.doc_id").alias("keep_id"), "group_size")


def _number(start: int) -> str:
    """SQL for four bytes of the digest as a number."""
    return f"conv(hex(substring(digest, {start}, 4)), 16, 10)::bigint"


def _search(pdf: pd.DataFrame, size: int) -> list[tuple[int, int, int]] | None:
    """Displacements (a, b) for each bucket of one shard, largest bucket first,
    so that (x + a * y + b) mod size sends all digests to free slots. None if two
    digests of a bucket always meet."""
    free = np.ones(size, bool)
    found = []
    for bucket, rows in sorted(pdf.groupby("bucket"), key=lambda g: (-len(g[1]), g[0])):
        x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
        for a in range(size + 64):
            at = (x + a * y) % size
            if len(set(at.tolist())) < len(at):
                continue
            # Every b for which the first digest meets a free slot, tried at once.
            b = (np.flatnonzero(free) - at[0]) % size
            good = free[(at[:, None] + b[None, :]) % size].all(axis=0)
            if good.any():
                b = int(b[good.argmax()])
                free[(at + b) % size] = False
                found.append((bucket, a, b))
                break
        else:
            return None
    return found


def _displacements(pdf: pd.DataFrame) -> pd.DataFrame:
    """Displacements of one shard. Digests that agree modulo its size are told
    apart by dividing their numbers by another ``spin``."""
    size = len(pdf)
    for spin in range(1, 1000):
        found = _search(pdf.assign(x=pdf["x"] // spin, y=pdf["y"] // spin), size)
        if found is not None:
            return pd.DataFrame(found, columns=["bucket", "a", "b"]).assign(shard=pdf["shard"].iloc[0], size=size, spin=spin)
    raise ValueError("two digests agree in the twelve bytes that place them")


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    """Add the shard and the numbers that lead to bucket and slot."""
    return rows.selectExpr("*", f"{_number(1)} % {shards} AS shard", f"{_number(5)} AS z", f"{_number(9)} AS x",
                           f"{_number(13)} AS y")


class DigestIndex:
    """A minimal perfect hash over distinct digests with their best copies."""

    def __init__(self, known: DataFrame):
        """``known``: digest (each once), keep_id, group_size."""
        known = stored(known)
        self.shards = max(1, -(-known.count() // SHARD))
        self.buckets = SHARD // BUCKET
        entries = self._bucketed(known)
        self.displacements = stored(entries.select("shard", "bucket", "x", "y").groupBy("shard").applyInPandas(
            _displacements, "bucket long, a long, b long, shard long, size long, spin long"))
        self.slots = self._slotted(entries).select(
            "shard", "slot", F.col("digest").alias("held"), "keep_id", "group_size")

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return _placed(rows, self.shards).withColumn("bucket", F.expr(f"z % {self.buckets}"))

    def _slotted(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(self.displacements, ["shard", "bucket"], how).withColumn(
            "slot", F.expr("(x DIV spin + a * (y DIV spin) + b) % size"))

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add keep_id and group_size to rows with a digest; null if unknown."""
        hit = F.col("held") == F.col("digest")
        return (self._slotted(self._bucketed(rows), "left").join(self.slots, ["shard", "slot"], "left")
                .select(*rows.columns, *(F.when(hit, F.col(c)).alias(c) for c in ("keep_id", "group_size"))))


def exact_groups(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    ``history`` has earlier winners (digest, keep_id, group_size); by default
    it is made of all digests that occur more than once in ``docs``. A document
    whose digest is in the history takes its winner there, the others are
    grouped among themselves.

    Returns one row per document, dropped ones too: doc_id, keep_id,
    group_size, kept, text_sha256. Null texts are empty texts and equal to
    each other. Of rows repeated as a whole all have the same keep_id.
    """
    rows = stored(digests(docs))
    index = DigestIndex(winners(rows).where("group_size > 1") if history is None else history)
    found = stored(index.look_up(rows))
    new = found.where("group_size IS NULL").drop("keep_id", "group_size")
    own = winners(new)
    return (found.where("group_size IS NOT NULL").unionByName(new.join(own, "digest"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, and which copy stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))
