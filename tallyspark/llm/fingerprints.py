"""Document fingerprints: sketches that keep a fixed share of all shingles.

Every hash of five consecutive words below ``share`` of the hash range stays,
so a sketch grows with its text, the sketch of two texts together is the union
of theirs, and containment can be estimated between very unequal texts. A text
with no hash that low keeps its smallest one, which makes short texts comparable;
a union then holds that hash as well, where the sketch of both texts may not.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.words import chunks, shingles, split_words
from tallyspark.session import read_table

WORDS = 5
SHARE = 1 / 8
DIGITS = 12  # hexadecimal digits of a hash that a written fingerprint keeps


def sketches(texts: pa.Array, share: float = SHARE) -> list[np.ndarray]:
    """The retained hashes of each text, sorted, each once (48 bits each)."""
    out = []
    for _, part in chunks(texts):
        hashes, first = shingles(split_words(part), WORDS)
        hashes >>= np.uint64(64 - 4 * DIGITS)
        low = hashes < np.uint64(int(share * 16 ** DIGITS))
        for a, b in zip(first[:-1], first[1:]):
            own = hashes[a:b]
            kept = own[low[a:b]]
            out.append(np.unique(kept) if len(kept) else own.min(keepdims=True) if len(own) else own)
    return out


def written(sketch: np.ndarray) -> str:
    """A sketch as text: its hashes in order, twelve hexadecimal digits each."""
    return sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - DIGITS // 2:].tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of both texts that they have in common;
    two texts without words are alike."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too (1 for a text without words)."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprint texts and their edited forms, in which the start of the
    following text replaces the second half."""
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, following)]
    own, new, after = (sketches(pa.array(x, pa.string())) for x in (texts, edited, following))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(x) for x in texts], pa.int64()),
        pa.array([sha256(x.encode()).hexdigest() for x in edited]),
        pa.array([written(x) for x in own]), pa.array([written(x) for x in new]),
        pa.array([likeness(a, b) for a, b in zip(own, new)]),
        pa.array([likeness(a, b) for a, b in zip(own, after)])], schema=_SCHEMA)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the one after it. The last
    row's successor lies in another partition: the first and the last row come
    out with their text, marked, for the caller to pair."""
    place, held = 0, None
    ends: list[tuple] = []

    def out(found: pa.RecordBatch, place: int, edge: list, texts: list) -> pa.RecordBatch:
        n = len(found)
        return pa.RecordBatch.from_arrays(
            [*found.columns, pa.array([place] * n, pa.int32()), pa.array(edge, pa.string()), pa.array(texts, pa.string())],
            names=[*_SCHEMA.names, "place", "edge", "edge_text"])

    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            rows = list(zip(part["doc_id"].to_pylist(), [x or "" for x in part["text"].to_pylist()]))
            if held is None:
                place = part["place"][0].as_py()
                ends.append(("first", *rows[0]))
            else:
                rows.insert(0, held)
            held = rows[-1]
            if len(rows) > 1:
                found = compare([x[0] for x in rows[:-1]], [x[1] for x in rows[:-1]], [x[1] for x in rows[1:]])
                yield out(found, place, [None] * len(found), [None] * len(found))
    if held is not None:
        ends.append(("last", *held))
        empty = pa.RecordBatch.from_arrays(
            [pa.array([x[1] for x in ends], pa.int64()), *[pa.nulls(2, x.type) for x in list(_SCHEMA)[1:]]], schema=_SCHEMA)
        yield out(empty, place, [x[0] for x in ends], [x[2] for x in ends])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and hold it against an edited text and the next one.

    One row per document: doc_id, n_chars (code points), the digest of the
    edited text, both fingerprints, and the likeness of the text's fingerprint
    to the edited text's and to the next document's. "Next" is by ascending
    doc_id, the first one following the last; a null text is empty, rows
    without a doc_id come first, and rows with equal doc_ids are ordered by text.
    A single document follows itself.

    The texts move once, into ranges of doc_id; only the two rows at the ends
    of each range are paired afterwards.
    """
    ranged = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .repartitionByRange("doc_id", F.xxhash64("text"))
              .sortWithinPartitions("doc_id", F.xxhash64("text")))
    found = stored(ranged.withColumn("place", F.spark_partition_id())
                   .mapInArrow(_neighbours, f"{RESULT}, place int, edge string, edge_text string"))
    ends = found.where("edge IS NOT NULL")
    spots = ends.where("edge = 'last'").select("place").distinct()
    # One number for each range of rows, never a text: few enough for one task.
    order = spots.selectExpr(
        "place", "coalesce(lead(place) OVER (ORDER BY place), min(place) OVER ()) AS next_place")
    pairs = (ends.where("edge = 'last'").select("place", "doc_id", F.col("edge_text").alias("text"))
             .join(order, "place")
             .join(ends.where("edge = 'first'").select(F.col("place").alias("next_place"),
                                                       F.col("edge_text").alias("following")), "next_place"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            yield compare(*(x[name].to_pylist() for name in ("doc_id", "text", "following")))

    closed = pairs.select("doc_id", "text", "following").mapInArrow(close, RESULT)
    return found.where("edge IS NULL").select(*_SCHEMA.names).unionByName(closed)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to edited and next texts."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
