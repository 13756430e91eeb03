"""Exact Jaccard join of documents on their three-word shingles.

Two documents are linked when at least ``NEAR`` percent of the shingles of
both are common to both. The join treats shingle sets as points of a metric
space:

* Pivots are classes of shingles (shingles are dealt to classes by hash). A
  linked pair differs in at most d shingles, so of d + 1 classes at least one
  holds the same shingles of both. The content of a class names a region, and
  a document belongs to one region for each class. d depends on the size of the
  larger set; sets close to the next size range are put there too. A few more
  classes than d + 1 make up for empty ones, which would put unlike documents
  together.
* Inside a region a few documents serve as pivots and are compared with all
  others that the triangle inequality leaves: sizes, and the parities of fixed
  classes of shingles, differ by no more than the sets themselves.
  Documents that are already connected need no comparison, so a group of near
  copies costs a few comparisons each, not all pairs.
* Regions that still hold unconnected documents go on to the next round
  without the pivots they have used, until none is left. Nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.words import chunks, mixed, shingles, span_hashes, split_words
from tallyspark.operators.components import connected_components
from tallyspark.session import read_table

WORDS = 3
NEAR = 90
MORE_PIVOTS = 16  # a region has one pivot in its first round and this many times more in each later one


def size_ranges(near: int = NEAR, longest: int = 1 << 40) -> np.ndarray:
    """Where the ranges of set sizes begin: each is half as long again as its start."""
    at = [1]
    while at[-1] < longest:
        at.append(at[-1] * 3 // 2 + 1)
    return np.array(at)


def _regions(shingle_sets: np.ndarray, first: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
    """Region keys of each set (sorted, distinct hashes; none is empty), and
    the set each key belongs to."""
    ranges = size_ranges(near)
    sizes = np.diff(first)
    own = np.searchsorted(ranges, sizes, "right") - 1
    keys, owners = [], []
    for step in (0, 1):
        at = own + step
        # A set joins the next range if a linked set there can be as small as its start.
        rows = np.flatnonzero(sizes * 100 >= near * ranges[at]) if step else np.arange(len(sizes))
        if not len(rows):
            continue
        differ = (ranges[at[rows] + 1] - 1) * 2 * (100 - near) // (100 + near)
        # Twice the empty classes to expect of the smallest sets here.
        empty = 2 * differ * np.exp(-ranges[at[rows]] * near / (110 * np.maximum(differ, 1)))
        classes = differ + 1 + np.where(differ > 0, np.ceil(empty).astype(np.int64) + 1, 0)
        n = sizes[rows]
        ends = np.cumsum(n)
        values = shingle_sets[np.arange(ends[-1]) + np.repeat(first[rows] - (ends - n), n)]
        begin = np.cumsum(classes) - classes
        dealt = mixed(values ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(33)
        place = np.repeat(begin, n) + (dealt % np.repeat(classes, n).astype(np.uint64)).astype(np.int64)
        content = np.zeros(begin[-1] + classes[-1], np.uint64)
        np.add.at(content, place, mixed(values))
        number = np.arange(len(content)) - np.repeat(begin, classes)
        # With more than d classes in use, one of them is the same in any linked set.
        used = np.bincount(place, minlength=len(content)) > 0
        used |= np.repeat(np.add.reduceat(used, begin, dtype=np.int64) <= differ, classes)
        keys.append(mixed(content ^ mixed((number + (np.repeat(at[rows], classes) << 40)).astype(np.uint64)))[used])
        owners.append(np.repeat(rows, classes)[used])
    return np.concatenate(keys), np.concatenate(owners)


def _distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row's hashes and drop repeats."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(first)))


def _parities(values: np.ndarray, first: np.ndarray, longs: int) -> np.ndarray:
    """For each set 64 bits in each of ``longs`` numbers, the parity of its number
    of shingles in as many classes. Two sets differ in at least as many shingles as bits."""
    bits = np.zeros((len(first) - 1, longs), np.uint64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = values & np.uint64(64 * longs - 1)
    np.bitwise_xor.at(bits, (row, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return bits.view(np.int64)


PARITIES = [f"p{i}" for i in range(8)]
FILTER_BITS = 1 << 24
MORE_PARITIES = 64  # numbers that tell long sets apart, too


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for at, part in chunks(texts):
        values, first = _distinct(*shingles(split_words(part, lower=True), words))
        yield at, values, first, span_hashes(values, first[:-1], first[1:])


def _describe(words: int, near: int, with_regions: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placed: set[int] = set()  # copies within a task need no regions of their own
        for batch in batches:
            for at, values, first, names in _sets(batch["text"], words):
                if not with_regions:
                    part = batch.slice(at, len(names))
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], part["text_hash"], pa.array(np.diff(first)), _signed(names),
                         *(pa.array(p) for p in _parities(values, first, len(PARITIES)).T)],
                        names=["doc_id", "text_hash", "n_shingles", "set_hash", *PARITIES])
                    continue
                sizes = np.diff(first)
                new = np.zeros(len(names), bool)
                new[np.unique(names, return_index=True)[1]] = True
                new &= (sizes > 0) & np.array([x not in placed for x in names.tolist()], bool)
                if new.any():
                    placed.update(names[new].tolist())
                    keys, owners = _regions(values[np.repeat(new, sizes)], np.append(0, np.cumsum(sizes[new])), near)
                    yield pa.RecordBatch.from_arrays([_signed(keys), _signed(names[new][owners])],
                                                     names=["region", "set_hash"])
    return run


def _contents(words: int):
    """The parities of each set in many classes, and its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, first, names in _sets(batch["text"], words):
                bits = _parities(values, first, MORE_PARITIES)
                each = pa.array(np.arange(len(bits) + 1) * MORE_PARITIES, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [_signed(names), pa.ListArray.from_arrays(each, pa.array(bits.ravel())),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), _signed(values))],
                    names=["set_hash", "parities", "shingles"])
    return run


def _components(members: DataFrame, sets: DataFrame, near: int) -> DataFrame | None:
    """The component (set_hash, label) of every set that is linked with another.

    ``members`` has (region, set_hash, n_shingles, p0 to p7), ``sets`` the parities
    and shingles of every set that occurs there. A link between two sets joins their components,
    so each round only deals with components that it found to belong together.
    """
    labels, pivots = None, 1
    while True:
        labelled = (members.join(labels, "set_hash", "left") if labels else members.withColumn("label", F.lit(None))) \
            .withColumn("label", F.coalesce("label", "set_hash")) \
            .withColumn("dice", F.expr(f"pmod(xxhash64(set_hash, {pivots}), 1000000007L)"))
        groups = labelled.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("dice").alias("least"),
                                                F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        members = stored(labelled.join(groups.select("region", "n", "least"), "region").withColumn(
            "pivot", F.expr(f"dice = least OR dice < 1000000007L * {pivots - 1}D / n")))
        if members.isEmpty():
            return labels
        pivot = members.where("pivot").select("region", F.col("set_hash").alias("other"),
                                              F.col("label").alias("other_label"), F.col("n_shingles").alias("m"),
                                              *(F.col(p).alias(f"other_{p}") for p in PARITIES))
        apart = " + ".join(f"bit_count({p} ^ other_{p})" for p in PARITIES)
        # Stored, so that Spark knows their size: while they are few, they go to the sets and no set is shuffled.
        pairs = stored(members.join(pivot, "region")
                       .where(f"label != other_label AND least(n_shingles, m) * 100 >= greatest(n_shingles, m) * {near}")
                       .where(f"({apart}) * {100 + near} <= (n_shingles + m) * {100 - near}")
                       .selectExpr("least(set_hash, other) AS one", "greatest(set_hash, other) AS two", "n_shingles + m AS total",
                                   "least(label, other_label) AS src", "greatest(label, other_label) AS dst").distinct())

        def of(side: str, what: str, name: str) -> DataFrame:
            return sets.select(F.col("set_hash").alias(side), F.col(what).alias(name))

        # Most pairs of long texts fall here, before any shingles are sent.
        apart = "aggregate(zip_with(p, q, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
        likely = stored(pairs.join(of("one", "parities", "p"), "one")
                        .join(pairs.select("one", "two").join(of("two", "parities", "q"), "two"), ["one", "two"])
                        .where(f"{apart} * {100 + near} <= total * {100 - near}").select("one", "two", "src", "dst"))
        common = F.size(F.array_intersect("a", "b"))
        links = stored(likely.join(of("one", "shingles", "a"), "one")
                       .join(likely.select("one", "two").join(of("two", "shingles", "b"), "two"), ["one", "two"]).withColumn("common", common)
                       .where(F.col("common") * (100 + near) >= (F.size("a") + F.size("b")) * near)
                       .select("src", "dst").distinct())
        if not links.isEmpty():
            joined = connected_components(links)
            known = joined.select(F.col("node").alias("set_hash"), F.col("node").alias("label"))
            known = known.unionByName(labels).distinct() if labels else known
            labels = stored(known.join(joined.withColumnRenamed("node", "label"), "label", "left")
                            .select("set_hash", F.coalesce("component", "label").alias("label")))
        members = members.where("NOT pivot").select("region", "set_hash", "n_shingles", *PARITIES)
        pivots *= MORE_PIVOTS


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose hash may be among the wanted ones: nearly all
    others fall here, before any text is shuffled. One bit stands for each hash in
    a table of ``FILTER_BITS``, whatever the size of the corpus."""
    def bit(name: str) -> str:
        return f"pmod({name}, {FILTER_BITS}L)"

    bits = wanted.selectExpr(f"{bit('hash')} AS b").groupBy(F.expr("b DIV 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(b % 64 AS INT))")).alias("bits"))
    return (texts.join(F.broadcast(bits), F.expr(f"{bit('text_hash')} DIV 64 = word"))
            .where(F.expr(f"getbit(bits, CAST({bit('text_hash')} % 64 AS INT)) = 1")).drop("word", "bits"))


def near_duplicates(docs: DataFrame, words: int = WORDS, near: int = NEAR) -> DataFrame:
    """Group documents that are connected by links of at least ``near`` percent.

    Returns one row per document: doc_id, n_shingles (size of its set of
    distinct shingles) and component_id (smallest doc_id it is connected to,
    itself included). A-Z counts as lower case. A text with fewer words than a
    shingle has its whole sequence as one; null texts and texts without words
    have none and are linked with nothing. Rows repeated as a whole are copies
    like any others. Sets are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    rows = stored(texts.mapInArrow(_describe(words, near, False),
                                   ", ".join(f"{x} long" for x in ("doc_id", "text_hash", "n_shingles", "set_hash", *PARITIES))))
    # Dealt out by region once, for both the search for shared regions and the join with them.
    placed = texts.select("text").mapInArrow(_describe(words, near, True), "region long, set_hash long").repartition("region")
    shared = placed.groupBy("region").agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("high")) \
        .where("low < high").select("region")
    members = stored(placed.join(shared, "region").distinct())
    named = (rows.join(members.select("set_hash").distinct(), "set_hash", "left_semi")
             .groupBy("set_hash").agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", *PARITIES)).alias("one"))
             .select("set_hash", "one.*"))
    named = stored(named)
    wanted = named.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    # Not a semi join: the optimizer would move that one before the filter.
    sets = stored(_likely(texts, wanted).join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
                  .select("text").mapInArrow(_contents(words), "set_hash long, parities array<long>, shingles array<long>"))
    labels = _components(members.join(named.drop("doc_id", "text_hash"), "set_hash"), sets, near)
    groups = rows.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("component_id"))
    if labels is not None:
        groups = groups.join(labels, "set_hash", "left").withColumn("component", F.coalesce("label", "set_hash"))
        least = groups.groupBy("component").agg(F.min("component_id").alias("component_id"))
        groups = groups.select("set_hash", "component").join(least, "component").select("set_hash", "component_id")
    return (rows.join(groups, "set_hash", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def keep_first(docs: DataFrame, words: int = WORDS, near: int = NEAR) -> DataFrame:
    """The rows of ``docs`` without near copies of documents with a smaller
    doc_id. Documents without words stay; rows with equal doc_ids stay or go together."""
    groups = near_duplicates(docs, words, near)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("id")).distinct()
    return docs.join(first, docs.doc_id.cast("long").eqNullSafe(first.id), "left_semi")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents over all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
