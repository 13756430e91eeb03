"""Removal of long word sequences that occur more than once in a corpus.

Windows of ``WINDOW`` words are counted exactly. Consecutive windows mostly
share their minimiser (the run of ``SEED`` words with the smallest hash), so
they are handled together as one packed run:

1. One pass over the texts names, for each packed run, its minimiser and its
   content. A minimiser that occurs once cannot belong to a repeated window.
2. Where all runs of a minimiser are equal, all their windows are repeated.
3. So it is with equal runs of any other minimiser. One run of each content,
   mostly the edges of repeated passages, is unpacked into windows, which Spark
   sorts and counts by their content.

Counts are combined before each shuffle, so a passage that a third of all
documents share does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.words import chunks, mixed, span_hashes, split_words
from tallyspark.session import read_table

WINDOW = 35
SEED = 8


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _packed_runs(window: int, seed: int):
    """For each text its runs of windows with one minimiser: where they start,
    how many windows they pack, the minimiser and a hash of all their words."""
    seed = min(seed, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(batch["text"]):
                words = split_words(part)
                n = len(words.hash)
                if n < window:
                    continue
                begin = np.arange(n - seed + 1)
                low = mixed(span_hashes(words.hash, begin, begin + seed))
                span, wanted = 1, window - seed + 1
                while span < wanted:  # the leftmost minimum over all seeds of a window, by doubling
                    step = min(span, wanted - span)
                    left = low[:-step] <= low[step:]
                    low = np.where(left, low[:-step], low[step:])
                    begin = np.where(left, begin[:-step], begin[step:])
                    span += step
                row = np.repeat(np.arange(len(part)), np.diff(words.first))
                inside = row[: len(low)] == row[window - 1:]
                new = np.ones(len(low), bool)
                # By position, not by hash: two windows of one run are then never equal.
                new[1:] = (begin[1:] != begin[:-1]) | (row[1: len(low)] != row[: len(low) - 1])
                start = np.flatnonzero(new & inside)
                # A run ends where the next begins or where windows would leave the text.
                edges = np.flatnonzero(np.append(new | ~inside, True))
                end = edges[np.searchsorted(edges, start, "right")]
                owner = row[start]
                rows = pa.array(at + owner)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_hash"].take(rows),
                     pa.array((start - words.first[owner]).astype(np.int32)), pa.array((end - start).astype(np.int32)),
                     _signed(low[start]), _signed(span_hashes(words.hash, start, end + window - 1))],
                    names=["doc_id", "text_hash", "start", "n", "minimiser", "content"])
    return run


def _windows(window: int):
    """Unpack runs (``spans``: start and number of windows) into single windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(batch["text"]):
                words = split_words(part)
                spans = batch["spans"].slice(at, len(part))
                flat = spans.flatten()
                row = np.repeat(np.arange(len(part)), np.asarray(_lengths(spans)))
                n = np.asarray(flat.field("n"), np.int64)
                start = np.asarray(flat.field("start"), np.int64) + words.first[row]
                start = np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())
                row = np.repeat(row, n)
                rows = pa.array(at + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_hash"].take(rows),
                     pa.array((start - words.first[row]).astype(np.int32)), pa.array(np.repeat(flat.field("copies"), n)),
                     _signed(span_hashes(words.hash, start, start + window)),
                     _signed(span_hashes(mixed(words.hash), start, start + window))],
                    names=["doc_id", "text_hash", "start", "copies", "one", "two"])
    return run


def _without_spans(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for at, part in chunks(batch["text"]):
                words = split_words(part)
                change = np.zeros(len(words.hash) + 1, np.int64)
                spans = batch["spans"].slice(at, len(part))
                flat = spans.flatten()
                if len(flat):
                    row = np.repeat(np.arange(len(part)), np.asarray(_lengths(spans)))
                    start = words.first[row] + np.asarray(flat.field("start"), np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + np.asarray(flat.field("n"), np.int64) + window - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                data = words.data.tobytes()
                for a, b in zip(words.first[:-1], words.first[1:]):
                    counts.append(b - a)
                    removed.append(int(gone[a:b].sum()))
                    keep = a + np.flatnonzero(~gone[a:b])
                    kept.append(b" ".join([data[x:y] for x, y in zip(words.start[keep].tolist(),
                                                                     words.end[keep].tolist())]).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in batch.schema.names if x not in ("text", "spans", "text_hash")),
                 pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=[*(x for x in batch.schema.names if x not in ("text", "spans", "text_hash")),
                       "text", "n_words", "n_removed"])
    return run


def _lengths(lists: pa.Array) -> pa.Array:
    """Lengths of lists, 0 for a null."""
    return lists.value_lengths().fill_null(0)


def repeated_spans(texts: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Runs of windows whose words also start elsewhere: (doc_id, text_hash,
    spans), each span with its first word and its number of windows."""
    runs = texts.select("doc_id", "text_hash", "text").mapInArrow(
        _packed_runs(window, seed), "doc_id long, text_hash long, start int, n int, minimiser long, content long")
    shared = (runs.groupBy("minimiser").agg(F.count(F.lit(1)).alias("runs"), F.min("content").alias("low"),
                                            F.max("content").alias("high"))
              .where("runs > 1").selectExpr("minimiser", "low = high AS equal"))
    shared_runs = stored(runs.join(shared, "minimiser"))
    key = ["doc_id", "text_hash"]
    span = F.struct("start", "n").alias("span")
    # Of equal runs one is unpacked, with the number of its copies.
    unlike = shared_runs.where("NOT equal")
    contents = unlike.groupBy("minimiser", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*key, "start", "n")).alias("run"))
    again = contents.where("copies > 1").select("minimiser", "content")
    packed = (contents.select("run.*", "copies").groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
              .agg(F.collect_list(F.struct("start", "n", "copies")).alias("spans")))
    windows = (texts.join(packed, texts.doc_id.eqNullSafe(packed.id) & (texts.text_hash == packed.hash))
               .select(*key, "text", "spans")
               .mapInArrow(_windows(window), "doc_id long, text_hash long, start int, copies long, one long, two long"))
    often = windows.groupBy("one", "two").agg(F.sum("copies").alias("times")).where("times > 1").drop("times")
    single = (windows.where("copies = 1").join(often, ["one", "two"])
              .select(*key, F.struct("start", F.lit(1).alias("n")).alias("span")))
    return (shared_runs.where("equal").select(*key, span)
            .unionByName(unlike.join(again, ["minimiser", "content"]).select(*key, span)).unionByName(single)
            .groupBy(*key).agg(F.collect_set("span").alias("spans")))


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words whose words
    also start anywhere else, in the same document or another.

    Returns doc_id, text (the words that stay, joined by one space), n_words
    and n_removed. Windows are judged on the input, not on what is left. A null
    text has no words; a text shorter than a window stays as it is. A row that
    occurs twice repeats all its windows, so both copies lose them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(texts, window, seed).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"),
                                                       "spans")
    return (texts.join(spans, texts.doc_id.eqNullSafe(spans.id) & (texts.text_hash == spans.hash), "left")
            .select("doc_id", "text", "text_hash", "spans")
            .mapInArrow(_without_spans(window), "doc_id long, text string, n_words long, n_removed long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat, and a digest of what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
