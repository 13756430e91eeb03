"""Removal of byte strings of a fixed length that occur more than once.

Every window of ``WINDOW`` bytes is compared with all others through a suffix
order of the texts, built column by column. Three steps keep its input small:

1. Consecutive windows mostly share their anchor, the run of ``SEED`` bytes with
   the smallest hash, and travel as one run. A window's copies have the same
   anchor at the same distance, so an anchor seen once settles its windows.
2. Where all runs of an anchor are equal, all their windows are repeated.
3. Of the other anchors' runs one of each content is cut out of its text. Lined up
   at their anchors, these strings need to be compared only from the same
   column on.

The strings of a batch then gain one symbol each per round, from the last column
to the first. Sorting the symbols in the order of the round before sorts all
suffixes that begin here: the symbols in that order are this column's section of
the collection's Burrows-Wheeler transform. The common prefixes of neighbours
are carried along, and a prefix as long as a window marks a repeated window. A
round reads one column after the other and keeps nothing but the last order.

Anchors with a crowd of different runs are counted window by window instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.words import bytes_of, chunks, mixed, span_hashes
from tallyspark.session import read_table

WINDOW = 200
SEED = 48
CROWD = 4000  # different runs of one anchor; more are counted window by window
BATCH = 16_000  # strings that are sorted together

_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
KEY = ["doc_id", "text_hash"]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _record(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], names=[*columns])


def _runs(window: int, seed: int):
    """For each text its runs of windows with one anchor: ``start``, number of
    windows ``n``, distance ``at`` of the anchor, and hashes of the anchor and of
    all bytes. Equal runs in a row, as in a line of dashes, are one with their
    number in ``times``."""
    seed = min(seed, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in chunks(batch["text"]):
                data, first = bytes_of(part)
                if len(data) < window:
                    continue
                letters = _LETTER[data]
                begin = np.arange(len(data) - seed + 1)
                low = mixed(span_hashes(letters, begin, begin + seed))
                span, wanted = 1, window - seed + 1
                while span < wanted:  # the leftmost minimum over all seeds of a window, by doubling
                    step = min(span, wanted - span)
                    left = low[:-step] <= low[step:]
                    low = np.where(left, low[:-step], low[step:])
                    begin = np.where(left, begin[:-step], begin[step:])
                    span += step
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                inside = owner[: len(low)] == owner[window - 1:]
                new = np.ones(len(low), bool)
                new[1:] = (begin[1:] != begin[:-1]) | ~inside[:-1]
                start = np.flatnonzero(new & inside)
                edges = np.flatnonzero(np.append(new | ~inside, True))
                n = edges[np.searchsorted(edges, start, "right")] - start
                content = span_hashes(letters, start, start + n + window - 1)
                again = np.zeros(len(start), bool)
                again[1:] = (content[1:] == content[:-1]) & (start[1:] == (start + n)[:-1])
                kept = np.flatnonzero(~again)
                if not len(kept):
                    continue
                start, text = start[kept], owner[start[kept]]
                rows = pa.array(row + text)
                yield _record(doc_id=batch["doc_id"].take(rows), text_hash=batch["text_hash"].take(rows),
                              start=(start - first[text]).astype(np.int32), n=np.add.reduceat(n, kept).astype(np.int32),
                              at=(begin[start] - start).astype(np.int32), times=np.diff(np.append(kept, len(again))),
                              anchor=_signed(low[start]), content=_signed(content[kept]))

    return run


def _strings(window: int):
    """Cut the wanted runs (``spans``) out of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in chunks(batch["text"]):
                data, first = bytes_of(part)
                data = data.tobytes()
                spans = batch["spans"].slice(row, len(part))
                flat = spans.flatten()
                text = np.repeat(np.arange(len(part)), np.asarray(spans.value_lengths()))
                start = first[text] + np.asarray(flat.field("start"))
                end = start + np.asarray(flat.field("n")) + window - 1
                rows = pa.array(row + text)
                yield _record(doc_id=batch["doc_id"].take(rows), text_hash=batch["text_hash"].take(rows),
                              **{x: flat.field(x) for x in ("start", "at", "copies", "anchor", "crowded")},
                              string=pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()))

    return run


def repeated_windows(strings: list[bytes], at: np.ndarray, window: int) -> np.ndarray:
    """Which windows of aligned strings occur in another one, in the same
    column. ``at`` is where each string meets the common column. Returns a
    boolean for each string and column; its own columns count from the first one
    of the string that reaches furthest to the left."""
    size = np.array([len(x) for x in strings])
    begin = at.max() - at
    end = begin + size
    width = int(end.max())
    column = np.zeros((width, len(strings)), np.uint8)
    text = np.repeat(np.arange(len(strings)), size)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - begin, size)
    column[place, text] = np.frombuffer(b"".join(strings), np.uint8)
    found = np.zeros((width, len(strings)), bool)
    order = np.zeros(0, np.int64)  # strings by what follows from the current column on
    common = np.zeros(0, np.uint16)  # bytes each shares with the one before it
    for k in range(width - 1, -1, -1):
        stay = begin[order] <= k
        if not stay.all():
            # A string that has left hands its limit on to the next.
            kept = np.flatnonzero(stay)
            if len(kept):
                common = np.minimum.reduceat(common[: kept[-1] + 1], np.append(0, kept[:-1] + 1))
            order, common = order[kept], common[: len(kept)]
        fresh = np.flatnonzero(end == k + 1)
        order = np.concatenate([fresh, order])
        common = np.concatenate([np.zeros(len(fresh), np.uint16), common])
        if not len(order):
            continue
        common[0] = 0
        if len(fresh) < len(order):
            common[len(fresh)] = 0
        symbol = column[k, order]
        to = np.argsort(symbol, kind="stable")
        common = _common_after(common, symbol[to], to)
        order = order[to]
        long = np.append(common >= window, False)
        found[k, order[long[:-1] | long[1:]]] = True
    return found


def _common_after(common: np.ndarray, symbol: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Common prefixes after every suffix got one more symbol in front: one more
    than the least of all between two that were neighbours by symbol."""
    out = np.zeros(len(to), np.uint16)
    same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
    low, high = to[same - 1] + 1, to[same] + 1
    level = np.frexp(high - low)[1] - 1  # the largest power of two within the distance
    least = common
    for i in range(int(level.max(initial=-1)) + 1):
        here = level == i
        out[same[here]] = np.minimum(least[low[here]], least[high[here] - (1 << i)]) + 1
        least = np.minimum(least[: -(1 << i)], least[1 << i:])
    return out


def _sorted_columns(window: int, batch_size: int):
    """Compare the strings of each anchor; return the repeated windows."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        at = np.asarray(table["at"])
        found = repeated_windows(table["string"].to_pylist(), at, window)
        place, text = np.nonzero(found)
        start = np.asarray(table["start"])[text] + place - (at.max() - at)[text]
        alone = np.asarray(table["copies"])[text] == 1  # copies are known to repeat
        rows = pa.array(text[alone])
        return _record(doc_id=table["doc_id"].combine_chunks().take(rows), text_hash=table["text_hash"].combine_chunks().take(rows),
                       start=start[alone].astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for i in range(0, len(batch), batch_size):
                part = batch.slice(i, batch_size)
                anchor = np.asarray(part["anchor"])
                if sum(map(len, waiting)) >= batch_size:
                    # Up to where the next anchor begins.
                    cut = int(np.searchsorted(anchor, np.asarray(waiting[-1]["anchor"])[-1], "right"))
                    if cut < len(part):
                        yield spans(pa.Table.from_batches([*waiting, part.slice(0, cut)]))
                        waiting, part = [], part.slice(cut)
                if len(part):
                    waiting.append(part)
        if waiting:
            yield spans(pa.Table.from_batches(waiting))

    return run


def _single_windows(window: int):
    """All windows of each string, named by two hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in chunks(batch["string"].cast(pa.large_binary()).view(pa.large_string())):
                data, first = bytes_of(part)
                letters = _LETTER[data]
                n = np.diff(first) - window + 1
                text = np.repeat(np.arange(len(part)), n)
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = first[text] + place
                rows = pa.array(row + text)
                yield _record(doc_id=batch["doc_id"].take(rows), text_hash=batch["text_hash"].take(rows),
                              start=(np.asarray(batch["start"])[row + text] + place).astype(np.int32), copies=batch["copies"].take(rows),
                              one=_signed(span_hashes(letters, start, start + window)),
                              two=_signed(span_hashes(mixed(letters), start, start + window)))

    return run


def repeated_spans(texts: DataFrame, window: int = WINDOW, seed: int = SEED, crowd: int = CROWD, batch_size: int = BATCH) -> DataFrame:
    """Runs of windows whose bytes also start elsewhere: (doc_id, text_hash,
    spans), each span with its first byte and its number of windows."""
    runs = texts.select(*KEY, "text").mapInArrow(
        _runs(window, seed), "doc_id long, text_hash long, start int, n int, at int, times long, anchor long, content long")
    shared = stored(runs.groupBy("anchor").agg(F.sum("times").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
                    .where("times > 1").selectExpr("anchor", "low = high AS equal"))
    shared_runs = stored(runs.join(shared, "anchor"))
    unlike = shared_runs.where("NOT equal")
    contents = stored(unlike.groupBy("anchor", "content").agg(
        F.sum("times").alias("copies"), F.min(F.struct(*KEY, "start", "n", "at", "times")).alias("run")))
    again = contents.where("copies > 1").select("anchor", "content")
    crowds = contents.groupBy("anchor").agg((F.count(F.lit(1)) > crowd).alias("crowded"))
    # A merged run stands for its first one: the others have the same bytes.
    wanted = contents.join(crowds, "anchor").select(
        F.col("run.doc_id").alias("id"), F.col("run.text_hash").alias("hash"),
        F.struct("run.start", (F.col("run.n") / F.col("run.times")).cast("int").alias("n"), "run.at", "copies", "anchor", "crowded").alias("span"))
    packed = wanted.groupBy("id", "hash").agg(F.collect_list("span").alias("spans"))
    strings = stored(texts.join(packed, texts.doc_id.eqNullSafe(packed.id) & (texts.text_hash == packed.hash)).select(*KEY, "text", "spans")
                     .mapInArrow(_strings(window), "doc_id long, text_hash long, start int, at int, copies long, anchor long, "
                                                   "crowded boolean, string binary"))
    found = (strings.where("NOT crowded").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_sorted_columns(window, batch_size), "doc_id long, text_hash long, start int"))
    windows = strings.where("crowded").mapInArrow(
        _single_windows(window), "doc_id long, text_hash long, start int, copies long, one long, two long")
    often = windows.groupBy("one", "two").agg(F.sum("copies").alias("times")).where("times > 1").drop("times")
    crowded = windows.where("copies = 1").join(often, ["one", "two"]).select(*KEY, "start")
    span = F.struct("start", "n").alias("span")
    return (shared_runs.where("equal").select(*KEY, span)
            .unionByName(unlike.join(again, ["anchor", "content"]).select(*KEY, span))
            .unionByName(found.unionByName(crowded).withColumn("n", F.lit(1)).select(*KEY, span))
            .groupBy(*KEY).agg(F.collect_set("span").alias("spans")))


def _without_spans(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in chunks(batch["text"]):
                data, first = bytes_of(part)
                change = np.zeros(len(data) + 1, np.int64)
                spans = batch["spans"].slice(row, len(part))
                flat = spans.flatten()
                if len(flat):
                    text = np.repeat(np.arange(len(part)), np.asarray(spans.value_lengths().fill_null(0)))
                    start = first[text] + np.asarray(flat.field("start"), np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + np.asarray(flat.field("n"), np.int64) + window - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                removed = np.concatenate([[0], np.cumsum(gone)])
                # A removed run begins after a kept byte or at the start of its text.
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                own = first[:-1][np.diff(first) > 0]
                begins[own] = gone[own]
                spans_before = np.concatenate([[0], np.cumsum(begins)])
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [
                    None, pa.py_buffer((first - removed[first]).astype(np.int64)), pa.py_buffer(data[~gone])])
                yield _record(doc_id=batch["doc_id"].slice(row, len(part)), kept=kept.cast(pa.binary()), n_bytes=np.diff(first),
                              n_removed=np.diff(removed[first]), n_spans=np.diff(spans_before[first]))

    return run


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, seed: int = SEED, crowd: int = CROWD, batch_size: int = BATCH) -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes that also
    starts anywhere else, in the same document or another.

    Texts are taken as UTF-8. Returns doc_id, kept (the bytes that stay, which may
    begin or end within a character), n_bytes, n_removed and n_spans (removed runs
    of bytes). Strings are judged on the input, not on what is left, and never
    reach across documents. A null text is empty; a text shorter than a window
    stays as it is. A row that occurs twice repeats all its windows, so both copies
    lose them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(texts, window, seed, crowd, batch_size).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans")
    return (texts.join(spans, texts.doc_id.eqNullSafe(spans.id) & (texts.text_hash == spans.hash), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_without_spans(window), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat, and a digest of what is left."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
