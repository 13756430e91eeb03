"""Alignment of two tokenizers over the same texts.

Both sides cut a text into tokens that cover it without gaps, so the start of a
token lies in exactly one token of the other side. ``merge_asof`` finds it for
all tokens of a batch, keyed by document; both directions together give every
pair of tokens that overlap. Where two of them end together, a group closes:
the tokens since the last such place on either side say the same bytes.

The tokens that close a group are linked. How often two ids are linked in the
whole corpus tells which id of the other vocabulary stands for a token best.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.words import bytes_of, chunks
from tallyspark.session import read_table

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 1 << 20

_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, groups string, "
            "links array<struct<a: int, b: int, n: int>>")


def vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """The byte-level ranks and the piece model, read here and sent to the
    tasks; by default from the folder that TOKENIZER_DIR names."""
    out = []
    for name in (BYTE_VOCABULARY, PIECE_VOCABULARY):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            out.append(f.read())
    return out[0], out[1]


def _table(pieces: list[bytes]) -> pa.Array:
    return pa.array(pieces, pa.large_binary())


@cache
def _byte_side(definition: bytes):
    """Encoder and token bytes of the byte-level vocabulary."""
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, definition.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_ordinary(" " + x) for x in texts], _table(sorted(ranks, key=ranks.get))


@cache
def _piece_side(definition: bytes):
    """Encoder and token bytes of the piece vocabulary; it puts a space before
    each text by itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    pieces = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return lambda texts: model.encode(texts, num_threads=1), _table(pieces)


def _tokens(ids: list[list[int]], pieces: pa.Array, wanted: np.ndarray, at: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """All tokens of a batch with document, start and end, and which documents'
    tokens join to the wanted bytes."""
    doc = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    flat = np.concatenate([*map(np.array, ids), []]).astype(np.int64)
    joined, ends = bytes_of_binary(pieces.take(pa.array(flat)))
    size = np.bincount(doc, np.diff(ends), len(ids)).astype(np.int64)
    same = size == np.diff(at)
    first = np.cumsum(size) - size
    for i in np.flatnonzero(same):
        same[i] = np.array_equal(joined[first[i]: first[i] + size[i]], wanted[at[i]: at[i + 1]])
    # Positions count over the batch, so they ascend; texts without tokens get none.
    shift = (at[:-1] - first)[doc]
    tokens = pd.DataFrame({"doc": doc, "id": flat, "start": ends[:-1] + shift, "end": ends[1:] + shift})
    return tokens, same


def bytes_of_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of binary values in a row, and where each begins."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64)[values.offset: values.offset + len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[at[0]: at[-1]], at - at[0]


def _overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Every pair of overlapping tokens (row numbers ``a`` and ``b``)."""
    def covering(x: pd.DataFrame, y: pd.DataFrame, own: str, other: str) -> pd.DataFrame:
        left = pd.DataFrame({"doc": x.doc, "start": x.start, own: np.arange(len(x))})
        right = pd.DataFrame({"doc": y.doc, "start": y.start, other: np.arange(len(y))})
        return pd.merge_asof(left, right, on="start", by="doc")[["a", "b"]]

    both = pd.concat([covering(a, b, "a", "b"), covering(b, a, "b", "a")])
    return both.drop_duplicates()


@cache
def _labels(a: int, b: int) -> pa.Array:
    """Texts of all ids with what may follow: ``,`` or ``|`` on side A; ``,``,
    ``;`` or nothing on side B."""
    return pa.array([f"{i}{x}" for i in range(a) for x in ",|"] + [f"{i}{x}" for i in range(b) for x in (",", ";", "")],
                    pa.large_string())


def _group_texts(a: pd.DataFrame, b: pd.DataFrame, closes_a: np.ndarray, closes_b: np.ndarray, docs: int, labels: pa.Array,
                 a_size: int) -> pa.Array:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
    group_a, group_b = (np.cumsum(x) - x for x in (closes_a, closes_b))
    count_a, count_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))
    last = np.append(b.doc.to_numpy()[1:] != b.doc.to_numpy()[:-1], True) if len(b) else np.zeros(0, bool)
    label = np.empty(len(a) + len(b), np.int64)
    before = np.concatenate([[0], count_b])
    label[np.arange(len(a)) + before[group_a]] = 2 * a.id + closes_a
    label[np.arange(len(b)) + count_a[group_b]] = 2 * a_size + 3 * b.id + closes_b + (closes_b & last)
    data, at = bytes_of_binary(labels.take(pa.array(label)).cast(pa.large_binary()))
    ends = np.cumsum(np.bincount(a.doc, minlength=docs) + np.bincount(b.doc, minlength=docs))
    offsets = at[np.concatenate([[0], ends])]
    return pa.LargeStringArray.from_buffers(docs, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _aligned(byte_definition: bytes, piece_definition: bytes):
    def part(texts: pa.Array) -> list[pa.Array]:
        (encode_a, pieces_a), (encode_b, pieces_b) = _byte_side(byte_definition), _piece_side(piece_definition)
        texts = [x or "" for x in texts.to_pylist()]
        wanted, at = bytes_of(pa.array([" " + x if x else "" for x in texts], pa.large_string()))
        a, same_a = _tokens([x if t else [] for x, t in zip(encode_a(texts), texts)], pieces_a, wanted, at)
        b, same_b = _tokens([x if t else [] for x, t in zip(encode_b(texts), texts)], pieces_b, wanted, at)
        same = same_a & same_b
        a, b = (x[same[x.doc]].reset_index(drop=True) for x in (a, b))
        pairs = _overlaps(a, b)
        i, j = pairs.a.to_numpy(), pairs.b.to_numpy()
        together = a.end.to_numpy()[i] == b.end.to_numpy()[j]
        i, j = i[together], j[together]
        closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closes_a[i], closes_b[j] = True, True
        groups = _group_texts(a, b, closes_a, closes_b, len(texts), _labels(len(pieces_a), len(pieces_b)), len(pieces_a))
        # Equal links of a document travel as one, with their number.
        doc, ids_a, ids_b = (x.to_numpy() for x in (a.doc[i], a.id[i], b.id[j]))
        key, n = np.unique((doc * len(pieces_a) + ids_a) * len(pieces_b) + ids_b, return_counts=True)
        key, ids_b = np.divmod(key, len(pieces_b))
        key, ids_a = np.divmod(key, len(pieces_a))
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (ids_a, ids_b, n)], names=["a", "b", "n"])
        first = np.searchsorted(key, np.arange(len(texts) + 1)).astype(np.int32)
        count = [np.bincount(x, minlength=len(texts)) for x in (a.doc, b.doc, doc)]
        return [*(pa.array(x.astype(np.int64)) for x in count), groups, pa.ListArray.from_arrays(pa.array(first), links)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch["text"], CHUNK_BYTES):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), *part(texts)],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return run


def align(docs: DataFrame, byte_definition: bytes, piece_definition: bytes) -> DataFrame:
    """Align the tokens of both vocabularies over each whole text.

    Returns doc_id, n_a and n_b (tokens of either side), n_groups, groups (ids as
    ``a1,a2|b1;a3|b2,b3``) and links (id pairs that close a group, with their
    number in the document). Both sides read the text with one space before it.
    A text that is null or empty, or that a side can't give back byte by byte, has
    no tokens. Names of special tokens are plain text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_aligned(byte_definition, piece_definition), _ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often two ids are linked in all documents: a, b, times and best
    (whether no other a has more links with this b; ties are all best).

    Of two tokens that end together one ends with the other's bytes, so there are
    at most as many pairs as bytes in both vocabularies, however large the corpus.
    """
    times = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.sum("link.n").alias("times"))
    return times.withColumn("best", F.col("times") == F.max("times").over(Window.partitionBy("b")))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add n_links, n_best (links that are the best of their b) and count_sum
    (corpus-wide counts, summed over the links) to ``aligned``, without links."""
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = F.broadcast(link_counts(rows))  # bounded by the vocabularies
    weights = (rows.select("_row", F.explode("links").alias("_link")).select("_row", "_link.*").join(counts, ["a", "b"])
               .groupBy("_row").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("n") * F.col("times")).alias("count_sum")))
    return rows.drop("links").join(weights, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public tokenizers cut every document, and how usual its links are."""
    aligned = align(read_table(spark, data_dir, "documents"), *vocabularies())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
