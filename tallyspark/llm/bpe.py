"""Byte-pair encoding and decoding through a table of distinct words.

Texts are cut at white space, which the tokenizer's own splitting never
crosses. A batch of documents becomes a table of its distinct words and the
position of every word in it. The tokenizer encodes each distinct word once, and
the ids join back to the texts by position. Decoding joins ids with the table
of pieces. A batch is complete in itself, so no word is ever shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tallyspark.llm.words import chunks, distinct_words
from tallyspark.session import read_table

VOCABULARY = "word_bpe_49k.json"
TABLE_BYTES = 2 << 20  # text that shares one table of distinct words


def vocabulary(path: str | None = None) -> str:
    """The tokenizer's definition, read here and sent to the tasks; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


@cache
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _pieces(definition: str) -> pa.Array:
    tokenizer = _tokenizer(definition)
    names = {i: piece for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def _encode(texts: pa.Array, definition: str) -> Iterator[pa.Array]:
    for _, part in chunks(texts, TABLE_BYTES):
        table, position, first = distinct_words(part)
        ids: list[int] = []
        size = np.zeros(len(table), np.int64)
        for at in range(0, len(table), 10_000):
            found = _tokenizer(definition).encode_batch_fast(table.slice(at, 10_000).to_pylist(), add_special_tokens=False)
            for i, word in enumerate(found, at):
                own = word.ids
                size[i] = len(own)
                ids += own
        begin = np.cumsum(size) - size
        n = size[position]
        ends = np.concatenate([[0], np.cumsum(n)])
        spot = np.arange(ends[-1]) + np.repeat(begin[position] - ends[:-1], n)
        yield pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(np.array(ids, np.int32)[spot]))


def _decode(ids: pa.Array, definition: str) -> pa.Array:
    parts = []
    for at in range(0, len(ids), 100):
        part = ids.slice(at, 100)
        ends = np.concatenate([[0], np.cumsum(np.asarray(part.value_lengths().fill_null(0)))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _pieces(definition).take(part.flatten()))
        parts.append(pc.binary_join(lists, " "))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _with_columns(df: DataFrame, new: dict, source: str, make) -> DataFrame:
    """Add columns that ``make`` computes from Arrow arrays of ``source``, some
    rows at a time."""
    kept = [f for f in df.schema.fields if f.name not in new]
    names = [*(f.name for f in kept), *new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values in make(batch[source]):
                part = batch.slice(at, len(values[0]))
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), *values], names=names)
                at += len(part)

    return df.mapInArrow(run, StructType([*kept, *(StructField(name, kind) for name, kind in new.items())]))


IDS, DECODED = {"token_ids": ArrayType(IntegerType())}, {"decoded": StringType()}


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Add ``token_ids``: the ids of each whole text without special tokens
    around it. A null or empty text has none. An existing column of that name
    is replaced."""
    return _with_columns(docs, IDS, "text", lambda x: ([ids] for ids in _encode(x, definition)))


def decode(tokens: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``: the pieces that ``token_ids`` stand for, joined by a
    space as the tokenizer writes them. Null ids give an empty text."""
    return _with_columns(tokens, DECODED, "token_ids", lambda x: [[_decode(x, definition)]])


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """``encode``, then ``decode``, in one pass over the texts."""
    return _with_columns(docs, IDS | DECODED, "text", lambda x: ([ids, _decode(ids, definition)] for ids in _encode(x, definition)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    they decode to."""
    definition = vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, definition).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
