"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every
passage is described by the shape of its text, a small network encodes it,
gated attention weighs the passages, and the weighted sum is scored. Training
uses a bounded number of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.words import chunks, split_words
from tallyspark.session import read_table

PASSAGE = 64  # words
MAX_TRAINING_DOCUMENTS = 6_000
ACCEPT = 0.3
CODES, GATES = 16, 8

# Kinds of bytes whose share in a passage is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".", b",", b"!", b"?", b"|",
         b"*#$%&", b"<>{}[]()=;/\\_+~^`", b":-'\"@", bytes(range(128, 256))]


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's begin. A text without
    words has one passage of zeros."""
    words = split_words(texts, lower=False)
    counts = np.diff(words.first)
    n = np.maximum(1, -(-counts // PASSAGE))
    first = np.concatenate([[0], np.cumsum(n)])
    features = np.zeros((first[-1], len(KINDS) + 6), np.float32)
    full = np.flatnonzero(np.repeat(counts, n))
    if not len(full):
        return features, first
    number = np.arange(first[-1]) - np.repeat(first[:-1], n)
    begin = (np.repeat(words.first[:-1], n) + number * PASSAGE)[full]
    end = np.minimum(begin + PASSAGE, np.repeat(words.first[1:], n)[full])
    a, b = words.start[begin], words.end[end - 1]
    size, held = (b - a).astype(np.float32), (end - begin).astype(np.float32)
    for i, kind in enumerate(KINDS):
        known = np.zeros(256, np.int32)
        known[list(kind)] = 1
        total = np.concatenate([[0], np.cumsum(known[words.data], dtype=np.int64)])
        features[full, i] = (total[b] - total[a]) / size
    length = (words.end - words.start).astype(np.float64)
    mean = np.add.reduceat(length, begin) / held
    spread = np.sqrt(np.maximum(0, np.add.reduceat(length ** 2, begin) / held - mean ** 2))
    row = np.repeat(np.arange(len(begin)), end - begin)
    order = np.lexsort((words.hash, row))
    same = (words.hash[order][1:] == words.hash[order][:-1]) & (row[1:] == row[:-1])
    repeats = np.bincount(row[1:][same], minlength=len(begin)) / held
    k = len(KINDS)
    features[full, k:] = np.stack([mean / 10, spread / 10, repeats, held / PASSAGE, np.log1p(np.repeat(counts, n)[full]) / 10,
                                   np.ones(len(begin))], axis=1)
    return features, first


class Model(NamedTuple):
    """Weights: passage encoder, attention with its gate, and document score."""

    shift: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    score: np.ndarray


def _forward(m: Model, features: np.ndarray, first: np.ndarray) -> tuple:
    x = np.hstack([(features - m.shift) * m.scale, np.ones((len(features), 1), np.float32)])
    h = np.tanh(x @ m.encode)
    t, g = np.tanh(h @ m.attend), 1 / (1 + np.exp(-(h @ m.gate)))
    e = (t * g) @ m.weigh
    n = np.diff(first)
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, first[:-1]), n))
    share = e / np.repeat(np.add.reduceat(e, first[:-1]), n)
    bag = np.add.reduceat(share[:, None] * h, first[:-1], axis=0)
    p = 1 / (1 + np.exp(-(bag @ m.score[:-1] + m.score[-1])))
    return x, h, t, g, share, bag, p


def _gradients(m: Model, features: np.ndarray, first: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    x, h, t, g, share, bag, p = _forward(m, features, first)
    n = np.diff(first)
    d = (p - label) / len(label)
    by_bag = d[:, None] * m.score[:-1]
    spread = np.repeat(by_bag, n, axis=0)
    d_e = share * ((h - np.repeat(bag, n, axis=0)) * spread).sum(axis=1)
    d_t, d_g = d_e[:, None] * m.weigh * g * (1 - t ** 2), d_e[:, None] * m.weigh * t * g * (1 - g)
    d_h = share[:, None] * spread + d_t @ m.attend.T + d_g @ m.gate.T
    return [x.T @ (d_h * (1 - h ** 2)), h.T @ d_t, h.T @ d_g, (t * g).T @ d_e, np.append(bag.T @ d, d.sum())]


def fit(features: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 400, rate: float = 0.02) -> Model:
    """Train on bags of passages with one label each (full batches, Adam)."""
    random = np.random.default_rng(7)
    size = features.shape[1]
    start = [random.normal(0, 1 / np.sqrt(a), (a, b)) for a, b in ((size + 1, CODES), (CODES, GATES), (CODES, GATES))]
    weights = [*start, random.normal(0, 0.3, GATES), np.zeros(CODES + 1)]
    shift, scale = features.mean(axis=0), 1 / (features.std(axis=0) + 0.02)
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for i, d in enumerate(_gradients(Model(shift, scale, *weights), features, first, label)):
            d = d + 1e-4 * weights[i]
            mean[i] = 0.9 * mean[i] + 0.1 * d
            square[i] = 0.99 * square[i] + 0.01 * d * d
            weights[i] = weights[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    return Model(shift, scale, *weights)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in chunks(batch["text"]):
            features, first = passages(part)
            yield pa.RecordBatch.from_arrays([batch["label"].slice(at, len(part)),
                                              pa.array([features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                                             names=["label", "features"])


def train(labelled: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Model | None:
    """Fit a model on (text, label) rows: at most ``max_documents``, picked by a
    hash of the text. Copies with the same label count once. Only features reach
    the driver. None without labels."""
    sample = (labelled.where("label IS NOT NULL").select(F.col("text").cast("string").alias("text"), F.col("label").cast("double").alias("label"))
              .withColumn("turn", F.xxhash64("text", F.lit(1)))
              .groupBy("turn", "label").agg(F.first("text").alias("text")).orderBy("turn", "label").limit(max_documents).drop("turn"))
    rows = sample.mapInArrow(_bags, "label double, features binary").collect()
    if not rows:
        return None
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, len(KINDS) + 6) for r in rows]
    return fit(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(b) for b in bags])]),
               np.array([r["label"] for r in rows]))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to each document, from its whole text
    alone. Null and empty texts get the score of an empty passage; without a
    model every score is 0.5. An existing column of that name is replaced."""
    docs = docs.drop("quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))

    @F.pandas_udf("double")
    def rate(texts):
        import pandas as pd
        found = [_forward(model, *passages(part))[-1] for _, part in chunks(pa.array(texts, pa.large_string()))]
        return pd.Series(np.concatenate(found)) if found else pd.Series([], dtype=float)

    return docs.withColumn("quality_score", rate(F.col("text").cast("string")))


def _held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by a checksum of the id, never trains a model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def model_from_labels(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Model | None:
    """Train on labelled documents that are not held out. The sample is chosen
    by ids and hashes; only the texts in it are moved."""
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").alias("label"))
    texts = docs.select("doc_id", "text", F.xxhash64(F.col("text").cast("string"), F.lit(1)).alias("turn")).where(~_held_out())
    sample = (texts.select("doc_id", "turn").join(known, "doc_id").groupBy("turn", "label").agg(F.min("doc_id").alias("doc_id"))
              .orderBy("turn", "label").limit(max_documents))
    return train(texts.join(F.broadcast(sample), ["doc_id", "turn"]), max_documents)


def keep_accepted(docs: DataFrame, model: Model | None, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accept``."""
    scored = score(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("quality_score") >= accept).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, model_from_labels(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))
