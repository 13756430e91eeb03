"""From raw documents to training tokens, in five stages.

Each stage takes the documents that its predecessor kept, as a table with the
columns of ``documents``, and returns those that go on. ``run`` writes every
stage's result to the shared folder and reads it again, so a failure costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import bpe, jaccard_join, line_dedup, mixing, quality
from tallyspark.llm.storage import stored
from tallyspark.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier scores below its threshold."""
    return quality.keep_accepted(docs, quality.model_from_labels(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; no document is dropped."""
    return line_dedup.remove_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return jaccard_join.keep_first(docs, words=5, near=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, and the text that they decode to."""
    return bpe.encode_and_decode(docs, bpe.vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
