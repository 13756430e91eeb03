"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tallyspark.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back, which
    cuts its lineage: a lost executor then costs no recomputation. The folder
    of ``spark.checkpoint.dir`` is scratch space that its owner clears."""
    path = work_dir(df.sparkSession, "llm", uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
