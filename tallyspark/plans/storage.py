"""Writing tables as complete snapshots.

A table lives in a folder of snapshot folders plus one empty pointer file for
each published snapshot, whose name holds a running number and the snapshot's
name. The newest pointer counts. A pointer appears in one step and only after
its snapshot is complete, and nothing is replaced or deleted, so a run that
stops at any point leaves the old table or the new one. Snapshots that are no
longer read are for the owner of the folder to clear.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import work_dir

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _pointers(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the table's pointer files, the newest last."""
    _, fs, folder = _fs(spark, table_dir)
    return sorted(n for x in (fs.listStatus(folder) if fs.exists(folder) else [])
                  if (n := x.getPath().getName()).startswith(f"{POINTER}-"))


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the table's current snapshot, or None if never written."""
    found = _pointers(spark, table_dir)
    return f"{table_dir}/{found[-1].split('-', 2)[2]}" if found else None


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current snapshot as a DataFrame, or None if never written."""
    path = current_snapshot(spark, table_dir)
    return spark.read.parquet(path) if path else None


def stage_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot that nobody reads until it is published."""
    target = f"{table_dir}/snapshot-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def publish_snapshot(spark: SparkSession, target: str) -> None:
    """Make a complete snapshot the current one of its table."""
    table_dir, name = target.rsplit("/", 1)
    jvm, fs, _ = _fs(spark, table_dir)
    newest = _pointers(spark, table_dir)
    number = int(newest[-1].split("-", 2)[1]) + 1 if newest else 1
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{POINTER}-{number:012d}-{name}"), False).close()


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot and publish it once complete."""
    target = stage_snapshot(df, table_dir, partition_by)
    publish_snapshot(df.sparkSession, target)
    return target


def warehouse_for(spark: SparkSession, data_dir: str) -> str:
    """A warehouse folder in the shared folder, one per input folder."""
    key = hashlib.sha256(data_dir.encode("utf-8")).hexdigest()[:16]
    return work_dir(spark, "warehouse", key)


def store_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Replace table ``name`` in the warehouse of ``data_dir``; returns the stored rows."""
    path = write_snapshot(df, f"{warehouse_for(df.sparkSession, data_dir)}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_fingerprint(tables: list[DataFrame]) -> str:
    """A number for the files behind ``tables``: path, size and modification time
    of each. Tables that were never in files differ from all others."""
    files = sorted({f for t in tables for f in t.inputFiles()})
    if not files:
        return uuid.uuid4().hex
    listing = tables[0].sparkSession.read.format("binaryFile").load(files)
    return f"{listing.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0] & (1 << 64) - 1:016x}"


class Journal:
    """The finished steps of a job that writes many tables, so that a restart on
    the same input goes on after them.

    Each step leaves an empty file in ``<warehouse>/_journal`` once its table is
    published; the name holds the run, the step and the table's snapshot. A run that
    is complete, or began on other input, is never taken up again.
    """

    def __init__(self, spark: SparkSession, warehouse: str, inputs: str, now: dt.datetime):
        self.spark, self.warehouse = spark, warehouse
        _, fs, folder = _fs(spark, f"{warehouse}/_journal")
        notes = [x.getPath().getName().split("-", 2) for x in (fs.listStatus(folder) if fs.exists(folder) else [])]
        last = max((run for run, _, _ in notes), default=f"{0:08d}")
        self._done = {step: rest for run, step, rest in notes if run == last}
        self.run = last
        began, _, of = self._done.pop("begin", "").partition("-")
        if of != inputs or "end" in self._done:
            self.run, self._done, began = f"{int(last) + 1:08d}", {}, str(int(now.timestamp() * 1e6))
            self._note("begin", f"{began}-{inputs}")
        #: When the run began first; a restart keeps it.
        self.time = dt.datetime.fromtimestamp(int(began) / 1e6, dt.timezone.utc)

    def _note(self, step: str, rest: str) -> None:
        jvm, fs, _ = _fs(self.spark, self.warehouse)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.warehouse}/_journal/{self.run}-{step}-{rest}"), False).close()

    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table that step ``name`` wrote, after writing it if need be."""
        if name not in self._done:
            self._done[name] = write_snapshot(make(), f"{self.warehouse}/{name}").rsplit("/", 1)[1]
            self._note(name, self._done[name])
        return self.spark.read.parquet(f"{self.warehouse}/{name}/{self._done[name]}")

    def finish(self) -> None:
        self._note("end", "")
