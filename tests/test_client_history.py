import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import jobs
from tallyspark.plans.loads import ClientLoad
from tallyspark.sources.tables import FeedTables
from tests.conftest import data_dir

VALUES = ("client_name", "status", "tier", "created_at", "currency", "row_hash")


def day_by_day(spark, folder):
    """One full client load for each midnight after an arrival day."""
    tables = FeedTables.load(spark, folder)
    feeds = ("client_feed_v1", "client_feed_v2", "client_feed_v3")
    names = None
    for f in feeds:
        part = getattr(tables, f).select("source_file").distinct()
        names = part if names is None else names.unionByName(part)
    files = {r.path: r.modified_at for r in tables.landing_files.join(
        names.distinct(), F.col("path") == F.col("source_file")).select("path", "modified_at").collect()}
    versions = {r.client_id: [(*(r[c] for c in VALUES), r.updated_timestamp)] for r in tables.client_master.collect()}
    for day in sorted({t.date() for t in files.values()}):
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        known = spark.createDataFrame([(p,) for p, t in files.items() if t < midnight], "source_file string")
        batch = ClientLoad(replace(tables, **{f: getattr(tables, f).join(known, "source_file", "left_semi") for f in feeds})).golden
        for r in batch.collect():
            old = versions.setdefault(r.client_id, [])
            if not old or old[-1][5] != r.row_hash:
                old.append((*(r[c] for c in VALUES), midnight))
    return {(k, i, *v[:-1], v[-1], (rows[i][-1] if i < len(rows) else None), i == len(rows))
            for k, rows in versions.items() for i, v in enumerate(rows, 1)}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_equals_loading_day_by_day(spark, name):
    folder = data_dir(name)
    found = [tuple(r) for r in jobs.client_master_history(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == day_by_day(spark, folder)
    assert max(r[1] for r in found) > 2
