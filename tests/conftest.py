import os

import duckdb
import pytest

from tallyspark.session import build_session

INPUT_TABLES = ("landing_files", "client_feed_v1", "client_feed_v2", "client_feed_v3",
                "invoice_feed_v1", "invoice_feed_v2", "invoice_feed_v3", "client_documents",
                "client_master", "rate_sheet")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="tallyspark-tests", shuffle_partitions=4)
    yield s
    s.stop()


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con
