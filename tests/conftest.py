import math
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]").appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    for name in ["geo_points", "geo_rects", "query_windows", "km_points", "km_seeds", "text_lines", "json_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, v)
    if v is None:
        return (0, "")
    return (3, str(v)) if not isinstance(v, (int, bool)) else (1, float(v))


def _close(a, b) -> bool:
    if isinstance(a[1], float) and isinstance(b[1], float):
        if math.isinf(a[1]) or math.isinf(b[1]):
            return a[1] == b[1]
        return abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def same_rows(got, expected) -> bool:
    """Multiset equality of row tuples, with doubles compared to a relative 1e-9."""
    g = sorted(tuple(_norm(v) for v in r) for r in got)
    e = sorted(tuple(_norm(v) for v in r) for r in expected)
    return len(g) == len(e) and all(len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(g, e))
