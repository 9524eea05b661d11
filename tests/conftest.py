import math
import os

import duckdb
import pytest

from tallyframe.session import build_session

OWN_TABLES = ["customers", "purchases", "customer_lines", "purchase_lines", "country_stage_lines", "demographic_stage_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in OWN_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), str(_norm(v))) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None):
    """Compare two row multisets, floats within a tolerance and NaN equal to NaN."""
    left = sorted([tuple(r) for r in spark_rows], key=_key)
    right = sorted([tuple(r) for r in duck_rows], key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ: {a} vs {b} ({columns})"
