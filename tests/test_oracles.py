"""Every report with a SQL statement is compared with DuckDB over the stored tables."""

import importlib

import pytest

from tests.conftest import assert_same_rows, duck, tables_dir

MODULES = ["reports", "text_jobs", "spending", "quality", "rankings", "building_blocks", "history", "sales", "segments",
           "activity"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tallyframe.plans.{m}")
        for attr in sorted(a for a in vars(mod) if a.startswith("run_")):
            sql = getattr(mod, attr[4:].upper() + "_SQL", None)
            if sql is not None:
                out.append((m, attr[4:]))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def connections():
    return {name: duck(tables_dir(name)) for name in ("odd", "sf0.01")}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql(spark, connections, folder, module, name):
    mod = importlib.import_module(f"tallyframe.plans.{module}")
    got = getattr(mod, "run_" + name)(spark, tables_dir(folder)).collect()
    expected = connections[folder].execute(getattr(mod, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected, name)


def test_every_module_has_cases():
    assert len(CASES) >= 45
