"""Every job that states its result as SQL is compared with DuckDB running that SQL
over the same Parquet tables, on the regular tables and on the odd copy (nulls,
repeated rows and repeated keys)."""

import importlib
import os
import pkgutil

import pytest

import sheetwise.plans as plans
from sheetwise.testing import compare_frames, duckdb_result
from tests.conftest import data_root


def _pairs():
    out = []
    for m in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"sheetwise.plans.{m.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and name != "DAILY_SQL":
                fn = getattr(mod, name[:-4].lower(), None)
                if callable(fn):
                    out.append((f"{m.name}.{fn.__name__}", fn, getattr(mod, name)))
    return sorted(out, key=lambda x: x[0])


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, name, fn, sql):
    table_dir = os.path.join(data_root(), folder)
    got = fn(spark, table_dir).toPandas()
    want = duckdb_result(sql, table_dir)
    problems = compare_frames(got, want, rel=1e-6)
    assert not problems, problems[:5]
