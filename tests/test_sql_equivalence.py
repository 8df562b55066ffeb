"""Each report with a SQL statement gives the same rows as DuckDB running it over the same tables.

SQL statements are the ``*_SQL`` constants beside the job functions in ``complaintlens.plans``;
``FOO_SQL`` belongs to the job ``foo``. They run on the sf0.01 tables and on the small
tables with nulls, repeated rows and repeated keys.
"""

import importlib
import pkgutil

import pytest

import complaintlens.plans as plans_pkg
from tests.compare import assert_same, duck


def _pairs():
    out = []
    for m in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"complaintlens.plans.{m.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr not in ("SCOPED_SQL", "CLEAN_SQL", "REFRESH_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((f"{m.name}.{fn.__name__}", fn, getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, data_root, folder, name, fn, sql):
    d = f"{data_root}/{folder}"
    assert_same(fn(spark, d), duck(d), sql)
