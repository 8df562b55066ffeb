"""Run one report over an export folder.

    python -m complaintlens REPORT DATA_DIR [--out PATH] [--rows N]

REPORT is a job function of ``complaintlens.plans`` (for example ``templated_share`` or
``duplicates.templated_share``). Without ``--out`` the first rows are printed; with it the
result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import complaintlens.plans as plans
from complaintlens.session import local_session
from complaintlens.sources.tables import write_table


def reports() -> dict[str, object]:
    """Job functions of the plans modules, by name (``module.name`` and plain ``name``)."""
    found: dict[str, object] = {}
    for m in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"complaintlens.plans.{m.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                if str(inspect.signature(fn).return_annotation) == "DataFrame":
                    found[f"{m.name}.{name}"] = fn
                    found.setdefault(name, fn)
    return found


def main() -> None:
    ap = argparse.ArgumentParser(prog="complaintlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("report")
    ap.add_argument("data_dir")
    ap.add_argument("--out")
    ap.add_argument("--rows", type=int, default=20)
    args = ap.parse_args()
    known = reports()
    if args.report not in known:
        raise SystemExit(f"unknown report {args.report!r}; choose from: {', '.join(sorted(k for k in known if '.' not in k))}")
    spark = local_session()
    df = known[args.report](spark, args.data_dir)
    if args.out:
        write_table(df, args.out)
    else:
        df.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
