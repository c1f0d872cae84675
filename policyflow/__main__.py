"""Command-line runner: ``python -m policyflow QUERY TABLES_DIR [--out PATH] [--show N]``.

Runs one named query of ``policyflow.plans.catalog`` over a folder of tables
and either shows its first rows or writes it as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from policyflow.plans import catalog
from policyflow.session import build_session


def available_queries() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
                  if fn.__module__ == catalog.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="policyflow", description=__doc__)
    parser.add_argument("query", choices=available_queries())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"policyflow-{args.query}", master=args.master)
    result = getattr(catalog, args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
