"""Command line: run one query on a folder of tables and write its result.

    python -m bandwise hire_gap --data s3://bucket/quota --out s3://bucket/reports/hire_gap

The query name is that of a ``run_<name>`` function in one of the query
modules.  Without ``--out`` the first rows are printed instead.  Reports on other months
than the default ones take them as options, e.g. ``--month 2023-06-01``.  Jobs that keep a
table of their own take its folder too:

    python -m bandwise close_month --data /data/quota --table /data/closed --month 2023-06-01
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from bandwise.sources.tables import read_tables

MONTHS = {"month": "month to report on", "prev": "earlier month to compare it with",
          "start": "first month of a span", "end": "last month of a span"}
MODULES = ["bandwise.plans.workforce", "bandwise.plans.bands", "bandwise.plans.gaps",
           "bandwise.plans.sectors", "bandwise.plans.trends", "bandwise.plans.grading",
           "bandwise.plans.filings", "bandwise.plans.history", "bandwise.plans.drivers", "bandwise.plans.peers", "bandwise.plans.quality", "bandwise.plans.loads",
           "bandwise.plans.approx", "bandwise.plans.models", "bandwise.plans.scorecard",
           "bandwise.plans.suite",
           "bandwise.sources.uploads", "bandwise.streaming.filings"]


def find_query(name: str):
    """The ``run_<name>`` function of the query modules."""
    for module in MODULES:
        runner = getattr(importlib.import_module(module), f"run_{name}", None)
        if runner is not None:
            return runner
    raise SystemExit(f"unknown query: {name}")


def report_on(name: str, options: dict[str, str]):
    """A runner like :func:`find_query`'s for the report or job with the given ``options``."""
    report = getattr(sys.modules[find_query(name).__module__], name, None)
    takes = inspect.signature(report).parameters if report else {}
    needed = [p.name for p in takes.values() if p.default is p.empty and p.name not in options]
    if len(needed) != 1 or not options.keys() <= takes.keys():
        wrong = [f"does not take --{o}" for o in options if o not in takes] + [f"needs --{n}" for n in needed[1:]]
        raise SystemExit(f"{name} " + ", ".join(wrong))
    return lambda spark, path: report(read_tables(spark, path), **options)


def query_names() -> list[str]:
    names = []
    for module in MODULES:
        names += [n[4:] for n in dir(importlib.import_module(module)) if n.startswith("run_")]
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="bandwise", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name; omit with --list")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the query names")
    for option, text in MONTHS.items():
        parser.add_argument(f"--{option}", help=f"{text}, as its first day")
    parser.add_argument("--table", help="folder of the table that the job keeps")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return
    if not args.data:
        parser.error("--data is required")
    options = {option: getattr(args, option) for option in [*MONTHS, "table"] if getattr(args, option)}
    run = report_on(args.query, options) if options else find_query(args.query)
    from bandwise.session import build_session
    result = run(build_session(), args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
