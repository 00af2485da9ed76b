"""Run one named job from the command line.

    python -m ledgerlens JOB --bronze DIR [--as-of YYYY-MM-DD] [--database DB --location PATH]
                         [--output PATH] [--show N]

Jobs are the functions of ``ledgerlens.plans`` and ``ledgerlens.streaming``
that take ``(spark, bronze_dir)``.  The result is shown, or written as Parquet
to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens.plans import (audit, builds, catalog, clusters, customers, gold, gold_extras, history, incremental, postings, profiles,
                              published, relationships, reports, retention, segments, silver, spend)
from ledgerlens.session import build_session, temporary_tables
from ledgerlens.sources.tables import TableStore
from ledgerlens.streaming import gold as stream_gold
from ledgerlens.streaming import ingest

_MODULES = [audit, silver, gold, gold_extras, segments, reports, clusters, builds, incremental, spend, catalog,
            profiles, relationships, postings, published, retention, customers, history, ingest, stream_gold]


def jobs() -> dict:
    """Every public job function, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "bronze_dir"] and \
                    signature.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--bronze", required=True, help="folder holding the raw bronze_* tables")
    parser.add_argument("--as-of", help="run date for recency and age (YYYY-MM-DD)")
    parser.add_argument("--database", help="catalog database for written tables")
    parser.add_argument("--location", help="folder for written tables")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if "store" in params and (args.database or args.location):
        kwargs["store"] = TableStore(spark, database=args.database or "ledgerlens", location=args.location)
    with temporary_tables(spark):
        result = fn(spark, args.bronze, **kwargs)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
