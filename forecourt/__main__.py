"""Run one forecourt job from the command line.

    python -m forecourt price_cycle_by_suburb --tables /data/fuel --out /out/cycle
    spark-submit --py-files forecourt.zip -m forecourt refresh_build_test_export --tables ...

The result is written to ``--out`` (a new folder; an existing one is never
replaced) as Parquet or CSV, or its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from forecourt import jobs
from forecourt.session import build_session


def available_jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        if (not name.startswith("_") and fn.__module__ == jobs.__name__
                and list(sig.parameters)[:2] == ["spark", "tables_dir"]
                and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("--tables", required=True, help="folder holding the raw Parquet tables")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    parser.add_argument("--root", help="lasting folder of a job that keeps state, snapshots or "
                                       "exports between runs")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    options = {"root": args.root} if args.root else {}
    if options and "root" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} keeps nothing between runs")
    spark = build_session(f"forecourt-{args.job}", master=args.master)
    result = known[args.job](spark, args.tables, **options)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
