"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m aulaspark <job> <tables_folder> <output_path> [--set name=value ...] [--master local[8]]

``--set`` gives a job its parameters: ``--set period_id=3``, ``--set as_of=2026-06-15`` or ``--set term=ana``. Numbers
are read as numbers; quote them to search for digits: ``--set 'term="3"'``.

The output path must not exist yet; nothing is ever overwritten.

``python -m aulaspark --list`` prints the jobs with one line each.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from aulaspark import jobs


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def option(text: str) -> tuple[str, object]:
    """Name and value of ``name=value``. The value is read as JSON (numbers, quoted text), else taken as text."""
    name, found, value = text.partition("=")
    if not found or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"not of the form name=value: {text}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aulaspark", description="Run a school-records job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--set", type=option, action="append", default=[], dest="options", metavar="NAME=VALUE",
                        help="a parameter of the job; may be repeated")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.job:
        for name, fn in sorted(names.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in names or not args.tables or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    from aulaspark.session import build_session

    spark = build_session(args.master, f"aulaspark-{args.job}")
    names[args.job](spark, args.tables, **dict(args.options)).write.mode("errorifexists").parquet(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
