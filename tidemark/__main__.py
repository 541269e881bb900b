"""Command line: list the jobs, or run one over a folder of source tables.

    python -m tidemark list
    python -m tidemark run user_activity /data/exports --output /data/marts/user_activity
    python -m tidemark run top_visited_pages /data/exports --show 20

Each job is a function of ``(spark, source_dir)`` in ``tidemark.plans``.
With ``--output`` the result is written as Parquet (replacing the folder);
otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import characters, jobs, messaging
from tidemark.session import build_session

_MODULES = (jobs, characters, messaging)


def job_catalog() -> dict[str, object]:
    """Public functions of the job modules that take ``(spark, source_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "source_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)

    catalog = job_catalog()
    if args.command == "list":
        for name, fn in catalog.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {summary}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m tidemark list'", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    result = catalog[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
