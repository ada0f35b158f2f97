"""Run one report from the command line and store its result.

    python -m citelens first_year_citations /data/preprints /out/first_year
    python -m citelens project /data/deliveries /out/project
    python -m citelens --list

The folder holds the five input tables as ``<table>.parquet`` or, as
delivered, ``<table>.csv`` (a file or a folder of files). The result is written
as Parquet (or CSV with ``--format csv``) to the output path, which must not
exist yet unless ``--overwrite`` is given. ``project`` runs the citation job and
then the author link, and writes ``published_dois``, ``article_citations`` and
``first_author_citations`` below the output path.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from citelens import jobs


def reports() -> dict:
    """Report name -> function of (spark, folder), from :mod:`citelens.jobs`."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citelens", description="Run a citelens report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    parser.add_argument("--work-dir", help="shared folder for stored tables (spark.checkpoint.dir)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    available = reports()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.report and args.folder and args.output):
        parser.error("report, folder and output are required")
    if args.report not in available and args.report != "project":
        parser.error(f"unknown report {args.report!r}; see --list")

    from citelens.session import build_session
    from citelens.sources.sinks import write_csv, write_parquet

    conf = {"spark.checkpoint.dir": args.work_dir} if args.work_dir else None
    spark = build_session(args.master, f"citelens-{args.report}", conf)
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.report == "project":
        from citelens.plans.project import run_project

        outputs = [f"{args.output}/{name}" for name in ("published_dois", "article_citations", "first_author_citations")]
        run_project(spark, args.folder, *outputs, mode)
        return 0
    result = available[args.report](spark, args.folder)
    (write_csv if args.format == "csv" else write_parquet)(result, args.output, mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
