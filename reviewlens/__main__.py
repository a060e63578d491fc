"""Run one job from the command line (or through ``spark-submit``).

    python -m reviewlens audit_app_ratings /data/reviews --out /data/out/audit
    python -m reviewlens rating_histogram /data/reviews --show 20
    python -m reviewlens --list

Without ``--out`` the result is shown. Outputs are written as Parquet, or as
CSV with a header when ``--format csv`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewlens.plans import (audit, audit_sources, dictionary, evaluation, history, inference, ingest, reports, streams,
                              targets, topics, training)

MODULES = (ingest, reports, training, audit, audit_sources, dictionary, evaluation, history, inference, streams, targets, topics)


def jobs() -> dict:
    """Every public ``job(spark, tables_dir)`` function of the plans."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "tables_dir"]
                        and all(p.default is not p.empty for p in params[2:]))
            if runnable:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if not args.job or not args.tables_dir or args.job not in available:
        parser.error(f"give a job name and a tables folder; jobs: {', '.join(sorted(available))}")

    from pyspark.sql import SparkSession

    from reviewlens.session import checkpoint_dir

    spark = SparkSession.builder.appName(f"reviewlens-{args.job}").getOrCreate()
    checkpoint_dir(spark)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        from reviewlens.sources.files import write_table

        write_table(result, args.out, fmt=args.format)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
