"""Command line: run a job over a folder of tables, or start the landed-file stream.

    python -m aerolag list
    python -m aerolag run top_carriers_by_origin --tables /data/tables --out /data/out/top
    python -m aerolag stream --landing /landing/clean --out /out/delays --checkpoint /ckpt/delays

``run`` writes the job's result as Parquet (or ``--format csv``); ``stream``
runs the four per-batch delay queries until stopped, each batch holding what
landed since the last one or, with ``--files-per-batch``, at most that many files.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from aerolag.plans import analytics, ingest, rankings


def available_jobs() -> dict[str, object]:
    """Public functions of the plans modules that take (spark, tables_dir)."""
    jobs = {}
    for module in (rankings, analytics, ingest):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or isinstance(fn, type):
                continue
            if getattr(fn, "__module__", None) != module.__name__:
                continue
            try:
                params = list(inspect.signature(fn).parameters)
            except (TypeError, ValueError):
                continue
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerolag")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--overwrite", action="store_true", help="replace an existing --out folder")
    stream = sub.add_parser("stream", help="answer the delay queries per landed file until stopped")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", default="5 seconds")
    stream.add_argument("--files-per-batch", type=int, help="at most so many files a batch (default: all that landed)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in jobs:
            print(name)
        return
    spark = SparkSession.builder.appName(f"aerolag-{args.command}").getOrCreate()
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'python -m aerolag list'")
        df = jobs[args.job](spark, args.tables)
        writer = df.write.mode("overwrite" if args.overwrite else "errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        from aerolag.streaming.landing import read_landed_lines
        from aerolag.streaming.microbatch import start_flight_queries
        q = start_flight_queries(read_landed_lines(spark, args.landing, args.files_per_batch), args.out,
                                 args.checkpoint, processing_time=args.trigger)
        q.awaitTermination()


if __name__ == "__main__":
    main()
