"""Command line: ``python -m salesfold <command> ...``.

Commands:

* ``report NAME --tables DIR [--out DIR] [--format csv|parquet] [key=value ...]``
  runs a report and prints it, or exports it as a labelled dataset.
* ``replay --tables DIR --out DIR`` applies the change feed ``order_posts`` to
  the store and writes the four resulting tables.
* ``check --tables DIR`` lists constraint violations of the store.
* ``load PATH --tables DIR --out DIR`` loads JSON files of orders, one or a folder of
  them, into the store and writes the four resulting tables.
* ``stream --landing DIR --tables DIR --state DIR --checkpoint DIR [--json] [--once]``
  applies change posts landing as Parquet files, or as the JSON files that clients send,
  to the store, continuously or (``--once``) until the files present have been applied.
* ``snapshot --tables DIR --state DIR --out DIR`` writes the four tables as the stream
  has left them, for reports.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def session() -> SparkSession:
    return (SparkSession.builder.appName("salesfold")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .getOrCreate())


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="salesfold")
    sub = ap.add_subparsers(dest="command", required=True)
    rp = sub.add_parser("report")
    rp.add_argument("name")
    rp.add_argument("--tables", required=True)
    rp.add_argument("--out")
    rp.add_argument("--format", default="csv")
    pp = sub.add_parser("replay")
    pp.add_argument("--tables", required=True)
    pp.add_argument("--out", required=True)
    cp = sub.add_parser("check")
    cp.add_argument("--tables", required=True)
    lp = sub.add_parser("load")
    lp.add_argument("path")
    np = sub.add_parser("snapshot")
    for parser, options in ((lp, ("--tables", "--out")), (np, ("--tables", "--state", "--out"))):
        for opt in options:
            parser.add_argument(opt, required=True)
    sp = sub.add_parser("stream")
    for opt in ("--landing", "--tables", "--state", "--checkpoint"):
        sp.add_argument(opt, required=True)
    sp.add_argument("--files-per-batch", type=int, default=1)
    sp.add_argument("--json", action="store_true")
    sp.add_argument("--once", action="store_true")
    args, extra = ap.parse_known_args(argv)
    bad = [x for x in extra if "=" not in x or args.command != "report"]
    if bad:
        ap.error(f"unrecognized arguments: {' '.join(bad)}")

    spark = session()
    if args.command == "report":
        from salesfold.plans.catalog import run_report
        from salesfold.sources.export import export_report
        params = dict(p.split("=", 1) for p in extra)
        df = run_report(spark, args.tables, args.name, params)
        if args.out:
            print(export_report(df, args.out, args.name, fmt=args.format))
        else:
            df.show(50, truncate=False)
    elif args.command == "replay":
        from salesfold import jobs
        jobs.replay_store(spark, args.tables, args.out)
        print(args.out)
    elif args.command == "check":
        from salesfold import jobs
        jobs.check_constraints(spark, args.tables).show(100, truncate=False)
    elif args.command == "stream":
        from salesfold.streaming import ingest
        from salesfold.sources.files import stream_order_files
        read = stream_order_files if args.json else ingest.read_post_stream
        posts = read(spark, args.landing, args.files_per_batch)
        q = ingest.start_order_ingest(posts, args.tables, args.state, args.checkpoint,
                                      available_now=args.once, processing_time=None if args.once else "1 minute")
        q.awaitTermination()
        print(args.state)
    elif args.command == "load":
        from salesfold import jobs
        jobs.load_order_files(spark, args.tables, args.path, args.out)
        print(args.out)
    elif args.command == "snapshot":
        from salesfold.plans.replay import commit_store
        from salesfold.streaming.ingest import current_store
        print(commit_store(current_store(spark, args.state, args.tables), args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
