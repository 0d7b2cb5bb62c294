"""Command line.

    python -m shopmetrics list
    python -m shopmetrics run QUERY DATA_DIR [--param key=value ...] [--out PATH] [--show N]
    python -m shopmetrics stream-dau LANDING OUT [--trigger-seconds 3] [--once]

``run`` executes a batch query over the tables in DATA_DIR and either shows
rows or writes the result as Parquet to --out.  ``stream-dau`` runs the
streaming daily-active job over log-record files arriving in LANDING and
writes facts, checkpoint and progress under OUT.
"""

from __future__ import annotations

import argparse
import json
import sys


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() and key in ("offset", "size", "n", "lo", "hi") else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopmetrics")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[])
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("stream-dau")
    stream.add_argument("landing")
    stream.add_argument("out")
    stream.add_argument("--trigger-seconds", type=int, default=3)
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    args = parser.parse_args(argv)

    from shopmetrics.plans.registry import QUERIES

    if args.cmd == "list":
        for name in sorted(QUERIES):
            print(name)
        return 0

    from pyspark.sql import SparkSession

    from shopmetrics.session import TUNED_CONF

    builder = SparkSession.builder.appName(f"shopmetrics-{args.cmd}")
    for key, value in TUNED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    if args.cmd == "run":
        df = QUERIES[args.query](spark, args.data_dir, **_params(args.param))
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    from shopmetrics.sources.topics import log_file_stream
    from shopmetrics.streaming.dau import progress_report, start_fact_stream

    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    query = start_fact_stream(
        log_file_stream(spark, args.landing), f"{args.out}/facts", f"{args.out}/checkpoint", trigger=trigger
    )
    query.awaitTermination()
    json.dump(progress_report(query), sys.stdout, indent=1)
    return 0


if __name__ == "__main__":
    sys.exit(main())
