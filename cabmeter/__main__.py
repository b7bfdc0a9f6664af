"""Command line for the batch jobs, for ``spark-submit`` or ``python -m cabmeter``.

    python -m cabmeter report --yellow Y --green G --zones Z --output ROOT [--run-stamp S]
    python -m cabmeter resume --yellow Y --green G --zones Z --output ROOT --run-stamp S
    python -m cabmeter load-months --yellow Y --green G --zones Z --table T --month 2023-01 ...

Inputs are Parquet by default (``--format csv`` for CSV with a header). The session
comes from ``spark-submit`` or the local defaults; it must name a checkpoint folder
(``spark.checkpoint.dir``) that every executor can reach.
"""

from __future__ import annotations

import argparse
import logging
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cabmeter", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("report", "resume", "load-months"):
        s = sub.add_parser(name)
        s.add_argument("--yellow", required=True, help="yellow feed file or folder")
        s.add_argument("--green", required=True, help="green feed file or folder")
        s.add_argument("--zones", required=True, help="zone lookup file")
        s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        if name == "load-months":
            s.add_argument("--table", required=True, help="partitioned target table")
            s.add_argument("--month", action="append", required=True, help="yyyy-MM, repeatable")
        else:
            s.add_argument("--output", required=True, help="root folder of report runs")
            s.add_argument("--run-stamp", required=(name == "resume"), default=None)
            s.add_argument("--parts", action="store_true",
                           help="write the row-level results as several part files")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    from pyspark.sql import SparkSession

    from cabmeter.plans import loads, report
    from cabmeter.sources.feeds import TripSources, read_feed, read_zones

    spark = SparkSession.builder.appName(f"cabmeter-{args.command}").getOrCreate()
    sources = TripSources(args.yellow, args.green, args.zones, args.format)
    if args.command == "report":
        out = report.full_trip_report(spark, sources, args.output, args.run_stamp,
                                      single_file_rows=not args.parts)
    elif args.command == "resume":
        out = report.resume_trip_report(spark, sources, args.output, args.run_stamp,
                                        single_file_rows=not args.parts)
    else:
        feeds = {svc: read_feed(spark, sources, svc) for svc in ("yellow", "green")}
        out = loads.load_months(spark, feeds, read_zones(spark, sources), args.month, args.table)
    for row in out.collect():
        print(",".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
