"""The daily job of one date: fetch, ingest, refine, load, summarize, publish and check.

    python -m snapmart.daily --date 2026-02-16 --uri https://host/v3/assets --root s3a://bucket/snapmart \\
        --rules s3a://bucket/rules.parquet [--warehouse-table history] [--master URL]

The bearer token is read from SNAPMART_API_TOKEN and only sent to the hosts
in SNAPMART_API_HOST. Exits with an error if a check fails, after the report
was written.
"""

from __future__ import annotations

import argparse
import datetime as dt

from snapmart.plans import jobs


def run(spark, args: argparse.Namespace, transport=None):
    """Run the job for the parsed arguments; the check report."""
    started = dt.datetime.now(dt.timezone.utc)
    requests = spark.createDataFrame([(n, uri, args.date) for n, uri in enumerate(args.uri, 1)], "request_id long, uri string, load_date date")
    responses = jobs.fetch_day(requests, args.root, args.date, transport)
    return jobs.daily_refresh(spark, responses, spark.read.parquet(args.rules), args.root, args.date, started,
                              warehouse_table=args.warehouse_table)


def parse(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m snapmart.daily", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--date", required=True, type=dt.date.fromisoformat, help="the date to run for")
    parser.add_argument("--uri", required=True, action="append", help="an address to fetch; may be given several times")
    parser.add_argument("--root", required=True, help="folder of the layers and models")
    parser.add_argument("--rules", required=True, help="Parquet table of data checks")
    parser.add_argument("--warehouse-table", help="catalog table that also gets the day's history rows")
    parser.add_argument("--master")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    from snapmart.session import build_session

    args = parse(argv)
    run(build_session("snapmart-daily", args.master), args).show(100, truncate=False)


if __name__ == "__main__":
    main()
