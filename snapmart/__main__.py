"""Run one query over a folder of input tables.

    python -m snapmart QUERY TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m snapmart --list

With ``--out`` the result is written as Parquet to a new PATH; otherwise
the first ``--show`` rows are printed. Every public function of
``snapmart.queries`` is a query.
"""

from __future__ import annotations

import argparse
import inspect

from snapmart import queries


def available() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == queries.__name__)


def main(argv=None) -> None:
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in available():
            first = (getattr(queries, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:34s} {first}")
        return
    parser = argparse.ArgumentParser(prog="python -m snapmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=available())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    from snapmart.session import build_session

    spark = build_session(f"snapmart-{args.query}", args.master)
    df = getattr(queries, args.query)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
