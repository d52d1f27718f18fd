"""Run one job by name: ``python -m brewlake <job> <folder> [--out PATH]``.

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing that path).  ``--list`` prints the job names.

The daily refresh of a lake:
``python -m brewlake refresh --url URL --root LAKE --date YYYY-MM-DD``
fetches every page of the API, lands the responses, and builds ``LAKE/bronze``,
``LAKE/silver`` and ``LAKE/gold`` for the date, stopping at the first failing
layer (exit code 2 when the id gate fails, 3 when a feed does not end well).
``URL`` may hold ``{page}``, ``{per_page}``, ``{feed}`` and ``{run_date}``.
With ``--pages PATH`` instead of ``--url`` it starts from landed envelopes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from brewlake.plans.catalog import jobs


def refresh(argv: list[str]) -> int:
    """The daily refresh of one run date into a lake root."""
    import datetime as dt

    from brewlake.operators.quality import IdGateError
    from brewlake.plans.ingest import FeedError, daily_refresh_for, refresh_from_api
    from brewlake.plans.layers import LayerStore
    from brewlake.schemas import ENVELOPE
    from brewlake.session import ensure_checkpoint_dir
    from brewlake.sources.api import HttpPages, http_fetcher

    parser = argparse.ArgumentParser(prog="brewlake refresh")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="address of the API's pages, with {page}")
    source.add_argument("--pages", help="landed page envelopes (Parquet)")
    parser.add_argument("--feeds", default="directory", help="comma-separated feeds to page, with --url")
    parser.add_argument("--root", required=True, help="lake root holding bronze, silver, gold")
    parser.add_argument("--date", required=True, type=dt.date.fromisoformat, help="run date")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"brewlake-refresh-{args.date}").getOrCreate()
    ensure_checkpoint_dir(spark, f"{args.root.rstrip('/')}/_checkpoints")
    store = LayerStore.under(args.root, "run_date")
    try:
        if args.url:
            gold = refresh_from_api(spark, http_fetcher(HttpPages(args.url)), store, args.date,
                                    tuple(args.feeds.split(",")))
        else:
            gold = daily_refresh_for(spark, spark.read.schema(ENVELOPE).parquet(args.pages), store, args.date)
    except FeedError as err:
        print(f"nothing published for {args.date}: {err}", file=sys.stderr)
        return 3
    except IdGateError as err:
        print(f"gate failed for {args.date}: {err}", file=sys.stderr)
        return 2
    print(f"gold for {args.date}: {gold.count()} groups")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["refresh"]:
        return refresh(argv[1:])
    parser = argparse.ArgumentParser(prog="brewlake", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = SparkSession.builder.appName(f"brewlake-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
