"""Command line: run one job over a data folder.

    python -m sightline list
    python -m sightline build_sightings /data/inputs --show 20
    python -m sightline run_full_refresh /data/inputs --as-of 2027-01-02T03:04:05 --limit 900
    python -m sightline build_weather /data/inputs --output /data/out/weather --format parquet

Every ``*_job`` function of the plan and streaming modules is a job; its name
without the suffix is the command.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable


def jobs() -> dict[str, Callable]:
    from sightline.plans import catch_up, csv_state, history, locations, places, profiles, refresh, reports, sightings, site, warehouse, weather, withdrawals
    from sightline.streaming import changes, merges

    found = {}
    for module in (site, reports, locations, places, weather, sightings, warehouse, refresh, catch_up, csv_state, history, profiles, withdrawals, merges, changes):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sightline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--as-of", help="run time, ISO (jobs that stamp or date their output)")
    parser.add_argument("--limit", type=int, help="weather call budget per run")
    parser.add_argument("--trial", action="store_true", help="trial crawl slice")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--store", help="folder of the lasting tables: a job builds on what the last one published there")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")

    from pyspark.sql import SparkSession

    from sightline.plans.context import STORE_DIR_CONF
    from sightline.session import recommended_conf

    builder = SparkSession.builder.appName(f"sightline-{args.job}")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.store:
        spark.conf.set(STORE_DIR_CONF, args.store)
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = dt.datetime.fromisoformat(args.as_of)
    if args.limit is not None and "limit" in params:
        kwargs["limit"] = args.limit
    if args.trial and "trial" in params:
        kwargs["trial"] = True
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        if args.format == "csv":
            from sightline.sources.files import write_csv

            write_csv(result, args.output)
        else:
            result.write.format(args.format).save(args.output)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
