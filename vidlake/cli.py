"""Run one job over a data folder from the command line.

    python -m vidlake monthly_change /data/tables --out /data/reports/monthly_change
    spark-submit --py-files vidlake.zip vidlake/__main__.py avg_views /data/tables --show 20

Jobs with a period take ``--start`` and ``--end``, trailing reports ``--as-of``
(ISO dates). Jobs are the ``<name>_job(spark, data_dir)`` functions of ``vidlake.plans``.
The result is written as Parquet to ``--out`` (replacing it), shown, or both.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vidlake.plans import (chains, checks, crawl, daily, extract, forecast, history, intake, load, monitoring,
                           performance, reports, responses, storage, tracing)
from vidlake.session import build_session

MODULES = (reports, responses, extract, load, checks, monitoring, storage, chains, crawl, daily, history, intake,
           performance, forecast, tracing)


DATES = ("start", "end", "as_of")


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vidlake", description="Run a vidlake job.")
    parser.add_argument("job", choices=sorted(jobs()), metavar="job", help="job name")
    parser.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    for date in DATES:
        parser.add_argument(f"--{date.replace('_', '-')}", metavar="DATE", help="for jobs that take it")
    args = parser.parse_args(argv)
    dates = {date: getattr(args, date) for date in DATES if getattr(args, date)}
    unknown = set(dates) - set(inspect.signature(jobs()[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(app_name=f"vidlake-{args.job}", master=args.master)
    result = jobs()[args.job](spark, args.data_dir, **dates)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
