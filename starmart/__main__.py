"""Command line for the warehouse jobs, for ``spark-submit`` or ``python -m starmart``.

    python -m starmart staging   --feeds DIR --staging DIR [--json]
    python -m starmart ods       --staging DIR --weather DIR --store DIR [--mode append --load-id ID]
    python -m starmart mart      --store DIR [--mode append --load-id ID]
    python -m starmart warehouse --feeds DIR --staging DIR --store DIR
    python -m starmart erase     --users FILE --staging DIR --store DIR --erasure-id ID

``--feeds`` holds one Parquet table per feed (business, users, checkin, tip,
review, temperature, precipitation), or with ``--json`` one JSON-lines folder
per feed.  ``--users`` is a text file with one user id per line.  The session comes from ``spark-submit`` (or a local one);
``spark.checkpoint.dir`` should name a folder all executors can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starmart.plans import erasure, jobs, staging
from starmart.sources.feeds import read_feeds
from starmart.sources.store import ParquetStore


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starmart", description="Review and weather warehouse jobs")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("staging", help="raw feeds to staged CSV folders")
    s.add_argument("--feeds", required=True)
    s.add_argument("--staging", required=True)
    s.add_argument("--json", action="store_true", help="feeds are JSON-lines folders")
    s.add_argument("--partitions", type=int, default=None)

    o = sub.add_parser("ods", help="staged folders to the typed store tables")
    o.add_argument("--staging", required=True)
    o.add_argument("--weather", required=True, help="folder holding temperature/ and precipitation/ CSV")
    o.add_argument("--store", required=True)
    o.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
    o.add_argument("--load-id", default="initial")

    m = sub.add_parser("mart", help="store tables to the review fact table")
    m.add_argument("--store", required=True)
    m.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
    m.add_argument("--load-id", default="initial")
    m.add_argument("--day-from", choices=["precipitation", "temperature"], default="precipitation")

    w = sub.add_parser("warehouse", help="all three steps from Parquet feeds")
    w.add_argument("--feeds", required=True)
    w.add_argument("--staging", required=True)
    w.add_argument("--store", required=True)
    w.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
    w.add_argument("--load-id", default="initial")

    e = sub.add_parser("erase", help="remove users from staging, store, quarantine and facts")
    e.add_argument("--users", required=True, help="text file with one user id per line")
    e.add_argument("--staging", required=True)
    e.add_argument("--store", required=True)
    e.add_argument("--erasure-id", required=True, help="repeat it to complete an erasure that stopped")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    if args.job == "staging":
        if args.json:
            out = staging.run_staging_from_json(spark, args.feeds, args.staging, args.partitions)
        else:
            out = staging.run_staging(spark, read_feeds(spark, args.feeds), args.staging, args.partitions)
    elif args.job == "ods":
        inputs = jobs.staged_inputs(spark, args.staging, args.weather)
        out = jobs.run_ods(spark, inputs, ParquetStore(spark, args.store), args.load_id, args.mode)
    elif args.job == "mart":
        facts = jobs.run_mart(spark, ParquetStore(spark, args.store), args.mode, args.load_id, args.day_from)
        out = facts.groupBy().count()
    elif args.job == "erase":
        out = erasure.erase_users(spark, spark.read.text(args.users), args.staging,
                                  ParquetStore(spark, args.store), args.erasure_id)
    else:
        facts = jobs.run_warehouse(spark, read_feeds(spark, args.feeds), args.staging, args.store,
                                   args.load_id, args.mode)
        out = facts.groupBy().count()
    out.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
