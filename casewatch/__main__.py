"""Command-line runner: python -m casewatch {ingest,transform,report,all} ...

* ingest    -- load the feed (stored tables or delivered files) into the case table
* transform -- publish the weekly, yearly and national mart views over it
* report    -- write the report datasets (top departments, trend, severity mix, summary)
* all       -- the three stages in order

Each stage can run alone against an existing case table location.
"""

from __future__ import annotations

import argparse

from casewatch.plans.loading import load_feed, load_feed_files, read_feed
from casewatch.plans.publishing import publish_mart_views, register_case_table, view_row_counts, write_reports
from casewatch.schema import CASE_COLUMNS
from casewatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casewatch", description=__doc__.splitlines()[0])
    parser.add_argument("stage", choices=["ingest", "transform", "report", "all"])
    parser.add_argument("--tables", help="folder with case_feed.parquet and feed_batches.parquet")
    parser.add_argument("--files", help="glob of delivered files, one delivery per batch_id=<n> folder")
    parser.add_argument("--warehouse", help="folder for case table versions (ingest)")
    parser.add_argument("--cases", help="location of an existing case table (transform, report)")
    parser.add_argument("--reports", help="output folder for the report datasets")
    parser.add_argument("--table", default="cases", help="catalog name of the case table")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session("casewatch", master=args.master)
    location = args.cases
    if args.stage in ("ingest", "all"):
        if args.files:
            report = load_feed_files(spark, args.files, args.table, args.warehouse)
        else:
            feed, batches = read_feed(spark, args.tables)
            report = load_feed(feed, batches, args.table, args.warehouse)
        location = report.location
        print(f"rows loaded: {report.rows_loaded} -> {location}")
    if args.stage in ("transform", "report", "all"):
        source = register_case_table(spark, location)
        if args.stage in ("transform", "all"):
            for row in view_row_counts(spark, publish_mart_views(spark, source)).collect():
                print(f"view {row.view_name}: {row.row_count} rows")
        if args.stage in ("report", "all"):
            run = write_reports(spark.table(source).select(*CASE_COLUMNS), args.reports)
            for name, path in run.locations.items():
                print(f"dataset {name}: {path}")


if __name__ == "__main__":
    main()
