"""Command line: run the ingest, the report or the dashboard as a Spark application.

    spark-submit --py-files grantlake.zip -m grantlake ingest RAW_DIR CLEAN_DIR
    python -m grantlake report CLEAN_DIR OUT_DIR [--k 10]
    python -m grantlake dashboard CLEAN_DIR OUT_DIR [--lo 2015 --hi 2020]

``ingest`` loads a folder of bulk files into published clean tables and CSV
exports; ``report`` writes the three report CSVs and patent_report.json from
the newest clean tables; ``dashboard`` writes the dashboard numbers for a
year range as CSV.  Each prints the row counts it wrote.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from grantlake.plans.dashboard import dashboard_view
from grantlake.plans.exports import report_export
from grantlake.plans.ingest import ingest, read_ingested
from grantlake.sources.sinks import export_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="grantlake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p_ingest = sub.add_parser("ingest", help="bulk files to clean tables")
    p_ingest.add_argument("raw_dir")
    p_ingest.add_argument("clean_dir")
    p_report = sub.add_parser("report", help="report files from the clean tables")
    p_report.add_argument("clean_dir")
    p_report.add_argument("out_dir")
    p_report.add_argument("--k", type=int, default=10)
    p_dash = sub.add_parser("dashboard", help="dashboard numbers for a year range")
    p_dash.add_argument("clean_dir")
    p_dash.add_argument("out_dir")
    p_dash.add_argument("--lo", type=int)
    p_dash.add_argument("--hi", type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"grantlake-{args.command}").getOrCreate()
    if args.command == "ingest":
        ingest(spark, args.raw_dir, args.clean_dir).counts.show(truncate=False)
    elif args.command == "report":
        report_export(read_ingested(spark, args.clean_dir), args.out_dir, args.k).show(truncate=False)
    else:
        view = dashboard_view(read_ingested(spark, args.clean_dir), args.lo, args.hi)
        export_csv(view, f"{args.out_dir.rstrip('/')}/dashboard.csv", single_part=True)
        view.show(100, truncate=False)


if __name__ == "__main__":
    main()
