"""Command-line entry for the jobs.

    python -m countywatch refresh  --source DIR --warehouse DIR
    python -m countywatch report   --source DIR --name overview --out DIR [--format csv]
                                    [--county TEXT] [--year YEAR] [--feed air|water] [--limit ROWS]
    python -m countywatch daily    --source DIR --out DIR
    python -m countywatch folder   --folder DIR --warehouse DIR
    python -m countywatch fetch    --feed NAME=URL [--feed NAME=URL] --source DIR --warehouse DIR

Under spark-submit the cluster's session settings apply; ``spark.checkpoint.dir``
must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import time

from countywatch.plans import facilities, fetches, jobs, profiling, reports, wages, water_cases
from countywatch.session import get_session
from countywatch.sources.files import write_csv
from countywatch.sources.tables import FeedTables

REPORTS = {
    "overview": reports.overview,
    "overview_page": reports.overview_page,
    "enforcement_summary": reports.enforcement_summary,
    "list_counties": reports.list_counties,
    "list_wages": reports.list_wages,
    "county_year_panel": reports.county_year_panel,
    "county_action_forecast": reports.county_action_forecast,
    "wage_yoy_growth": wages.wage_yoy_growth,
    "null_profile": profiling.null_profile,
    "fetch_reliability": fetches.fetch_reliability,
    "upsert_water_case_status": water_cases.upsert_water_case_status,
    "facility_history": facilities.facility_history,
}

# Report argument that each option sets; a report takes the options that its function has arguments for.
FILTERS = {"county": ("county", "name"), "year": ("year",), "feed": ("source",), "limit": ("limit",)}


def report_filters(name: str, options: dict) -> dict:
    """Arguments of the report ``name`` from the given options; an option it lacks is an error."""
    accepted = inspect.signature(REPORTS[name]).parameters
    chosen = {}
    for option, arguments in FILTERS.items():
        argument = next((a for a in arguments if a in accepted), None)
        if argument:
            chosen[argument] = options[option]
        elif options[option] is not None:
            raise ValueError(f"the report {name} has no filter --{option}")
    return chosen


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="countywatch")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load the warehouse and rebuild the stored overview")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--warehouse", required=True)
    report = sub.add_parser("report", help="compute a report from the raw tables and write it")
    report.add_argument("--source", required=True)
    report.add_argument("--name", required=True, choices=sorted(REPORTS))
    report.add_argument("--out", required=True)
    report.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    report.add_argument("--county", help="only counties whose name contains this text")
    report.add_argument("--year", type=int)
    report.add_argument("--feed", choices=["air", "water"])
    report.add_argument("--limit", type=int, help="first rows in the report's order")
    daily = sub.add_parser("daily", help="land and clean each feed's current snapshot")
    daily.add_argument("--source", required=True)
    daily.add_argument("--out", required=True)
    folder = sub.add_parser("folder", help="load the warehouse from all raw feed and wage files below a folder")
    folder.add_argument("--folder", required=True)
    folder.add_argument("--warehouse", required=True)
    fetch = sub.add_parser("fetch", help="request feeds, land the answers and load the warehouse")
    fetch.add_argument("--feed", required=True, action="append", metavar="NAME=URL", help="air_enforcement or water_enforcement")
    fetch.add_argument("--source", required=True, help="folder of the wage_sheet table")
    fetch.add_argument("--warehouse", required=True)
    retract = sub.add_parser("retract", help="take a faulty air snapshot back out of the warehouse")
    retract.add_argument("--source", required=True)
    retract.add_argument("--warehouse", required=True)
    retract.add_argument("--snapshot", required=True, type=int, metavar="FETCH_ID")
    args = parser.parse_args(argv)
    if args.command == "report":
        try:
            filters = report_filters(args.name, vars(args))
        except ValueError as error:
            parser.error(str(error))

    spark = get_session()
    if args.command == "refresh":
        rows = jobs.refresh_warehouse(spark, args.source, args.warehouse).count()
        print(f"stored overview: {rows} rows")
    elif args.command == "folder":
        rows = jobs.load_raw_folder(spark, args.folder, args.warehouse).count()
        print(f"stored overview: {rows} rows")
    elif args.command == "fetch":
        # Seconds since 1970 number the fetches of a run, so later runs count as later.
        now = int(time.time())
        asked = [(now + i, *feed.split("=", 1)) for i, feed in enumerate(args.feed)]
        addresses = spark.createDataFrame([(n, name, n, url) for n, name, url in asked],
                                          "fetch_id long, feed string, page_id long, url string")
        wages = FeedTables(spark, args.source).wage_sheet
        for row in jobs.fetch_and_load_feeds(spark, addresses, wages, args.warehouse).collect():
            print(row.asDict())
    elif args.command == "retract":
        changes = jobs.retract_air_snapshot(spark, args.source, args.warehouse, args.snapshot)
        for row in changes.groupBy("effect").count().orderBy("effect").collect():
            print(f"{row['effect']}: {row['count']} facts")
    elif args.command == "report":
        df = REPORTS[args.name](spark, args.source, **filters)
        if args.format == "csv":
            write_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    else:
        for row in fetches.daily_fetch_and_clean(spark, args.source, args.out).collect():
            print(row.asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
