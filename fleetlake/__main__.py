"""Refresh a lake from the command line.

The messages come from a folder of landed tables or straight from the
message API; without either, the stored bronze table is refreshed as it is::

    python -m fleetlake --lake hdfs:///lakes/telemetry --tables /landed
    python -m fleetlake --lake hdfs:///lakes/telemetry --api https://api.example.com/messages --total 50000
    python -m fleetlake --lake hdfs:///lakes/telemetry --skip-bronze --date 2026-03-16 --hour 17

Every finished step is printed with its number of rows.
"""

from __future__ import annotations

import argparse
import sys

from fleetlake.operators.silver import validate_scope
from fleetlake.plans import lake
from fleetlake.session import build_session
from fleetlake.sources.http_api import read_messages
from fleetlake.sources.tables import read_table


def _arguments(argv) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__.partition("\n")[0])
    parser.add_argument("--lake", required=True, help="where the lake's tables and reports are stored")
    parser.add_argument("--master", help="Spark master; spark-submit sets its own")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--tables", help="take new messages from vehicle_messages in this folder")
    source.add_argument("--api", metavar="URL", help="fetch new messages from this address")
    parser.add_argument("--total", type=int, default=10_000, help="messages to ask the API for")
    parser.add_argument("--batch-size", type=int, default=1_000, help="messages in one API request")
    parser.add_argument("--transport", help="module:function that makes the API requests instead of plain HTTP")
    parser.add_argument("--date", help="clean and rank this day alone, such as 2026-03-16")
    parser.add_argument("--hour", type=int, help="clean this hour of the day alone")
    for layer in ("bronze", "silver", "gold"):
        parser.add_argument(f"--skip-{layer}", action="store_true", help=f"leave {layer} as it is stored")
    args = parser.parse_args(argv)
    try:
        validate_scope(args.date, args.hour)
    except ValueError as wrong:
        parser.error(str(wrong))
    if not (args.skip_bronze or args.tables or args.api):
        parser.error("new messages need --tables or --api; --skip-bronze does without")
    return args


def main(argv=None) -> int:
    args = _arguments(argv)
    spark = build_session(args.master)
    messages = None
    if not args.skip_bronze:
        if args.api:
            messages = read_messages(spark, args.api, args.total, args.batch_size, transport=args.transport)
        else:
            messages = read_table(spark, args.tables, "vehicle_messages")
    steps = lake.lake_refresh(
        spark,
        messages,
        lake.LakePaths(args.lake.rstrip("/")),
        date=args.date,
        hour=args.hour,
        skip_bronze=args.skip_bronze,
        skip_silver=args.skip_silver,
        skip_gold=args.skip_gold,
        replayable=not args.api,
    )
    for step, rows in steps:
        print(f"{step}: {rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
