"""Command line for the warehouse jobs, e.g. from a scheduler.

    python -m vintagepanel run-release  --warehouse W --csv F --load-date D
    python -m vintagepanel publish-release --warehouse W --csv F --load-date D   (and serve it by name)
    python -m vintagepanel load-release --warehouse W --load-date D
    python -m vintagepanel publish-mart --warehouse W
    python -m vintagepanel refresh-views --warehouse W
    python -m vintagepanel salvage      --warehouse W --snapshots S
    python -m vintagepanel rebuild      --warehouse W --snapshots S
    python -m vintagepanel watch        --warehouse W

Spark settings (master, checkpoint folder, resources) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import json
import sys

from vintagepanel.plans import jobs, names
from vintagepanel.plans.salvage import salvage_releases
from vintagepanel.session import build_session
from vintagepanel.sources import snapshots
from vintagepanel.streaming.incremental import IncrementalReleaseLoader


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vintagepanel")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run-release", "publish-release", "load-release", "publish-mart", "refresh-views", "salvage", "rebuild", "watch"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--warehouse", required=True, help="warehouse root folder")
        if name in ("run-release", "publish-release"):
            cmd.add_argument("--csv", required=True, help="source CSV extract")
        if name in ("run-release", "publish-release", "load-release"):
            cmd.add_argument("--load-date", required=True, help="release date YYYY-MM-DD")
        if name in ("salvage", "rebuild"):
            cmd.add_argument("--snapshots", required=True, help="root of landed snapshots")
        if name == "refresh-views":
            cmd.add_argument("--literal", action="store_true", help="views over every stored version")
    args = parser.parse_args(argv)

    spark = build_session()
    wh = jobs.Warehouse(args.warehouse.rstrip("/"))
    if args.command == "run-release":
        result, mart = jobs.run_release(spark, wh, args.csv, args.load_date)
        rows = mart.count() if mart is not None else 0
        print(json.dumps({"valid": result.valid, "violations": result.violations, "mart_rows": rows}))
        return 0 if result.valid else 2
    elif args.command == "publish-release":
        result = names.publish_release(spark, wh, args.csv, args.load_date)
        print(json.dumps({"valid": result.valid, "violations": result.violations}))
        return 0 if result.valid else 2
    elif args.command == "load-release":
        raw = snapshots.read_snapshot(spark, wh.snapshots, args.load_date)
        result = jobs.load_release(spark, wh, raw, args.load_date)
        print(json.dumps({"valid": result.valid, "rows": result.rows, "violations": result.violations}))
        return 0 if result.valid else 2
    elif args.command == "publish-mart":
        print(json.dumps({"mart_rows": jobs.publish_mart(spark, wh).count()}))
    elif args.command == "refresh-views":
        views = jobs.refresh_views(spark, wh, current_only=not args.literal)
        print(json.dumps({r["view"]: r["rows"] for r in views.collect()}))
    elif args.command == "salvage":
        report = salvage_releases(spark, wh, snapshots.read_snapshots(spark, args.snapshots))
        print(json.dumps({r["load_date"]: {"loaded": r["loaded"], "quarantined": r["quarantined"]} for r in report.collect()}))
    elif args.command == "rebuild":
        _, progress = jobs.rebuild_history(spark, wh, args.snapshots)
        print(json.dumps({"releases": progress.count(), "rejected": progress.where("NOT valid").count()}))
    elif args.command == "watch":
        IncrementalReleaseLoader(spark, wh).start(available_now=False).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
