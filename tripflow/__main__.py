"""Command line: refresh the pipeline, run a report, or look into stored tables and landing files.

    python -m tripflow refresh --yellow <folder> --green <folder> --root <folder> \
        --checkpoints <folder> [--mode full|incremental|streams]
    python -m tripflow report <name> --tables <folder> [--out <folder>] [--show N]
    python -m tripflow stored gold_reports|bronze_percentiles --root <folder>
    python -m tripflow profile <landing folder or file> [--fleet yellow|green]

``refresh`` processes what has landed and stops. ``report`` runs one job of
:mod:`tripflow.plans.jobs` over a folder of landed trip tables and shows it or
writes it as Parquet. ``stored`` reads the layer tables below the root folder as the
last full refresh left them, and no landing file. ``profile`` describes files before
they are ingested.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripflow.pipeline import Lakehouse, refresh_all_layers, refresh_incremental, refresh_streams
from tripflow.config import FLEETS, GOLD_TABLE, fleet_by_name
from tripflow.plans import jobs, quality, reports
from tripflow.plans.profiles import path_profile
from tripflow.session import use_utc
from tripflow.streaming.ingest import stored_trips
from tripflow.tables import read_version

MODES = {"full": refresh_all_layers, "incremental": refresh_incremental, "streams": refresh_streams}

STORED = {
    "gold_reports": lambda spark, root: reports.stored_gold_reports(read_version(spark, GOLD_TABLE, root)),
    "bronze_percentiles": lambda spark, root: quality.amount_duration_percentiles(stored_trips(spark, root)),
}


def report_names() -> list[str]:
    """Jobs of :mod:`tripflow.plans.jobs`: the public functions callable as ``(spark, folder)``."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or name in ("gold", "bronze_both"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if [p.name for p in params[:2]] == ["spark", "folder"] and rest_default:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripflow")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="ingest new landing files and refresh the layers")
    ref.add_argument("--yellow", required=True, help="yellow landing folder")
    ref.add_argument("--green", required=True, help="green landing folder")
    ref.add_argument("--root", required=True, help="folder of the layer tables")
    ref.add_argument("--checkpoints", required=True, help="folder of the stream checkpoints")
    ref.add_argument("--mode", choices=sorted(MODES), default="full")
    ref.add_argument("--max-files-per-trigger", type=int, help="files of one ingestion batch, instead of a bound on their size")
    ref.add_argument("--most-failing", type=float, help="hold files with a larger share of trips that fail silver's rules")
    rep = sub.add_parser("report", help="run one report over landed trip tables")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True, help="folder of the landed trip tables")
    rep.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    rep.add_argument("--show", type=int, default=50)
    stored = sub.add_parser("stored", help="report on the layer tables already stored")
    stored.add_argument("name", choices=sorted(STORED))
    stored.add_argument("--root", required=True, help="folder of the layer tables")
    profile = sub.add_parser("profile", help="profile every column of a landing folder or file")
    profile.add_argument("path")
    profile.add_argument("--fleet", choices=[f.name for f in FLEETS], help="spell columns as this fleet's bronze table does")
    for more in (stored, profile):
        more.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
        more.add_argument("--show", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripflow-{args.command}").getOrCreate()
    if args.command == "refresh":
        lake = Lakehouse(
            landing={"yellow": args.yellow, "green": args.green},
            root=args.root,
            checkpoints=args.checkpoints,
            max_files_per_trigger=args.max_files_per_trigger,
            most_failing=args.most_failing,
        )
        result = MODES[args.mode](spark, lake)
        if result is not None:
            result.groupBy("type_name").count().show()
        return 0
    use_utc(spark)
    if args.command == "stored":
        df = STORED[args.name](spark, args.root)
    elif args.command == "profile":
        df = path_profile(spark, args.path, fleet_by_name(args.fleet) if args.fleet else None)
    else:
        df = getattr(jobs, args.name)(spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.orderBy(*df.columns).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
