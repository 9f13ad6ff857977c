"""Command line: ``python -m thermocost <command> --root <inputs> --warehouse <folder>``.

Commands mirror the hourly job: ``fetch`` (reseed the dimension, open a run,
fetch prices and one forecast per active location, land and ingest them),
``resume`` (finish fetched runs that were stopped, from the responses that they
had landed), ``ingest`` landed responses of open runs,
``transform`` (reseed the dimension and rebuild the marts), ``test`` (run and
store the fourteen checks), ``run-all`` (the three in order, stopping at the
first failure), ``reset`` (empty the tables and reseed), and ``check`` (print
recent runs, active locations and stored check results). A failing stage or a
failed check exits with status 1.

The warehouse folder is created on first use with the input load log, ledger
and dimension linked in; later commands continue from its commit log.
"""

from __future__ import annotations

import argparse
import sys
import uuid
from datetime import datetime, timezone

from .config import DEFAULT_AS_OF
from .operators import dimension, quality, runs
from .plans import pipeline
from .plans.warehouse import Warehouse
from .session import build_session
from .sources.tables import Inputs, table_path


def _warehouse(spark, root: str, folder: str) -> Warehouse:
    wh = Warehouse(spark, folder)
    if not wh._live("dim_location"):
        top = Inputs(spark, root).weather_hourly_raw.agg({"load_seq": "max"}).first()[0]
        wh.commit([
            ("weather_hourly_raw", table_path(root, "weather_hourly_raw"), "replace", top or 0),
            ("run_ledger", table_path(root, "run_ledger"), "replace", None),
            ("dim_location", table_path(root, "dim_location"), "replace", None),
        ])
    return wh


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="thermocost")
    parser.add_argument("command", choices=["fetch", "resume", "ingest", "transform", "test", "run-all", "reset", "check"])
    parser.add_argument("--root", required=True, help="folder of the input tables")
    parser.add_argument("--warehouse", required=True, help="shared folder of the written tables")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF, help="reference clock, local wall-clock time")
    parser.add_argument("--source-tz", default="UTC", help="zone the forecast times are read in for pricing")
    parser.add_argument("--days", type=int, default=None, help="forecast horizon of a fetched run (1-16)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    inputs = Inputs(spark, args.root)
    wh = _warehouse(spark, args.root, args.warehouse)
    try:
        if args.command == "fetch":
            run_id = str(uuid.uuid4())
            started = datetime.now(timezone.utc)
            pipeline.fetch_run_job(wh, run_id, started, args.days, inputs.location_seed, source_tz=args.source_tz).show(truncate=False)
        elif args.command == "resume":
            landed = [wh.read(name) for name in ("run_locations", "forecast_payloads", "price_payloads")]
            pipeline.live_ingest_job(wh, inputs.location_seed, *landed).show(truncate=False)
        elif args.command == "ingest":
            stats, _ = pipeline.ingest_job(wh, inputs.forecast_payloads, inputs.price_payloads, source_tz=args.source_tz)
            stats.show(truncate=False)
        elif args.command == "transform":
            pipeline.rebuild_marts_job(wh, inputs.location_seed)
            print(f"daily rows: {wh.read('daily_weather_summary').count()}")
        elif args.command == "test":
            pipeline.quality_job(wh, args.as_of, enforce=True).orderBy("test_name").show(truncate=False)
        elif args.command == "run-all":
            outcomes = pipeline.run_all_job(wh, inputs, args.as_of)
            for o in outcomes:
                print(f"{o.stage}: {o.status} {o.detail}")
            if any(o.status != "ok" for o in outcomes):
                return 1
        elif args.command == "reset":
            pipeline.reset_job(wh, inputs.location_seed).show(truncate=False)
        elif args.command == "check":
            runs.recent_runs(runs.run_status(wh.read("run_ledger"))).show(truncate=False)
            dimension.active_locations(wh.read("dim_location")).orderBy("position").show(truncate=False)
            wh.read("test_results").orderBy("test_name").show(truncate=False)
    except (
        quality.QualityGateFailed,
        dimension.NoActiveLocations,
        pipeline.ConstraintViolation,
        pipeline.InvalidHorizon,
        pipeline.IncompleteRun,
    ) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
