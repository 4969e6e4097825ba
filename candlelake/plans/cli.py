"""Command line: run a job over a source folder, or land payloads into raw tables.

    python -m candlelake.plans.cli run venue_dislocation /data/landing --show 20
    python -m candlelake.plans.cli run candle_fact /data/landing --output /data/out/fact
    python -m candlelake.plans.cli land /data/landing /data/raw --run-time "2026-06-01 00:00:00" --run-id <uuid>

``land`` reads either a payload table (``venue_payloads.parquet`` inside the
folder) or, with ``--files``, the landed JSON files under the folder, appends
accepted candles to the raw tables under the target folder and exits with
status 1 when any payload was rejected.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from candlelake.session import build_session


def _parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="candlelake")
    sub = ap.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--output", help="also write the result as Parquet here")
    land = sub.add_parser("land", help="validate payloads and append their candles to the raw tables")
    land.add_argument("source_dir")
    land.add_argument("raw_root")
    land.add_argument("--files", action="store_true", help="read landed JSON files instead of the payload table")
    land.add_argument("--run-time", required=True, help="landing time, 'yyyy-MM-dd HH:mm:ss' UTC")
    land.add_argument("--run-id", default=None, help="batch id (a new UUID when omitted)")
    ap.add_argument("--master", default=None, help="Spark master URL (default: from the environment)")
    return ap


def main(argv=None, spark=None) -> int:
    from candlelake.sources import landing

    args = _parser().parse_args(argv)
    spark = spark or build_session(args.master)
    if args.command == "run":
        from candlelake.plans import jobs

        fn = getattr(jobs, args.job, None)
        if fn is None or args.job.startswith("_"):
            print(f"unknown job {args.job!r}", file=sys.stderr)
            return 2
        df = fn(spark, args.source_dir)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        if args.show:
            df.show(args.show, truncate=False)
        elif not args.output:
            print(df.count())
        return int(args.job == "payload_load_report" and landing.any_rejected(df))

    from candlelake.functions.time import ntz_literal
    from candlelake.sources import payloads
    from candlelake.sources.tables import read_table

    rows = (payloads.scan_payload_files(spark, args.source_dir) if args.files
            else read_table(spark, args.source_dir, "venue_payloads"))
    run_id = args.run_id or str(uuid.uuid4())
    report = landing.land_payloads(spark, rows, args.raw_root, ntz_literal(args.run_time), run_id)
    rejected = report.where("status = 'rejected'").count()
    print(f"{rejected} payloads rejected; reasons in {landing.load_report_path(args.raw_root, run_id)}")
    return 1 if rejected else 0


if __name__ == "__main__":
    sys.exit(main())
