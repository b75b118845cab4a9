"""Command-line entry for running the jobs with ``spark-submit``.

Examples, from the repository root (only the driver imports this package)::

    PYTHONPATH=. spark-submit tessera/jobs.py enrolment-reports --feed /data/feeds/enrol --out /data/reports/enrol/2026-11-30
    PYTHONPATH=. spark-submit tessera/jobs.py stb-reports --lines /data/logs/stb_log_lines --out /data/reports/stb/2026-11-30
    PYTHONPATH=. spark-submit tessera/jobs.py ingest-log-files --lines /data/logs/stb_log_lines --target /data/tables/stb_events

Each command prints nothing and returns when its tables are written; the
session is created with the cluster's own settings.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tessera.plans import batch, erasure, incremental
from tessera.plans.ingest import scan_enrolment_feed
from tessera.streaming import jobs as streams


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("enrolment-reports", help="type the CSV feed once and write the twenty enrolment reports")
    p.add_argument("--feed", required=True, help="folder of headerless enrolment CSV files")
    p.add_argument("--out", required=True, help="folder for the typed table, the reports and the manifest")
    p.add_argument("--file-names", choices=["path", "folder"], default="path",
                   help="take source_file from the file path, or from source_file=<name> folders")

    p = sub.add_parser("stb-reports", help="parse the log once and write the twelve device reports")
    p.add_argument("--lines", required=True, help="Parquet table of log lines: file_name, line_no, landed_at, line")
    p.add_argument("--out", required=True, help="folder for parsed events, quarantine, reports and manifest")

    p = sub.add_parser("load-enrolment-files", help="type and append enrolment files not loaded before")
    p.add_argument("--delivered", required=True, help="Parquet table of delivered rows with source_file")
    p.add_argument("--target", required=True, help="folder of the incremental typed table")

    p = sub.add_parser("ingest-log-files", help="parse and append log files not ingested before")
    p.add_argument("--lines", required=True, help="Parquet table of log lines")
    p.add_argument("--target", required=True, help="folder of the incremental events table and quarantine")

    p = sub.add_parser("merge-power-states", help="merge new power events into the per-device state table")
    p.add_argument("--lines", required=True, help="Parquet table of log lines")
    p.add_argument("--target", required=True, help="folder of the state table")

    p = sub.add_parser("store-log-files", help="take whole log files into a store from which devices can be erased")
    p.add_argument("--lines", required=True, help="Parquet table of log lines")
    p.add_argument("--store", required=True, help="folder of the store")

    p = sub.add_parser("erase-devices", help="remove all that the named devices sent from a store")
    p.add_argument("--store", required=True, help="folder of the store")
    p.add_argument("--out", required=True, help="new folder for the account per log file and the list of folders to delete")
    p.add_argument("--devices", required=True, nargs="+")

    p = sub.add_parser("stream-log", help="parse landing log files as a stream into events and quarantine sinks")
    p.add_argument("--landing", required=True)
    p.add_argument("--events", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--files-per-batch", type=int, help="most files in one batch; all that have landed if left out")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera {args.command}").getOrCreate()
    if args.command == "enrolment-reports":
        copied = args.file_names == "folder"
        typed = scan_enrolment_feed(spark, args.feed, f"{args.out}/typed", file_names=args.file_names, copied=copied)
        manifest = batch.write_enrolment_reports(spark, typed, args.out)
        manifest.write.mode("overwrite").parquet(f"{args.out}/manifest")
    elif args.command == "stb-reports":
        manifest = batch.run_stb_reports(spark, spark.read.parquet(args.lines), args.out)
        manifest.write.mode("overwrite").parquet(f"{args.out}/manifest")
    elif args.command == "load-enrolment-files":
        incremental.load_enrolment_files(spark, spark.read.parquet(args.delivered), args.target)
    elif args.command == "ingest-log-files":
        incremental.ingest_log_files(spark, spark.read.parquet(args.lines), args.target)
    elif args.command == "merge-power-states":
        incremental.merge_power_states(spark, spark.read.parquet(args.lines), args.target)
    elif args.command == "store-log-files":
        erasure.store_log_files(spark, spark.read.parquet(args.lines), args.store)
    elif args.command == "erase-devices":
        erasure.erase_devices(spark, args.store, args.devices).write.parquet(f"{args.out}/account")
        erasure.superseded_folders(spark, args.store).write.parquet(f"{args.out}/superseded")
    elif args.command == "stream-log":
        streams.stream_parse_log(
            spark, args.landing, args.events, args.quarantine, args.checkpoint, args.files_per_batch
        )


if __name__ == "__main__":
    main()
