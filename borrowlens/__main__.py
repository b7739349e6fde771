"""Command line for the main jobs, for ``spark-submit`` or ``python -m borrowlens``.

    python -m borrowlens prepare  (--raw DIR | --csv DIR) --output DIR [--keep-id] [--exact]
    python -m borrowlens train    (--prepared DIR | --csv DIR) --model DIR
    python -m borrowlens score    --model DIR --table DIR --checkpoints DIR (--topic DIR [--glob NAME] | --kafka SERVERS --subscribe TOPIC) [--start earliest|latest|TIME] [--until-idle] [--no-console]
    python -m borrowlens inspect  --table DIR [--rows N]

``prepare`` reads ``borrower_records.parquet`` from the raw folder, or a folder of CSV files
with headers; from CSV it also writes CSV, which ``train --csv`` reads. ``score`` runs the
scoring stream until stopped, or with ``--until-idle`` scores what has arrived and
stops (the scheduled daily run).
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from borrowlens.plans.model_queries import train_job
from borrowlens.plans.prepare import PREPARED_COLUMNS, prepare_job
from borrowlens.plans.inspect import inspect_job
from borrowlens.plans.preparation_queries import prepare_csv_files
from borrowlens.sources.csv_files import read_csv
from borrowlens.sources.tables import borrower_records
from borrowlens.streaming.jobs import MessageSource, Sinks, score_available, scoring_job


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="borrowlens")
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("prepare", help="raw export to prepared features")
    raw = p.add_mutually_exclusive_group(required=True)
    raw.add_argument("--raw", help="folder with the export as Parquet")
    raw.add_argument("--csv", help="folder with the export as CSV files")
    p.add_argument("--output", required=True)
    p.add_argument("--keep-id", action="store_true")
    p.add_argument("--exact", action="store_true", help="exact quartiles for the fences")
    t = jobs.add_parser("train", help="fit and save the credit forest")
    prepared = t.add_mutually_exclusive_group(required=True)
    prepared.add_argument("--prepared", help="prepared rows as Parquet")
    prepared.add_argument("--csv", help="prepared rows as CSV")
    t.add_argument("--model", required=True)
    s = jobs.add_parser("score", help="score the message topic into the prediction table")
    s.add_argument("--model", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoints", required=True)
    s.add_argument("--topic", help="landing folder of message files")
    s.add_argument("--glob", help="file-name filter inside the landing folder")
    s.add_argument("--kafka", help="bootstrap servers")
    s.add_argument("--subscribe", help="Kafka topic")
    s.add_argument("--format", default="parquet", help="table format, e.g. parquet or delta")
    s.add_argument("--start", default="earliest", help="where a first run starts: earliest, latest or an ISO time such as 2026-04-01T00:00+00:00")
    s.add_argument("--until-idle", action="store_true")
    s.add_argument("--no-console", action="store_true")
    i = jobs.add_parser("inspect", help="show rows of the prediction table")
    i.add_argument("--table", required=True)
    i.add_argument("--format", default="parquet")
    i.add_argument("--rows", type=int, default=20)
    return parser


def main(argv=None) -> None:
    """Parse the command line and run one job in a new or existing session."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"borrowlens-{args.job}").getOrCreate()
    if args.job == "prepare":
        options = {"keep_id": args.keep_id, "method": "exact" if args.exact else "approx"}
        if args.csv:
            prepare_csv_files(spark, args.csv, args.output, **options)
        else:
            prepare_job(spark, borrower_records(spark, args.raw), args.output, **options)
    elif args.job == "train":
        prepared = (read_csv(spark, args.csv) if args.csv else spark.read.parquet(args.prepared)).select(*PREPARED_COLUMNS)
        _model, summary = train_job(spark, prepared, args.model)
        summary.show()
    elif args.job == "score":
        if args.kafka:
            source = MessageSource(format="kafka", options={"kafka.bootstrap.servers": args.kafka, "subscribe": args.subscribe})
        else:
            source = MessageSource(path=args.topic, glob=args.glob)
        sinks = Sinks(table=args.table, checkpoints=args.checkpoints, format=args.format)
        start = args.start if args.start in ("earliest", "latest") else datetime.fromisoformat(args.start)
        if args.until_idle:
            score_available(spark, source, args.model, sinks, start)
        else:
            scoring_job(spark, source, args.model, sinks, console=not args.no_console, start=start)
    elif args.job == "inspect":
        inspect_job(spark, args.table, args.rows, args.format)


if __name__ == "__main__":
    main()
