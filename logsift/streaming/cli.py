"""Run a streaming job once over everything that has landed, then stop.

Scheduled runs resume from the checkpoint, so each run takes in only the files
that landed since the previous one::

    python -m logsift.streaming.cli ingest --landing L --manifest M \\
        --table T --quarantine Q --checkpoint C
    python -m logsift.streaming.cli record-dedup --landing L --out O --checkpoint C
    python -m logsift.streaming.cli archive-append --landing L --out A --checkpoint C
    python -m logsift.streaming.cli level-totals --landing L --out U --checkpoint C
    python -m logsift.streaming.cli level-distribution --landing L --out U --checkpoint C
    python -m logsift.streaming.cli error-windows --landing L --out U --checkpoint C
    python -m logsift.streaming.cli pattern-matches --landing L --searches S --out U --checkpoint C

The aggregate jobs write their updates under ``--out``; the ``*_result``
functions of :mod:`logsift.streaming.records` and :mod:`logsift.streaming.files`
read the current totals from there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logsift.operators.searches import usable_searches
from logsift.session import configure
from logsift.streaming import files, records


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logsift.streaming.cli", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)
    ingest = sub.add_parser("ingest", help="parse landed log lines into a table and a quarantine")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--manifest", required=True, help="Parquet table of the log files")
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--quarantine", required=True)
    ingest.add_argument("--checkpoint", required=True)
    for name, text in (
        ("record-dedup", "append each landed event once to a Parquet table"),
        ("archive-append", "append each landed event once to the day-partitioned text archive"),
        ("level-totals", "keep per-level line totals of landed log lines"),
        ("level-distribution", "keep per-second level counts of landed events"),
        ("error-windows", "keep ERROR counts per one-minute event-time window"),
        ("pattern-matches", "keep matching events per saved search and minute"),
    ):
        job = sub.add_parser(name, help=text)
        job.add_argument("--landing", required=True)
        job.add_argument("--out", required=True)
        job.add_argument("--checkpoint", required=True)
        if name == "pattern-matches":
            job.add_argument("--searches", required=True, help="Parquet table of saved searches")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"logsift-{args.job}").getOrCreate())
    if args.job == "ingest":
        manifest = spark.read.parquet(args.manifest)
        files.run_incremental_ingest(
            spark, args.landing, manifest, args.table, args.quarantine, args.checkpoint
        )
    elif args.job == "record-dedup":
        records.run_record_dedup(spark, args.landing, args.out, args.checkpoint)
    elif args.job == "archive-append":
        records.run_archive_append(spark, args.landing, args.out, args.checkpoint)
    elif args.job == "level-totals":
        files.run_level_totals(spark, args.landing, args.out, args.checkpoint)
    elif args.job == "level-distribution":
        records.run_level_distribution(spark, args.landing, args.out, args.checkpoint)
    elif args.job == "error-windows":
        records.run_error_counts_watermarked(spark, args.landing, args.out, args.checkpoint)
    else:
        searches = usable_searches(spark.read.parquet(args.searches))
        records.run_pattern_match_counts(spark, args.landing, searches, args.out, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
