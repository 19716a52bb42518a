"""Report jobs from a folder of text logs to report files.

Run one with ``spark-submit --py-files logsift.zip logsift/plans/jobs.py <job>
<input> <output> [pattern] [--seconds N] [--ascending]`` (or ``python -m logsift.plans.jobs ...`` on one
machine), where ``<job>`` is one of ``levels``, ``errors``, ``totals``,
``longest``, ``longest-csv`` or ``all`` of them at once. Every text file under ``<input>`` is read,
one row per line. The output folder must not exist; it appears only once the
whole report is committed, so a rerun after a failed run writes the same
files.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.timekeys import bucket_start, padded_key
from logsift.operators import reports as R
from logsift.operators.parsing import parse_log_tokens
from logsift.plans import reports as P
from logsift.session import materialize
from logsift.sources.fs import refuse_existing
from logsift.sources.sinks import write_csv, write_key_value_text
from logsift.sources.text import read_report, scan_log_lines


def run_level_distribution_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pattern: str | None = None,
    seconds: int = 1,
) -> DataFrame:
    """Write ``time_key level<TAB>n`` lines ordered by time_key then level."""
    report = P.level_distribution_from_lines(scan_log_lines(spark, input_dir), pattern, seconds)
    write_key_value_text(report, output_dir, ["time_key", "level"], "n")
    return report


def run_error_ranking_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pattern: str | None = None,
    ascending: bool = False,
    seconds: int = 1,
) -> DataFrame:
    """Write ``time_key<TAB>n_errors`` lines in ranking order."""
    report = P.error_ranking_from_lines(scan_log_lines(spark, input_dir), pattern, ascending, seconds)
    write_key_value_text(report, output_dir, ["time_key"], "n_errors")
    return report


def run_level_totals_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write ``level<TAB>n`` lines ordered by level."""
    report = P.level_totals_from_lines(scan_log_lines(spark, input_dir))
    write_key_value_text(report, output_dir, ["level"], "n")
    return report


def run_longest_message_job(
    spark: SparkSession, input_dir: str, output_dir: str, pattern: str | None = None
) -> DataFrame:
    """Write ``level<TAB>max_len`` lines ordered by level."""
    report = P.longest_message_from_lines(scan_log_lines(spark, input_dir), pattern)
    write_key_value_text(report, output_dir, ["level"], "max_len")
    return report


def run_longest_message_csv_job(
    spark: SparkSession, input_dir: str, output_dir: str, pattern: str | None = None
) -> DataFrame:
    """Write ``level,max_len`` lines, no header, ordered by level."""
    report = P.longest_message_from_lines(scan_log_lines(spark, input_dir), pattern)
    write_csv(report, output_dir, sep=",")
    return report


def run_all_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pattern: str | None = None,
    seconds: int = 1,
    ascending: bool = False,
) -> DataFrame:
    """Write all four reports, each to its own folder under ``output_dir``, from one pass over the text files.

    Lines are counted once by time, level and whether they contain ``pattern``;
    the reports are made from these counts. With ``seconds`` above 1 the first
    two count by bucket and leave out lines whose time is not valid. Returns
    ``report, line_no, line`` of every line written, read back from the files.
    """
    refuse_existing(spark, output_dir)
    tokens = parse_log_tokens(scan_log_lines(spark, input_dir).select("line"))
    key = F.col("time_key") if seconds == 1 else bucket_start(padded_key(F.col("time_key")), seconds)
    counted = tokens.groupBy(key.alias("time_key"), "level", R.pattern_found(pattern).alias("found")).agg(
        F.count("*").alias("n"), F.max(F.length("msg_token")).cast("long").alias("max_len")
    )
    counted = materialize(counted, "line-counts")
    found = counted.where("found")
    timed = found.where("time_key IS NOT NULL")
    longest = R.filter_known_levels(found).where("max_len IS NOT NULL").groupBy("level").agg(F.max("max_len").alias("max_len"))
    distribution = R.sort_by_key(R.level_distribution(timed, n="n"), ["time_key", "level"])
    ranking = R.rank_error_intervals(R.error_counts(timed, n="n"), ascending)
    totals = R.sort_by_key(R.level_counts(counted, "n"), ["level"])
    root = output_dir.rstrip("/")
    written = {
        "level_distribution_report": lambda to: write_key_value_text(distribution, to, ["time_key", "level"], "n"),
        "error_interval_ranking_report": lambda to: write_key_value_text(ranking, to, ["time_key"], "n_errors"),
        "level_totals_report": lambda to: write_key_value_text(totals, to, ["level"], "n"),
        "longest_message_csv_report": lambda to: write_csv(R.sort_by_key(longest, ["level"]), to),
    }
    parts = [read_report(spark, write(f"{root}/{name}")).select(F.lit(name).alias("report"), "line_no", "line") for name, write in written.items()]
    return reduce(DataFrame.union, parts)


JOBS = {
    "all": run_all_reports,
    "levels": run_level_distribution_job,
    "errors": run_error_ranking_job,
    "totals": run_level_totals_job,
    "longest": run_longest_message_job,
    "longest-csv": run_longest_message_csv_job,
}


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if len(argv) < 3 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    parser = argparse.ArgumentParser(prog="logsift.plans.jobs", description="Write a report over text logs.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("pattern", nargs="?", help="count only lines that contain this regex")
    parser.add_argument("--seconds", type=int, help="bucket width of levels and errors (default 1)")
    parser.add_argument("--ascending", action="store_true", help="fewest errors first (errors only)")
    args = parser.parse_args(argv)
    options = {"pattern": args.pattern, "seconds": args.seconds, "ascending": args.ascending or None}
    options = {name: value for name, value in options.items() if value is not None}
    if unknown := options.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    if options.get("seconds", 1) < 1:
        parser.error("--seconds must be 1 or more")
    spark = SparkSession.builder.appName(f"logsift-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.input, args.output, **options)
    return 0


if __name__ == "__main__":
    sys.exit(main())
