"""Command line: the report job, single queries, the crash summary table and stream updates.

    spark-submit --py-files crashlens.zip crashlens/__main__.py report --input_dir DATA --output_dir OUT
    python -m crashlens report --input_dir DATA --output_dir OUT [--format csv]
    python -m crashlens query NAME --input_dir DATA [--output_dir OUT]
    python -m crashlens stream JOB --landing DIR --table DIR --checkpoint DIR
    python -m crashlens summary --input_dir DATA --table DIR [--previous OLD]
    python -m crashlens import --extract DIR --output_dir OUT
    python -m crashlens supplement --input_dir DATA --tables_dir NEW --output_dir OUT
    python -m crashlens list

``report`` writes the eight CSV report folders below ``--output_dir`` and
prints the rows written per folder. ``query`` runs one function of
:mod:`crashlens.jobs` and shows its result, or writes it as Parquet to
``--output_dir``. ``summary`` writes the per-crash summary of
the tables as a new table; with ``--previous`` the new table also keeps the
crashes of an earlier one (a crash in both takes the new summary wholly).
``import`` turns a delivered extract (six CSV files) into typed Parquet tables.
``supplement`` applies the later delivery beside the tables, writes the current
tables to ``--tables_dir`` and the reports on them to ``--output_dir``.
``stream`` processes the table files that arrived in the
landing folder since its last run, updates its result table, and stops; run
it on a schedule, with the same folders each time. The session comes from
``spark-submit`` or the environment; this module only names the application.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from crashlens import jobs
from crashlens.plans import summary, supplements
from crashlens.plans.report import run_report_job
from crashlens.sources.catalog import load_crash_tables
from crashlens.sources.extract import import_extract
from crashlens.streaming import incremental, sessions

# Stream job name -> the update it runs.
STREAM_JOBS = {
    "male_fatal_crash_count": incremental.update_male_fatal_crash_count,
    "motorcycle_crash_count": incremental.update_motorcycle_crash_count,
    "make_casualty_totals": incremental.update_make_casualty_totals,
    "new_units": incremental.append_new_units,
    "user_sessions": sessions.update_user_sessions,
}


def available_queries() -> dict:
    """The public query functions of :mod:`crashlens.jobs`, by name."""
    return {name: fn for name, fn in sorted(vars(jobs).items())
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
            and not name.startswith("_")}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="load, clean, analyse and write the eight CSV reports")
    rep.add_argument("--input_dir", required=True, help="folder holding the six crash tables")
    rep.add_argument("--output_dir", required=True, help="folder receiving the report folders")
    rep.add_argument("--format", default="parquet", choices=["parquet", "csv"],
                     help="file format of the tables (<table>.parquet or <table>.csv)")
    rep.add_argument("--parallel", type=int, default=4,
                     help="reports computed and written at the same time")
    rep.add_argument("--persist_inputs", action="store_true",
                     help="cache the columns the reports read for the run")
    one = sub.add_parser("query", help="run one query of crashlens.jobs")
    one.add_argument("name", help="function name in crashlens.jobs, e.g. speeding_makes")
    one.add_argument("--input_dir", required=True)
    one.add_argument("--output_dir", help="write the result here as Parquet instead of showing it")
    summ = sub.add_parser("summary", help="write the per-crash summary table")
    summ.add_argument("--input_dir", required=True, help="folder holding the six crash tables")
    summ.add_argument("--table", required=True, help="the summary table to write")
    summ.add_argument("--previous", help="an earlier summary table to merge the new one with")
    imp = sub.add_parser("import", help="turn a delivered CSV extract into typed Parquet tables")
    imp.add_argument("--extract", required=True, help="folder holding the extract's six files")
    imp.add_argument("--output_dir", required=True, help="new folder receiving the tables")
    supp = sub.add_parser("supplement", help="apply a later delivery and write the reports anew")
    supp.add_argument("--input_dir", required=True, help="folder of the crash_ and supp_ tables")
    supp.add_argument("--tables_dir", required=True, help="new folder receiving the current tables")
    supp.add_argument("--output_dir", required=True, help="folder receiving the report folders")
    sub.add_parser("list", help="list the queries and stream jobs with what each computes")
    stream = sub.add_parser("stream", help="update an incremental result from newly arrived files")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--landing", required=True, help="folder where table files arrive")
    stream.add_argument("--table", required=True, help="result table the job keeps up to date")
    stream.add_argument("--checkpoint", required=True, help="progress and state of the job")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in available_queries().items():
            print(f"{name:42s} {(job.__doc__ or '').strip().splitlines()[0]}")
        for name, update in sorted(STREAM_JOBS.items()):
            print(f"stream {name:35s} {(update.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = SparkSession.builder.appName("crashlens").getOrCreate()
    if args.command == "report":
        counts = run_report_job(spark, args.input_dir, args.output_dir, args.format,
                                parallel=args.parallel, persist_inputs=args.persist_inputs)
        counts.show(truncate=False)
        return 0
    if args.command == "summary":
        batch = summary.summarise_crashes(load_crash_tables(spark, args.input_dir))
        if args.previous:
            summary.merge_summary(spark, args.previous, batch, args.table)
        else:
            summary.write_summary(batch, args.table)
        return 0
    if args.command == "import":
        import_extract(spark, args.extract, args.output_dir).show(truncate=False)
        return 0
    if args.command == "supplement":
        supplements.supplement_report_job(spark, args.input_dir, args.tables_dir,
                                          args.output_dir).show(200, truncate=False)
        return 0
    if args.command == "stream":
        STREAM_JOBS[args.job](spark, args.landing, args.table, args.checkpoint)
        return 0
    job = available_queries().get(args.name)
    if job is None:
        print(f"unknown query {args.name!r}", file=sys.stderr)
        return 2
    result = job(spark, args.input_dir)
    if args.output_dir:
        result.write.mode("overwrite").parquet(args.output_dir)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
