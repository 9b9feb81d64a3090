"""Run one job from the command line.

    python -m tesela JOB DATA_DIR [--out PATH] [--cores N]
    python -m tesela write_wordcount_spanish DATA_DIR --out PATH
    python -m tesela run_text_reports DATA_DIR --out PATH
    python -m tesela run_trip_reports DATA_DIR --out PATH [--year Y] [--k N] [--export-to PATH]

``JOB`` is a job name such as ``wordcount_spanish`` or ``trips_summary``;
``DATA_DIR`` holds the input tables as ``<table>.parquet``. Without ``--out``
the first rows are printed; with it the result is written there as Parquet.
The other forms write the text and trip jobs' own files and tables to ``--out``.
"""

from __future__ import annotations

import argparse

from tesela.plans import custom_jobs, search_jobs, text_jobs, trip_analytics, trip_jobs, trip_pipeline
from tesela.session import local_session
from tesela.sources.tables import table_path
from tesela.streaming import text_streams, trip_streams

MODULES = [text_jobs, custom_jobs, search_jobs, trip_jobs, trip_pipeline, trip_analytics, text_streams, trip_streams]


# Jobs that lay out their own files below ``--out``.
WRITERS = {
    "write_wordcount_spanish": lambda spark, args: text_jobs.write_wordcount_spanish(
        text_jobs.corpus_lines(spark, args.data_dir), args.out
    ),
    "run_text_reports": lambda spark, args: text_jobs.run_text_reports(
        text_jobs.corpus_lines(spark, args.data_dir), args.out
    ),
    "run_trip_reports": lambda spark, args: trip_pipeline.run_trip_reports(
        spark, table_path(args.data_dir, "trip_records"), args.out, args.year, args.k, args.export_to
    ),
}


def find_job(name: str):
    """The job function called ``name``."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    """Parse arguments and run one job."""
    parser = argparse.ArgumentParser(prog="python -m tesela")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--cores", default="*")
    parser.add_argument("--year", default="2026")
    parser.add_argument("--k", type=int, default=10)
    parser.add_argument("--export-to")
    args = parser.parse_args()
    if args.job in WRITERS:
        if not args.out:
            parser.error(f"{args.job} needs --out")
        WRITERS[args.job](local_session(args.cores), args).show(20, truncate=False)
        return
    job = find_job(args.job)
    spark = local_session(args.cores)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
