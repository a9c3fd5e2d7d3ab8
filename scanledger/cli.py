"""Run any job from the command line: ``python -m scanledger JOB --data FOLDER --output FOLDER``.

Credentials are read from environment variables, never from arguments: ``JDBC_USER`` and ``JDBC_PASSWORD`` for
the database, and the standard ``AWS_ACCESS_KEY_ID`` and ``AWS_SECRET_ACCESS_KEY`` for the object store.
"""

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scanledger.plans import (
    analysis,
    dashboard,
    end_to_end,
    invoices,
    models,
    quality,
    resumes,
    scans,
    students,
    tables,
)
from scanledger.schemas import SPLIT_COLUMNS
from scanledger.session import build_session, build_object_store_settings
from scanledger.sources.csv_files import write_csv
from scanledger.sources.jdbc import JdbcStore
from scanledger.sources.outputs import Output, open_output
from scanledger.streaming import jobs as streams
from scanledger.streaming.runner import Pace

_MODULES = (
    scans,
    invoices,
    tables,
    dashboard,
    analysis,
    quality,
    resumes,
    students,
    models,
    end_to_end,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_IMPORTED_OPTIONS = ("recognizer", "renderer", "engine")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = _parser()
    args = parser.parse_intermixed_args(argv)
    job = JOBS[args.job]
    job_params = list(inspect.signature(job).parameters)[2:]
    options = dict(args.options)
    if unknown := sorted(options.keys() - set(job_params)):
        parser.error(
            f"{args.job} has no option {', '.join(unknown)}; it takes: {', '.join(job_params) or 'none'}"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scanledger").setLevel(logging.INFO)
    settings = (
        build_object_store_settings(args.s3_endpoint) if args.s3_endpoint else None
    )
    spark = build_session(f"scanledger {args.job}", args.master, settings)

    file_output = open_output(spark, args.output)
    store = (
        _create_jdbc_store(spark, args.tables) if args.tables else file_output.tables
    )
    output = Output(spark, file_output.folder, store, single_files=not args.csv_parts)
    common_options = {"output": output, "pace": Pace(interval=args.every)}
    options |= {
        name: value for name, value in common_options.items() if name in job_params
    }

    result_df = job(
        spark,
        (
            _create_jdbc_store(spark, args.data)
            if args.data.startswith("jdbc:")
            else args.data
        ),
        **options,
    )
    if args.output and "output" not in job_params:
        result_df = output.save_table(args.job, result_df)
    if args.csv:
        write_csv(result_df, args.csv)
    result_df.show(args.show, truncate=40)


def _parser() -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "scanledger",
        description=__doc__,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB")
    add(
        "options",
        nargs="*",
        type=_option,
        metavar="NAME=VALUE",
        help="options of the job, such as recover=true",
    )
    add("--data", required=True, help="the folder or JDBC URL of the input tables")
    add("--output", help="the folder for files, tables and reports")
    add(
        "--tables",
        metavar="JDBC_URL",
        help="store tables in this database instead of the output folder",
    )
    add("--csv", metavar="FOLDER", help="also write the result there as CSV")
    add(
        "--csv-parts",
        action="store_true",
        help="write folders of CSV parts where a job would write one file",
    )
    add(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running and look for new files this often",
    )
    add("--s3-endpoint", help="the S3-compatible endpoint behind s3a:// paths")
    add("--master", help="the Spark master, unless spark-submit sets it")
    add("--show", type=int, default=20, metavar="ROWS", help="how many rows to print")
    return parser


def _option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, where the value is JSON, a plain string or, for OCR functions, ``module:name``."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    if name in _IMPORTED_OPTIONS:
        return name, pkgutil.resolve_name(value)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _create_jdbc_store(spark: SparkSession, url: str) -> JdbcStore:
    credentials = {
        "user": os.environ.get("JDBC_USER"),
        "password": os.environ.get("JDBC_PASSWORD"),
    }
    return JdbcStore(
        spark,
        url,
        SPLIT_COLUMNS,
        **{name: value for name, value in credentials.items() if value},
    )
