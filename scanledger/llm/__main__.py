"""Run one corpus job and save its result: ``python -m scanledger.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from scanledger.llm.jobs import JOBS
from scanledger.session import build_session
from scanledger.sources.outputs import open_output


def main(argv: Sequence[str] | None = None) -> None:
    """Save the result as a table named after the job, alongside any files it writes, and show the first rows."""
    jobs = {job.__name__: job for job in JOBS}
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job)}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "scanledger.llm",
        description=__doc__,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the result and for token or archive files",
    )
    args = parser.parse_args(argv)

    spark = build_session(f"scanledger {args.job}")
    job = jobs[args.job]
    output = open_output(spark, args.output)
    options = (
        {"folder": output.path(args.job)}
        if "folder" in inspect.signature(job).parameters
        else {}
    )
    output.save_table(args.job, job(spark, args.data, **options)).show(truncate=40)


if __name__ == "__main__":
    main()
