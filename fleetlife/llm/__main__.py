"""Command line: ``python -m fleetlife.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from fleetlife.llm import jobs
from fleetlife.session import get_session
from fleetlife.sources.workspace import Workspace

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job, write its ``result`` table to the output folder, and print the first rows."""
    summaries = "\n".join(
        f"{name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "fleetlife.llm", epilog=summaries, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the job's own files and for its result",
    )
    options = parser.parse_args(argv)

    spark, job = get_session(), JOBS[options.job]
    kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    Workspace(spark, options.output).write(
        job(spark, options.data, **kwargs), "result"
    ).show(truncate=40)


if __name__ == "__main__":
    main()
