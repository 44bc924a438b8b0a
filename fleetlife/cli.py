"""Command line: ``python -m fleetlife list``, ``... job NAME``, ``... study NAME`` and ``... convert``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from fleetlife.models.protocols import Protocol
from fleetlife.plans import (
    clustering,
    evaluation,
    explore,
    features,
    holdout,
    ingest,
    linear,
    recurrent,
    regressors,
    sensitivity,
    serving,
    studies,
)
from fleetlife.schema import CHANNELS, Constants
from fleetlife.session import get_session
from fleetlife.sources.logs import read_telemetry
from fleetlife.sources.workspace import Workspace
from fleetlife.streaming import landing, monitors, tables

JOB_MODULES = (
    ingest,
    explore,
    features,
    holdout,
    clustering,
    linear,
    regressors,
    recurrent,
    sensitivity,
    serving,
    evaluation,
    studies,
    landing,
    tables,
    monitors,
)

STUDIES = {
    "single-dataset": studies.run_single_dataset,
    "fleet-recipes": studies.run_fleet_recipes,
    "sequence-models": studies.run_sequence_models,
    "measured-baselines": studies.run_measured_baselines,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job module functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {_get_doc_summary(job)}")
        return
    commands = {"job": _run_job, "study": _run_study, "convert": _convert}
    commands[options.command](options).show(truncate=40)


def _run_job(options: argparse.Namespace) -> DataFrame:
    spark = get_session(options.master)
    job = discover_jobs()[options.name]
    kwargs = {"tuned": options.tuned} if options.tuned else {}
    if _parse_constants(options) != Constants():
        kwargs["constants"] = _parse_constants(options)
    job_params = inspect.signature(job).parameters
    if unsupported := kwargs.keys() - job_params.keys():
        raise SystemExit(
            f"{options.name} takes no {' or '.join(sorted(unsupported))} option"
        )
    if "output" in job_params:
        kwargs["output"] = options.output
    result = job(spark, options.data, **kwargs)
    return (
        Workspace(spark, options.output).write(result, "result")
        if options.output
        else result
    )


def _run_study(options: argparse.Namespace) -> DataFrame:
    kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in ("dataset", "baselines", "protocol")
    }
    run = STUDIES[options.name]
    return run(
        get_session(options.master),
        options.input,
        options.output,
        constants=_parse_constants(options),
        **kwargs,
    )


def _convert(options: argparse.Namespace) -> DataFrame:
    spark = get_session(options.master)
    return Workspace(spark, options.output).write(
        read_telemetry(spark, options.input, options.channels), "readings"
    )


def _parse_constants(options: argparse.Namespace) -> Constants:
    return Constants(**{name: getattr(options, name) for name in asdict(Constants())})


def _add_constant_arguments(parser: argparse.ArgumentParser) -> None:
    for name, default in asdict(Constants()).items():
        parser.add_argument(
            f"--{name}", type=int, default=default, help=f"default {default}"
        )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlife", description="Remaining-useful-life analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    job = subparsers.add_parser("job", help="run one job on a folder of Parquet tables")
    job.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job.add_argument("--data", required=True, help="folder of the tables")
    job.add_argument(
        "--output", help="folder for the job's own tables and for its result"
    )
    job.add_argument(
        "--tuned", help="output folder of an earlier tuning, to score with"
    )
    _add_constant_arguments(job)

    convert = subparsers.add_parser(
        "convert", help="turn clean log files of any width into a Parquet table"
    )
    convert.add_argument(
        "--input", required=True, help="a log file, or a folder of them"
    )
    convert.add_argument("--output", required=True, help="folder for the table")
    convert.add_argument(
        "--channels",
        nargs="+",
        default=CHANNELS,
        help="names of the fields after unit and cycle",
    )

    study_command = subparsers.add_parser(
        "study", help="run a whole study on log files"
    )
    study_parsers = study_command.add_subparsers(dest="name", required=True)
    for name, run in STUDIES.items():
        study = study_parsers.add_parser(name, help=_get_doc_summary(run))
        study.add_argument("--input", required=True, help="folder of the log files")
        study.add_argument(
            "--output", required=True, help="folder for the study's tables"
        )
        _add_constant_arguments(study)
    for name in ("single-dataset", "fleet-recipes"):
        study_parsers.choices[name].add_argument(
            "--protocol", type=Protocol, choices=list(Protocol), default=Protocol.ROWS
        )
    study_parsers.choices["single-dataset"].add_argument(
        "--dataset", default="FD001", help="the fleet to study"
    )
    study_parsers.choices["sequence-models"].add_argument(
        "--baselines", help="Parquet table of the errors to beat"
    )
    return parser
