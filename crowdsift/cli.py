"""Run any job from the command line: ``crowdsift JOB DATA_DIR [options]``.

A job is a public function in ``plans`` or ``streaming`` that takes a SparkSession and a data
directory. Its docstring becomes the help text, and its keyword parameters become CLI options.
"""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from crowdsift import plans, streaming
from crowdsift.functions.actions import Cuts
from crowdsift.operators.alerts import AlertRule
from crowdsift.operators.scoring import RuleScorer, Scorer
from crowdsift.runtime import build_session, local_settings
from crowdsift.sources.exports import FORMATS, write_export
from crowdsift.streaming.job import StreamOptions

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return jobs by name from the given modules, defaulting to ``plans`` and ``streaming``."""
    modules = modules or [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and [*inspect.signature(function).parameters][:2] == ["spark", "data_dir"]
    }


def _read_json_file(path: str):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def _moment_or_clock(text: str) -> datetime | None:
    return None if text == "clock" else _moment(text)


def _cuts(text: str) -> Cuts:
    if text.endswith(".json"):
        return Cuts.from_config(_read_json_file(text))
    suppress, challenge, block = map(float, text.split(","))
    return Cuts(suppress, challenge, block)


def _scorer(text: str) -> Scorer:
    if text.endswith(".json"):
        return RuleScorer.from_config(_read_json_file(text))
    return pkgutil.resolve_name(text)


def _weighted_scorer(text: str) -> tuple[Scorer, float]:
    scorer, _, weight = text.rpartition("=")
    return _scorer(scorer), float(weight)


def _alert_rules(path: str) -> list[AlertRule]:
    return [AlertRule(**rule) for rule in _read_json_file(path)]


# Keyword arguments for add_argument, keyed by the parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "datetime": {"type": _moment, "metavar": "ISO_TIME|now"},
    "datetime | None": {"type": _moment_or_clock, "metavar": "ISO_TIME|now|clock"},
    "Cuts": {"type": _cuts, "metavar": "SUPPRESS,CHALLENGE,BLOCK|CUTS.json"},
    "Scorer": {"type": _scorer, "metavar": "RULES.json|MODULE:NAME"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[AlertRule]": {"type": _alert_rules, "metavar": "RULES.json"},
    "Sequence[tuple[Scorer, float]]": {
        "type": _weighted_scorer,
        "nargs": "+",
        "metavar": "SCORER=WEIGHT",
    },
    "Mapping[str, int]": {"type": json.loads, "metavar": "JSON"},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
    "Mapping[str, object]": {"type": json.loads, "metavar": "JSON"},
    "DataFrame": {"metavar": "CSV_WITH_HEADER"},
}
# Help text for shared options. Job-specific options are documented in each job's description.
_OPTION_HELP = {
    "as_of": "the time to answer for, in UTC unless it has a zone",
    "hours": "how far to look back",
    "k": "how many entries to list",
    "output": "the folder for the tables that the job writes",
    "checkpoint": "the folder for the stream's progress; by default inside the output",
    "every": "keep running, with a trigger interval such as '30 seconds'",
    "files_per_batch": "the most input files that one micro-batch takes",
    "keep_seconds": "how long a result stays readable while the stream writes on",
    "idle_seconds": "after how long without input a running stream writes out what it holds back",
    "kafka_servers": "read from this broker, and publish any decisions to it",
    "cuts": "the risks from which each action applies; a file may add others for set periods",
    "models": "an output folder of retrain_and_promote, whose promoted models then decide",
    "text_files": "read the web log from these plain text files instead of its table",
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [*inspect.signature(job).parameters.values()][2:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    default = parameter.default
    if annotation == "StreamOptions":
        for stream_parameter in inspect.signature(StreamOptions).parameters.values():
            _add_option(parser, stream_parameter)
        return
    if (
        default is None
    ):  # Omitting the option gives None, so no CLI value needs to represent it.
        annotation = annotation.removesuffix(" | None")
    default_help = (
        f" (default: {default})" if isinstance(default, int | float | datetime) else ""
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=default is parameter.empty,
        default=argparse.SUPPRESS,
        help=_OPTION_HELP.get(parameter.name, "") + default_help,
        **_ARGPARSE_KWARGS_BY_TYPE[annotation],
    )


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "crowdsift", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(*modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        common = subparser.add_argument_group("for every job")
        common.add_argument(
            "--result", help="write the result to this new folder, not the screen"
        )
        common.add_argument("--result-format", choices=FORMATS, default="parquet")
        common.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser


def _build_job_arguments(spark: SparkSession, job: Job, given: dict) -> dict:
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        name = parameter.name
        if parameter.annotation == "StreamOptions":
            option_keys = given.keys() & {field.name for field in fields(StreamOptions)}
            job_kwargs[name] = StreamOptions(**{key: given[key] for key in option_keys})
        elif parameter.annotation == "DataFrame":
            job_kwargs[name] = spark.read.csv(given[name], header=True)
        elif name in given:
            job_kwargs[name] = given[name]
    return job_kwargs


def main(argv: Sequence[str] | None = None, *modules: ModuleType) -> None:
    """Run the job selected on the command line and show or write its result."""
    args = build_parser(*modules).parse_args(argv)
    spark = build_session(local_settings(args.local) if args.local else None)
    result_df = args.job(
        spark, args.data_dir, **_build_job_arguments(spark, args.job, vars(args))
    )
    if args.result:
        write_export(result_df, args.result_format, args.result)
    else:
        result_df.show(truncate=60)
