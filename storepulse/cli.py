"""Command-line interface: ``python -m storepulse JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from storepulse import plans, streaming
from storepulse.session import build_session
from storepulse.sources.sinks import KeyedTable
from storepulse.streaming.runner import Pace
from storepulse.workspace import scratch_scope

Job = Callable[..., DataFrame | None]

# argparse settings for the job parameters that are exposed as command-line options.
_JOB_OPTIONS = {
    "run_key": {
        "help": "name of this run; running again under the same name publishes nothing twice"
    },
    "new_only": {
        "action": "store_true",
        "help": "pass over the messages that exist at the first start",
    },
    "lateness": {
        "help": "how long a row waits for its partners, such as '2 days'; by default for ever"
    },
    "userids": {
        "type": int,
        "nargs": "+",
        "help": "the shoppers to recommend to, in place of the stored requests",
    },
    "campaign": {
        "action": "store_true",
        "help": "add the promotion report to each recommendation",
    },
    "promotion_seconds": {
        "type": float,
        "help": "time between promotion reports when following",
    },
    "shortlist": {
        "type": int,
        "help": "show the model only this many of the most urgent products",
    },
    "model_folder": {
        "help": "folder with the sentence model's model.onnx and tokenizer.json"
    },
    "language_model": {
        "type": pkgutil.resolve_name,
        "help": "module:function that answers a list of prompts",
    },
    "brokers": {"help": "where to send the messages, as kafka://HOST:PORT,..."},
}


def find_jobs() -> dict[str, Job]:
    """Discover jobs by name: public functions in the job packages whose first parameters are ``spark, source``."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    functions = [
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    ]
    return {
        name: function
        for name, function in sorted(functions, key=lambda member: member[0])
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        if function.__module__.startswith((plans.__name__, streaming.__name__))
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="storepulse", description="Run one of the store's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the result tables and checkpoints",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        parameters = inspect.signature(job).parameters
        for option in (option for option in _JOB_OPTIONS if option in parameters):
            required = parameters[option].default is inspect.Parameter.empty
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **_JOB_OPTIONS[option],
            )
        if "pace" in parameters:
            subparser.add_argument(
                "--follow",
                action="store_true",
                help="keep running as new input arrives",
            )
            subparser.add_argument(
                "--interval-seconds",
                type=float,
                help="time between batches when following",
            )
            subparser.add_argument(
                "--run-seconds", type=float, help="stop following after this long"
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="cut a backlog into batches of this many files",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 1 if the job is a check with any failed rows, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("storepulse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"storepulse {args.name}", args.master
    )
    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(
            args.follow, args.interval_seconds, args.run_seconds, args.files_per_batch
        )

    with scratch_scope(spark):
        result = args.job(spark, args.input, **job_kwargs)
        if "output" not in parameters:
            result = KeyedTable(spark, f"{args.output}/{args.name}").replace(result)
        if result is None or "passed" not in result.columns:
            return 0
        result.orderBy("passed", *result.columns[:2]).show(truncate=False)
        return 0 if result.where("NOT passed").isEmpty() else 1
