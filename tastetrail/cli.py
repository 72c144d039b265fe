"""Sequence-aware collaborative filtering on Spark: run experiments on rating files, load files, or run a job."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException

from tastetrail.jobs import all_jobs
from tastetrail.operators.factor_model import AlsParams
from tastetrail.plans.experiments import (
    EXPERIMENTS,
    read_line_counts,
    format_report,
    run_experiment,
)
from tastetrail.session import build_session
from tastetrail.sources.formats import FORMATS
from tastetrail.sources.ingest import RejectedLineError, ingest
from tastetrail.sources.lines import ENCODINGS, TextFiles
from tastetrail.sources.release import publish_release, get_release_files
from tastetrail.sources.versions import publish

MODEL_OPTIONS = {"rank": int, "iterations": int, "reg": float, "seed": int}


class UsageError(Exception):
    """Raised when the arguments parse but are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except (
        RejectedLineError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _parser() -> argparse.ArgumentParser:
    model_parser = argparse.ArgumentParser(add_help=False)
    for name, arg_type in MODEL_OPTIONS.items():
        model_parser.add_argument(
            f"--{name}",
            type=arg_type,
            help=f"of the model; default {getattr(AlsParams, name)}",
        )
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input",
        required=True,
        help="a file, or a folder that is searched recursively",
    )
    io_parser.add_argument("--output", required=True, help="folder for the results")
    io_parser.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="comma-separated, '::', or CSV without times",
    )
    io_parser.add_argument(
        "--pattern",
        default="*",
        help="read only files with such names, as in 'ratings*'",
    )
    io_parser.add_argument("--encoding", choices=ENCODINGS, default="UTF-8")

    parser = argparse.ArgumentParser(prog="tastetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    experiment_parser = subparsers.add_parser(
        "experiment",
        parents=[io_parser, model_parser],
        help="run an experiment on rating files",
    )
    experiment_parser.add_argument("name", choices=EXPERIMENTS)
    experiment_parser.add_argument(
        "--min-similarity", type=float, default=0.0, help="neighbours must exceed this"
    )
    experiment_parser.add_argument(
        "--variant",
        choices=("exact", "single_pass"),
        default="exact",
        help="of the edit distance",
    )
    experiment_parser.set_defaults(command=_run_experiment)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[io_parser], help="load files into a typed table"
    )
    ingest_parser.add_argument(
        "table",
        choices=sorted({table for tables in FORMATS.values() for table in tables}),
    )
    ingest_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a rejected line instead of quarantining it",
    )
    ingest_parser.set_defaults(command=_run_ingest)

    publish_parser = subparsers.add_parser(
        "publish", help="load a whole CSV release as a store"
    )
    publish_parser.add_argument(
        "--input",
        required=True,
        help="folder of the ratings, movies, tags and links files",
    )
    publish_parser.add_argument("--output", required=True, help="folder for the store")
    publish_parser.set_defaults(command=_run_publish)

    run_parser = subparsers.add_parser(
        "run", parents=[model_parser], help="run a job on the store's tables"
    )
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the 'jobs' command"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of the store's tables"
    )
    run_parser.add_argument("--output", help="folder for the results")
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _model_options(args: argparse.Namespace) -> dict[str, float]:
    return {
        name: getattr(args, name)
        for name in MODEL_OPTIONS
        if getattr(args, name) is not None
    }


def _model_params(args: argparse.Namespace, defaults: AlsParams) -> AlsParams:
    try:
        return replace(defaults, **_model_options(args))
    except ValueError as error:
        raise UsageError(error) from error


def _run_experiment(args: argparse.Namespace) -> None:
    if not 0 <= args.min_similarity < 1:
        raise UsageError("--min-similarity must be at least 0 and below 1")
    if (
        EXPERIMENTS[args.name].needs_times
        and "ts" not in FORMATS[args.format]["ratings"].columns
    ):
        raise UsageError(f"the {args.name} experiment needs the times of the ratings")
    files = TextFiles(args.input, args.encoding, args.pattern)
    params = _model_params(args, EXPERIMENTS[args.name].params)
    neighbor_options = {"min_similarity": args.min_similarity, "variant": args.variant}
    spark = build_session()
    metrics_df = run_experiment(
        spark, args.name, files, args.output, args.format, params, **neighbor_options
    )
    if not read_line_counts(spark, args.output)["n_accepted"]:
        raise RejectedLineError(
            f"no line of {args.input} fits --format {args.format}; see {args.output}/input"
        )
    metrics_df.show()
    print(format_report(spark, args.output))


def _run_ingest(args: argparse.Namespace) -> None:
    if args.table not in FORMATS[args.format]:
        raise UsageError(f"the {args.format} release has no {args.table}")
    files = TextFiles(args.input, args.encoding, args.pattern)
    ingest(
        build_session(),
        files,
        FORMATS[args.format][args.table],
        args.output,
        args.strict,
    ).show()


def _run_publish(args: argparse.Namespace) -> None:
    publish_release(
        build_session(), get_release_files(args.input), args.output
    ).groupBy("status").count().show()


def _run(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    job_parameters = inspect.signature(job).parameters
    job_kwargs = {}
    if "params" in job_parameters:
        job_kwargs["params"] = _model_params(args, job_parameters["params"].default)
    elif _model_options(args):
        raise UsageError(f"{args.job} fits no model")
    if "output_dir" in job_parameters:
        job_kwargs["output_dir"] = args.output
    result_df = job(build_session(), args.data, **job_kwargs)
    if args.output and "output_dir" not in job_parameters:
        result_df = publish(result_df, args.job, args.output)
    result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
