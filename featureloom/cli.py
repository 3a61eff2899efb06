"""Command-line interface for running the retail pipeline on your own files or a built-in job on a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs import (
    features,
    housekeeping,
    ingestion,
    modelling,
    preparation,
    profiling,
    reuse,
    streams,
)
from featureloom.plans.retail import run_retail_features
from featureloom.session import build_session
from featureloom.sources.retail import CsvSources, ParquetSources
from featureloom.sources.tables import write_table

JOB_MODULES = (
    preparation,
    ingestion,
    features,
    reuse,
    profiling,
    housekeeping,
    streams,
    modelling,
)
SOURCE_FORMATS = {"csv": CsvSources, "parquet": ParquetSources}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="featureloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_conf,
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    retail_parser = subparsers.add_parser(
        "retail", help="prepare the sales table, then save and reload four features"
    )
    for source in ("history", "calendar", "prices"):
        retail_parser.add_argument(
            f"--{source}", required=True, help=f"file or folder of the {source}"
        )
    retail_parser.add_argument("--format", choices=SOURCE_FORMATS, default="csv")
    retail_parser.add_argument(
        "--output",
        required=True,
        help="folder for the prepared table, the registry and run logs",
    )
    retail_parser.add_argument(
        "--day-ratio",
        type=Fraction,
        help="share of the days to keep, such as 0.5 or 1/50",
    )
    retail_parser.add_argument(
        "--items", type=int, help="number of items to keep, in file order"
    )
    retail_parser.set_defaults(command=_run_retail_pipeline)

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder of <table>.parquet files")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job keeps, if it keeps any"
    )
    run_parser.add_argument(
        "--result",
        help="new Parquet path for the result; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    options = parser.parse_args(argv)
    options.command(options)


def _parse_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_retail_pipeline(options: argparse.Namespace) -> None:
    sources = SOURCE_FORMATS[options.format](
        options.history, options.calendar, options.prices
    )
    run = run_retail_features(
        _create_session(options),
        sources,
        options.output,
        options.day_ratio,
        options.items,
    )
    run.log.drop("run_id").show(truncate=False)
    run.time_by_method.show()


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    kwargs = {"output": options.output} if options.output else {}
    if kwargs and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables; use --result to write what it returns"
        )
    result = job(_create_session(options), options.data_dir, **kwargs)
    if options.result:
        write_table(result, options.result)
    else:
        result.show()
