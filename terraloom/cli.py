"""Command-line interface: `python -m terraloom JOB --data DIR [--out DIR] [--SETTING VALUE ...]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from terraloom.jobs import Job, all_jobs
from terraloom.plans.catalog.backups import restore_catalog
from terraloom.plans.vectors.collection_files import load_feature_collection
from terraloom.session import build_session
from terraloom.sources.inputs import register_views

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def sql(
    spark: SparkSession, data_dir: str, *, query: str, parameters: Sequence[str] = ()
) -> DataFrame:
    """Run a Spark SQL query over the input tables. Parameters are bound to ? placeholders in order."""
    register_views(spark, data_dir)
    return spark.sql(query, list(parameters))


def _get_argument_options(annotation: object) -> dict | None:
    """Return the argparse options for a type annotation, or None if the type can only be passed from Python."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is Sequence and type_args[0] in _TYPE_PARSERS:
        return {"type": _TYPE_PARSERS[type_args[0]], "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _TYPE_PARSERS[annotation]} if annotation in _TYPE_PARSERS else None


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(run=job)
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    parser.add_argument(
        "--result", help="new folder to write the whole result to, as Parquet"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "data_dir":
            parser.add_argument(
                "--data", dest=name, required=True, help="folder of the input tables"
            )
        elif name == "path":
            parser.add_argument(
                "--path", required=True, help="file to load, or a folder of such files"
            )
        elif name == "out_dir":
            parser.add_argument(
                "--out", dest=name, required=True, help="folder of the job's outputs"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY and (
            options := _get_argument_options(parameter.annotation)
        ):
            if parameter.default is parameter.empty:
                options |= {"required": True}
            else:
                options |= {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
            parser.add_argument("--" + name.replace("_", "-"), **options)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to the library's jobs, the single-file loaders and `sql`."""
    parser = argparse.ArgumentParser(prog="terraloom", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    extra_jobs = {
        job.__name__: job for job in (load_feature_collection, restore_catalog, sql)
    }
    for name, job in (jobs or all_jobs() | extra_jobs).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    settings = vars(build_parser(jobs).parse_args(argv))
    job = settings.pop("run")
    n_preview_rows = settings.pop("show")
    result_dir = settings.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("terraloom").setLevel(logging.INFO)
    spark = build_session(f"terraloom {job.__name__}")
    result_df = job(spark, **settings)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    if n_preview_rows:
        result_df.show(n_preview_rows, truncate=40)
