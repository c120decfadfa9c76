"""Command-line interface: ``python -m roofatlas JOB SOURCE [--output FOLDER] [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from roofatlas.functions.colors import Palette
from roofatlas.jobs import JOBS
from roofatlas.scratch import cleanup_scratch
from roofatlas.session import build_session


def _parse_palette(text: str) -> Palette:
    return text.split(",") if "," in text else text


def _make_optional_parser(convert: Callable[[str], object]) -> Callable[[str], object]:
    def number(text: str) -> object:
        return None if text == "none" else convert(text)

    return number


def _get_argument_options(annotation: object) -> dict:
    if annotation is bool:
        return {"action": "store_true"}
    if annotation == Palette:
        return {"type": _parse_palette}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if get_origin(annotation) is UnionType:
        (inner_type,) = set(get_args(annotation)) - {NoneType}
        return {"type": str if inner_type is str else _make_optional_parser(inner_type)}
    return {"type": annotation}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roofatlas", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name == "source":
                subparser.add_argument("source", help="folder of the input tables")
            elif parameter.name == "output":
                subparser.add_argument(
                    "--output",
                    required=True,
                    help="folder for the files that the job writes",
                )
            elif parameter.kind is not parameter.KEYWORD_ONLY:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **_get_argument_options(parameter.annotation),
                )
        subparser.add_argument(
            "--result",
            help="new folder for the returned rows, as Parquet; else a few are printed",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result as Parquet or print a preview."""
    options = vars(args).copy()
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roofatlas").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        finally:
            cleanup_scratch()
