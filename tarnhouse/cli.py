"""Command-line interface: `tarnhouse JOB SOURCE_DIR [options]`. Options are derived from each job's signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tarnhouse.jobs import JOBS, Job
from tarnhouse.session import build_session


class _KeyValueAction(argparse.Action):
    """Collect KEY=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, pairs, option_string=None) -> None:
        setattr(namespace, self.dest, dict(pairs))


def _get_type_converter(kind: type) -> Callable[[str], object]:
    return date.fromisoformat if kind is date else kind


def _get_argument_options(kind: type) -> dict:
    """Return the `add_argument` options for a parameter with the given type annotation."""
    origin = typing.get_origin(kind)
    type_args = typing.get_args(kind)
    if origin is types.UnionType:
        return _get_argument_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", "type": _get_type_converter(type_args[0])}
    if origin is dict:

        def pair(text: str) -> tuple:
            key, value = text.split("=", 1)
            return _get_type_converter(type_args[0])(key), value

        return {
            "nargs": "+",
            "type": pair,
            "action": _KeyValueAction,
            "metavar": "KEY=VALUE",
        }
    return (
        {"action": "store_true"}
        if kind is bool
        else {"type": _get_type_converter(kind)}
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tarnhouse", description="Run a job on the tables in a source folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("source_dir", help="the folder of the raw tables")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder to write the result to, as Parquet",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            help_text = "default: %(default)s" if param.default else None
            subparser.add_argument(
                flag,
                default=param.default,
                help=help_text,
                **_get_argument_options(param.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    rows_to_show = options.pop("show")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarnhouse").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = result_df.sparkSession.read.parquet(output_dir)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=60)
