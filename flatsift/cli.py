"""Command-line interface with one subcommand per job and one option per keyword-only parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from flatsift import analytics, jobs, models, plans, reports, streaming
from flatsift.session import build_session
from flatsift.settings import Settings

Jobs = dict[str, Callable[..., DataFrame]]

_DESCRIPTION = "Clean and analyse scraped property listings."
JOBS: Jobs = {
    name: getattr(package, name)
    for package in (jobs, plans, reports, analytics, models, streaming)
    for name in package.__all__
}


def main(
    argv: Sequence[str] | None = None, available: Jobs = JOBS, about: str = _DESCRIPTION
) -> None:
    """Run the job named in `argv`, then write its result as Parquet or show the first rows."""
    options = vars(_build_parser(available, about).parse_args(argv))
    job_name, folder, output_path, num_rows = (
        options.pop(name) for name in ("job", "folder", "output", "show")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("flatsift").setLevel(logging.INFO)

    result = available[job_name](build_session(), folder, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows)


def _build_parser(available: Jobs, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flatsift", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument("folder", help="the folder to work on")
        subparser.add_argument(
            "--output", help="a new folder to store the returned rows in, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many rows to show without --output",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_kwargs(parameter),
                )
    return parser


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    match default:
        case inspect.Parameter.empty:
            return {"required": True}
        case None:
            return {
                "required": True,
                "help": "the folder under which tables are stored",
            }
        case Settings():
            return {
                "default": default,
                "type": _read_settings,
                "help": "a JSON file of changed limits and keywords",
            }
        case date():
            type_kwargs = {"type": date.fromisoformat}
        case (first, *_):
            type_kwargs = {"type": type(first), "nargs": "+"}
        case _:
            type_kwargs = {"type": type(default)}
    return {"default": default, "help": "default: %(default)s", **type_kwargs}


def _read_settings(path: str) -> Settings:
    return Settings.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
