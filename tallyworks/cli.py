"""Command-line interface: one subcommand per entry point, with an argument for each parameter of a supported type."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyworks.plans.applications import queries as applications
from tallyworks.plans.delinquency import queries as delinquency
from tallyworks.plans.instrument import queries as instrument
from tallyworks.plans.ledger import queries as ledger
from tallyworks.plans.loans import queries as loans
from tallyworks.plans.ratings import queries as ratings
from tallyworks.plans.ratings import study as rating_study
from tallyworks.plans.sales import queries as sales
from tallyworks.plans.students import queries as students
from tallyworks.plans.students import study as student_study
from tallyworks.plans.warehouse import queries as warehouse
from tallyworks.plans.write_offs import queries as write_offs
from tallyworks.session import session_builder
from tallyworks.sources.warehouse import table_names
from tallyworks.streaming import queries as streams

_LENDING_MODULES = (
    delinquency,
    loans,
    ledger,
    write_offs,
    applications,
    sales,
    warehouse,
)
_STUDY_MODULES = (student_study, students, rating_study, ratings, instrument)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions exposed as CLI subcommands, keyed by name."""
    return {
        name: function
        for module in (*_LENDING_MODULES, *_STUDY_MODULES, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def day(text: str) -> date:
    """Parse a date argument given as yyyy-mm-dd or 'today'."""
    return date.today() if text == "today" else date.fromisoformat(text)


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    float: {"type": float},
    date: {"type": day},
    date | None: {"type": day},
    Sequence[date]: {"type": day, "nargs": "+"},
    Sequence[str]: {"type": str, "nargs": "+"},
    Mapping[str, str] | None: {"type": table_names},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the entry points' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run a report, job or study."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in get_entry_points().items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(run=function)
        for parameter in inspect.signature(function).parameters.values():
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
            if kwargs and parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            elif kwargs:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected entry point, then write its result to Parquet or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    entry_point = arguments.pop("run")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    result_df = entry_point(
        session_builder(f"tallyworks {entry_point.__name__}").getOrCreate(), **arguments
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)
