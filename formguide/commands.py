"""Shared CLI runner: each subcommand runs a job and shows or writes its result."""

import argparse
import logging
from collections.abc import Mapping, Sequence

from formguide.session import start_session

Arguments = argparse.Namespace


def run_command(
    parser: argparse.ArgumentParser,
    commands: Mapping[str, tuple],
    arg_specs: Mapping[str, dict],
    argv: Sequence[str] | None,
) -> None:
    """Parse ``argv`` and run the selected subcommand.

    Each value in ``commands`` is a ``(handler, *arg_names)`` tuple. The handler takes a SparkSession
    and the parsed arguments, and the names are keys of ``arg_specs``.
    """
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default some rows are shown",
        )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("formguide").setLevel(logging.INFO)
    result_df = args.run(start_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
