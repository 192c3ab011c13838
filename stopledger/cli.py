"""CLI entry point: ``python -m stopledger JOB DATA_DIR [options]``. Options map to a job's keyword-only parameters."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Any, get_args

from stopledger.jobs import LOADING_JOBS, TABLE_JOBS
from stopledger.operators.lookups import LookupSource
from stopledger.plans.live import website_at
from stopledger.session import build_session
from stopledger.sinks.files import create_writer
from stopledger.stopping import Stopped

# Parser and metavar for each option type that isn't a plain number or string.
OPTION_TYPES = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    LookupSource: (website_at, "URL"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, master, save_to, file_format, num_rows = map(
        options.pop, ("job", "master", "save_to", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s - %(name)s - %(levelname)s - %(message)s")
    logging.getLogger("stopledger").setLevel(options.pop("log_level"))
    try:
        result_df = job(build_session(master), **options)
    except Stopped as exc:
        logging.getLogger("stopledger").warning(
            "%s Run the job again with the same --output-dir to go on.", exc
        )
        raise SystemExit(128 + exc.signal_number) from None
    if save_to:
        create_writer(result_df, file_format).save(save_to)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder of the raw tables")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--save-to", metavar="PATH", help="a new folder for the job's result"
    )
    common.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="of the saved result",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how much of an unsaved result to show",
    )
    common.add_argument(
        "--log-level", choices=["DEBUG", "INFO", "WARNING", "ERROR"], default="INFO"
    )

    parser = argparse.ArgumentParser(
        prog="stopledger", description="Keep a register of bus stops reconciled."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (LOADING_JOBS | TABLE_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_kwargs(parameter),
                )
    return parser


def _argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if value_type is bool:
        return {"action": "store_true"}
    parse, metavar = OPTION_TYPES.get(value_type, (value_type, None))
    if parameter.default is parameter.empty:
        return {"type": parse, "metavar": metavar, "required": True}
    help_text = None if parameter.default is None else f"default: {parameter.default}"
    return {
        "type": parse,
        "metavar": metavar,
        "default": parameter.default,
        "help": help_text,
    }
