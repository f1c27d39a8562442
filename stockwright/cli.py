"""Command-line interface: `python -m stockwright JOB SOURCE [--output FOLDER] [options]`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from stockwright.registry import Job, all_jobs
from stockwright.session import build_session
from stockwright.sources.changes import replace
from stockwright.sources.store import Store
from stockwright.streaming.runner import Pace

_ARG_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_ARG_PARSERS |= {
    arg_type | None: parse_fn for arg_type, parse_fn in _ARG_PARSERS.items()
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job_fn, source, output, num_rows = (
        options.pop(name) for name in ("job", "source", "output", "show")
    )
    parameters = inspect.signature(job_fn).parameters
    if "pace" in parameters:
        options["pace"] = Pace(*(options.pop(name) for name in Pace._fields))

    spark = build_session(f"stockwright {job_fn.__name__}")
    if "output" in parameters:
        result_df = job_fn(spark, source, output, **options)
    else:
        result_df = job_fn(spark, source, **options)
        if output:
            store = Store(spark, output)
            store.commit([replace(job_fn.__name__, result_df)])
            result_df = store.read(job_fn.__name__)
    result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockwright", description="Order, inventory and production jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job_fn in all_jobs().items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job_fn)
        subparser.add_argument("source", help="folder with the input tables")
        subparser.add_argument("--output", help="folder that receives the results")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: %(default)s)"
        )
        _add_job_options(subparser, job_fn)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job_fn: Job) -> None:
    """Expose each keyword-only parameter of a job as a command-line option."""
    for name, parameter in inspect.signature(job_fn).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if parameter.annotation is Pace:
            subparser.add_argument(
                "--max-files-per-batch",
                type=int,
                help="most input files in one micro-batch",
            )
            subparser.add_argument(
                "--interval", help="keep running, looking for new files this often"
            )
        elif parameter.annotation is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            subparser.add_argument(flag, required=True)
        else:
            parse_fn = _ARG_PARSERS.get(parameter.annotation, str)
            subparser.add_argument(
                flag,
                type=parse_fn,
                default=parameter.default,
                help="default: %(default)s",
            )
