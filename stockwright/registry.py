"""Names the functions that can be run from the command line."""

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[..., DataFrame]

_PACKAGES_WITH_JOBS = (
    "dumps",
    "learning",
    "operators",
    "publishing",
    "replay",
    "sources",
    "streaming",
    "workflows",
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List a function of `(spark, source, ...)` under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


class RuleViolation(ValueError):
    """Input was refused as a whole because some of its rows break a rule."""


def raise_on_violations(findings: DataFrame, complaint: str) -> None:
    """Raise `RuleViolation`, with a few examples, unless there are no findings."""
    if examples := findings.take(3):
        raise RuleViolation(
            f"{complaint}, such as {[row.asDict() for row in examples]}"
        )


def check(function: Job) -> Job:
    """List a job that returns offending rows, and give it a `strict` option to fail on the first."""

    @wraps(function, assigned=("__module__", "__name__", "__qualname__", "__doc__"))
    def checked(spark: SparkSession, source, *, strict: bool = False) -> DataFrame:
        findings = function(spark, source)
        if strict:
            raise_on_violations(findings, f"{function.__name__} has findings")
        return findings

    # The command line has to see the new signature.
    del checked.__wrapped__
    return job(checked)


def all_jobs() -> dict[str, Job]:
    """Every job on the business's tables, by name."""
    for package in _PACKAGES_WITH_JOBS:
        for module in pkgutil.iter_modules(
            [str(Path(__file__).parent / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
