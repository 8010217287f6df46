"""Command-line interface: ``python -m rollbook JOB --data-dir FOLDER [options]``.

A job's keyword parameters become CLI options, and the first line of its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rollbook.models import (
    adjusted_rates,
    chronic_risk,
    excuses,
    forecast,
    marking_staff,
    message_effect,
    profiles,
)
from rollbook.plans import (
    ad_hoc,
    audits,
    comparisons,
    corrections,
    early_warning,
    estimates,
    exports,
    families,
    loads,
    messages,
    mobility,
    periods,
    publishing,
    rates,
    report,
    report_history,
    roster,
)
from rollbook.plans.trace import counts as trace_counts
from rollbook.plans.trace import grid as trace_grid
from rollbook.plans.trace import roster as trace_roster
from rollbook.session import build_session
from rollbook.sources.storage import resolve_job_dir, replace_table
from rollbook.streaming import follow_up, live_tables

Job = Callable[..., DataFrame]

_JOB_MODULES = [
    *(
        report,
        exports,
        publishing,
        messages,
        report_history,
        comparisons,
        roster,
        families,
        mobility,
    ),
    *(rates, early_warning, periods, corrections, audits, estimates, loads, ad_hoc),
    *(live_tables, follow_up),
    *(
        adjusted_rates,
        chronic_risk,
        profiles,
        forecast,
        excuses,
        marking_staff,
        message_effect,
    ),
]
_TRACE_MODULES = [trace_roster, trace_counts, trace_grid]

_ARGPARSE_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "*", "metavar": "ID"},
    Sequence[int] | None: {"type": int, "nargs": "*", "metavar": "ID"},
    Sequence[str]: {"nargs": "*", "metavar": "COLUMN"},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
}


def discover_jobs(modules: Sequence) -> dict[str, Job]:
    """Return the modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def add_job_subcommands(subparsers, jobs: dict[str, Job]) -> None:
    """Add one subcommand per job to ``subparsers``."""
    cli_defaults = {"run_date": date.today(), "days": 1}
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data-dir", required=True, help="the folder of the tables"
        )
        job_parser.add_argument("--output-dir", help="where to store the job's tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "output_dir":
                continue
            default = cli_defaults.get(parameter.name, parameter.default)
            default_kwargs = {"default": default, "help": "default: %(default)s"}
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **(
                    {"required": True} if default is parameter.empty else default_kwargs
                ),
                **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and the trace views nested under ``trace``."""
    parser = argparse.ArgumentParser(
        "rollbook", description="School attendance jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    add_job_subcommands(subparsers, discover_jobs(_JOB_MODULES))
    trace_parser = subparsers.add_parser("trace", help="One step of the weekly report.")
    add_job_subcommands(
        trace_parser.add_subparsers(required=True, metavar="VIEW"),
        discover_jobs(_TRACE_MODULES),
    )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a job and show the first rows of its result.

    Jobs that write their own tables do so under ``--output-dir``. For other jobs, the result is written
    there under the job's name if the option is set.
    """
    options = vars((parser or build_parser()).parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "data_dir", "output_dir")
    )
    logging.basicConfig()
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = build_session(f"rollbook {job.__name__}")
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, data_dir, output_dir=output_dir, **options)
    else:
        result_df = job(spark, data_dir, **options)
        if output_dir:
            result_df = replace_table(
                result_df, resolve_job_dir(spark, output_dir, job.__name__)
            )
    result_df.show()
