"""Command line: ``python -m loanloom <command>``, or ``spark-submit loanloom/__main__.py <command>``.

A command's options are the parameters of its job. The fields of a settings object are options too,
as in ``--policy.el-budget 0.02``.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from enum import Enum
from typing import Any, NamedTuple, get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.jobs import (
    batches,
    calibration,
    challenger,
    current_decisions,
    end_to_end,
    late_batches,
    limits,
    policy,
    preparation,
    readout,
    releases,
    reports,
    requests,
    training,
)
from loanloom.plans import discover_queries
from loanloom.session import build_session, owns_staging
from loanloom.sources.writers import write_table
from loanloom.streaming import monitoring, scoring


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str,
    file_format: str = "parquet",
) -> None:
    """Run a named query on a folder of tables and write its result as ``<name>.<file_format>``."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose among {', '.join(sorted(queries))}"
        )
    write_table(queries[name](spark, data_dir), f"{out_dir}/{name}.{file_format}")


COMMANDS = (
    end_to_end.raw_to_policy,
    preparation.prepare_accounts,
    preparation.cut_trial_batch,
    preparation.ingest_files,
    preparation.load_deliveries,
    preparation.type_files,
    training.train_model,
    training.trace_training,
    training.explain_model,
    challenger.review_challenger,
    calibration.calibrate_model,
    calibration.decide_calibrated,
    releases.publish_release,
    releases.roll_back_release,
    releases.decide_by_release,
    readout.read_out_cohort,
    policy.search_threshold,
    policy.run_sweep,
    policy.run_frontier,
    policy.freeze_policy,
    policy.decide_at_youden,
    limits.set_limits,
    limits.compare_portfolios,
    batches.apply_policy,
    batches.score_files,
    batches.retune_batches,
    late_batches.decide_at_closing,
    late_batches.redo_late_batches,
    current_decisions.merge_decisions,
    reports.report_batches,
    reports.report_fairness,
    reports.report_booked_fairness,
    requests.check_requests,
    requests.answer_requests,
    scoring.stream_requests,
    scoring.stream_applications,
    scoring.track_latest_decisions,
    monitoring.monitor_daily_mix,
    monitoring.monitor_parity,
    run_query,
)


class Program(NamedTuple):
    """A command line with one command for each of its jobs."""

    name: str
    description: str
    jobs: Sequence[Callable]


CREDIT_CLI = Program("loanloom", "Consumer credit-risk jobs on Spark.", COMMANDS)


def main(argv: Sequence[str] | None = None, program: Program = CREDIT_CLI) -> None:
    """Run one command, and remove what it staged in the shared folder.

    A stream runs until it has caught up or, given an interval, until it is stopped.
    """
    job, arguments = parse_command(argv, program)

    @owns_staging
    def run_to_the_end(spark: SparkSession) -> None:
        result = job(spark, **arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()

    run_to_the_end(build_session(f"loanloom {job.__name__}"))
    print(f"{job.__name__} wrote {arguments['out_dir']}")


def parse_command(
    argv: Sequence[str] | None, program: Program = CREDIT_CLI
) -> tuple[Callable, dict[str, Any]]:
    """The job that a command line names, and its keyword arguments."""
    parser = argparse.ArgumentParser(prog=program.name, description=program.description)
    commands = parser.add_subparsers(required=True, metavar="command")
    for job in program.jobs:
        doc = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in _get_non_nested_fields(parameter.default):
                    _add_option(
                        command,
                        f"{parameter.name}.{field.name}",
                        field.type,
                        field.default,
                    )
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    given = vars(parser.parse_args(argv))
    return given["job"], {
        parameter.name: _resolve_argument(parameter, given)
        for parameter in _get_job_parameters(given["job"])
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _get_non_nested_fields(settings: Any) -> list[dataclasses.Field]:
    return [
        field
        for field in dataclasses.fields(settings)
        if not dataclasses.is_dataclass(_unwrap_type(field.type))
    ]


def _unwrap_type(annotation: Any) -> Any:
    """``int`` for each of ``int``, ``int | None`` and ``tuple[int, ...]``."""
    return next(iter(get_args(annotation)), annotation)


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    kind = _unwrap_type(annotation)
    if default is inspect.Parameter.empty:
        command.add_argument(flag, type=kind, required=True)
    elif kind is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        shown = default.value if isinstance(default, Enum) else default
        many = "+" if get_origin(annotation) is tuple else None
        command.add_argument(
            flag,
            type=kind,
            nargs=many,
            default=default,
            metavar="VALUE",
            help=f"default: {shown}",
        )


def _resolve_argument(parameter: inspect.Parameter, given: dict[str, Any]) -> Any:
    if not dataclasses.is_dataclass(parameter.default):
        return given[parameter.name]
    values = {
        field.name: given[f"{parameter.name}.{field.name}"]
        for field in _get_non_nested_fields(parameter.default)
    }
    frozen = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }
    return dataclasses.replace(parameter.default, **frozen)
