"""Command-line interface. Options are generated from each job's function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyhall.named_queries import load_named_queries
from tallyhall.plans.fee_review import fee_review
from tallyhall.plans.library_close import library_close
from tallyhall.plans.payroll_close import payroll_close
from tallyhall.plans.real_estate import real_estate_reports
from tallyhall.plans.report_files import export_reports
from tallyhall.plans.served_views import serve_extracts
from tallyhall.rentals.clients import load_export
from tallyhall.session import build_session
from tallyhall.sources.delimited import write_delimited
from tallyhall.sources.warehouse import Warehouse
from tallyhall.streaming.engagements import (
    CompanyOffersJob,
    DualSectorJob,
    MonthlyFeesJob,
)
from tallyhall.streaming.job import StreamJob
from tallyhall.streaming.loans import (
    DeskVisitsJob,
    LateFinesJob,
    LoanIngestJob,
    StockLevelsJob,
)

Job = Callable[..., DataFrame | None]

RUNS = {
    "real_estate_reports": real_estate_reports,
    "fee_review": fee_review,
    "library_close": library_close,
    "payroll_close": payroll_close,
    "load_client_export": load_export,
    "export_reports": export_reports,
    "serve_extracts": serve_extracts,
}
STREAMING_JOBS = (
    LoanIngestJob,
    LateFinesJob,
    StockLevelsJob,
    DeskVisitsJob,
    MonthlyFeesJob,
    CompanyOffersJob,
    DualSectorJob,
)

_OPTION_HELP = {
    "data_dir": "folder of the input tables",
    "warehouse": "folder of the stored results",
    "as_of": "reporting date (default: today)",
    "stop_after": "pause after this step; the same command without it resumes",
    "every": "poll at this interval, such as '5 minutes', instead of catching up once",
    "files_per_batch": "most input files to take into one batch",
    "folder": "folder of the text export",
    "line_end": r"what ends a record, such as $'\r\n' (default: a line feed)",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the selected job, and print or write its result."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    arg_values = vars(args) | {"spark": spark}
    if arg_values.get("warehouse"):
        arg_values["warehouse"] = Warehouse(spark, args.warehouse, args.database)
    parameters = inspect.signature(args.job).parameters
    result = args.job(**{name: arg_values[name] for name in parameters})
    if result is None:
        print(f"Paused after {args.stop_after}.")
    elif args.output is None:
        result.show(args.show, truncate=60)
    elif args.format == "csv":
        write_delimited(result, args.output)
    else:
        result.write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each query, batch job and streaming job."""
    parser = argparse.ArgumentParser(
        prog="tallyhall", description="Back-office jobs on Spark."
    )
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, help_text, jobs in [
        ("query", "answer a named query", load_named_queries()),
        ("run", "run or resume a periodic job", RUNS),
        (
            "stream",
            "keep a table current",
            {job_cls.name: _make_stream_job(job_cls) for job_cls in STREAMING_JOBS},
        ),
    ]:
        job_parsers = command_parsers.add_parser(
            command, help=help_text
        ).add_subparsers(required=True, metavar="NAME")
        for name, job in jobs.items():
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            _add_job_arguments(
                job_parsers.add_parser(name, help=summary, description=description), job
            )
    return parser


def _make_stream_job(job_cls: type[StreamJob]) -> Job:
    def run_stream(
        warehouse: Warehouse,
        data_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        job = job_cls(warehouse, data_dir)
        job.start(every, files_per_batch).awaitTermination()
        return job.table.read()

    run_stream.__doc__ = job_cls.__doc__
    return run_stream


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "spark":
            continue
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=_get_type_converter(parameter.annotation),
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=default,
            help=_OPTION_HELP.get(
                name, None if default is None else f"(default: {default})"
            ),
        )
        if name == "warehouse":
            parser.add_argument(
                "--database", help="catalog database for the warehouse's SQL names"
            )
    parser.add_argument("--output", help="write the whole result to this new folder")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _get_type_converter(annotation: Any) -> Callable[[str], Any]:
    annotated_types = get_args(annotation) or (annotation,)
    for target_type, converter in (
        (date, date.fromisoformat),
        (Decimal, _parse_decimal),
        (int, int),
    ):
        if target_type in annotated_types:
            return converter
    return str


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None
