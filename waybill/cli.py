"""Command-line interface: `python -m waybill <job> --input <dir> ...`, with one subcommand per job."""

import argparse
import inspect
import json
import typing
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.catalog import Job, jobs
from waybill.plans.workshop.reassignment import reassign_bills
from waybill.session import build_session
from waybill.sources.inputs import Source
from waybill.sources.stores import OPERATIONS, SUPPORT, Stores
from waybill.views import register_views


def sql(
    spark: SparkSession, source: Source, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run a Spark SQL statement against the input tables and predefined views."""
    register_views(spark, source)
    return spark.sql(statement)


def correct_bills(
    spark: SparkSession,
    data_dir: str,
    stores: Stores | None = None,
    corrections: str | None = None,
) -> DataFrame:
    """Correct the vehicle and cost of misassigned bills and update both vehicles' totals.

    `corrections` is the path to a Parquet table with columns `change_id`, `maintenance_id`, `vehicle_id`
    and `cost`. It defaults to `bill_corrections.parquet` in the input directory.
    """
    corrections_df = spark.read.parquet(
        corrections or f"{data_dir}/bill_corrections.parquet"
    )
    return reassign_bills(stores or Stores.trial(spark, data_dir), corrections_df)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_command(subparsers, name: str, job: Job) -> None:
    """Register a job as a subcommand, with an option for each parameter after the session and the input."""
    docstring = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=docstring.splitlines()[0].replace("%", "%%"),
        description=docstring,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--input", required=True, help="folder with one <table>.parquet per table"
    )
    subparser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    for store in (OPERATIONS, SUPPORT):
        subparser.add_argument(
            _to_cli_flag(store), help=f"folder or JDBC URL of the {store} store"
        )
    subparser.add_argument(
        "--store-options",
        type=Path,
        help="JSON file with the connection options of each database",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        if param_type is Stores:
            subparser.add_argument(
                "--run-id",
                help="names the batch to be written; repeat it to resume a stopped run",
            )
        elif typing.get_origin(param_type) is Sequence:
            element_type = int if typing.get_args(param_type) == (int,) else str
            subparser.add_argument(
                _to_cli_flag(parameter.name),
                type=element_type,
                nargs="+",
                default=parameter.default,
            )
        else:
            converter = datetime.fromisoformat if param_type is datetime else param_type
            default = parameter.default
            subparser.add_argument(
                _to_cli_flag(parameter.name),
                type=converter,
                default=default,
                help=f"default: {default}",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="waybill",
        description="Reports and table maintenance for a haulier's fleet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(
        (jobs() | {"sql": sql, "correct_bills": correct_bills}).items()
    ):
        _add_command(subparsers, name, job)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    source = options.pop("input")
    output = options.pop("output")
    operations, support, run_id = (
        options.pop(name, None) for name in (OPERATIONS, SUPPORT, "run_id")
    )
    options_file = options.pop("store_options")
    if (operations or support or run_id or options_file) and not (
        operations and support
    ):
        parser.error(
            "--operations and --support go together, and --run-id and --store-options need them"
        )

    spark = build_session()
    if operations:
        stores = Stores.at(
            spark,
            operations,
            support,
            run_id,
            options_file and json.loads(options_file.read_text()),
        )
        if "stores" in inspect.signature(job).parameters:
            options["stores"] = stores
        else:
            source = stores.over(source)
    result_df = job(spark, source, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)
