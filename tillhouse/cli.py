"""Load point-of-sale exports, build the sales warehouse, and run any job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.job_index import AREAS, get_all_jobs, get_area_jobs
from tillhouse.models.definitions import MARTS
from tillhouse.models.readers import prepare_sales
from tillhouse.plans.build import build, build_report
from tillhouse.plans.diff import compare_warehouses
from tillhouse.plans.stored import rebuild_mart
from tillhouse.session import create_session
from tillhouse.sources.loading import RAW_SCHEMA, RAW_TABLE, load_export
from tillhouse.sources.tables import SALE_LINE_TYPES
from tillhouse.storage.warehouse import Warehouse

WAREHOUSE_SCHEMA = "sales"
MAX_DISPLAY_ROWS = 30

# Maps each optional job parameter to its argparse settings.
JOB_OPTIONS = {
    "table": {"help": "name of the raw table"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "time for the audit columns, in UTC (default: now)",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "time at which customers or sales are judged, in UTC",
    },
    "batches": {"type": int, "help": "number of batches to apply the feed in"},
    "every": {
        "help": "keep running, with a micro-batch at this interval, such as '1 minute'"
    },
    "shared_cards": {
        "type": int,
        "nargs": "*",
        "help": "cards that many shoppers use (default: the house card)",
    },
}


def _get_job_summary(job: object) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:<31}{_get_job_summary(job)}")


def _load(arguments: argparse.Namespace) -> None:
    load_result = load_export(
        create_session(),
        arguments.file,
        arguments.schema,
        arguments.table,
        arguments.location,
        {} if arguments.infer_types else SALE_LINE_TYPES,
    )
    print(f"Loaded {load_result.row_count} rows into {load_result.table}.")


def _build(arguments: argparse.Namespace) -> None:
    spark = create_session()
    warehouse = Warehouse(spark, arguments.schema, arguments.location)
    source = arguments.source
    if arguments.file:
        source = load_export(
            spark, arguments.file, warehouse.schema, location=warehouse.location
        ).table
    build(
        source,
        warehouse,
        arguments.run_time,
        arguments.as_of,
        stop_after=arguments.stop_after,
    )
    if not arguments.stop_after:
        _write_or_show(build_report(warehouse))


def _rebuild(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(create_session(), arguments.schema, arguments.location)
    _write_or_show(rebuild_mart(warehouse, arguments.mart, arguments.run_time))


def _diff(arguments: argparse.Namespace) -> None:
    spark = create_session()
    old, new = (
        Warehouse(spark, *spec.split("=", 1)) for spec in (arguments.old, arguments.new)
    )
    _write_or_show(
        compare_warehouses(
            old, new, Warehouse(spark, arguments.schema, arguments.location)
        )
    )


def _prepare(arguments: argparse.Namespace) -> None:
    prepare_sales(create_session(), arguments.data_dir, arguments.prepared_dir)


def _run_job(arguments: argparse.Namespace) -> None:
    spark = create_session()
    options = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(arguments, name, None)) is not None
    }
    if "schema" in arguments:
        options["warehouse"] = Warehouse(spark, arguments.schema, arguments.location)
    _write_or_show(
        get_all_jobs()[arguments.job](spark, arguments.data_dir, **options),
        arguments.output,
    )


def _add_target_arguments(parser: argparse.ArgumentParser, default_schema: str) -> None:
    parser.add_argument(
        "--schema",
        default=default_schema,
        help="catalog schema to write to (default: %(default)s)",
    )
    parser.add_argument(
        "--location", help="folder for its tables (default: the schema's own)"
    )


def _add_options(parser: argparse.ArgumentParser, names: Sequence[str]) -> None:
    for name in names:
        parser.add_argument(f"--{name.replace('_', '-')}", **JOB_OPTIONS[name])


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    load_parser = commands.add_parser(
        "load", help="replace the raw table with a .parquet or .csv export"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument("file", help="the export: a file, or a folder of files")
    load_parser.add_argument(
        "--table", default=RAW_TABLE, help="table to replace (default: %(default)s)"
    )
    load_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="infer the types of all CSV columns, also of ids",
    )
    _add_target_arguments(load_parser, RAW_SCHEMA)

    build_parser = commands.add_parser(
        "build", help="build all models, or finish a build that was stopped"
    )
    build_parser.set_defaults(command=_build)
    source_group = build_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--source",
        default=f"{RAW_SCHEMA}.{RAW_TABLE}",
        help="raw table (default: %(default)s)",
    )
    source_group.add_argument(
        "--file", help="export to load first, and then build from"
    )
    build_parser.add_argument(
        "--stop-after",
        metavar="MODEL",
        help="leave the models that come after this one for later",
    )
    _add_target_arguments(build_parser, WAREHOUSE_SCHEMA)
    _add_options(build_parser, ["run_time", "as_of"])

    rebuild_parser = commands.add_parser(
        "rebuild", help="replace one mart from the stored fact and product dimension"
    )
    rebuild_parser.set_defaults(command=_rebuild)
    rebuild_parser.add_argument("mart", choices=[mart.name for mart in MARTS])
    _add_target_arguments(rebuild_parser, WAREHOUSE_SCHEMA)
    _add_options(rebuild_parser, ["run_time"])

    diff_parser = commands.add_parser(
        "diff", help="compare two built warehouses, and store the rows that differ"
    )
    diff_parser.set_defaults(command=_diff)
    for side in ("old", "new"):
        diff_parser.add_argument(
            side, help=f"the {side} warehouse, as SCHEMA or SCHEMA=FOLDER"
        )
    _add_target_arguments(diff_parser, "differences")

    prepare_parser = commands.add_parser(
        "prepare", help="clean a data folder's sales once, for many jobs to run on"
    )
    prepare_parser.set_defaults(command=_prepare)
    prepare_parser.add_argument("data_dir", help="folder with transactions_raw.parquet")
    prepare_parser.add_argument(
        "prepared_dir",
        help="new folder, which jobs on cleaned sales then take as their data",
    )

    run_parser = commands.add_parser("run", help="run one job on a data folder")
    run_parser.set_defaults(command=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        parameters = inspect.signature(job).parameters
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument(
            "data_dir", help="folder with the input tables, each as <name>.parquet"
        )
        job_parser.add_argument(
            "--output",
            help="new folder for the whole result (default: show its first rows)",
        )
        if "warehouse" in parameters:
            _add_target_arguments(job_parser, WAREHOUSE_SCHEMA)
        _add_options(
            job_parser, [option for option in JOB_OPTIONS if option in parameters]
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    arguments.command(arguments)
