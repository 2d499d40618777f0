"""Retail data from landing folder to checked tables and reports."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from shelfline.folders import Folder
from shelfline.functions.dates import utc
from shelfline.jobs import (
    discover_jobs,
    job_parameters,
    job_description,
    discover_stream_jobs,
)
from shelfline.operators.rules import RuleViolation
from shelfline.plans.dataset import SilverTable
from shelfline.plans.transactions import (
    audit_transactions,
    transaction_ingest,
    transactions_table,
)
from shelfline.plans.update import SILVER_DATASETS, update_datasets
from shelfline.quality.landing import preview as preview_folder
from shelfline.session import build_session
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import (
    TABLE_SETTING,
    TABLES,
    TRANSACTIONS,
    Bronze,
    CatalogBronze,
)

logger = logging.getLogger(__name__)

_DATASETS = {dataset.name: dataset for dataset in SILVER_DATASETS}

# How the command line reads a job's parameter, by its annotation.
_TYPE_PARSERS = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": utc,
}


def _table_choice(text: str) -> tuple[str, str]:
    bronze_table, _, name = text.partition("=")
    if bronze_table not in TABLES or not name:
        raise ArgumentTypeError(
            f"expected one of {', '.join(TABLES)}, then = and a table name"
        )
    return bronze_table, name


# The options that commands share.
_OPTIONS = {
    "landing": {"help": "folder of uploaded CSV files"},
    "data": {"help": "folder that holds the bronze tables as <name>.parquet"},
    "table": {
        "action": "append",
        "type": _table_choice,
        "help": "read one bronze table from the catalog, as in bronze_account=crm.account; may be repeated",
    },
    "ingested": {
        "action": "store_true",
        "help": "read the transactions that the update command has loaded",
    },
    "warehouse": {"help": "folder for the tables and their progress"},
    "database": {
        "default": "retail",
        "help": "database for the tables (default: retail)",
    },
    "output": {"help": "new folder to write the result to"},
    "max-files-per-batch": {
        "type": int,
        "help": "load a backlog of files in steps (default: at once)",
    },
    "max-bytes-per-batch": {
        "type": int,
        "help": "read a backlog of bronze rows in steps (default: at once)",
    },
    "quarantine": {
        "action": "store_true",
        "help": "keep dropped rows in <dataset>_quarantine",
    },
    "keep-rows": {"action": "store_true", "help": "add to the old rows"},
    "clock": {"type": utc, "help": "ISO time to stamp rows with (default: now)"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.ingested and not options.warehouse:
        parser.error("--ingested needs --warehouse")
    try:
        return options.command(options) or 0
    except RuleViolation as violation:
        logger.error("Nothing was published: %s", violation)
        return 1


def update(options: Namespace) -> int:
    """Load new files and bring the silver datasets up to date. Exits with 1 if any of them failed."""
    spark = build_session()
    landing = Folder(spark, options.landing)
    warehouse = _create_warehouse(spark, options)
    outcomes = update_datasets(
        landing,
        _create_bronze_reader(spark, options),
        warehouse,
        clock=options.clock,
        quarantine=options.quarantine,
        max_files_per_batch=options.max_files_per_batch,
        max_bytes_per_batch=options.max_bytes_per_batch,
    )
    for outcome in outcomes:
        print(f"{outcome.table.name}: {outcome.status}")
    return int(any(outcome.error for outcome in outcomes))


def refresh(options: Namespace) -> None:
    """Rebuild one silver dataset from the whole of its bronze table."""
    spark = build_session()
    silver = SilverTable(
        _DATASETS[options.dataset],
        _create_warehouse(spark, options),
        quarantine=options.quarantine,
    )
    bronze = _create_bronze_reader(spark, options)
    silver.run(
        bronze,
        options.clock,
        full_refresh=True,
        max_bytes_per_batch=options.max_bytes_per_batch,
    )
    silver.rule_counts().show(truncate=False)


def reprocess(options: Namespace) -> None:
    """Load every file of the landing folder again, and audit the result."""
    spark = build_session()
    landing = Folder(spark, options.landing)
    warehouse = _create_warehouse(spark, options)
    ingest = transaction_ingest(
        landing, warehouse, max_files_per_batch=options.max_files_per_batch
    )
    ingest.reprocess(options.keep_rows, options.clock)
    audit_transactions(ingest.table.read()).show(truncate=False)


def drop(options: Namespace) -> None:
    """Retire the transactions table or a silver table, so that the next update starts it afresh."""
    _create_warehouse(build_session(), options).table(options.dataset).drop()


def superseded(options: Namespace) -> None:
    """List the folders of replaced table versions, for a retention job to remove."""
    for folder in _create_warehouse(build_session(), options).superseded():
        print(folder)


def preview(options: Namespace) -> None:
    """Show ten records of the landing folder and the types that its columns would get."""
    sample, types = preview_folder(Folder(build_session(), options.landing))
    sample.show(truncate=False)
    for name, data_type in types.items():
        print(f"{name}: {data_type}")


def stream(options: Namespace) -> None:
    """Let a streaming job work off what is new in its bronze tables, and stop."""
    spark = build_session()
    job = discover_stream_jobs()[options.job](_create_warehouse(spark, options))
    job.update(_create_bronze_reader(spark, options), options.max_bytes_per_batch)
    print(f"{job.table.name}: completed")


def jobs(options: Namespace) -> None:
    """List the jobs that the run command knows."""
    for name, job in discover_jobs().items():
        print(f"{name}: {job_description(job)}")


def run(options: Namespace) -> None:
    """Run one job, and write its result to a folder or to the warehouse table report_<job>, or else show it."""
    spark = build_session()
    job = discover_jobs()[options.job]
    _set_table_overrides(spark, options)
    parameters = {
        name: value
        for name, value in vars(options).items()
        if name in job_parameters(job)
    }
    result = job(spark, options.data, **parameters)
    if options.output:
        result.write.parquet(options.output)
    elif options.warehouse:
        _create_warehouse(spark, options).publish(
            f"report_{options.job}", result, job_description(job)
        )
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfline", description=__doc__)
    parser.set_defaults(ingested=False)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], int | None], options: str = ""
    ) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        _add_options(added, options, required=("landing", "warehouse"))
        return added

    from_bronze = "table max-bytes-per-batch warehouse database"
    updating = add(
        update, f"landing max-files-per-batch {from_bronze} quarantine clock"
    )
    refreshing = add(refresh, f"{from_bronze} quarantine clock")
    refreshing.add_argument("dataset", choices=_DATASETS)
    streaming = add(stream, f"{from_bronze} ingested")
    streaming.add_argument("job", choices=discover_stream_jobs())
    for command in (updating, refreshing, streaming):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--bronze", **_OPTIONS["data"])
        source.add_argument(
            "--bronze-database", help="database that holds the bronze tables"
        )
    add(reprocess, "landing max-files-per-batch warehouse database keep-rows clock")
    add(drop, "warehouse database").add_argument(
        "dataset", choices=["transactions", *_DATASETS]
    )
    add(superseded, "warehouse database")
    add(preview, "landing")
    add(jobs)
    _add_job_commands(add(run))
    return parser


def _add_job_commands(parser: ArgumentParser) -> None:
    """One subcommand per job, with an option for each of its plain parameters."""
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        command = commands.add_parser(name, description=job.__doc__)
        _add_options(
            command, "data table ingested output warehouse database", required=("data",)
        )
        # A scheduler must see a broken fail rule as a failure, not as an empty result.
        command.set_defaults(strict=True)
        for parameter in job_parameters(job).values():
            if reader := _TYPE_PARSERS.get(
                parameter.annotation.removesuffix(" | None")
            ):
                option = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                command.add_argument(
                    option, type=reader, default=default, help=f"default: {default}"
                )


def _add_options(parser: ArgumentParser, names: str, required: Sequence[str]) -> None:
    for name in names.split():
        parser.add_argument(f"--{name}", required=name in required, **_OPTIONS[name])


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.warehouse)


def _create_bronze_reader(spark: SparkSession, options: Namespace) -> Bronze:
    _set_table_overrides(spark, options)
    return (
        Bronze(spark, options.bronze)
        if options.bronze
        else CatalogBronze(spark, options.bronze_database)
    )


def _set_table_overrides(spark: SparkSession, options: Namespace) -> None:
    """Tell the session which bronze tables to read from the catalog."""
    names = dict(options.table or ())
    if options.ingested:
        table = transactions_table(_create_warehouse(spark, options))
        table.register()
        names[TRANSACTIONS] = table.name
    for bronze_table, name in names.items():
        spark.conf.set(TABLE_SETTING + bronze_table, name)
