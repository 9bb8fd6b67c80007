"""Command-line interface with one subcommand per job. All paths are passed as options."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import QUERIES, get_query_description
from starloom.errors import StarloomError
from starloom.incremental import repairs, staged, star_load
from starloom.jobs import database, refresh, verification
from starloom.jobs.comparison import diff_stars
from starloom.jobs.withdrawal import withdraw_files
from starloom.operators.frames import create_literal_df
from starloom.quality.deliveries import get_expected_row_counts
from starloom.schemas import RAW_TABLE
from starloom.session import build_session
from starloom.sources.database import Database, open_database
from starloom.sources.warehouse import Warehouse
from starloom.streaming.ingest import run_csv_ingest

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on a settings, schema or validation error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session(f"starloom {options.command}", dict(options.conf))
    try:
        options.run(spark, options)
    except StarloomError as error:
        logger.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the raw table, star schema and marts from CSV files, then verify them."""
    refresh.refresh_from_csv(
        Warehouse(spark, options.warehouse),
        options.landing,
        _read_expected_counts(spark, options),
        options.run_id,
        options.expect_rows,
        options.numbered,
    )
    _verify(spark, options)


def _load_csv(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the raw table with data from the CSV files."""
    warehouse = Warehouse(spark, options.warehouse)
    expected = _read_expected_counts(spark, options)
    refresh.refresh_raw(warehouse, options.landing, expected, options.numbered)


def _build_star(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the star schema from the raw sales."""
    warehouse = Warehouse(spark, options.warehouse)
    raw_df = _read_raw_sales(spark, options)
    version = refresh.refresh_star(
        warehouse, raw_df, options.run_id, _read_manifest(spark, options)
    )
    _show(verification.count_star_rows(version.star))


def _build_marts(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the marts from the star schema."""
    warehouse = Warehouse(spark, options.warehouse)
    _show(
        verification.summarize_marts(
            refresh.refresh_marts(warehouse, warehouse.current().star)
        )
    )


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Show table row counts, monthly metrics and top products."""
    version = Warehouse(spark, options.warehouse).current()
    _show(verification.count_star_rows(version.star))
    _show(verification.summarize_marts(version))
    _show(verification.get_monthly_metrics(version))
    _show(verification.get_top_products(version))


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Append each incoming CSV file to the raw table exactly once."""
    warehouse = Warehouse(spark, options.warehouse)
    run_csv_ingest(options.landing, warehouse, options.interval, options.numbered)


def _add_sales(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new files into the star schema, preserving existing ids."""
    star_load.load_sales(
        Warehouse(spark, options.warehouse), _read_raw_sales(spark, options)
    )


def _append_staged(spark: SparkSession, options: Namespace) -> None:
    """Append staged rows to the fact table, enforcing its constraints."""
    staged.append_staged(
        Warehouse(spark, options.warehouse), spark.read.parquet(options.staged)
    )


def _apply_corrections(spark: SparkSession, options: Namespace) -> None:
    """Upsert sales corrections into the fact table."""
    corrections = spark.read.parquet(options.staged)
    staged.apply_corrections(Warehouse(spark, options.warehouse), corrections)


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Add inferred members for orphan ids and recover quarantined sales with parseable dates."""
    warehouse = Warehouse(spark, options.warehouse)
    repairs.add_missing_members(warehouse)
    repairs.recover_rejected(warehouse)


def _retract_files(spark: SparkSession, options: Namespace) -> None:
    """Remove sales loaded from the given files from the star schema and marts."""
    files = create_literal_df(spark, {"file_id": options.file_ids})
    _show(
        verification.count_star_rows(
            withdraw_files(Warehouse(spark, options.warehouse), files).star
        )
    )


def _compare(spark: SparkSession, options: Namespace) -> None:
    """List the dimension members and months that differ between two published versions."""
    old, new = map(Warehouse(spark, options.warehouse).version, options.versions)
    _write_or_show(diff_stars(old.star, new.star), options)


def _export_raw(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the star database's raw table with the raw sales."""
    with open_database(spark, "star", required=True) as star_db:
        database.export_raw(star_db, _read_raw_sales(spark, options))


def _export_marts(spark: SparkSession, options: Namespace) -> None:
    """Export the warehouse marts to the mart database, overwriting the existing ones."""
    with open_database(spark, "mart", required=True) as mart_db:
        database.export_marts(mart_db, Warehouse(spark, options.warehouse).current())


def _database_refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the star and mart databases from CSV files, then verify them."""
    expected = _read_expected_counts(spark, options)
    with _open_databases(spark) as (star_db, mart_db):
        database.refresh_from_csv(
            star_db, mart_db, options.landing, expected, options.numbered
        )
    _database_verify(spark, options)


def _database_load(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the star database's raw table with data from the CSV files."""
    with open_database(spark, "star", required=True) as star_db:
        database.load_csv(
            star_db,
            options.landing,
            _read_expected_counts(spark, options),
            options.numbered,
        )
        _show(
            database.stored_counts(
                star_db, [database.RAW_DEFINITION, database.REFUSED_DEFINITION]
            )
        )


def _database_star(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the star schema in the star database from its raw table."""
    with open_database(spark, "star", required=True) as star_db:
        database.rebuild_star(star_db, options.raw_table, options.split_by)
        _show(database.stored_counts(star_db, database.STAR_DEFINITIONS))


def _database_marts(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the marts in the mart database from the star database."""
    with _open_databases(spark) as (star_db, mart_db):
        database.rebuild_marts(star_db, mart_db)
        _show(database.stored_counts(mart_db, database.MART_DEFINITIONS))


def _database_verify(spark: SparkSession, options: Namespace) -> None:
    """Show table row counts for both databases, and the top products."""
    with _open_databases(spark) as (star_db, mart_db):
        _show(database.verify(star_db, mart_db).orderBy("place", "table_name"))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table fragmented by repeated appends."""
    Warehouse(spark, options.warehouse).compact(options.table)


def _list_obsolete_folders(spark: SparkSession, options: Namespace) -> None:
    """List the data folders that the latest versions no longer use."""
    for folder in Warehouse(spark, options.warehouse).obsolete_folders(options.keep):
        print(folder)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in report, check, model or job; see 'query --help' for the list."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


@contextmanager
def _open_databases(spark: SparkSession) -> Iterator[tuple[Database, Database]]:
    with (
        open_database(spark, "star", required=True) as star_db,
        open_database(spark, "mart", required=True) as mart_db,
    ):
        yield star_db, mart_db


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df)


def _read_raw_sales(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.raw:
        return spark.read.parquet(options.raw)
    return Warehouse(spark, options.warehouse).read(RAW_TABLE)


def _read_manifest(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return spark.read.parquet(options.manifest) if options.manifest else None


def _read_expected_counts(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return (
        get_expected_row_counts(_read_manifest(spark, options))
        if options.manifest
        else None
    )


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=40)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--landing": {"required": True, "help": "folder of the delivered CSV files"},
    "--numbered": {
        "action": "store_true",
        "help": "take file ids from names like 17__sales.csv",
    },
    "--manifest": {"help": "Parquet table of file_id, announced_at and expected_rows"},
    "--expect-rows": {
        "type": int,
        "help": "stop unless exactly this many rows are loaded",
    },
    "--run-id": {"help": "name under which a stopped run can be resumed"},
    "--raw": {
        "help": "Parquet table of raw sales to use instead of the warehouse's own"
    },
    "--staged": {"required": True, "help": "Parquet table of staged fact rows"},
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--raw-table": {
        "default": RAW_TABLE,
        "help": "name of the raw table in the database",
    },
    "--split-by": {
        "default": database.ROW_NUMBER,
        "help": "integer column to read it by",
    },
    "--file-ids": {
        "required": True,
        "type": int,
        "nargs": "+",
        "help": "ids of loaded files",
    },
    "--versions": {
        "required": True,
        "type": int,
        "nargs": 2,
        "help": "an old and a new version",
    },
    "--table": {"required": True, "help": "name of a warehouse table"},
    "--keep": {
        "type": int,
        "default": 2,
        "help": "number of versions to keep readable",
    },
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of the queries below"},
    "--data": {"required": True, "help": "data folder, or root folder of a warehouse"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, rows are shown"
    },
    "--conf": {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "help": "Spark NAME=VALUE",
    },
}

_LANDING_OPTIONS = ("--landing", "--numbered")
_COMMANDS = {
    "refresh": (
        _refresh,
        "--warehouse",
        *_LANDING_OPTIONS,
        "--manifest",
        "--expect-rows",
        "--run-id",
    ),
    "load-csv": (_load_csv, "--warehouse", *_LANDING_OPTIONS, "--manifest"),
    "build-star": (_build_star, "--warehouse", "--raw", "--manifest", "--run-id"),
    "build-marts": (_build_marts, "--warehouse"),
    "verify": (_verify, "--warehouse"),
    "ingest": (_ingest, "--warehouse", *_LANDING_OPTIONS, "--interval"),
    "add-sales": (_add_sales, "--warehouse", "--raw"),
    "append-staged": (_append_staged, "--warehouse", "--staged"),
    "apply-corrections": (_apply_corrections, "--warehouse", "--staged"),
    "repair": (_repair, "--warehouse"),
    "withdraw": (_retract_files, "--warehouse", "--file-ids"),
    "compare": (_compare, "--warehouse", "--versions", "--output"),
    "export-raw": (_export_raw, "--warehouse", "--raw"),
    "export-marts": (_export_marts, "--warehouse"),
    "database-refresh": (_database_refresh, *_LANDING_OPTIONS, "--manifest"),
    "database-load": (_database_load, *_LANDING_OPTIONS, "--manifest"),
    "database-star": (_database_star, "--raw-table", "--split-by"),
    "database-marts": (_database_marts,),
    "database-verify": (_database_verify,),
    "compact": (_compact, "--warehouse", "--table"),
    "obsolete": (_list_obsolete_folders, "--warehouse", "--keep"),
    "query": (_run_query, "name", "--data", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Build and keep a sales star."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {get_query_description(name)}" for name in QUERIES
    )
    return parser
