"""Mask a database from the command line, or as the application of `spark-submit`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from veilframe.audits.integrity import (
    lookup_row_loss,
    null_counts,
    count_orphans,
    overlong_values,
)
from veilframe.functions.seeds import Secret
from veilframe.jobs.database import (
    DEFAULT_POLICY_PATH,
    DEFAULT_REFERENCES_PATH,
    forget_departed,
    install,
    teardown,
)
from veilframe.jobs.exports import snapshot
from veilframe.operators.lookups import Unmatched
from veilframe.operators.masking import Masker
from veilframe.plans.config_files import (
    Meanings,
    load_policy,
    parse_policy_lines,
    read_lines,
    get_configured_tables,
)
from veilframe.plans.policy import PSEUDONYM_STRATEGIES, Policy, PolicyError, Strategy
from veilframe.session import run_concurrently, session_builder
from veilframe.sources.relational import Connection
from veilframe.sources.store import Site
from veilframe.sources.tables import (
    Tables,
    catalog_name,
    catalog_tables,
    parquet_tables,
)

DONE, INCOMPLETE, REFUSED = 0, 1, 2

_TABLE_NOT_FOUND_ERRORS = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 1 for audit findings or withheld tables, and 2 for an invalid policy."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    # Mappings must persist across runs, so they are stored in the metastore.
    spark = (
        SparkSession.getActiveSession()
        or session_builder().enableHiveSupport().getOrCreate()
    )
    try:
        return args.command(spark, args)
    except PolicyError as error:
        print(error, file=sys.stderr)
        return REFUSED


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the configuration, and the source data against it, without writing a site."""
    tables, policy = _open_source(spark, args, complete=False)
    reports = {
        "nulls in a required column": null_counts(tables, policy).filter("violated"),
        "values too long": overlong_values(tables, policy).filter("too_long_rows > 0"),
        "rows without a parent": count_orphans(tables, policy.foreign_keys).filter(
            "orphan_rows > 0"
        ),
        "values that no map can hold": lookup_row_loss(tables, policy).filter(
            "unmatched_rows > 0"
        ),
    }
    findings = [
        (title, row)
        for title, report_df in reports.items()
        for row in report_df.collect()
    ]
    for title, row in findings:
        print(
            f"{title}: "
            + ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        )
    return INCOMPLETE if findings else DONE


def _install(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fill the maps and publish the masked tables, or bring both up to date."""
    if args.live and args.source:
        raise PolicyError("live views need their source tables in the Spark catalog")
    tables, policy = _open_source(spark, args)
    result = install(
        Site.open(spark, args.site, args.location),
        tables,
        policy,
        run_id=args.run_id,
        maps_only=args.maps_only,
        live_over=(
            {table: catalog_name(table) for table in tables} if args.live else None
        ),
        unmatched=Unmatched(args.unmatched),
        secret=args.secret_file
        and Secret(args.secret_file.read_bytes().rstrip(b"\r\n")),
    )
    for table, view in result.views.items():
        print(f"published {table} as {view}")
    for table, columns in result.withheld.items():
        print(
            f"withheld {table}: no default for {', '.join(column.column for column in columns)}"
        )
    return INCOMPLETE if result.withheld else DONE


def _forget(spark: SparkSession, args: argparse.Namespace) -> int:
    """Erase from all maps the values that the source no longer holds."""
    tables, policy = _open_source(spark, args)
    # Abort if a column is missing: it may only be inaccessible, so its pseudonyms must not be deleted.
    for line in parse_policy_lines(read_lines(spark, args.policy)).collect():
        column_exists = line.column_name in policy.tables.get(line.table_name, {})
        if Strategy(line.strategy) in PSEUDONYM_STRATEGIES and not column_exists:
            raise PolicyError(
                f"{line.table_name}.{line.column_name} was not found, so nothing is erased"
            )
    forget_departed(Site.open(spark, args.site), tables, policy)
    return DONE


def _teardown(spark: SparkSession, args: argparse.Namespace) -> int:
    """Remove every view, map and side table that masking jobs have created in the site."""
    for dropped_object in teardown(Site.open(spark, args.site)):
        print(f"removed {dropped_object.kind} {dropped_object.name}")
    return DONE


def _open_source(
    spark: SparkSession, args: argparse.Namespace, complete: bool = True
) -> tuple[Tables, Policy]:
    connection = (
        Connection(args.source) if (args.source or "").startswith("jdbc:") else None
    )

    def read_table_if_exists(name: str) -> dict[str, DataFrame]:
        if connection:
            return (
                {name: connection.read(spark, name)}
                if connection.has_table(spark, name)
                else {}
            )
        try:
            return (
                parquet_tables(spark, args.source, [name])
                if args.source
                else catalog_tables(spark, [name])
            )
        except AnalysisException as error:
            if error.getCondition() not in _TABLE_NOT_FOUND_ERRORS:
                raise
            return {}

    config_files = read_lines(spark, args.policy), read_lines(spark, args.references)
    read_results = run_concurrently(
        spark, read_table_if_exists, get_configured_tables(*config_files)
    )
    tables = {name: df for result in read_results for name, df in result.items()}
    if not tables:
        raise PolicyError("none of the tables that the configuration names was found")
    catalog_df = spark.read.parquet(args.defaults) if args.defaults else None
    if connection and catalog_df is None:
        catalog_df = connection.defaults(spark, tables)
    strategy_options = Meanings(
        args.whole_table, args.per_row, args.ignore_case, args.digest_long
    )
    policy = load_policy(
        tables,
        *config_files,
        catalog_df,
        follow_chains=args.follow_chains,
        meanings=strategy_options,
        complete=complete,
    )
    return (
        snapshot(Masker(policy), tables) if connection and complete else tables
    ), policy


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--policy",
        default=DEFAULT_POLICY_PATH,
        help="policy file (default: %(default)s)",
    )
    source_parser.add_argument(
        "--references",
        default=DEFAULT_REFERENCES_PATH,
        help="foreign keys (default: %(default)s)",
    )
    source_parser.add_argument(
        "--source",
        help="Parquet path with {schema} and {table}, or JDBC URL; else the Spark catalog",
    )
    source_parser.add_argument(
        "--defaults", help="Parquet table of table_name, column_name and column_default"
    )
    source_parser.add_argument(
        "--follow-chains",
        action="store_true",
        help="keep joins along whole chains of foreign keys",
    )
    source_parser.add_argument(
        "--whole-table",
        action="store_true",
        help="RandomPseudonymPerTable: one mapping per table",
    )
    source_parser.add_argument(
        "--per-row",
        action="store_true",
        help="RandomFromSet: pick any member for each row",
    )
    source_parser.add_argument(
        "--ignore-case",
        action="store_true",
        help="texts that differ in case share a pseudonym",
    )
    source_parser.add_argument(
        "--digest-long",
        action="store_true",
        help="match pseudonymized max types by a digest",
    )
    site_parser = argparse.ArgumentParser(add_help=False)
    site_parser.add_argument(
        "--site", required=True, help="use the databases SITE_vault and SITE_release"
    )
    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--location", help="folder for a new site; without it, the warehouse"
    )
    run_parser.add_argument(
        "--unmatched",
        choices=[mode.value for mode in Unmatched],
        default=Unmatched.NULL.value,
    )
    run_parser.add_argument(
        "--run-id", help="give the same id again to resume a run that stopped"
    )
    run_parser.add_argument(
        "--maps-only", action="store_true", help="fill the maps and publish nothing"
    )
    run_parser.add_argument(
        "--live",
        action="store_true",
        help="publish views that mask on every read, not copies",
    )
    run_parser.add_argument(
        "--secret-file",
        type=Path,
        help="local file with a secret that makes maps repeatable",
    )

    parser = argparse.ArgumentParser(prog="veilframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, command, parents in (
        ("check", _check, [source_parser]),
        ("install", _install, [source_parser, site_parser, run_parser]),
        ("forget", _forget, [source_parser, site_parser]),
        ("teardown", _teardown, [site_parser]),
    ):
        subparsers.add_parser(name, help=command.__doc__, parents=parents).set_defaults(
            command=command
        )
    return parser
