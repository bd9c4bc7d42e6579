"""Load election, crime and job-seeker files into a warehouse, and analyse them."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import config, schemas
from tallyhouse.analysis import clustering, study
from tallyhouse.plans import catalog
from tallyhouse.session import build_session
from tallyhouse.sources import archive, audit
from tallyhouse.sources.database import Database
from tallyhouse.sources.delivery import SOURCE_SCHEMAS, Delivery
from tallyhouse.sources.parquet import read_with_schema
from tallyhouse.streaming import jobs
from tallyhouse.streaming.sink import Pace
from tallyhouse.warehouse import (
    direct_import,
    load,
    mart_tables,
    model,
    reports,
    run_log,
)
from tallyhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TALLYHOUSE_DB_PASSWORD"
MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _delivery_from_args(args: Namespace) -> Delivery:
    paths = {source: getattr(args, source) for source in SOURCE_SCHEMAS}
    number = 1 if args.delivery is None else args.delivery
    return Delivery(
        **paths,
        number=number,
        convert_types=args.convert_types,
        multiline=args.multiline,
    )


def _scope_from_args(args: Namespace) -> config.Scope:
    return config.Scope(args.department, args.name_pattern, tuple(args.elections))


def _init(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the layers and empty tables. Run again, it empties the voting tables."""
    return reports.table_totals(load.create_layers(Warehouse(spark, args.warehouse)))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a delivery into the star schema and bring the marts up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.delivery is None and any(
        warehouse.latest().parts(fact.name) for fact in model.FACTS
    ):
        raise load.DeliveryRefused(
            f"{args.warehouse} already holds facts; give --delivery."
        )
    load.load(warehouse, _delivery_from_args(args), _scope_from_args(args), args.strict)
    return reports.table_totals(mart_tables.refresh_marts(warehouse, args.lag))


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Finish a load that stopped after staging, and bring the marts up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    load.resume(warehouse)
    return reports.table_totals(mart_tables.refresh_marts(warehouse, args.lag))


def _marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all seven marts."""
    release = mart_tables.build_marts(Warehouse(spark, args.warehouse), args.lag)
    return reports.table_shapes(release, mart_tables.MARTS)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the years of the marts that are out of date, and tell what changed."""
    warehouse = Warehouse(spark, args.warehouse)
    return reports.mart_changes(mart_tables.refresh_marts(warehouse, args.lag))


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy an area's source rows into four flat tables, without validation."""
    warehouse = Warehouse(spark, args.warehouse)
    release = direct_import.import_area(
        warehouse, _delivery_from_args(args), _scope_from_args(args)
    )
    return direct_import.import_counts(release)


def _study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run correlations, classifiers and clustering on the stored feature table."""
    features = Warehouse(spark, args.warehouse).read(mart_tables.FINAL.name)
    settings = study.StudySettings(
        args.years, args.max_fit_rows, clusters=args.clusters
    )
    return study.run_study(features, Warehouse(spark, args.output), settings).read(
        study.SUMMARY_TABLE
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Replace a table in a relational database by a stored one."""
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        args.url, {name: value for name, value in login.items() if value}
    )
    rows = Warehouse(spark, args.warehouse).read(args.table)
    database.replace(args.table, rows, rows.columns)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current while files land in a folder."""

    def turnout(delivery: int = 1) -> DataFrame:
        if not 1 <= delivery <= len(args.turnout):
            raise ValueError(
                f"--turnout must give the turnout table of delivery {delivery}."
            )
        return read_with_schema(spark, args.turnout[delivery - 1], schemas.TURNOUT)

    place = (Warehouse(spark, args.warehouse), args.inbox)
    pace = Pace(args.files_per_batch, args.interval)
    streams = {
        "turnout": lambda: jobs.stream_turnout(*place, pace),
        "votes": lambda: jobs.stream_station_winners(*place, turnout(), pace),
        "crime": lambda: jobs.stream_crime_deliveries(*place, turnout, pace),
        "jobseekers": lambda: jobs.stream_jobseeker_files(*place, turnout(), pace),
    }
    streams[args.source]().awaitTermination()


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the two voting sources."""
    return audit.inspect_voting_sources(spark, args.turnout, args.votes)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tell which files are missing, unreadable or readable."""
    return audit.audit_files(spark, args.paths)


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a folder of job-seeker files that each have their own column layout."""
    folder = archive.CsvArchive(spark, args.folder)
    if args.report == "skipped":
        return folder.skipped_files()
    return (
        archive.infer_types(folder.rows()) if args.report == "types" else folder.rows()
    )


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a stored table, or the run log."""
    warehouse = Warehouse(spark, args.warehouse)
    return (
        run_log.read(warehouse)
        if args.table == "run_log"
        else warehouse.read(args.table)
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that only older releases refer to. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.releases_kept):
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of source tables."""
    return catalog.queries()[args.name](spark, args.data_dir)


def _add_delivery_options(parser: ArgumentParser) -> None:
    for source in SOURCE_SCHEMAS:
        parser.add_argument(f"--{source}", required=True, metavar="PATH")
    parser.add_argument(
        "--delivery", type=int, help="its number; needed for all but the first"
    )
    parser.add_argument(
        "--convert-types", action="store_true", help="cast to the declared types"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted fields hold line breaks"
    )
    parser.add_argument("--department", help="keep one department")
    parser.add_argument(
        "--name-pattern", help="keep the municipalities whose name matches"
    )
    parser.add_argument(
        "--elections", nargs="*", default=[], metavar="ID", help="keep only these"
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands; each command's help is its function's docstring."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result as Parquet"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *positionals: str) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(name)
        return sub

    command(_inspect, "turnout", "votes")
    command(_audit).add_argument("paths", nargs="+")
    command(_archive, "folder").add_argument(
        "--report", choices=["types", "skipped"], help="give this instead of the rows"
    )
    command(_init, "warehouse")
    _add_delivery_options(loading := command(_load, "warehouse"))
    loading.add_argument(
        "--strict", action="store_true", help="refuse it if any row is invalid"
    )
    for sub in (
        loading,
        *(command(run, "warehouse") for run in (_resume, _marts, _refresh)),
    ):
        sub.add_argument(
            "--lag", type=int, default=config.CONTEXT_LAG, help="age of the context"
        )
    _add_delivery_options(command(_import, "warehouse"))

    sub = command(_study, "warehouse", "output")
    sub.add_argument("--years", type=int, default=config.STUDY_YEARS)
    sub.add_argument(
        "--max-fit-rows", type=int, default=study.StudySettings.max_fit_rows
    )
    sub.add_argument("--clusters", type=int, default=clustering.CLUSTERS)

    sub = command(_publish, "warehouse", "url")
    sub.add_argument("--table", default=mart_tables.FINAL.name)
    sub.add_argument("--user", help=f"its password is taken from ${PASSWORD_ENV_VAR}")

    sub = command(_follow, "warehouse", "inbox")
    sub.add_argument("--source", required=True, choices=list(SOURCE_SCHEMAS))
    sub.add_argument(
        "--turnout", nargs="+", default=[], metavar="PATH", help="one per delivery"
    )
    sub.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
    sub.add_argument(
        "--interval", help='such as "1 minute"; without one, stop when done'
    )

    command(_show, "warehouse", "table")
    command(_unused, "warehouse").add_argument("--releases-kept", type=int, default=1)
    sub = command(_query)
    sub.add_argument(
        "name", choices=sorted(catalog.queries()), metavar="name", help="%(choices)s"
    )
    sub.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result = args.run(spark, args)
    except (load.DeliveryRefused, load.NothingToResume) as refusal:
        log.error("%s", refusal)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
