"""Command-line entry point for `python -m playledger` and spark-submit."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from typing import get_args

from playledger.inventory import ALL_TABLES
from playledger.model.tables import LISTENING_HISTORY, TABLES
from playledger.plans.adoption import adopt_export
from playledger.plans.compaction import compact, list_superseded_folders
from playledger.plans.dashboard import SQL_TYPES, publish_history
from playledger.plans.forgetting import forget_listeners
from playledger.plans.history import replay_history
from playledger.plans.quarantine import count_rejected_records
from playledger.plans.run import run, run_landed, count_table_rows
from playledger.plans.statistics import read_catalog_statistics, update_statistics
from playledger.plans.summaries import get_history_index
from playledger.session import build_session
from playledger.sources.archive import read_feeds
from playledger.sources.catalog import CatalogStore
from playledger.sources.database import Database, Mode
from playledger.sources.store import Store
from playledger.streaming.landed import run_new_files

_TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}


def _run(store: Store, options: argparse.Namespace) -> None:
    if options.checkpoint:
        if not options.landing:
            raise SystemExit("--checkpoint needs --landing")
        print(
            run_new_files(
                options.landing, store, options.checkpoint, options.as_of, options.full
            )
        )
    elif options.landing:
        print(run_landed(options.landing, store, options.as_of, options.full))
    else:
        print(
            run(
                read_feeds(store.spark, options.archive),
                store,
                options.as_of,
                options.full,
            )
        )


def _replay(store: Store, _: argparse.Namespace) -> None:
    print(replay_history(store))


def _import_export(store: Store, options: argparse.Namespace) -> None:
    adopt_export(store, _TABLES_BY_NAME[options.table], options.export)


def _compact(store: Store, options: argparse.Namespace) -> None:
    table = _TABLES_BY_NAME[options.table]
    only_recent = options.since and table.partition_date
    compact(
        store,
        table,
        (
            [day for day in store.dates(table) if day >= options.since]
            if only_recent
            else None
        ),
    )


def _publish(store: Store, options: argparse.Namespace) -> None:
    jdbc_config = json.loads(options.target.read_text())
    database = Database(
        store.spark, jdbc_config["url"], jdbc_config.get("properties", {})
    )
    plays = store.read(LISTENING_HISTORY)
    if options.since:
        plays = plays.filter(plays[LISTENING_HISTORY.partition_date] >= options.since)
    publish_history(
        plays, database, options.mode, SQL_TYPES | jdbc_config.get("types", {})
    )


def _index(store: Store, _: argparse.Namespace) -> None:
    get_history_index(store)


def _analyze(store: Store, options: argparse.Namespace) -> None:
    if not isinstance(store, CatalogStore):
        raise SystemExit("analyze needs --database")
    update_statistics(store, _TABLES_BY_NAME[options.table])
    read_catalog_statistics(store, _TABLES_BY_NAME[options.table]).show(truncate=False)


def _delete_listeners(store: Store, options: argparse.Namespace) -> None:
    for folder in forget_listeners(store.spark.read.parquet(options.requests), store):
        print(folder)


def _list_superseded(store: Store, options: argparse.Namespace) -> None:
    for folder in list_superseded_folders(
        store, _TABLES_BY_NAME[options.table], options.keep
    ):
        print(folder)


def _show_sizes(store: Store, _: argparse.Namespace) -> None:
    count_table_rows(store).orderBy("table_name").show(truncate=False)
    count_rejected_records(store).orderBy("table_name", "reason").show(
        100, truncate=False
    )


def _sql(store: Store, options: argparse.Namespace) -> None:
    store.register_views(
        [
            table
            for table in _TABLES_BY_NAME.values()
            if table in TABLES or store.exists(table)
        ]
    )
    store.spark.sql(options.query).show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("playledger")
    parser.add_argument(
        "--store", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--database",
        help="catalog database in which to keep the tables readable by name",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=description)
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run, "bring all tables up to date")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="folder of raw JSON lines, in subfolders kind=<feed>"
    )
    source_group.add_argument(
        "--archive", help="folder of typed responses, as <feed>.parquet"
    )
    run_parser.add_argument(
        "--checkpoint",
        help="folder in which to remember the landed files that are done",
    )
    run_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    run_parser.add_argument(
        "--full", action="store_true", help="refresh the rankings whatever the weekday"
    )

    add_command("replay", _replay, "merge the stored recent plays into the history")
    add_command(
        "index",
        _index,
        "index each listener's latest plays, so that loads search less of a long history",
    )
    add_command(
        "sizes", _show_sizes, "count the rows of every table and the records set aside"
    )

    adopt_parser = add_command(
        "adopt",
        _import_export,
        "start a table from a Parquet export, which stays where it is",
    )
    adopt_parser.add_argument("table", choices=_TABLES_BY_NAME, metavar="table")
    adopt_parser.add_argument("export")

    compact_parser = add_command(
        "compact", _compact, "rebuild a table into few, sorted files"
    )
    compact_parser.add_argument("table", choices=_TABLES_BY_NAME, metavar="table")
    compact_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="leave earlier dates of the history alone",
    )

    publish_parser = add_command(
        "publish", _publish, "write the history to a SQL database"
    )
    publish_parser.add_argument(
        "target",
        type=Path,
        help="JSON file with the JDBC url, and any properties and types",
    )
    publish_parser.add_argument(
        "--mode",
        choices=get_args(Mode),
        default="append",
        help="what to do if the table exists",
    )
    publish_parser.add_argument(
        "--since", type=date.fromisoformat, help="send only the plays from this date on"
    )

    analyze_parser = add_command(
        "analyze",
        _analyze,
        "store full-scan statistics of a table for the query optimizer",
    )
    analyze_parser.add_argument(
        "table", choices=[table.name for table in TABLES], metavar="table"
    )

    forget_parser = add_command(
        "forget",
        _delete_listeners,
        "delete accounts, and list the old folders that may still hold their rows",
    )
    forget_parser.add_argument("requests", help="Parquet with a column listener_id")

    superseded_parser = add_command(
        "superseded",
        _list_superseded,
        "list the folders that only old versions of a table use",
    )
    superseded_parser.add_argument("table", choices=_TABLES_BY_NAME, metavar="table")
    superseded_parser.add_argument(
        "--keep", type=int, default=2, help="number of versions to keep readable"
    )

    sql_parser = add_command("sql", _sql, "run a query on the tables")
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="number of rows to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = build_session()
    store = (
        CatalogStore(spark, options.store, options.database)
        if options.database
        else Store(spark, options.store)
    )
    options.action(store, options)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    main()
