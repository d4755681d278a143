"""Load each listener's top tracks and top artists. Rankings change slowly, so they are refreshed weekly."""

import calendar
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import as_utc
from playledger.model.feeds import TOP_ARTIST_PAGES, TOP_TRACK_PAGES, Feed
from playledger.model.tables import TABLE_REFRESH_LOG, TOP_ARTISTS, TOP_TRACKS, Table
from playledger.operators.constraints import conform_schema, select_table_columns
from playledger.operators.flatten import flatten_top_artists, flatten_top_tracks
from playledger.operators.snapshots import (
    MAX_ARTIST_RANK,
    MAX_TRACK_RANK,
    cap_rankings,
    find_listeners_with_violations,
    get_latest_pages,
    upsert_refresh_log,
)
from playledger.plans.merging import replace_listeners
from playledger.plans.parallel import run_in_parallel
from playledger.plans.quarantine import set_aside
from playledger.scratch import cached
from playledger.sources.store import Store

REFRESH_DAY = calendar.MONDAY


@dataclass(frozen=True)
class Ranking:
    """A ranked list per listener and time range, limited to the top `depth` ranks."""

    feed: Feed
    table: Table
    flatten: Callable[[DataFrame], DataFrame]
    depth: int

    def rows(self, pages: DataFrame) -> DataFrame:
        """Flatten the latest pages into table rows, without validating them."""
        return select_table_columns(
            cap_rankings(self.flatten(get_latest_pages(pages)), self.depth), self.table
        )


TRACK_RANKING = Ranking(TOP_TRACK_PAGES, TOP_TRACKS, flatten_top_tracks, MAX_TRACK_RANK)
ARTIST_RANKING = Ranking(
    TOP_ARTIST_PAGES, TOP_ARTISTS, flatten_top_artists, MAX_ARTIST_RANK
)
RANKINGS = (TRACK_RANKING, ARTIST_RANKING)


def is_ranking_refresh_due(as_of: datetime, full: bool = False) -> bool:
    """Return True if `as_of` falls on a Monday in UTC or `full` forces a refresh."""
    return full or as_utc(as_of).weekday() == REFRESH_DAY


def log_refresh(store: Store, table: Table, as_of: datetime) -> None:
    """Upsert the table's entry in the refresh log."""
    entry = store.spark.range(1, numPartitions=1).select(
        F.lit(table.name).alias("table_name"),
        F.lit(as_utc(as_of)).alias("refreshed_at_utc"),
    )
    refresh_log = upsert_refresh_log(
        store.read(TABLE_REFRESH_LOG), conform_schema(entry, TABLE_REFRESH_LOG)
    )
    store.replace(TABLE_REFRESH_LOG, refresh_log)


def refresh_ranking(
    ranking: Ranking, pages: DataFrame, as_of: datetime, store: Store
) -> None:
    """Replace each listener's rankings with those in `pages` and log the refresh.

    A listener keeps their existing rankings if all of their pages are empty or any of their new rows violates
    a table constraint. In the latter case, all of that listener's new rows are quarantined.
    """
    table = ranking.table
    with cached(ranking.rows(pages)) as rows, cached(
        find_listeners_with_violations(rows, table)
    ) as rejected_listeners:
        valid_rows = rows.join(rejected_listeners, "listener_id", "left_anti")
        run_in_parallel(
            store,
            partial(set_aside, rows.join(rejected_listeners, "listener_id"), table),
            partial(replace_listeners, valid_rows, valid_rows, table, unique=True),
        )
    log_refresh(store, table, as_of)


def refresh_rankings(
    feeds: Mapping[Feed, DataFrame], store: Store, as_of: datetime, full: bool = False
) -> bool:
    """Refresh both rankings and return True if a refresh is due. Otherwise write nothing and return False."""
    is_due = is_ranking_refresh_due(as_of, full)
    if is_due:
        run_in_parallel(
            store,
            *(
                partial(refresh_ranking, ranking, feeds[ranking.feed], as_of)
                for ranking in RANKINGS
            )
        )
    return is_due
