"""End-to-end pipeline that loads the seven feeds into the nine stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.model.feeds import ARTIST_TAGS, PLAY_POLLS, Feed
from playledger.model.tables import (
    ARTIST_GENRES,
    LISTENING_HISTORY,
    RECENTLY_PLAYED,
    TABLES,
    Table,
)
from playledger.operators.joins import union_all
from playledger.operators.plays import deduplicate_plays
from playledger.plans.genres import enrich_genres
from playledger.plans.history import (
    HistoryLoadResult,
    merge_into_history,
    replay_history,
    set_aside_untimed,
    store_recent_plays,
)
from playledger.plans.landed import deduplicate_responses, landed_responses
from playledger.plans.parallel import Job, run_in_parallel
from playledger.plans.player import PLAYER_SNAPSHOTS, refresh_snapshot
from playledger.plans.rankings import RANKINGS, is_ranking_refresh_due, refresh_ranking
from playledger.scratch import cached
from playledger.sources.landing import read_lines
from playledger.sources.store import Store


@dataclass(frozen=True)
class RunReport:
    """Run summary: the tables whose stage completed, in order, and the row counts from the append stages."""

    finished: list[str]
    history: HistoryLoadResult | None = None
    genres_added: int = 0


def run(
    feeds: Mapping[Feed, DataFrame],
    store: Store,
    as_of: datetime,
    full: bool = False,
    replay: bool = False,
    stop_after: Table | None = None,
) -> RunReport:
    """Load plays, tag new artists, refresh the rankings if due, and refresh the player snapshots.

    `as_of` is the logical run time; it is never read from the system clock, so reruns are deterministic. `full`
    forces a ranking refresh on any day. `replay` skips the feeds and only merges the stored recent plays
    into the history. `stop_after` ends the run once that table's stage completes.

    Stages run concurrently but commit in order, each atomically. They are idempotent, so an interrupted
    or failed run can be completed by rerunning it. Tagging precedes the ranking refresh, so an artist
    that appears only in a new ranking is tagged by the next run.
    """
    if full and replay:
        raise ValueError(
            "a full run reads every feed and a replay reads none; choose one"
        )
    if replay:
        return RunReport([LISTENING_HISTORY.name], replay_history(store))

    with cached(deduplicate_plays(feeds[PLAY_POLLS])) as plays:
        stages = _build_stages(feeds, plays, as_of, full)
        tables = list(stages)
        if stop_after in stages:
            tables = tables[: tables.index(stop_after) + 1]
        _, *results = run_in_parallel(
            store,
            partial(set_aside_untimed, feeds[PLAY_POLLS]),
            *map(stages.get, tables),
        )
    results_by_table = dict(zip(tables, results))
    return RunReport(
        [table.name for table in tables],
        results_by_table.get(LISTENING_HISTORY),
        results_by_table.get(ARTIST_GENRES, 0),
    )


def _build_stages(
    feeds: Mapping[Feed, DataFrame], plays: DataFrame, as_of: datetime, full: bool
) -> dict[Table, Job]:
    """Map each table to the job that updates it, in commit order."""
    stages = {
        RECENTLY_PLAYED: partial(store_recent_plays, plays),
        LISTENING_HISTORY: partial(merge_into_history, plays),
        # The only stage that depends on an earlier stage's output.
        ARTIST_GENRES: lambda store: enrich_genres(feeds[ARTIST_TAGS], store.settled()),
    }
    if is_ranking_refresh_due(as_of, full):
        for ranking in RANKINGS:
            stages[ranking.table] = partial(
                refresh_ranking, ranking, feeds[ranking.feed], as_of
            )
    for snapshot in PLAYER_SNAPSHOTS:
        stages[snapshot.table] = partial(
            refresh_snapshot, snapshot, feeds[snapshot.feed]
        )
    return stages


def run_lines(
    lines: DataFrame, store: Store, as_of: datetime, full: bool = False
) -> RunReport:
    """Run the pipeline on raw JSON lines. Malformed lines are quarantined instead of loaded."""
    with landed_responses(lines, store) as feeds:
        return run(
            {
                feed: deduplicate_responses(responses)
                for feed, responses in feeds.items()
            },
            store,
            as_of,
            full,
        )


def run_landed(
    folder: str, store: Store, as_of: datetime, full: bool = False
) -> RunReport:
    """Run the pipeline on all files in a landing folder. See `run_lines`."""
    return run_lines(read_lines(store.spark, folder), store, as_of, full)


def count_table_rows(
    store: Store, count_col: str = "row_count", tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return each table's row count as of this call, or 0 if the table does not exist."""
    table_names = F.explode(F.lit([table.name for table in tables])).alias("table_name")
    zero_counts = store.spark.range(1, numPartitions=1).select(
        table_names, F.lit(0).alias(count_col)
    )
    row_markers = (
        store.read(table).selectExpr(
            f"'{table.name}' as table_name", f"1 as {count_col}"
        )
        for table in tables
    )
    return (
        union_all([zero_counts, *row_markers])
        .groupBy("table_name")
        .agg(F.sum(count_col).alias(count_col))
    )
