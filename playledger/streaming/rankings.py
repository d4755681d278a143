"""Streaming updates to both rankings from paginated responses. Only a complete refresh changes a listener's lists.

A late page can complete a refresh, but it can also split or invalidate a complete one, reverting the ranking to an
earlier state. All pages are therefore stored, partitioned by date, along with summaries bucketed by listener. Each
micro-batch evaluates its listeners' refreshes from the summaries and reads only the selected refreshes' pages.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import utc_date
from playledger.model.feeds import Feed
from playledger.model.tables import Table
from playledger.operators.constraints import (
    UNIQUE_KEY_RULE,
    first_violated_rule,
    select_table_columns,
)
from playledger.operators.joins import union_all
from playledger.operators.ordering import first_row_per_group
from playledger.operators.pruning import find_matching_stored_rows, time_spans
from playledger.operators.refreshes import (
    REFRESH_KEY,
    get_latest_page_per_slot,
    refreshes,
    with_page_slot,
)
from playledger.operators.snapshots import cap_rankings
from playledger.plans.merging import (
    append_unseen,
    get_listener_buckets,
    replace_listeners,
)
from playledger.plans.parallel import run_in_parallel
from playledger.plans.quarantine import set_aside
from playledger.plans.rankings import RANKINGS, Ranking, log_refresh
from playledger.scratch import (
    cached,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from playledger.sources.store import Store
from playledger.streaming.batches import start_foreach_batch
from playledger.streaming.ledger import DATE_COLUMN


class RankingStateTables(NamedTuple):
    """State tables that the stream maintains for a ranking."""

    pages: Table
    # One row per page: whether its items are non-null, its maximum rank, and a constraint its rows violate, if any.
    summaries: Table
    # Snapshot of the ranking from when the stream first started.
    starting: Table
    # Start time of the refresh currently applied for each listener.
    applied: Table


def _build_state_tables(ranking: Ranking) -> RankingStateTables:
    name, feed = ranking.table.name, ranking.feed
    page_columns = {**feed.columns, DATE_COLUMN: "date"}
    summary_columns = {
        **feed.envelope,
        "slot": "int",
        "answered": "boolean",
        "last_rank": "bigint",
        "broken": "string",
    }
    applied_columns = {"listener_id": "bigint", "refresh_started_at": "timestamp"}
    return RankingStateTables(
        Table(
            f"{name}_pages",
            page_columns,
            ("response_id",),
            time="fetched_at",
            partition_date=DATE_COLUMN,
        ),
        Table(
            f"{name}_page_summaries",
            summary_columns,
            ("response_id",),
            by_listener=True,
        ),
        Table(
            f"{name}_before_streaming",
            ranking.table.columns,
            ranking.table.key,
            by_listener=True,
        ),
        Table(f"{name}_refreshes", applied_columns, ("listener_id",), by_listener=True),
    )


RANKING_STATE_TABLES = {ranking: _build_state_tables(ranking) for ranking in RANKINGS}


def stream_ranking_refresh(
    page_streams: Mapping[Feed, DataFrame],
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain both rankings from each listener's latest complete, non-empty and valid refresh.

    Complete but invalid refreshes are quarantined. The two feeds share one query because both write the refresh log.
    """

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            run_in_parallel(
                store,
                *(partial(_process_page_batch, ranking, batch) for ranking in RANKINGS),
            )

    def save_initial_snapshot(ranking: Ranking, job_store: Store) -> None:
        if not job_store.exists(RANKING_STATE_TABLES[ranking].starting):
            job_store.replace(
                RANKING_STATE_TABLES[ranking].starting,
                job_store.read(ranking.table),
                unique=True,
            )

    run_in_parallel(
        store, *(partial(save_initial_snapshot, ranking) for ranking in RANKINGS)
    )
    combined_stream = union_all(
        page_streams[ranking.feed].select(F.struct("*").alias(ranking.feed.name))
        for ranking in RANKINGS
    )
    return start_foreach_batch(combined_stream, process_batch, checkpoint, every)


def read_streamed_ranking(ranking: Ranking, store: Store) -> DataFrame:
    """Read the ranking with each list's refresh start time, which is null for lists that predate the stream."""
    return store.read(ranking.table).join(
        store.read(RANKING_STATE_TABLES[ranking].applied), "listener_id", "left"
    )


def _process_page_batch(ranking: Ranking, batch: DataFrame, store: Store) -> None:
    """Store the batch's pages and re-evaluate all refreshes for the affected listeners. Every step is idempotent."""
    state = RANKING_STATE_TABLES[ranking]
    distinct_pages = with_page_slot(
        batch.select(f"{ranking.feed.name}.*"), ranking.depth
    ).dropDuplicates(["response_id"])
    pages, page_count = materialize_with_count(
        distinct_pages.withColumn(DATE_COLUMN, utc_date("fetched_at"))
    )
    if page_count:
        stored_summaries = _read_listener_rows(pages, state.summaries, store)
        summaries = materialize(
            stored_summaries.unionByName(_summarize_pages(ranking, pages)).distinct()
        )
        run_in_parallel(
            store,
            partial(append_unseen, pages, state.pages, unique=True),
            partial(replace_listeners, summaries, pages, state.summaries, unique=True),
        )
        _apply_refreshes(ranking, summaries, store)


def _read_listener_rows(listeners: DataFrame, table: Table, store: Store) -> DataFrame:
    return store.read(table, get_listener_buckets(listeners, table, store)).join(
        listeners, "listener_id", "left_semi"
    )


def _summarize_pages(ranking: Ranking, pages: DataFrame) -> DataFrame:
    rows_by_page = cap_rankings(ranking.flatten(pages), ranking.depth).groupBy(
        "response_id"
    )
    page_stats = rows_by_page.agg(
        F.max("rank").alias("last_rank"),
        F.min(first_violated_rule(ranking.table)).alias("broken"),
    )
    summaries = pages.withColumn("answered", F.col("items.id").isNotNull()).join(
        page_stats, "response_id", "left"
    )
    return select_table_columns(summaries, RANKING_STATE_TABLES[ranking].summaries)


def _apply_refreshes(ranking: Ranking, summaries: DataFrame, store: Store) -> None:
    state = RANKING_STATE_TABLES[ranking]
    table = ranking.table
    preceding_window = (
        Window.partitionBy(*REFRESH_KEY, "time_range")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = F.col("last_rank").isNotNull() & (
        F.max("last_rank").over(preceding_window) > F.col("page_offset")
    )
    violation = F.coalesce("broken", F.when(has_overlap, UNIQUE_KEY_RULE))
    latest_pages = materialize(
        get_latest_page_per_slot(summaries).withColumn("fault", violation)
    )
    aggregations = [
        F.min("fault").alias("reason"),
        F.count("last_rank").alias("filled_pages"),
    ]
    complete_refreshes = refreshes(latest_pages, ranking.depth, aggregations).filter(
        F.size("missing") == 0
    )
    latest_valid_refreshes = first_row_per_group(
        complete_refreshes.filter("reason is null and filled_pages > 0"),
        ["listener_id"],
        [F.desc("opening")],
    )
    selected_pages, metrics = materialize_with_metrics(
        latest_pages.join(latest_valid_refreshes, REFRESH_KEY, "left_semi"),
        second=F.unix_seconds(F.max("fetched_at")),
    )

    spans = time_spans(selected_pages, "fetched_at")
    stored_pages = store.read(state.pages, [span.day for span in spans])
    refreshed_rows = ranking.rows(
        find_matching_stored_rows(
            stored_pages, selected_pages, ["response_id"], "fetched_at", spans
        )
    )
    fallback_rows = _read_listener_rows(summaries, state.starting, store).join(
        selected_pages, "listener_id", "left_anti"
    )
    applied_refreshes = selected_pages.filter("slot = 0").selectExpr(
        "listener_id", "fetched_at as refresh_started_at"
    )
    run_in_parallel(
        store,
        partial(
            set_aside,
            complete_refreshes.select("listener_id", "opening.*", "reason"),
            table,
        ),
        partial(
            replace_listeners,
            refreshed_rows.unionByName(fallback_rows),
            summaries,
            table,
        ),
        partial(replace_listeners, applied_refreshes, summaries, state.applied),
    )
    if metrics["second"] is not None:
        log_refresh(store, table, datetime.fromtimestamp(metrics["second"], UTC))
