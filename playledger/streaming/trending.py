"""Most played artists over a seven-day sliding window with a one-day slide."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import utc_date
from playledger.functions.tracks import primary_artist
from playledger.model.tables import PLAY_KEY, Table
from playledger.operators.flatten import flatten_play_times
from playledger.operators.ordering import top_n_per_group
from playledger.plans.merging import append_unseen, collect_partition_values
from playledger.scratch import cached
from playledger.sources.store import Store
from playledger.streaming.batches import start_foreach_batch
from playledger.streaming.ledger import DATE_COLUMN, TableOverwrite, absorb

WINDOW_DAYS = 7

ARTIST_PLAYS = Table(
    "artist_window_counts_ledger",
    {
        "listener_id": "bigint",
        "played_at_utc": "timestamp",
        "artist_id": "string",
        DATE_COLUMN: "date",
    },
    key=(*PLAY_KEY, "artist_id"),
    time="played_at_utc",
    partition_date=DATE_COLUMN,
)
WINDOW_COUNTS = Table(
    "artist_window_counts",
    {"window_start": "date", "artist_id": "string", "plays": "bigint"},
    key=("window_start", "artist_id"),
    partition_date="window_start",
)


def _update_window_counts(added: DataFrame, store: Store) -> TableOverwrite:
    """Add new plays to every window that contains them, pre-aggregating by date before exploding into windows."""

    def explode_windows(df: DataFrame) -> DataFrame:
        earliest_start = F.greatest(
            F.date_sub(DATE_COLUMN, WINDOW_DAYS - 1),
            F.lit(date.min.isoformat()).cast("date"),
        )
        return df.withColumn(
            "window_start", F.explode(F.sequence(earliest_start, DATE_COLUMN))
        ).drop(DATE_COLUMN)

    window_starts = collect_partition_values(
        explode_windows(added.select(DATE_COLUMN).distinct()), "window_start"
    )
    deltas = explode_windows(
        added.groupBy(DATE_COLUMN, "artist_id").agg(F.count("*").alias("plays"))
    )
    partial_counts = store.read(WINDOW_COUNTS, window_starts).unionByName(deltas)
    return TableOverwrite(
        partial_counts.groupBy(*WINDOW_COUNTS.key).agg(F.sum("plays").alias("plays")),
        window_starts,
    )


def stream_trending_artists(
    polls: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `WINDOW_COUNTS`: plays per primary artist in the seven-day window starting at each UTC midnight."""

    def process_batch(batch: DataFrame) -> None:
        items = flatten_play_times(batch, artists="artists")
        plays = (
            items.select(*PLAY_KEY, primary_artist("artists")["id"].alias("artist_id"))
            .dropna()
            .distinct()
        )
        with cached(
            plays.withColumn(DATE_COLUMN, utc_date("played_at_utc"))
        ) as dated_plays:
            append_unseen(dated_plays, ARTIST_PLAYS, store)
        absorb(store, ARTIST_PLAYS, WINDOW_COUNTS, _update_window_counts)

    return start_foreach_batch(polls, process_batch, checkpoint, every)


def trending_artists(store: Store, places: int = 10) -> DataFrame:
    """Return the top `places` artists in each window, ranked by the stored play counts."""
    top_artists = top_n_per_group(
        store.read(WINDOW_COUNTS),
        ["window_start"],
        [F.desc("plays"), "artist_id"],
        places,
    )
    return top_artists.select("window_start", "position", "artist_id", "plays")
