"""Streaming updates to the listening history and artist genre tables from play polls."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.tracks import primary_artist
from playledger.model.tables import ARTIST_GENRES, LISTENING_HISTORY, Table
from playledger.operators.artists import known_artist_ids
from playledger.operators.plays import deduplicate_plays
from playledger.plans.genres import tag_artists
from playledger.plans.history import append_unseen_plays, set_aside_untimed
from playledger.plans.parallel import run_in_parallel
from playledger.scratch import cached
from playledger.sources.store import Store
from playledger.streaming.batches import start_foreach_batch

PREVIOUSLY_TAGGED_ARTISTS = Table(
    "artists_tagged_before_streaming", {"artist_id": "string"}, key=("artist_id",)
)


def stream_history(
    polls: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append new plays, however late they arrive, using the history table as the deduplication state.

    Deduplication within a batch also keeps the first arrival, so the result is independent of batch boundaries.
    """

    def process_batch(batch: DataFrame) -> None:
        with cached(deduplicate_plays(batch, earliest="response_id")) as plays:
            run_in_parallel(
                store,
                partial(set_aside_untimed, batch),
                partial(append_unseen_plays, plays),
            )

    store.create_if_absent(LISTENING_HISTORY)
    return start_foreach_batch(polls, process_batch, checkpoint, every)


def stream_genre_enrichment(
    replies: DataFrame,
    polls: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich artists with genres from the tag service's `replies` as they appear in polls.

    Artists tagged before the stream first started are skipped, and their ids are persisted across restarts.
    Other artists accumulate the genres of every name they appear under, across all batches.
    """

    def process_batch(batch: DataFrame) -> None:
        artist = primary_artist("artists")
        track_artists = batch.select(F.explode("items.track.artists").alias("artists"))
        artists = track_artists.select(
            artist["id"].alias("artist_id"), artist["name"].alias("artist")
        ).distinct()
        with cached(artists):
            previously_tagged = store.read(PREVIOUSLY_TAGGED_ARTISTS).join(
                artists, "artist_id", "left_semi"
            )
            matching_replies = replies.join(artists, "artist", "left_semi")
            tag_artists(
                artists.join(previously_tagged, "artist_id", "left_anti"),
                matching_replies,
                store,
            )

    store.create_if_absent(ARTIST_GENRES)
    if not store.exists(PREVIOUSLY_TAGGED_ARTISTS):
        store.replace(
            PREVIOUSLY_TAGGED_ARTISTS, known_artist_ids(store.read(ARTIST_GENRES))
        )
    return start_foreach_batch(polls, process_batch, checkpoint, every)
