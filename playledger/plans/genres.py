"""Artist genre enrichment. The genre table is append-only: an artist is tagged once and never refreshed."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.model.tables import ARTIST_GENRES, TOP_ARTISTS, TOP_TRACKS
from playledger.operators.artists import (
    dedupe_genres,
    known_artists,
    lookup_artist_tags,
    get_latest_replies,
)
from playledger.operators.constraints import first_violated_rule
from playledger.plans.merging import append_unseen
from playledger.plans.parallel import run_in_parallel
from playledger.plans.quarantine import set_aside
from playledger.plans.summaries import played_artists
from playledger.scratch import cached
from playledger.sources.store import Store

log = logging.getLogger(__name__)


def tag_artists(artists: DataFrame, replies: DataFrame, store: Store) -> int:
    """Append the artists' genres from the latest tag replies and return the number of rows added.

    Ids and tags that violate the genre table's constraints are quarantined.
    """
    has_invalid_id = first_violated_rule(ARTIST_GENRES, ["artist_id"]).isNotNull()
    artist_tags = lookup_artist_tags(
        artists, get_latest_replies(replies), even_unanswered=has_invalid_id
    )
    with cached(
        artist_tags.withColumn("reason", first_violated_rule(ARTIST_GENRES))
    ) as checked_tags:
        valid_genres = dedupe_genres(checked_tags.filter(F.col("reason").isNull()))
        _, added_count = run_in_parallel(
            store,
            partial(set_aside, checked_tags, ARTIST_GENRES),
            partial(append_unseen, valid_genres, ARTIST_GENRES),
        )
    return added_count


def enrich_genres(replies: DataFrame, store: Store) -> int:
    """Tag every played or ranked artist that has no genre yet and return the number of rows added."""
    artists = known_artists(
        played_artists(store), store.read(TOP_TRACKS), store.read(TOP_ARTISTS)
    )
    added_count = tag_artists(
        artists.join(store.read(ARTIST_GENRES), "artist_id", "left_anti"),
        replies,
        store,
    )
    log.info("%d genre rows added", added_count)
    return added_count
