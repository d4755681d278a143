"""Artist reports: name collisions, name history, top listeners and featured credits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import utc_date
from playledger.model.tables import PLAY_KEY
from playledger.operators.artists import ARTIST_COLUMNS
from playledger.operators.flatten import flatten_play_times
from playledger.operators.joins import join_summary, union_all
from playledger.operators.ordering import first_row_per_group, top_n_per_group
from playledger.operators.plays import filter_valid_timestamps
from playledger.scratch import materialize


def artist_name_collisions(
    history: DataFrame, top_tracks: DataFrame, top_artists: DataFrame, genres: DataFrame
) -> DataFrame:
    """Find distinct artists with identical names. Tags are looked up by name, so they get each other's tags."""
    artist_refs = union_all(
        df.select(*ARTIST_COLUMNS, F.lit(is_play).alias("played"))
        for df, is_play in ((history, True), (top_tracks, False), (top_artists, False))
    )
    artists = (
        artist_refs.dropna()
        .groupBy("artist", "artist_id")
        .agg(F.count_if("played").alias("plays"))
    )
    artists = materialize(artists)
    duplicate_names = (
        artists.groupBy("artist")
        .agg(F.count("*").alias("id_count"))
        .filter(F.col("id_count") > 1)
    )
    genre_counts = genres.groupBy("artist_id").agg(F.count("*").alias("genre_count"))
    collisions = join_summary(
        join_summary(artists, duplicate_names, "artist"),
        genre_counts,
        "artist_id",
        "left",
    )
    return collisions.fillna(0, "genre_count").select(
        "artist", "artist_id", "id_count", "plays", "genre_count"
    )


def artist_name_history(history: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of artist names, with a new `version` for each name change.

    Each date uses the name with the most plays, so an occasional misspelling does not create a version.
    """
    daily_counts = (
        history.dropna(subset=list(ARTIST_COLUMNS))
        .groupBy(*ARTIST_COLUMNS, utc_date("played_at_utc").alias("valid_from"))
        .count()
    )
    names = first_row_per_group(
        daily_counts, ["artist_id", "valid_from"], [F.desc("count"), "artist"]
    )
    artist_window = Window.partitionBy("artist_id").orderBy("valid_from")
    names = names.withColumn("name_before", F.lag("artist").over(artist_window))
    changes = names.filter(~F.col("artist").eqNullSafe(F.col("name_before")))
    return changes.select(
        "artist_id",
        F.row_number().over(artist_window).alias("version"),
        "artist",
        "valid_from",
        F.lead("valid_from").over(artist_window).alias("valid_to"),
    )


def artist_top_listeners(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return each artist's top listeners by play count and their share of plays. Break ties by earliest play."""
    listener_plays = (
        history.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id", "listener_id")
        .agg(
            F.count("*").alias("plays"), F.min("played_at_utc").alias("first_played_at")
        )
    )
    # Reference every column of `listener_plays` so Spark reuses its shuffle for the ranking instead of rescanning.
    listener_count = F.count("first_played_at").alias("audience")
    totals = listener_plays.groupBy("artist_id").agg(
        F.sum("plays").alias("all_plays"), listener_count
    )
    share = (F.col("plays") / F.col("all_plays")).alias("share")
    return (
        top_n_per_group(
            listener_plays,
            ["artist_id"],
            [F.desc("plays"), "first_played_at", "listener_id"],
            limit,
        )
        .join(totals, "artist_id")
        .select(
            "artist_id",
            "position",
            "listener_id",
            "plays",
            "first_played_at",
            share,
            "audience",
        )
    )


def featured_artist_credits(polls: DataFrame) -> DataFrame:
    """Count each artist's primary and featured plays. Uses polls because the tables store only the primary artist."""
    plays = filter_valid_timestamps(flatten_play_times(polls, artists="artists"))
    credits = (
        plays.select(
            *PLAY_KEY, F.posexplode("artists.id").alias("billing", "artist_id")
        )
        .filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id", *PLAY_KEY)
        .agg((F.min("billing") == 0).alias("leads"))
    )
    return credits.groupBy("artist_id").agg(
        F.count_if("leads").alias("lead_plays"),
        F.count_if(~F.col("leads")).alias("guest_plays"),
        F.count_distinct("listener_id").alias("listeners"),
    )
