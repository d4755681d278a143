"""Artist genre prediction from the genre preferences of each artist's listeners."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.tags import GENRES_PER_ARTIST
from playledger.operators.artists import real_genres
from playledger.operators.joins import skew_join, join_summary, union_all
from playledger.operators.ordering import first_row_per_group, top_n_per_group
from playledger.scratch import materialize, materialize_with_metrics

# Number of top genres per listener used to prune candidates. Affects performance only, never the result.
LEADING_GENRES = 8


def _affinities(history: DataFrame) -> DataFrame:
    """Compute listener-artist affinities, which increase with play count and decrease with audience size.

    `weight` is an integer, so an artist's contribution can be subtracted from a sum without rounding error.
    `voice` is the listener's share of the artist's audience.
    """
    plays = (
        history.filter(F.col("artist_id").isNotNull())
        .groupBy("listener_id", "artist_id")
        .count()
    )
    audiences = plays.groupBy("artist_id").agg(
        F.sum(F.log1p("count")).alias("audience")
    )
    return join_summary(plays, audiences, "artist_id").select(
        "listener_id",
        "artist_id",
        F.ceil(1e6 * F.log1p("count") / F.sqrt(F.round("audience", 6))).alias("weight"),
        (F.log1p("count") / F.round("audience", 6)).alias("voice"),
    )


def _with_vote(vote_inputs: DataFrame) -> DataFrame:
    """Add `vote`: the genre's share of the listener's total weight, minus the artist's contribution, times `voice`."""
    leave_one_out_weight = F.col("taste") - F.when(
        F.array_contains("own_genres", F.col("genre")), F.col("weight")
    ).otherwise(0)
    return vote_inputs.withColumn(
        "vote", F.col("voice") * (leave_one_out_weight / F.col("total"))
    )


def _candidate_genres(affinities: DataFrame, genre_weights: DataFrame) -> DataFrame:
    """Return the `genres` that can win or tie each artist's vote, or null if the candidates cannot be pruned.

    A genre's lower bound is the sum of votes from listeners who have it among their top genres. For any other
    listener, its share is at most `ceiling`, the share of their first genre outside the top ones. A null sentinel
    genre, with no votes and the sum of all ceilings, represents the genres that are in no listener's top genres.
    """
    by_listener = Window.partitionBy("listener_id")
    by_artist = Window.partitionBy("artist_id")
    is_top_genre = F.col("position") <= LEADING_GENRES
    is_sentinel = F.col("genre").isNull()
    top_genres = top_n_per_group(
        genre_weights, ["listener_id"], [F.desc("taste"), "genre"], LEADING_GENRES + 1
    ).select(
        "listener_id",
        "total",
        F.when(is_top_genre, F.col("genre")).alias("genre"),
        F.when(is_top_genre, F.col("taste")).otherwise(0).alias("taste"),
        F.max(F.when(is_top_genre, 0.0).otherwise(F.col("taste") / F.col("total")))
        .over(by_listener)
        .alias("ceiling"),
    )
    upper_bound = (
        F.col("least")
        + F.max("ceilings").over(by_artist)
        - F.when(is_sentinel, 0.0).otherwise(F.col("ceilings"))
    )
    # Subtract a small tolerance so that rounding error cannot prune a tied genre.
    threshold = F.least(F.max("least").over(by_artist), F.lit(1.0)) - 1e-6
    return (
        _with_vote(join_summary(affinities, top_genres, "listener_id"))
        .groupBy("artist_id", "genre")
        .agg(
            F.sum("vote").alias("least"),
            F.sum(F.col("voice") * F.col("ceiling")).alias("ceilings"),
        )
        .withColumn("contends", upper_bound >= threshold)
        .filter("contends")
        .groupBy("artist_id")
        .agg(F.when(~F.bool_or(is_sentinel), F.collect_list("genre")).alias("genres"))
    )


def _audience_votes(affinities: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each artist's candidate genres by their weighted mean share among the artist's listeners.

    Every vote for a candidate is counted, however small. Scoring the pruned genres as well would require a row
    for each listener, artist and genre of that listener.
    """
    totals = affinities.groupBy("listener_id").agg(F.sum("weight").alias("total"))
    genre_weights = (
        affinities.join(labels, "artist_id")
        .groupBy("listener_id", "genre")
        .agg(F.sum("weight").alias("taste"))
    )
    genre_weights = materialize(join_summary(genre_weights, totals, "listener_id"))
    own_genres = labels.groupBy("artist_id").agg(
        F.collect_list("genre").alias("own_genres")
    )
    candidates = _candidate_genres(
        join_summary(affinities, own_genres, "artist_id", "left"), genre_weights
    )
    is_unpruned = F.isnull("genres")
    candidates, metrics = materialize_with_metrics(
        candidates.join(own_genres, "artist_id", "left"), open=F.count_if(is_unpruned)
    )

    candidate_affinities = (
        affinities.join(candidates, "artist_id")
        .withColumn("genre", F.explode("genres"))
        .drop("genres")
    )
    vote_inputs = candidate_affinities.join(genre_weights, ["listener_id", "genre"])
    if metrics["open"]:
        unpruned_affinities = materialize(
            affinities.join(candidates.filter(is_unpruned).drop("genres"), "artist_id")
        )
        vote_inputs = vote_inputs.unionByName(
            skew_join(
                unpruned_affinities, genre_weights, "listener_id", spread_by="artist_id"
            )
        )
    return (
        _with_vote(vote_inputs)
        .filter(F.col("vote") > 0)
        .groupBy("artist_id", "genre")
        .agg(F.least(F.round(F.sum("vote"), 9), F.lit(1.0)).alias("confidence"))
    )


def _most_common_genres(artists: DataFrame, labels: DataFrame) -> DataFrame:
    """Return fallback genres for artists with no votes. `others` counts the other artists that have each genre."""
    genre_counts = (
        labels.join(artists, "artist_id", "left_semi").groupBy("genre").count()
    )
    # Keep one more genre than an artist can have, so the most common is still included after discounting its own.
    top_genres = genre_counts.orderBy(F.desc("count"), "genre").limit(
        GENRES_PER_ARTIST + 1
    )
    return (
        artists.withColumn(
            "leaders",
            top_genres.agg(F.collect_list(F.struct("genre", "count"))).scalar(),
        )
        .select("artist_id", F.inline("leaders"))
        .join(labels, ["artist_id", "genre"], "left")
        .selectExpr(
            "artist_id", "genre", "0d as confidence", "count - if(own, 1, 0) as others"
        )
    )


def predict_artist_genres(history: DataFrame, genres: DataFrame) -> DataFrame:
    """Return a `predicted_genre` for every played artist, with a `confidence` between 0 and 1.

    An artist's own genres never leak into its prediction, so the `labelled` artists can be used to measure accuracy.
    """
    labels = real_genres(genres).withColumn("own", F.lit(True))
    affinities = materialize(_affinities(history))
    artists = affinities.select("artist_id").distinct()
    candidates = union_all(
        [_audience_votes(affinities, labels), _most_common_genres(artists, labels)]
    )
    predictions = first_row_per_group(
        candidates, ["artist_id"], [F.desc("confidence"), F.desc("others"), "genre"]
    )
    return (
        artists.join(predictions, "artist_id", "left")
        .join(labels.select("artist_id", "own").distinct(), "artist_id", "left")
        .fillna({"own": False, "confidence": 0.0})
        .selectExpr(
            "artist_id", "own as labelled", "genre as predicted_genre", "confidence"
        )
    )
