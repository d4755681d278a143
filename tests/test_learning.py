"""Check that each model beats a naive baseline on holdout data, without data leakage."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playledger.learning import clusters
from playledger.learning.clusters import listener_taste_clusters
from playledger.learning.embeddings import track_embeddings
from playledger.learning.forecast import forecast_genre_plays
from playledger.learning.genres import (
    _affinities,
    _audience_votes,
    predict_artist_genres,
)
from playledger.learning.lapses import predict_listener_lapse
from playledger.learning.recommend import recommend_artists
from playledger.learning.skips import predict_skips
from playledger.learning.training import holdout_start, played_before
from playledger.model.tables import ARTIST_GENRES
from playledger.operators.sessions import count_transitions
from playledger.queries import models, networks
from playledger.queries.shared_sql import build_statement
from playledger.sources.archive import read_genres, read_history
from tests.builders import make_timestamp, make_history_df, make_play, make_table_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def plays(large_archive):
    history_pdf = pd.read_parquet(f"{large_archive}/listening_history.parquet")
    day = history_pdf.played_at_utc.dt.date
    return history_pdf.assign(day=day, held_out=day > day.max() - timedelta(days=14))


@pytest.fixture(scope="module")
def genres(large_archive):
    return pd.read_parquet(f"{large_archive}/artist_genres.parquet")[
        ["artist_id", "genre"]
    ]


@pytest.fixture(scope="module")
def genres_of(genres):
    return (
        genres[genres.genre != "unknown"].groupby("artist_id").genre.agg(set).to_dict()
    )


def compute_roc_auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def count_artists_in_top_genre(artists, genres_by_artist):
    return max(
        Counter(
            genre for artist in artists for genre in genres_by_artist[artist]
        ).values()
    )


def test_recommendations_exclude_played_artists_and_beat_popularity_baseline(
    spark, large_archive, plays
):
    plays = plays.dropna(subset="artist_id")
    train_artists, holdout_artists = (
        plays[plays.held_out == is_holdout].groupby("listener_id").artist_id.agg(set)
        for is_holdout in (False, True)
    )
    listener_counts = Counter(artist for artists in train_artists for artist in artists)
    artists_by_popularity = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )

    recommendations = (
        models.recommend_artists(spark, large_archive)
        .toPandas()
        .sort_values("position")
        .groupby("listener_id")
    )
    assert set(recommendations.groups) == set(train_artists.index)
    hits = baseline_hits = 0
    for listener, ranked_pdf in recommendations:
        assert (
            ranked_pdf.artist_id.nunique() == 10
            and ranked_pdf.score.is_monotonic_decreasing
        )
        assert train_artists[listener].isdisjoint(ranked_pdf.artist_id)
        baseline_artists = [
            artist
            for artist in artists_by_popularity
            if artist not in train_artists[listener]
        ][:10]
        hits += not holdout_artists.get(listener, set()).isdisjoint(
            ranked_pdf.artist_id
        )
        baseline_hits += not holdout_artists.get(listener, set()).isdisjoint(
            baseline_artists
        )
    assert hits > 1.05 * baseline_hits


def test_recommends_remaining_artists_when_few_are_unplayed(spark):
    artists_by_listener = {1: "abcd", 2: "abc", 3: "a", 4: [None]}
    rows = [
        make_play(listener, make_timestamp(days=n), artist_id=artist_id)
        for listener in artists_by_listener
        for n, artist_id in enumerate(artists_by_listener[listener])
    ]
    recommendations_df = recommend_artists(make_history_df(spark, rows), count=2)
    assert collect_sorted_rows(recommendations_df.drop("score")) == [
        (2, 1, "d"),
        (3, 1, "b"),
        (3, 2, "c"),
    ]


def test_taste_clusters_have_low_inertia_and_exact_centroid_distances(
    spark, large_archive, plays, genres
):
    tagged_pdf = plays.reset_index().merge(genres[genres.genre != "unknown"])
    vectors = pd.crosstab(tagged_pdf.listener_id, tagged_pdf.genre)
    vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    clusters_pdf = (
        models.listener_taste_clusters(spark, large_archive)
        .toPandas()
        .set_index("listener_id")
        .sort_index()
    )
    assert (
        clusters_pdf.tagged_plays.to_dict()
        == tagged_pdf.groupby("listener_id")["index"].nunique().to_dict()
    )

    centroids = vectors.groupby(clusters_pdf.cluster).mean()
    assert list(centroids.index) == list(range(12))
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster], abs=1e-7
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.95
    assert (clusters_pdf.distance**2).sum() <= 0.5 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


def test_each_genre_maps_to_distinct_feature_index(spark):
    genre_weights_df = spark.range(5000).selectExpr(
        "1L as listener_id", "string(id) as genre", "0.5d as weight"
    )
    assert (
        clusters._sparse_vectors(genre_weights_df).first().features.numNonzeros()
        == 5000
    )


def test_clustering_handles_fewer_distinct_vectors_than_clusters(spark):
    rows = [
        make_play(listener, make_timestamp(n), artist_id="ab"[listener % 2])
        for listener in range(20)
        for n in range(listener + 1)
    ]
    genres_df = make_table_df(
        spark,
        ARTIST_GENRES,
        [("a", None, "rock"), ("a", None, "folk"), ("b", None, "pop")],
    )
    clusters_pdf = listener_taste_clusters(
        make_history_df(spark, rows), genres_df
    ).toPandas()
    assert (
        len(clusters_pdf) == 20
        and clusters_pdf.cluster.nunique() == 2
        and clusters_pdf.distance.max() < 1e-7
    )


def test_genre_predictions_beat_majority_class_baseline(
    spark, large_archive, plays, genres_of
):
    predictions_pdf = models.predict_artist_genres(spark, large_archive).toPandas()
    assert sorted(predictions_pdf.artist_id) == sorted(
        plays.artist_id.dropna().unique()
    )
    assert (
        predictions_pdf.predicted_genre.notna().all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    assert (predictions_pdf.labelled == predictions_pdf.artist_id.isin(genres_of)).all()
    labelled_pdf = predictions_pdf[predictions_pdf.labelled]
    num_correct = sum(
        genre in genres_of[artist]
        for artist, genre in zip(labelled_pdf.artist_id, labelled_pdf.predicted_genre)
    )
    assert num_correct >= count_artists_in_top_genre(
        labelled_pdf.artist_id, genres_of
    ) + 0.5 * len(labelled_pdf)


def test_genre_predictions_include_low_weight_votes(spark):
    rows = [
        make_play(1, make_timestamp(n), artist_id=artist_id)
        for n, artist_id in enumerate([*map(str, range(200)), "rare"])
    ]
    rows += [
        make_play(2, make_timestamp(n), artist_id=artist_id)
        for n, artist_id in enumerate("xy")
    ]
    genres_df = make_table_df(
        spark,
        ARTIST_GENRES,
        [("rare", None, "zydeco"), ("x", None, "pop"), ("y", None, "pop")],
    )
    predictions_df = predict_artist_genres(make_history_df(spark, rows), genres_df)
    assert collect_sorted_rows(
        predictions_df.where("artist_id = '0'"), "predicted_genre"
    ) == [("zydeco",)]


def test_vote_aggregation_prunes_genres_that_cannot_rank_first(spark):
    rows = [
        make_play(listener, make_timestamp(n), artist_id=str(n))
        for listener in range(3)
        for n in range(40)
    ]
    genre_rows = [
        (str(n), None, genre) for n in range(40) for genre in ("pop", f"niche {n}")
    ]
    labels_df = make_table_df(spark, ARTIST_GENRES, genre_rows).selectExpr(
        "artist_id", "genre", "true as own"
    )
    votes_df = _audience_votes(_affinities(make_history_df(spark, rows)), labels_df)
    assert (
        collect_sorted_rows(votes_df, "genre", "confidence")
        == [("pop", pytest.approx(39 / 40))] * 40
    )


@pytest.mark.parametrize("leading", [1, 3, 8])
def test_genre_predictions_match_brute_force_vote_count(spark, monkeypatch, leading):
    monkeypatch.setattr("playledger.learning.genres.LEADING_GENRES", leading)
    rng = random.Random(1)
    genres_by_artist = {
        str(n): {f"genre {genre}" for genre in rng.sample(range(25), rng.randint(0, 5))}
        for n in range(50)
    }
    artists_by_listener = {
        listener: rng.choices(sorted(genres_by_artist), k=rng.randint(4, 14))
        for listener in range(40)
    }
    # The highest-voted genre for "crossover" is not a top genre for any of its listeners.
    genres_by_artist |= {"crossover": set(), "common": {"runner-up"}}
    for listener in range(40, 50):
        favourites = [f"favourite {listener} {n}" for n in range(2)]
        genres_by_artist |= {
            artist: {f"{artist} {n}" for n in range(5)} for artist in favourites
        }
        artists_by_listener[listener] = ["crossover", "common", *favourites]

    affinities_by_listener = {
        listener: {
            a: math.log1p(n) for a, n in Counter(artists_by_listener[listener]).items()
        }
        for listener in artists_by_listener
    }
    total_affinity = {
        artist: round(
            sum(
                affinities.get(artist, 0)
                for affinities in affinities_by_listener.values()
            ),
            6,
        )
        for artist in genres_by_artist
    }
    votes = {artist: Counter() for artist in genres_by_artist if total_affinity[artist]}
    for affinities in affinities_by_listener.values():
        weights = {
            artist: math.ceil(
                1e6 * affinities[artist] / math.sqrt(total_affinity[artist])
            )
            for artist in affinities
        }
        for artist in affinities:
            for other_artist in affinities.keys() - {artist}:
                vote = (
                    affinities[artist]
                    / total_affinity[artist]
                    * weights[other_artist]
                    / sum(weights.values())
                )
                votes[artist].update(
                    dict.fromkeys(genres_by_artist[other_artist], vote)
                )
    top_votes = {
        artist: min((-round(vote, 9), genre) for genre, vote in votes[artist].items())
        for artist in votes
    }

    rows = [
        make_play(listener, make_timestamp(n), artist_id=artist_id)
        for listener in artists_by_listener
        for n, artist_id in enumerate(artists_by_listener[listener])
    ]
    genres_df = make_table_df(
        spark,
        ARTIST_GENRES,
        [
            (artist, None, genre)
            for artist in genres_by_artist
            for genre in genres_by_artist[artist]
        ],
    )
    predictions_df = predict_artist_genres(make_history_df(spark, rows), genres_df)
    expected = [
        (artist, genre, pytest.approx(-vote, abs=1e-8))
        for artist, (vote, genre) in sorted(top_votes.items())
    ]
    assert top_votes["crossover"][1] == "runner-up"
    assert (
        collect_sorted_rows(
            predictions_df, "artist_id", "predicted_genre", "confidence"
        )
        == expected
    )


@pytest.mark.parametrize("artist", ["a", "alone"])
def test_genre_prediction_ignores_artists_own_labels(spark, artist):
    artists_by_listener = {1: "aab", 2: "abc", 3: ["alone"]}
    rows = [
        make_play(listener, make_timestamp(n), artist_id=artist_id)
        for listener in artists_by_listener
        for n, artist_id in enumerate(artists_by_listener[listener])
    ]

    def predict_with_labels(*artist_genres):
        genre_rows = [
            ("b", None, "pop"),
            ("c", None, "rock"),
            *((artist, None, genre) for genre in artist_genres),
        ]
        predictions_df = predict_artist_genres(
            make_history_df(spark, rows),
            make_table_df(spark, ARTIST_GENRES, genre_rows),
        )
        return collect_sorted_rows(
            predictions_df.where(F.col("artist_id") == artist),
            "predicted_genre",
            "confidence",
        )

    assert predict_with_labels() == predict_with_labels("rock", "folk")


def test_skip_predictions_beat_random_baseline(spark, large_archive):
    predictions_df = models.predict_skips(spark, large_archive)
    labels_sql = """SELECT listener_id, played_at_utc, 2 * gap_ms < duration_ms AS skipped FROM steps
        WHERE duration_ms > 0 AND gap_ms <= 1800000
          AND played_at_date_utc > (SELECT max(played_at_date_utc) - 14 FROM steps)"""
    assert_matches_sql(
        predictions_df.drop("probability"), build_statement(labels_sql), large_archive
    )
    predictions_pdf = predictions_df.select("skipped", "probability").toPandas()
    assert (
        predictions_pdf.probability.between(0, 1).all()
        and compute_roc_auc(predictions_pdf.skipped, predictions_pdf.probability) >= 0.7
    )


def test_skip_model_trains_on_earlier_weeks_when_recent_weeks_are_missing(
    spark, large_archive
):
    history_df = read_history(spark, large_archive)
    cutoff = holdout_start(history_df)
    predictions_pdf = predict_skips(
        history_df.where(
            played_before(cutoff - timedelta(days=14)) | ~played_before(cutoff)
        )
    ).toPandas()
    assert compute_roc_auc(predictions_pdf.skipped, predictions_pdf.probability) >= 0.65


@pytest.mark.parametrize("dates", [28, 21])
def test_lapse_model_trains_on_short_history(spark, large_archive, dates):
    history_df = read_history(spark, large_archive)
    predictions_pdf = predict_listener_lapse(
        history_df.where(~played_before(holdout_start(history_df, dates)))
    ).toPandas()
    assert compute_roc_auc(predictions_pdf.lapsed, predictions_pdf.probability) >= 0.7


def test_lapse_probability_increases_with_inactivity_when_training_data_has_no_lapses(
    spark,
):
    rows = [make_play(1, make_timestamp(days=day)) for day in (0, 1, 2, 3, 17)] + [
        make_play(2, make_timestamp(days=2))
    ]
    active_row, lapsed_row = collect_sorted_rows(
        predict_listener_lapse(make_history_df(spark, rows))
    )
    assert (active_row[:3], lapsed_row[:3]) == (
        (1, 1, False),
        (2, 2, True),
    ) and 0 < active_row[3] < lapsed_row[3] < 1


def test_skip_probabilities_ignore_holdout_labels(spark, small_archive):
    history_df = read_history(spark, small_archive)
    duration_multiplier = F.when(played_before(holdout_start(history_df)), 1).otherwise(
        10**7
    )
    skipped_holdout_df = history_df.withColumn(
        "duration_ms", F.col("duration_ms") * duration_multiplier
    )
    original_scores_df, perturbed_scores_df = (
        predict_skips(df).drop("skipped") for df in (history_df, skipped_holdout_df)
    )
    assert_same_rows(
        collect_sorted_rows(original_scores_df),
        collect_sorted_rows(perturbed_scores_df),
    )


def test_lapse_predictions_beat_random_baseline(spark, large_archive, plays):
    predictions_pdf = (
        models.predict_listener_lapse(spark, large_archive)
        .toPandas()
        .set_index("listener_id")
    )
    last_seen = plays[~plays.held_out].groupby("listener_id").day.max()
    holdout_pdf = plays[plays.held_out]
    cutoff = holdout_pdf.day.min()
    assert predictions_pdf.days_silent.to_dict() == {
        listener: (cutoff - day).days for listener, day in last_seen.items()
    }
    assert (
        predictions_pdf.lapsed != predictions_pdf.index.isin(holdout_pdf.listener_id)
    ).all()
    assert (
        compute_roc_auc(predictions_pdf.lapsed, predictions_pdf.probability.to_numpy())
        >= 0.8
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_archive, plays, genres):
    daily_plays = plays.merge(genres).groupby(["genre", "day"]).size().to_dict()
    forecast_rows = collect_sorted_rows(
        models.forecast_genre_plays(spark, large_archive)
    )
    cutoff = plays.day.max() - timedelta(days=6)
    assert len(forecast_rows) == 7 * len(
        {genre for genre, day in daily_plays if day < cutoff}
    )
    assert all(
        actual == daily_plays.get((genre, day), 0) and forecast >= 0
        for genre, day, actual, forecast in forecast_rows
    )
    naive_error = sum(
        abs(actual - daily_plays.get((genre, day - timedelta(days=7)), 0))
        for genre, day, actual, _ in forecast_rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in forecast_rows)
        < 0.85 * naive_error
    )


def test_lapse_and_forecast_models_ignore_holdout_plays(spark, small_archive):
    history_df = read_history(spark, small_archive)
    genres_df = read_genres(spark, small_archive)
    last_play_df = history_df.orderBy(F.desc("played_at_utc")).limit(1)
    for holdout_days, predict in [
        (14, lambda df: predict_listener_lapse(df).drop("lapsed")),
        (7, lambda df: forecast_genre_plays(df, genres_df).drop("actual_plays")),
    ]:
        filtered_df = history_df.where(
            played_before(holdout_start(history_df, holdout_days))
        ).union(last_play_df)
        assert_same_rows(
            collect_sorted_rows(predict(filtered_df)),
            collect_sorted_rows(predict(history_df)),
        )


def test_embeddings_rank_holdout_next_tracks_above_negative_samples(
    spark, large_archive
):
    history_df = read_history(spark, large_archive)
    is_train = played_before(holdout_start(history_df))
    vectors = {
        row.track_id: np.array(row.embedding)
        for row in track_embeddings(history_df.where(is_train)).collect()
    }
    assert (
        len(vectors)
        == history_df.where(is_train).select("track_id").dropna().distinct().count()
    )
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)

    transitions = collect_sorted_rows(
        count_transitions(history_df.where(~is_train), "track_id")
    )
    pairs = np.array(
        [
            (vectors[a], vectors[b])
            for a, b, _ in transitions
            if a != b and a in vectors and b in vectors
        ]
    )
    negative_samples = np.random.default_rng(1).permutation(pairs[:, 1])
    similarities = np.concatenate(
        [
            (pairs[:, 0] * candidates).sum(axis=1)
            for candidates in (pairs[:, 1], negative_samples)
        ]
    )
    assert (
        compute_roc_auc(np.arange(len(similarities)) < len(pairs), similarities) >= 0.7
    )


def test_artist_communities_recover_genres_without_labels(
    spark, large_archive, plays, genres_of
):
    communities_pdf = networks.artist_communities(spark, large_archive).toPandas()
    assert sorted(communities_pdf.artist_id) == sorted(
        plays.artist_id.dropna().unique()
    )
    eligible_pdf = communities_pdf[
        (communities_pdf.community_size >= 10)
        & communities_pdf.artist_id.isin(genres_of)
    ]
    assert len(eligible_pdf) >= 0.5 * communities_pdf.artist_id.isin(genres_of).sum()
    top_genre_matches = sum(
        count_artists_in_top_genre(members, genres_of)
        for _, members in eligible_pdf.groupby("community_id").artist_id
    )
    assert top_genre_matches >= count_artists_in_top_genre(
        eligible_pdf.artist_id, genres_of
    ) + 0.3 * len(eligible_pdf)
