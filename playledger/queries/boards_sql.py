"""DuckDB SQL equivalents of the queries in `boards`."""

from playledger.queries import shared_sql as sql
from playledger.queries.shared_sql import build_statement

TOP_TRACK_MOVEMENT_SQL = f"""
    WITH stored AS (SELECT listener_id, time_range, track_id, min(rank) AS old_rank FROM top_tracks GROUP BY ALL),
    fetched AS (
        SELECT listener_id, time_range, track_id, min(rank) AS new_rank
        FROM {sql.ranked_tracks(sql.latest_pages("top_track_pages"))}
        WHERE rank <= 500 AND track_id IS NOT NULL GROUP BY ALL
    ), lists AS (SELECT listener_id, time_range FROM stored INTERSECT SELECT listener_id, time_range FROM fetched)
    SELECT *, CASE WHEN old_rank IS NULL THEN 'new' WHEN new_rank IS NULL THEN 'dropped'
                   ELSE ['up', 'same', 'down'][sign(new_rank - old_rank) + 2] END AS movement
    FROM (FROM stored FULL JOIN fetched USING (listener_id, time_range, track_id))
    SEMI JOIN lists USING (listener_id, time_range)"""

TOP_ARTIST_RANGES_SQL = """
    SELECT listener_id, artist_id, min(a.rank) FILTER (a.time_range = 'short_term') AS short_rank,
           min(a.rank) FILTER (a.time_range = 'medium_term') AS medium_rank,
           min(a.rank) FILTER (a.time_range = 'long_term') AS long_rank,
           count(DISTINCT t.track_id) AS ranked_tracks, min(t.rank) AS best_track_rank
    FROM top_artists a LEFT JOIN top_tracks t USING (listener_id, artist_id) GROUP BY ALL"""

TOP_GENRES_BY_RANGE_SQL = build_statement("""
    SELECT listener_id, time_range, row_number() OVER (
               PARTITION BY listener_id, time_range ORDER BY artists DESC, best_rank, genre)::INT AS position,
           genre, artists, best_rank
    FROM (SELECT listener_id, time_range, genre, count(DISTINCT artist_id) AS artists, min(rank) AS best_rank
          FROM top_artists JOIN real_genres USING (artist_id) GROUP BY ALL)
    QUALIFY position <= 10""")

RANKING_VS_PLAYS_SQL = """
    SELECT listener_id, time_range, rank, track_id, coalesce(plays, 0) AS plays, play_rank,
           rank - play_rank AS rank_difference
    FROM top_tracks LEFT JOIN (
        SELECT listener_id, track_id, count(*) AS plays,
               rank() OVER (PARTITION BY listener_id ORDER BY count(*) DESC) AS play_rank
        FROM listening_history WHERE track_id IS NOT NULL GROUP BY listener_id, track_id
    ) USING (listener_id, track_id)"""

QUEUE_SUMMARY_SQL = build_statement("""
    SELECT listener_id, track_name, artist, count(*) OVER (PARTITION BY listener_id) - 1 AS more_queued
    FROM queue_now QUALIFY queue_position = 1""")

NOW_PLAYING_BOARD_SQL = build_statement("""
    SELECT listener_id, track_id, track_name, artist, device_name, is_playing,
        (SELECT string_agg(genre, '|' ORDER BY genre) FROM artist_genres WHERE artist_id = p.artist_id) AS genres,
        (SELECT track_name FROM queue_now WHERE listener_id = p.listener_id AND queue_position = 1) AS next_track_name,
        (SELECT count(*) FROM queue_now WHERE listener_id = p.listener_id) AS queued,
        (SELECT count(*) FROM history WHERE listener_id = p.listener_id AND track_id = p.track_id) AS stored_plays,
        (SELECT min(rank) FROM top_tracks WHERE listener_id = p.listener_id AND track_id = p.track_id) AS best_rank
    FROM playback_now p""")

PLAY_DEVICES_SQL = build_statement(f"""
    SELECT p.listener_id, played_at_utc, device.id AS device_id, device.type AS device_type, seen_at
    FROM (SELECT DISTINCT listener_id, played_at_utc FROM timed_items) p
    LEFT JOIN (SELECT *, {sql.to_naive_utc("fetched_at")} AS seen_at FROM playback_polls WHERE device IS NOT NULL) s
        ON s.listener_id = p.listener_id AND seen_at BETWEEN played_at_utc - INTERVAL 30 MINUTES AND played_at_utc
    QUALIFY row_number() OVER (PARTITION BY p.listener_id, played_at_utc ORDER BY seen_at DESC, response_id DESC) = 1
    """)

QUEUE_FOLLOW_THROUGH_SQL = build_statement(f"""
    SELECT queue_position, count(*) AS entries, count(*) FILTER (was_played) AS followed,
           followed / entries AS follow_rate
    FROM (SELECT queue_position, EXISTS (
              FROM timed_items p WHERE p.listener_id = q.listener_id AND p.track_id = q.track_id
                  AND epoch_us(p.played_at_utc) - epoch_us(q.fetched_at) BETWEEN 1 AND 7200000000) AS was_played
          FROM {sql.queue_rows("(SELECT DISTINCT ON (response_id) * FROM queue_polls)")} q WHERE track_id IS NOT NULL)
    GROUP BY queue_position""")

DEVICE_INVENTORY_SQL = f"""
    SELECT listener_id, device_id, last(device_name ORDER BY fetched_at, response_id) AS device_name,
           last(device_type ORDER BY fetched_at, response_id) AS device_type,
           {sql.to_naive_utc("min(fetched_at)")} AS first_seen_at, {sql.to_naive_utc("max(fetched_at)")} AS last_seen_at,
           count(*) AS sightings, count(*) FILTER (is_active) AS active_sightings, avg(volume_percent) AS mean_volume
    FROM (FROM {sql.device_rows("device_polls")} WHERE device_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY response_id, device_id ORDER BY position) = 1)
    GROUP BY listener_id, device_id"""
