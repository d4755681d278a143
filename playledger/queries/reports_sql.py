"""DuckDB SQL equivalents of the queries in `reports`."""

from playledger.queries.shared_sql import MINUTES_SQL, build_statement

HISTORY_NEWEST_FIRST_SQL = build_statement("""
    SELECT row_number() OVER (ORDER BY played_at_utc DESC, listener_id) AS position, *
    FROM history ORDER BY position""")

RELEASE_DATE_RANGE_SQL = """
    SELECT min(album_release_date) AS oldest, max(album_release_date) AS newest FROM listening_history"""

LISTENER_TOP_TRACKS_SQL = build_statement(
    f"""
    SELECT listener_id, row_number() OVER (
               PARTITION BY listener_id ORDER BY count(*) DESC, max(played_at_utc) DESC)::INT AS position, track_id,
           last(track_name ORDER BY played_at_utc) AS track_name, last(artist ORDER BY played_at_utc) AS artist,
           count(*) AS plays, {MINUTES_SQL} AS minutes, max(played_at_utc) AS last_played_at
    FROM history WHERE track_id IS NOT NULL GROUP BY listener_id, track_id QUALIFY position <= 50"""
)

DAILY_LISTENING_SUMMARY_SQL = build_statement(f"""
    SELECT *, sum(minutes) OVER (
               PARTITION BY listener_id ORDER BY play_date RANGE INTERVAL 6 DAYS PRECEDING) AS minutes_7d
    FROM (SELECT listener_id, played_at_date_utc AS play_date, count(*) AS plays, {MINUTES_SQL} AS minutes,
                 count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists,
                 avg(explicit::INT) AS explicit_share
          FROM history GROUP BY ALL)""")

LISTENING_CLOCK_SQL = build_statement(f"""
    SELECT *, plays / sum(plays) OVER (PARTITION BY listener_id) AS share
    FROM (SELECT listener_id, isodow(played_at_utc)::INT AS weekday, hour(played_at_utc)::INT AS hour,
                 count(*) AS plays, {MINUTES_SQL} AS minutes
          FROM history GROUP BY ALL)""")

LISTENING_CUBE_SQL = build_statement(f"""
    SELECT grouping(month, context_type, decade)::INT AS level, month, context_type, decade, count(*) AS plays,
           count(DISTINCT listener_id) AS listeners, {MINUTES_SQL} AS minutes, avg(popularity) AS mean_popularity
    FROM (SELECT *, date_trunc('month', played_at_utc)::DATE AS month,
                 (year(album_release_date) // 10 * 10)::INT AS decade
          FROM history)
    GROUP BY CUBE (month, context_type, decade) HAVING plays > 0""")


def with_session_number(plays: str) -> str:
    """Build SQL that adds a per-listener `session` number. A gap of over 30 minutes starts a new session."""
    return f"""(
        SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY listener_id ORDER BY played_at_utc) AS session
        FROM (SELECT *, epoch_ms(played_at_utc) - lag(epoch_ms(played_at_utc))
                        OVER (PARTITION BY listener_id ORDER BY played_at_utc) AS pause_ms FROM {plays}))"""


LISTENING_SESSIONS_SQL = build_statement(f"""
    SELECT listener_id, min(played_at_utc) AS session_start, max(played_at_utc) AS session_end, count(*) AS plays,
           {MINUTES_SQL} AS minutes, count(DISTINCT artist_id) AS artists,
           first(context_type ORDER BY played_at_utc) AS opening_context
    FROM {with_session_number("history")} GROUP BY listener_id, session""")

LISTENING_STREAKS_SQL = build_statement("""
    WITH active AS (SELECT DISTINCT listener_id, played_at_date_utc AS day FROM history),
    starts AS (FROM active EXCEPT SELECT listener_id, day + 1 FROM active),
    streaks AS (
        SELECT listener_id, starts.day AS start, count(*) AS days, max(active.day) AS until
        FROM active ASOF JOIN starts USING (listener_id, day) GROUP BY ALL)
    SELECT listener_id, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_days,
           first(start ORDER BY days DESC, start) AS longest_start,
           coalesce(max(days) FILTER (until = (SELECT max(day) FROM active)), 0) AS current_days
    FROM streaks GROUP BY listener_id""")

LISTENER_RETENTION_SQL = build_statement("""
    WITH weeks AS (
        SELECT DISTINCT listener_id, date_trunc('week', played_at_utc)::DATE AS week,
               date_trunc('week', min(played_at_utc) OVER (PARTITION BY listener_id))::DATE AS cohort_week
        FROM history
    ), grid AS (
        SELECT *, unnest(range(((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1))::INT AS weeks_since
        FROM (SELECT cohort_week, count(DISTINCT listener_id) AS cohort_size FROM weeks GROUP BY ALL))
    SELECT g.cohort_week, weeks_since, cohort_size, count(listener_id) AS active_listeners,
           count(listener_id) / cohort_size AS retention
    FROM grid g LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + 7 * weeks_since
    GROUP BY 1, 2, 3""")


def _monthly_favourite(column: str, plays: str = "plays") -> str:
    return f"""(
        SELECT listener_id, month, first({column} ORDER BY times DESC, {column}) AS top_{column}
        FROM (SELECT listener_id, month, {column}, count(*) AS times
              FROM {plays} WHERE {column} IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)"""


MONTHLY_LISTENER_RECAP_SQL = build_statement(
    f"""
    WITH plays AS (
        SELECT *, date_trunc('month', played_at_utc)::DATE AS month,
               played_at_utc = min(played_at_utc) OVER (PARTITION BY listener_id, artist_id) AS is_first
        FROM history)
    SELECT listener_id, month, plays, minutes, top_track_id, top_artist_id, top_genre, new_artists
    FROM (SELECT listener_id, month, count(*) AS plays, {MINUTES_SQL} AS minutes,
                 count(artist_id) FILTER (is_first) AS new_artists FROM plays GROUP BY ALL)
    LEFT JOIN {_monthly_favourite("track_id")} USING (listener_id, month)
    LEFT JOIN {_monthly_favourite("artist_id")} USING (listener_id, month)
    LEFT JOIN {_monthly_favourite("genre", "plays JOIN real_genres USING (artist_id)")} USING (listener_id, month)"""
)

LISTENER_GENRE_MIX_SQL = """
    SELECT *, weighted_plays / sum(weighted_plays) OVER (PARTITION BY listener_id) AS share
    FROM (SELECT listener_id, coalesce(genre, 'unknown') AS genre, sum(coalesce(weight, 1)) AS weighted_plays,
                 sum(coalesce(weight, 1) * coalesce(duration_ms, 0)) / 60000 AS minutes
          FROM listening_history
          LEFT JOIN (SELECT artist_id, genre, 1 / count(*) OVER (PARTITION BY artist_id) AS weight FROM artist_genres)
              USING (artist_id)
          GROUP BY 1, 2)"""

WEEKLY_GENRE_TRENDS_SQL = build_statement(
    """
    WITH plays AS (
        SELECT *, count(*) OVER (PARTITION BY week_start) AS total
        FROM (SELECT *, date_trunc('week', played_at_utc)::DATE AS week_start FROM history)
    ), weekly AS (
        SELECT week_start, genre, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
               count(*) / any_value(total) AS share
        FROM plays JOIN real_genres USING (artist_id) GROUP BY 1, 2)
    SELECT now.*, coalesce(earlier.plays, 0) AS previous_plays, now.plays / earlier.plays AS growth
    FROM weekly now
    LEFT JOIN weekly earlier ON earlier.genre = now.genre AND earlier.week_start = now.week_start - 7"""
)

GENRE_PAIRS_SQL = build_statement("""
    WITH tags AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM real_genres)
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artists,
           count(*) / (a.size + b.size - count(*)) AS jaccard,
           count(*) * (SELECT count(DISTINCT artist_id) FROM tags) / (a.size * b.size) AS lift
    FROM tags a JOIN tags b ON a.artist_id = b.artist_id AND a.genre < b.genre
    GROUP BY a.genre, b.genre, a.size, b.size""")

TRACK_CATALOG_SQL = build_statement("""
    WITH plays AS (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY played_at_utc DESC, listener_id DESC) AS age
        FROM history)
    SELECT track_id, track_name, artist, artist_id, album, album_id, album_release_date, duration_ms,
           totals.* EXCLUDE (track_id)
    FROM plays JOIN (
        SELECT track_id, first(popularity ORDER BY popularity IS NULL, age) AS popularity, count(*) AS plays,
               count(DISTINCT listener_id) AS listeners, min(played_at_utc) AS first_played_at,
               max(played_at_utc) AS last_played_at
        FROM plays GROUP BY track_id) totals USING (track_id)
    WHERE age = 1""")

WEEKLY_TRACK_CHART_SQL = build_statement(
    """
    WITH chart AS (
        SELECT week_start,
               row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, track_id)::INT
                   AS position, track_id, plays, listeners
        FROM (SELECT date_trunc('week', played_at_utc)::DATE AS week_start, track_id, count(*) AS plays,
                     count(DISTINCT listener_id) AS listeners FROM history WHERE track_id IS NOT NULL GROUP BY ALL)
        QUALIFY position <= 50)
    SELECT now.*, earlier.position AS previous_position,
           row_number() OVER (PARTITION BY now.track_id ORDER BY now.week_start) AS weeks_on_chart
    FROM chart now
    LEFT JOIN chart earlier ON earlier.track_id = now.track_id AND earlier.week_start = now.week_start - 7"""
)

TRACK_SKIP_RATES_SQL = build_statement("""
    SELECT track_id, count(*) AS plays, count(*) FILTER (duration_ms > 0 AND gap_ms <= 1800000) AS judged,
           count(*) FILTER (gap_ms <= 1800000 AND gap_ms < duration_ms / 2) AS skipped,
           skipped / nullif(judged, 0) AS skip_rate
    FROM steps WHERE track_id IS NOT NULL GROUP BY track_id""")

TRACK_TRANSITIONS_SQL = build_statement("""
    SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, next_track_id)::INT AS position,
           next_track_id, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS probability
    FROM steps WHERE gap_ms <= 1800000 AND track_id IS NOT NULL AND next_track_id IS NOT NULL
    GROUP BY track_id, next_track_id QUALIFY position <= 5""")

ARTIST_NAME_HISTORY_SQL = build_statement("""
    WITH daily AS (
        SELECT artist_id, day, first(artist ORDER BY plays DESC, artist) AS artist
        FROM (SELECT artist_id, artist, played_at_date_utc AS day, count(*) AS plays FROM history
              WHERE artist_id IS NOT NULL AND artist IS NOT NULL GROUP BY ALL)
        GROUP BY artist_id, day
    ), changes AS (FROM daily QUALIFY artist IS DISTINCT FROM lag(artist) OVER (PARTITION BY artist_id ORDER BY day))
    SELECT artist_id, (row_number() OVER w)::INT AS version, artist, day AS valid_from, lead(day) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY artist_id ORDER BY day)""")

ARTIST_TOP_LISTENERS_SQL = build_statement("""
    SELECT artist_id, row_number() OVER (fans ORDER BY count(*) DESC, min(played_at_utc), listener_id)::INT AS position,
           listener_id, count(*) AS plays, min(played_at_utc) AS first_played_at,
           count(*) / sum(count(*)) OVER fans AS share, count(*) OVER fans AS audience
    FROM history WHERE artist_id IS NOT NULL GROUP BY artist_id, listener_id
    WINDOW fans AS (PARTITION BY artist_id) QUALIFY position <= 10""")

FEATURED_ARTIST_CREDITS_SQL = build_statement("""
    SELECT credited AS artist_id,
           count(DISTINCT (listener_id, played_at_utc)) FILTER (credited = lead_id) AS lead_plays,
           count(DISTINCT (listener_id, played_at_utc)) - lead_plays AS guest_plays,
           count(DISTINCT listener_id) AS listeners
    FROM (SELECT listener_id, played_at_utc, artist_id AS lead_id, unnest([a.id FOR a IN track.artists]) AS credited
          FROM timed_items)
    WHERE credited IS NOT NULL GROUP BY credited""")
