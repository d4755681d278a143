"""DuckDB SQL for the exact values that the queries in `estimates` approximate."""

from playledger.queries.shared_sql import build_statement

EXACT_ARTIST_AUDIENCE_SQL = """
    SELECT artist_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners
    FROM listening_history WHERE artist_id IS NOT NULL GROUP BY ALL"""

EXACT_ACTIVE_LISTENERS_SQL = build_statement("""
    WITH plays AS (
        SELECT genre, played_at_date_utc AS play_date, listener_id, count(*) AS plays
        FROM history JOIN artist_genres USING (artist_id) GROUP BY ALL)
    SELECT d.genre, d.play_date, d.plays,
           count(DISTINCT listener_id) FILTER (p.play_date = d.play_date) AS listeners_1d,
           count(DISTINCT listener_id) FILTER (p.play_date > d.play_date - 7) AS listeners_7d,
           count(DISTINCT listener_id) AS listeners_28d
    FROM (SELECT genre, play_date, sum(plays)::BIGINT AS plays FROM plays GROUP BY ALL) d
    JOIN plays p ON p.genre = d.genre AND p.play_date BETWEEN d.play_date - 27 AND d.play_date
    GROUP BY ALL""")

APPROX_DURATION_QUANTILES_SQL = """
    SELECT genre, len(durations) AS plays, durations[(10 * plays + 99) // 100] AS p10_ms,
           durations[(50 * plays + 99) // 100] AS p50_ms, durations[(90 * plays + 99) // 100] AS p90_ms,
           durations[(99 * plays + 99) // 100] AS p99_ms
    FROM (SELECT genre, list(duration_ms ORDER BY duration_ms) AS durations
          FROM listening_history JOIN artist_genres USING (artist_id) WHERE duration_ms IS NOT NULL GROUP BY genre)"""

EXACT_TRACK_PLAYS_SQL = """
    SELECT track_id, count(*) AS plays FROM listening_history WHERE track_id IS NOT NULL GROUP BY ALL"""

EXACT_SIMILAR_LISTENERS_SQL = """
    WITH heard AS (
        SELECT *, count(*) OVER (PARTITION BY listener_id) AS size
        FROM (SELECT DISTINCT listener_id, artist_id FROM listening_history WHERE artist_id IS NOT NULL)
        QUALIFY size >= 10)
    SELECT a.listener_id AS listener_a, b.listener_id AS listener_b, count(*) AS shared_artists,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM heard a JOIN heard b ON a.artist_id = b.artist_id AND a.listener_id < b.listener_id
    GROUP BY a.listener_id, b.listener_id, a.size, b.size HAVING jaccard >= 0.5"""
