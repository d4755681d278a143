"""DuckDB SQL equivalents of the queries in `audits`."""

from playledger.model.feeds import LISTENER_FEEDS
from playledger.model.tables import ARTIST_GENRES, LISTENING_HISTORY
from playledger.operators.constraints import DERIVED_COLUMNS
from playledger.queries import shared_sql as sql
from playledger.queries.shared_sql import build_statement


def _deduplicate_responses(responses: str) -> str:
    return f"(SELECT DISTINCT ON (response_id) * FROM {responses})"


PRIMARY_KEY_VIOLATIONS_SQL = build_statement(f"""
    SELECT table_name, listener_id, key_text, count(*) AS row_count FROM (
        SELECT 'listening_history' AS table_name, listener_id, epoch_ms(played_at_utc)::VARCHAR AS key_text
        FROM (SELECT DISTINCT response_id, position, listener_id, played_at_utc FROM timed_items)
        UNION ALL SELECT 'top_tracks', listener_id, time_range || '/' || rank
        FROM {sql.ranked_tracks(sql.latest_pages("top_track_pages"))}
        UNION ALL SELECT 'top_artists', listener_id, time_range || '/' || rank
        FROM {sql.ranked_artists(sql.latest_pages("top_artist_pages"))}
        UNION ALL SELECT 'available_devices', listener_id, epoch(observed_at_utc)::BIGINT || '/' || device_name
        FROM {sql.device_rows(_deduplicate_responses("device_polls"))} WHERE device_name IS NOT NULL)
    GROUP BY ALL HAVING count(*) > 1""")


def _count_rule_violations(table: str, relation: str, **max_lengths: int | None) -> str:
    checks = [(column, "not_null", f"{column} IS NULL") for column in max_lengths]
    checks += [
        (column, "max_length", f"length({column}) > {limit}")
        for column, limit in max_lengths.items()
        if limit
    ]
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
            count(*) AS checked_rows, count(*) FILTER ({violation_predicate}) AS violations FROM {relation}"""
        for column, rule, violation_predicate in checks
    )


COLUMN_VIOLATIONS_SQL = build_statement(f"""
    WITH plays AS (SELECT DISTINCT response_id, position, played_at_utc FROM polled_items),
         tracks AS {sql.ranked_tracks(_deduplicate_responses("top_track_pages"))},
         artists AS {sql.ranked_artists(_deduplicate_responses("top_artist_pages"))},
         listed_devices AS {sql.device_rows(_deduplicate_responses("device_polls"))},
         genres AS (SELECT unnest([lower(t.name) FOR t IN toptags.tag[1:5]]) AS genre FROM {_deduplicate_responses("artist_tags")})
    {_count_rule_violations("listening_history", "plays", played_at_utc=None)}
    UNION ALL {_count_rule_violations("top_tracks", "tracks", time_range=100, artist_id=255, track_id=255)}
    UNION ALL {_count_rule_violations("top_artists", "artists", time_range=100, artist_id=255)}
    UNION ALL {_count_rule_violations("available_devices", "listed_devices", device_name=100)}
    UNION ALL {_count_rule_violations("artist_genres", "genres", genre=255)}""")


def _column_statistics(table: str, column: str, data_type: str) -> str:
    template = (
        f"strftime({sql.to_naive_utc('{}')}, '%Y-%m-%d %H:%M:%S.%g')"
        if data_type == "timestamp"
        else "{}::VARCHAR"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {template.format(f"min({column})")} AS min_value, {template.format(f"max({column})")} AS max_value FROM {table}"""


TABLE_STATISTICS_SQL = " UNION ALL ".join(
    _column_statistics(table.name, column, data_type)
    for table in (LISTENING_HISTORY, ARTIST_GENRES)
    for column, data_type in table.columns.items()
    if column not in DERIVED_COLUMNS
)

_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, listener_id, response_id, fetched_at FROM {feed.name}"
    for feed in LISTENER_FEEDS
)

FEED_FRESHNESS_SQL = f"""
    WITH responses AS (SELECT *, count(*) AS deliveries FROM ({_DELIVERIES_SQL}) GROUP BY ALL), ordered AS (
        SELECT *, fetched_at < max(fetched_at) OVER (PARTITION BY feed, listener_id ORDER BY response_id) AS is_late
        FROM responses)
    SELECT feed, listener_id, count(*) AS responses, sum(deliveries - 1)::BIGINT AS repeats,
           count(*) FILTER (is_late) AS late, {sql.to_naive_utc("max(fetched_at)")} AS last_fetched_at,
           (epoch_us(max(max(fetched_at)) OVER ()) - epoch_us(max(fetched_at))) // 1000000 AS age_seconds
    FROM ordered GROUP BY feed, listener_id"""

_POLLS_SQL = """
    FROM (SELECT DISTINCT response_id, listener_id, fetched_at, coalesce(len(items), 0) AS item_count FROM play_polls)
    LEFT JOIN (SELECT response_id, count(DISTINCT position) AS timed, min(played_at_utc) AS earliest,
                      max(played_at_utc) AS latest FROM timed_items GROUP BY ALL) USING (response_id)
    LEFT JOIN (SELECT listener_id, count(*) AS stored, max(played_at_utc) AS last_stored FROM history GROUP BY ALL)
        USING (listener_id)"""

POLL_LOAD_COUNTS_SQL = build_statement(
    f"""
    WITH firsts AS (
        FROM {sql.new_plays("timed_items")}
        QUALIFY row_number() OVER (PARTITION BY listener_id, played_at_utc ORDER BY fetched_at, response_id) = 1
    ), loads AS (
        SELECT *, (SELECT count(*) FROM firsts WHERE firsts.response_id = p.response_id) AS new_plays
        FROM ({_POLLS_SQL}) p)
    SELECT response_id, listener_id, item_count, item_count - coalesce(timed, 0) AS rejected, new_plays,
           (coalesce(stored, 0) + sum(new_plays) OVER so_far)::BIGINT AS history_rows
    FROM loads WINDOW so_far AS (PARTITION BY listener_id ORDER BY fetched_at, response_id)"""
)

POLL_GAP_AUDIT_SQL = build_statement(f"""
    SELECT response_id, listener_id, gap_start, earliest AS gap_end, epoch_ms(earliest) - epoch_ms(gap_start) AS gap_ms
    FROM (SELECT *, greatest(last_stored, max(latest) OVER earlier) AS gap_start FROM ({_POLLS_SQL})
          WINDOW earlier AS (PARTITION BY listener_id ORDER BY fetched_at, response_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    WHERE item_count >= 50 AND earliest > gap_start""")

POLL_INTERVAL_ADVICE_SQL = """
    SELECT listener_id, count(*) AS plays, min(stay_ms) AS safe_interval_ms,
           count(*) FILTER (stay_ms < 86400000) AS plays_at_risk
    FROM (SELECT listener_id, lead(epoch_ms(played_at_utc), 50) OVER w - epoch_ms(played_at_utc) AS stay_ms
          FROM listening_history WINDOW w AS (PARTITION BY listener_id ORDER BY played_at_utc))
    GROUP BY listener_id"""

CONFLICTING_PLAYS_SQL = build_statement("""
    SELECT listener_id, played_at_utc, count(DISTINCT track_id) AS track_count, min(track_id) AS least_track_id,
           max(track_id) AS greatest_track_id, max(stored) AS stored_track_id
    FROM (SELECT listener_id, played_at_utc, track_id, track_id AS stored FROM history
          UNION ALL SELECT listener_id, played_at_utc, track_id, NULL FROM timed_items)
    GROUP BY ALL HAVING track_count > 1""")

GENRE_COUNT_PER_ARTIST_SQL = (
    "SELECT artist_id, artist, count(*) AS genre_count FROM artist_genres GROUP BY ALL"
)

SINGLE_GENRE_ARTISTS_SQL = f"""
    SELECT tagged.genre, counted.*
    FROM ({GENRE_COUNT_PER_ARTIST_SQL}) counted JOIN artist_genres tagged USING (artist_id)
    WHERE genre_count = 1"""

ARTISTS_MISSING_GENRES_SQL = build_statement(
    "FROM known WHERE artist_id <> ALL (SELECT artist_id FROM artist_genres)"
)

ORPHAN_GENRE_ARTISTS_SQL = build_statement("""
    SELECT DISTINCT artist_id, artist, (SELECT count(*) = count(artist_id) FROM listening_history) AS confirmed
    FROM artist_genres ANTI JOIN known USING (artist_id)""")

STALE_GENRES_SQL = build_statement("""
    WITH current AS (
        SELECT artist_id, reply.genre FROM artist_genres JOIN reply_genres reply USING (artist)
        WHERE has_tags AND length(reply.genre) <= 255
    ), stored AS (SELECT artist_id, genre FROM artist_genres SEMI JOIN current USING (artist_id))
    SELECT *, 'added' AS change FROM (FROM current EXCEPT FROM stored)
    UNION ALL SELECT *, 'dropped' FROM (FROM stored EXCEPT FROM current)""")

NAMESAKE_ARTISTS_SQL = build_statement("""
    SELECT artist, artist_id, count(*) OVER (PARTITION BY artist) AS id_count,
           (SELECT count(*) FROM listening_history h WHERE h.artist_id = k.artist_id AND h.artist = k.artist) AS plays,
           (SELECT count(*) FROM artist_genres g WHERE g.artist_id = k.artist_id) AS genre_count
    FROM known k WHERE artist IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY id_count > 1""")

UNFINISHED_RANKING_REFRESHES_SQL = " UNION ALL ".join(
    f"""(SELECT '{feed_name}' AS feed, opening_id AS response_id, listener_id, started_at,
                (count(*) - count(items))::INT AS missing_pages,
                arg_min(time_range, slot) FILTER (items IS NULL) AS first_missing_range,
                arg_min(page_offset, slot) FILTER (items IS NULL) AS first_missing_offset,
                max(if(count(*) = count(items), refresh, 0)) OVER (PARTITION BY listener_id) > refresh AS made_good
        FROM {sql.required_pages(feed_name, max_rank)} GROUP BY listener_id, refresh, opening_id, started_at
        QUALIFY missing_pages > 0)"""
    for feed_name, max_rank in [("top_track_pages", 500), ("top_artist_pages", 200)]
)
