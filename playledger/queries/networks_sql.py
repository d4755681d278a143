"""DuckDB SQL equivalents of the queries in `networks`."""

from playledger.queries.shared_sql import build_statement

RELATED_ARTISTS_SQL = """
    WITH heard AS (
        SELECT *, count(*) OVER (PARTITION BY artist_id) AS size
        FROM (SELECT DISTINCT listener_id, artist_id FROM listening_history WHERE artist_id IS NOT NULL)
    ), pairs AS (
        SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS shared_listeners,
               count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM heard a JOIN heard b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id
        GROUP BY a.artist_id, b.artist_id, a.size, b.size HAVING count(*) >= 2)
    SELECT artist_id, row_number() OVER (
               PARTITION BY artist_id ORDER BY jaccard DESC, shared_listeners DESC, related_artist_id)::INT AS position,
           related_artist_id, shared_listeners, jaccard
    FROM pairs QUALIFY position <= 10"""

ARTIST_PAGERANK_SQL = build_statement("""
    WITH RECURSIVE nodes AS (
        SELECT artist_id, count(*) OVER () AS size FROM history WHERE artist_id IS NOT NULL GROUP BY artist_id
    ), edges AS (
        SELECT artist_id, next_artist_id, count(*) / sum(count(*)) OVER (PARTITION BY artist_id) AS share
        FROM steps WHERE gap_ms <= 1800000 AND artist_id <> next_artist_id GROUP BY artist_id, next_artist_id
    ), scores(iteration, artist_id, size, score) AS (
        SELECT 0, artist_id, size, 1 / size FROM nodes
        UNION ALL
        SELECT iteration + 1, artist_id, size, 0.15 / size + 0.85 * coalesce(received, 0)
               + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges USING (artist_id)) / size
        FROM scores LEFT JOIN (
            SELECT next_artist_id AS artist_id, sum(score * share) AS received
            FROM scores JOIN edges USING (artist_id) GROUP BY next_artist_id) USING (artist_id)
        WHERE iteration < 20)
    SELECT artist_id, score FROM scores WHERE iteration = 20""")

_CREDITS_SQL = """
    lineups AS (SELECT DISTINCT [a.id FOR a IN track.artists IF a.id IS NOT NULL] AS ids FROM polled_items),
    nodes AS (SELECT DISTINCT unnest(ids) AS artist_id FROM lineups),
    edges AS (
        SELECT DISTINCT artist_id, other FROM lineups, unnest(ids) a(artist_id), unnest(ids) b(other)
        WHERE artist_id <> other)"""

COLLABORATION_COMPONENTS_SQL = build_statement(
    f"""
    WITH RECURSIVE {_CREDITS_SQL}, reached(artist_id, origin) AS (
        SELECT artist_id, artist_id FROM nodes
        UNION SELECT other, origin FROM reached JOIN edges USING (artist_id) WHERE origin < other)
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
    FROM (SELECT artist_id, min(origin) AS component_id FROM reached GROUP BY artist_id)"""
)

COLLABORATION_DISTANCE_SQL = build_statement(f"""
    WITH RECURSIVE {_CREDITS_SQL}, hub AS (
        SELECT artist_id FROM nodes LEFT JOIN edges USING (artist_id)
        GROUP BY artist_id ORDER BY count(other) DESC, artist_id LIMIT 1
    ), reached(artist_id, distance, via_artist_id) USING KEY (artist_id) AS (
        SELECT artist_id, 0, NULL::VARCHAR FROM hub
        UNION ALL
        SELECT other, min(distance) + 1, min(artist_id) FROM reached JOIN edges USING (artist_id)
        WHERE other NOT IN (SELECT artist_id FROM recurring.reached) GROUP BY other)
    FROM nodes LEFT JOIN reached USING (artist_id)""")

PROPAGATE_GENRES_SQL = build_statement(
    f"""
    WITH RECURSIVE {_CREDITS_SQL}, held(artist_id, genre, round_number) USING KEY (artist_id, genre) AS (
        SELECT artist_id, genre, 0 FROM real_genres
        UNION ALL
        SELECT other, first(genre ORDER BY votes DESC, genre), min(round_number) + 1
        FROM (SELECT other, genre, round_number, count(*) AS votes FROM held JOIN edges USING (artist_id)
              WHERE other NOT IN (SELECT artist_id FROM recurring.held) GROUP BY ALL)
        GROUP BY other)
    FROM (FROM nodes ANTI JOIN real_genres USING (artist_id)) LEFT JOIN held USING (artist_id)"""
)
