"""Reference SQL (DuckDB) for the final tables of the streaming jobs over whole landed tables."""

from cinegrid.plans.feeds_sql import INGEST_IMDB_RESPONSES_SQL, INGEST_TMDB_RESPONSES_SQL, _trim

STREAM_INGEST_RESPONSES_SQL = f"""
SELECT 'IMDB' AS feed, processed_date, page, position, response_id, id AS movie_id, primaryTitle AS title,
       numVotes AS vote_count FROM ({INGEST_IMDB_RESPONSES_SQL})
UNION ALL
SELECT 'TMDB', processed_date, page, position, response_id, CAST(id AS VARCHAR), title, vote_count
FROM ({INGEST_TMDB_RESPONSES_SQL})
"""

STREAM_DAILY_FEED_COUNTS_SQL = f"""
WITH r AS (
  SELECT 'IMDB' AS feed, processed_date, ingest_seq, {_trim('id')} AS movie_id, landed_at FROM imdb_titles
  UNION ALL SELECT 'TMDB', processed_date, ingest_seq, CAST(id AS VARCHAR), landed_at FROM tmdb_titles)
SELECT feed, processed_date, count(DISTINCT ingest_seq) AS records, count(DISTINCT movie_id) AS movies
FROM r WHERE epoch_us(landed_at) < (date_diff('day', DATE '1970-01-01', processed_date) + 3) * 86400000000
GROUP BY ALL
"""

STREAM_TITLE_UPSERT_SQL = f"""
SELECT id, {_trim('b.title')} AS title, b.vote_count, b.popularity, b.processed_date AS last_date FROM (
  SELECT id, arg_max({{'title': title, 'vote_count': vote_count, 'popularity': popularity,
                       'processed_date': processed_date}}, (processed_date, ingest_seq)) AS b
  FROM tmdb_titles GROUP BY id)
"""

STREAM_HOURLY_TRENDING_SQL = """
WITH r AS (SELECT DISTINCT ON (ingest_seq) * FROM tmdb_titles),
c AS (SELECT make_timestamp(epoch_us(landed_at) // 3600000000 * 3600000000) AS window_start, id, count(*) AS appearances
      FROM r GROUP BY ALL)
SELECT window_start, CAST(position AS INTEGER) AS position, id, appearances FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY appearances DESC, id) AS position FROM c)
WHERE position <= 3
"""

ORACLES = {
    "stream_ingest_responses": STREAM_INGEST_RESPONSES_SQL,
    "stream_daily_feed_counts": STREAM_DAILY_FEED_COUNTS_SQL,
    "stream_title_upsert": STREAM_TITLE_UPSERT_SQL,
    "stream_hourly_trending": STREAM_HOURLY_TRENDING_SQL,
}
