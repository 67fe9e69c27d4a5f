"""Reference SQL (DuckDB) for the jobs around the daily catalog, over the landed tables as views."""

from cinegrid.plans.feeds_sql import (
    CALIBRATION_MEAN_SQL, CLEAN_IMDB_FEED_SQL, CLEAN_TMDB_FEED_SQL, LOOKUP_EXTERNAL_ID_SQL, MERGE_DAILY_FEEDS_SQL,
    INGEST_IMDB_RESPONSES_SQL, INGEST_TMDB_RESPONSES_SQL, ROW_COUNT_GATE_SQL, SCORE_IMDB_FEED_SQL, SCORE_TMDB_FEED_SQL, _date, _r2,
    _trim, _WS,
)
from cinegrid.plans.reports_sql import DAILY_CATALOG_SQL, READ_CATALOG_HISTORY_SQL


def _title(expr: str) -> str:
    return f"nullif(lower(regexp_replace({_trim(expr)}, '{_WS}+', ' ', 'g')), '')"


MATCH_UNLINKED_TITLES_SQL = f"""
WITH links AS ({LOOKUP_EXTERNAL_ID_SQL}),
t AS (SELECT DISTINCT id, {_title('title')} AS title, {_date('release_date')} AS released FROM tmdb_titles
      WHERE id IN (SELECT tmdb_id FROM links WHERE imdb_id IS NULL)),
i AS (SELECT DISTINCT {_trim('id')} AS id, {_title('primaryTitle')} AS title, {_date('releaseDate')} AS released FROM imdb_titles
      WHERE {_trim('id')} <> '' AND {_trim('id')} NOT IN (SELECT imdb_id FROM links WHERE imdb_id IS NOT NULL)),
p AS (SELECT t.id AS tmdb_id, i.id AS imdb_id, min(abs(date_diff('day', t.released, i.released))) AS gap
      FROM t JOIN i USING (title) WHERE abs(date_diff('day', t.released, i.released)) <= 365 GROUP BY ALL)
SELECT tmdb_id, imdb_id, CAST(gap AS INTEGER) AS days_apart, count(*) OVER (PARTITION BY tmdb_id) AS candidates FROM p
QUALIFY row_number() OVER (PARTITION BY tmdb_id ORDER BY gap, imdb_id) = 1
"""

SUSPECT_ID_LINKS_SQL = f"""
WITH i AS (SELECT {_trim('id')} AS imdb_id, {_title('primaryTitle')} AS title, {_date('releaseDate')} AS released, processed_date FROM imdb_titles),
t AS (SELECT id AS tmdb_id, {_title('title')} AS title, {_date('release_date')} AS released, processed_date FROM tmdb_titles),
l AS (SELECT tmdb_id, imdb_id, count(*) OVER (PARTITION BY imdb_id) - 1 AS rivals FROM ({LOOKUP_EXTERNAL_ID_SQL}) WHERE imdb_id IN (SELECT imdb_id FROM i)),
p AS (SELECT DISTINCT tmdb_id, imdb_id, rivals, t.title AS a, i.title AS b, t.released AS c, i.released AS d, t.processed_date AS e, i.processed_date AS f
      FROM l JOIN t USING (tmdb_id) JOIN i USING (imdb_id))
SELECT tmdb_id, imdb_id, CAST(min(abs(date_diff('day', c, d))) AS INTEGER) AS days_apart, count(DISTINCT e) FILTER (e = f) AS shared_days, rivals
FROM p GROUP BY tmdb_id, imdb_id, rivals HAVING count(a) > 0 AND count(b) > 0 AND NOT coalesce(bool_or(a = b), false)
"""

RELINK_CATALOG_HISTORY_SQL = f"""
WITH x AS (SELECT CAST(tmdb_id AS VARCHAR) AS movie_id, arg_max({{'id': imdb_id}}, (looked_up_at, lookup_id)).id AS answer
           FROM id_links WHERE status = 200 GROUP BY tmdb_id),
h AS ({READ_CATALOG_HISTORY_SQL}),
c AS (SELECT h.* REPLACE (CASE WHEN h.source IS DISTINCT FROM 'TMDB' THEN h.imdb_movie_id WHEN x.movie_id IS NOT NULL THEN nullif({_trim('x.answer')}, '')
                          ELSE nullif(nullif({_trim('h.imdb_movie_id')}, ''), 'None') END AS imdb_movie_id) FROM h LEFT JOIN x USING (movie_id))
SELECT DISTINCT * FROM c WHERE source IS DISTINCT FROM 'TMDB' OR NOT EXISTS (
  SELECT 1 FROM h WHERE h.source = 'IMDB' AND h.processed_date = c.processed_date AND h.movie_id = c.imdb_movie_id)
"""

_IN_TIME = "epoch_us(landed_at) < (date_diff('day', DATE '1970-01-01', processed_date) + 1) * 86400000000"

RESTATE_LATE_DAYS_SQL = f"""
WITH early_imdb AS (SELECT * FROM imdb_titles WHERE {_IN_TIME}), early_tmdb AS (SELECT * FROM tmdb_titles WHERE {_IN_TIME}),
o AS ({MERGE_DAILY_FEEDS_SQL.replace('imdb_titles', 'early_imdb').replace('tmdb_titles', 'early_tmdb')}),
n AS ({MERGE_DAILY_FEEDS_SQL})
SELECT coalesce(n.processed_date, o.processed_date) AS processed_date, coalesce(n.source, o.source) AS source,
       coalesce(n.movie_id, o.movie_id) AS movie_id,
       CASE WHEN o.source IS NULL THEN 'added' WHEN n.source IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.normalized_score AS closed_score, n.normalized_score AS final_score
FROM n FULL JOIN o ON n.processed_date = o.processed_date AND n.source = o.source AND n.movie_id = o.movie_id
WHERE n IS DISTINCT FROM o
"""

_STAGE_ROWS = {
    "raw_imdb": "SELECT DISTINCT ON (ingest_seq) processed_date FROM imdb_titles",
    "raw_tmdb": "SELECT DISTINCT ON (ingest_seq) processed_date FROM tmdb_titles",
    "clean_imdb": CLEAN_IMDB_FEED_SQL,
    "clean_tmdb": CLEAN_TMDB_FEED_SQL,
    "scored_imdb": SCORE_IMDB_FEED_SQL,
    "scored_tmdb": SCORE_TMDB_FEED_SQL,
    "merged": MERGE_DAILY_FEEDS_SQL,
    "extract": MERGE_DAILY_FEEDS_SQL,
}

ARCHIVE_STAGE_OUTPUTS_SQL = f"""
WITH g AS ({ROW_COUNT_GATE_SQL}), r AS (
{' UNION ALL '.join(f"SELECT '{s}' AS stage, processed_date FROM ({sql})" for s, sql in _STAGE_ROWS.items())})
SELECT g.processed_date, s.stage, count(r.stage) AS rows
FROM g CROSS JOIN (SELECT unnest({list(_STAGE_ROWS)}) AS stage) s
LEFT JOIN r ON r.processed_date = g.processed_date AND r.stage = s.stage
WHERE g.passed GROUP BY ALL
"""

CHECK_RELATIONAL_LIMITS_SQL = f"""
WITH m AS ({MERGE_DAILY_FEEDS_SQL}), g AS ({ROW_COUNT_GATE_SQL}),
t AS ({' UNION ALL '.join(
    f"SELECT processed_date, source, movie_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, {n} AS allowed FROM m"
    for c, n in (("source", 10), ("movie_id", 50), ("title", 100), ("media_type", 20), ("language", 20), ("imdb_movie_id", 50)))})
SELECT t.* FROM t JOIN g USING (processed_date) WHERE g.passed AND length > allowed
"""

CALIBRATION_ERROR_BY_DAY_SQL = f"""
WITH i AS (SELECT * FROM ({SCORE_IMDB_FEED_SQL}) QUALIFY row_number() OVER (PARTITION BY processed_date, movie_id ORDER BY ingest_seq DESC) = 1),
t AS (SELECT * FROM ({SCORE_TMDB_FEED_SQL}) WHERE imdb_movie_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY processed_date, imdb_movie_id ORDER BY ingest_seq) = 1),
k AS ({CALIBRATION_MEAN_SQL}),
p AS (SELECT i.processed_date, k.k, t.normalized_score AS tmdb, i.normalized_score AS imdb
      FROM i JOIN t ON i.processed_date = t.processed_date AND i.movie_id = t.imdb_movie_id JOIN k ON k.processed_date = i.processed_date)
SELECT processed_date, count(*) AS movies, any_value(k) AS k, avg(abs(tmdb - imdb)) AS raw_error,
       avg(abs({_r2('tmdb + k')} - imdb)) AS calibrated_error FROM p GROUP BY processed_date
"""


def _usable(feed: str) -> str:
    listed = "json_type(body) = 'ARRAY'" if feed == "IMDB" else "json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'"
    return f"coalesce(feed = '{feed}' AND json_valid(body) AND {listed}, false)"


FEED_PAGE_HEALTH_SQL = f"""
WITH r AS (SELECT feed, processed_date, page, status, CASE WHEN status = 200 AND json_valid(body) THEN {_usable('IMDB')} OR {_usable('TMDB')}
           ELSE false END AS usable FROM feed_responses WHERE feed IN ('IMDB', 'TMDB')),
s AS (SELECT feed, processed_date, page, status, count(*) AS responses, count(*) FILTER (usable) AS good FROM r GROUP BY ALL)
SELECT feed, processed_date, page, CAST(sum(responses) AS BIGINT) AS attempts,
       coalesce(list({{'status': status, 'responses': responses}} ORDER BY status) FILTER (status <> 200), []) AS failures,
       CAST(coalesce(sum(responses - good) FILTER (status = 200), 0) AS BIGINT) AS truncated, sum(good) > 0 AS usable
FROM s GROUP BY ALL
"""

_ORDERED = "(date_diff('day', DATE '1970-01-01', processed_date) * 1000000 + page) * 1000000 + position AS ingest_seq"

CATALOG_FROM_RESPONSES_SQL = f"""
WITH answered_imdb AS (SELECT *, {_ORDERED} FROM ({INGEST_IMDB_RESPONSES_SQL}) WHERE length({_trim('id')}) > 0),
answered_tmdb AS (SELECT *, {_ORDERED} FROM ({INGEST_TMDB_RESPONSES_SQL}) WHERE id IS NOT NULL)
SELECT * FROM ({DAILY_CATALOG_SQL.replace('imdb_titles', 'answered_imdb').replace('tmdb_titles', 'answered_tmdb')})
"""

ORACLES = {
    "catalog_from_responses": CATALOG_FROM_RESPONSES_SQL,
    "feed_page_health": FEED_PAGE_HEALTH_SQL,
}
