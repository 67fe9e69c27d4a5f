"""Reference SQL (DuckDB) for the feed jobs, over the landed tables as views.

Each constant states, in plain SQL, what the job of the same name returns;
the tests compare the Spark jobs with them.
"""

# Strip leading/trailing Unicode white space (White_Space: separators plus
# tab, newline, vertical tab, form feed, carriage return and U+0085).
_WS = r"[\t\n\v\f\r\x{85}\pZ]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%' "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


_CLEAN_IMDB_ROWS = f"""
SELECT processed_date, ingest_seq, 'IMDB' AS source, {_trim('id')} AS movie_id,
       {_trim('primaryTitle')} AS title, {_trim('type')} AS media_type, coalesce(isAdult, false) AS is_adult,
       {_date('releaseDate')} AS release_date,
       CASE WHEN len(spokenLanguages) > 0 THEN {_trim('spokenLanguages[1]')} ELSE 'Unkown' END AS language,
       coalesce(genres, []::VARCHAR[]) AS genres, coalesce(averageRating, 0.0) AS rating,
       coalesce(numVotes, 0) AS vote_count, coalesce(metascore, 0) AS metascore, NULL::DOUBLE AS popularity,
       coalesce(runtimeMinutes, 0) AS runtime, {_trim('id')} AS imdb_movie_id
FROM (SELECT DISTINCT ON (ingest_seq) * FROM imdb_titles)
"""

_IMDB_KEEP = (
    "coalesce(length(title) > 0, false) AND release_date IS NOT NULL AND coalesce(rating <> 0, false) "
    "AND coalesce(vote_count <> 0, false) AND coalesce(metascore <> 0, false)"
)

CLEAN_IMDB_FEED_SQL = f"SELECT * FROM ({_CLEAN_IMDB_ROWS}) WHERE {_IMDB_KEEP}"

_CROSSWALK = f"""
SELECT tmdb_id, CASE WHEN length({_trim('raw')}) > 0 THEN {_trim('raw')} END AS imdb_id
FROM (SELECT tmdb_id, arg_max({{'v': imdb_id}}, (looked_up_at, lookup_id)).v AS raw
      FROM id_links WHERE status = 200 GROUP BY tmdb_id)
"""

# The genre table as one map value.
_GENRE_MAP = "SELECT map_from_entries(list((genre_id, name))) AS m FROM genre_codes"

_CLEAN_TMDB_ROWS = f"""
SELECT t.processed_date, t.ingest_seq, 'TMDB' AS source, CAST(t.id AS VARCHAR) AS movie_id,
       {_trim('t.title')} AS title, {_trim('t.media_type')} AS media_type, coalesce(t.adult, false) AS is_adult,
       {_date('t.release_date')} AS release_date, {_trim('t.original_language')} AS language,
       coalesce(list_filter(list_transform(t.genre_ids, lambda c: gm.m[c]), lambda n: n IS NOT NULL), []::VARCHAR[]) AS genres,
       t.vote_average AS rating, t.vote_count, NULL::INTEGER AS metascore, t.popularity, NULL::INTEGER AS runtime,
       x.imdb_id AS imdb_movie_id
FROM (SELECT DISTINCT ON (ingest_seq) * FROM tmdb_titles) t LEFT JOIN ({_CROSSWALK}) x ON x.tmdb_id = t.id
CROSS JOIN ({_GENRE_MAP}) gm
"""

_TMDB_KEEP = (
    "coalesce(length(title) > 0, false) AND release_date IS NOT NULL AND coalesce(rating <> 0, false) "
    "AND coalesce(vote_count <> 0, false) AND coalesce(popularity <> 0, false)"
)

CLEAN_TMDB_FEED_SQL = f"SELECT * FROM ({_CLEAN_TMDB_ROWS}) WHERE {_TMDB_KEEP}"


def _r2(expr: str) -> str:
    """Two places on the exact binary value, ties to even (printf rounds that way)."""
    return f"CAST(printf('%.2f', {expr}) AS DOUBLE)"


SCORE_IMDB_FEED_SQL = f"""
WITH c AS ({CLEAN_IMDB_FEED_SQL}),
b AS (SELECT processed_date, min(vote_count) AS vmin, max(vote_count) AS vmax FROM c GROUP BY processed_date)
SELECT c.*, CASE WHEN b.vmax <> b.vmin THEN
  {_r2('CAST(c.metascore AS DOUBLE) * (CAST(c.vote_count - b.vmin AS DOUBLE) / CAST(b.vmax - b.vmin AS DOUBLE)) / 100.0 * 100.0')}
  ELSE 0.0 END AS normalized_score
FROM c JOIN b USING (processed_date)
"""

SCORE_IMDB_LEGACY_WEIGHT_SQL = f"""
WITH c AS ({CLEAN_IMDB_FEED_SQL}),
b AS (SELECT processed_date, min(vote_count) AS vmin, max(vote_count) AS vmax,
             arg_max(vote_count, ingest_seq) AS vlast FROM c GROUP BY processed_date)
SELECT c.*, CASE WHEN b.vmax <> b.vmin THEN
  {_r2('CAST(c.metascore AS DOUBLE) * (CAST(b.vlast - b.vmin AS DOUBLE) / CAST(b.vmax - b.vmin AS DOUBLE)) / 100.0 * 100.0')}
  ELSE 0.0 END AS normalized_score
FROM c JOIN b USING (processed_date)
"""

SCORE_TMDB_FEED_SQL = f"""
WITH c AS ({CLEAN_TMDB_FEED_SQL}),
b AS (SELECT processed_date, min(vote_count) AS vmin, max(vote_count) AS vmax,
             min(popularity) AS pmin, max(popularity) AS pmax FROM c GROUP BY processed_date)
SELECT c.*, CASE WHEN b.vmax <> b.vmin AND b.pmax <> b.pmin THEN
  {_r2('(c.popularity - b.pmin) * (CAST(c.vote_count - b.vmin AS DOUBLE) / CAST(b.vmax - b.vmin AS DOUBLE)) / (b.pmax - b.pmin) * 100.0')}
  ELSE 0.0 END AS normalized_score
FROM c JOIN b USING (processed_date)
"""

def exact_mean(expr: str) -> str:
    """Mean of the doubles' shortest decimal texts, divided exactly, then rounded to double.

    Decimal division yields a double in DuckDB, so the quotient is taken in
    integers scaled by 10^18 and read back from its decimal text.
    """
    total = f"CAST(sum(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18))) AS VARCHAR)"
    scaled = f"CAST(split_part({total}, '.', 1) || rpad(split_part({total}, '.', 2), 18, '0') AS HUGEINT)"
    q = f"({scaled} // count({expr}))"
    raw = f"CAST(abs({q}) AS VARCHAR)"
    digits = f"(CASE WHEN length({raw}) < 19 THEN lpad({raw}, 19, '0') ELSE {raw} END)"
    text = f"(CASE WHEN {q} < 0 THEN '-' ELSE '' END || left({digits}, length({digits}) - 18) || '.' || right({digits}, 18))"
    return f"CASE WHEN count({expr}) > 0 THEN CAST({text} AS DOUBLE) END"


_DAYS = "SELECT DISTINCT processed_date FROM (SELECT processed_date FROM imdb_titles UNION ALL SELECT processed_date FROM tmdb_titles)"

CALIBRATION_MEAN_SQL = f"""
WITH s AS ({SCORE_IMDB_FEED_SQL}),
k AS (SELECT processed_date, count(*) AS imdb_records,
             {exact_mean('normalized_score')} AS k
      FROM s GROUP BY processed_date)
SELECT d.processed_date, CAST(coalesce(k.imdb_records, 0) AS BIGINT) AS imdb_records, coalesce(k.k, 0.0) AS k
FROM ({_DAYS}) d LEFT JOIN k USING (processed_date)
"""

_CATALOG_COLS = (
    "processed_date, source, movie_id, title, media_type, is_adult, release_date, language, genres, rating, "
    "vote_count, metascore, popularity, runtime, imdb_movie_id"
)


def _merge_sql(imdb_scored: str, tmdb_scored: str) -> str:
    return f"""
WITH si AS ({imdb_scored}), st AS ({tmdb_scored}),
k AS (SELECT processed_date, {exact_mean('normalized_score')} AS k FROM si GROUP BY processed_date),
ik AS (SELECT * FROM si QUALIFY row_number() OVER (PARTITION BY processed_date, movie_id ORDER BY ingest_seq DESC) = 1),
tk AS (SELECT * FROM st QUALIFY row_number() OVER (
          PARTITION BY processed_date, coalesce(imdb_movie_id, 'T:' || movie_id) ORDER BY ingest_seq) = 1),
tkeep AS (SELECT * FROM tk WHERE NOT EXISTS (
          SELECT 1 FROM ik WHERE ik.processed_date = tk.processed_date AND ik.movie_id = tk.imdb_movie_id))
SELECT {_CATALOG_COLS}, normalized_score FROM ik
UNION ALL
SELECT {_CATALOG_COLS.replace('processed_date', 'tkeep.processed_date', 1)},
       {_r2('normalized_score + coalesce(k.k, 0.0)')} AS normalized_score
FROM tkeep LEFT JOIN k ON k.processed_date = tkeep.processed_date
"""


MERGE_DAILY_FEEDS_SQL = _merge_sql(SCORE_IMDB_FEED_SQL, SCORE_TMDB_FEED_SQL)

ROW_COUNT_GATE_SQL = f"""
WITH m AS ({MERGE_DAILY_FEEDS_SQL}), c AS (SELECT processed_date, count(*) AS n FROM m GROUP BY processed_date)
SELECT d.processed_date, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count, coalesce(c.n, 0) > 10 AS passed
FROM ({_DAYS}) d LEFT JOIN c USING (processed_date)
"""

VOTE_BOUNDS_SQL = f"""
SELECT processed_date, source, count(*) AS records,
       min(CASE WHEN vote_count <> 0 THEN vote_count END) AS min_vote_count,
       max(CASE WHEN vote_count <> 0 THEN vote_count END) AS max_vote_count
FROM (SELECT * FROM ({CLEAN_IMDB_FEED_SQL}) UNION ALL SELECT * FROM ({CLEAN_TMDB_FEED_SQL}))
GROUP BY processed_date, source
"""

POPULARITY_BOUNDS_SQL = f"""
SELECT processed_date, count(*) AS records,
       min(CASE WHEN popularity <> 0 THEN popularity END) AS min_popularity,
       max(CASE WHEN popularity <> 0 THEN popularity END) AS max_popularity
FROM ({CLEAN_TMDB_FEED_SQL}) GROUP BY processed_date
"""

LOOKUP_EXTERNAL_ID_SQL = f"""
SELECT m.tmdb_id, x.imdb_id, CAST(coalesce(n.lookups, 0) AS BIGINT) AS lookups
FROM (SELECT DISTINCT id AS tmdb_id FROM tmdb_titles) m
LEFT JOIN ({_CROSSWALK}) x USING (tmdb_id)
LEFT JOIN (SELECT tmdb_id, count(*) AS lookups FROM id_links GROUP BY tmdb_id) n USING (tmdb_id)
"""

MAP_GENRE_CODES_SQL = f"""
SELECT ingest_seq,
       coalesce(list_filter(list_transform(genre_ids, lambda c: gm.m[c]), lambda n: n IS NOT NULL), []::VARCHAR[]) AS genres,
       CAST(coalesce(len(list_filter(genre_ids, lambda c: gm.m[c] IS NULL)), 0) AS INTEGER) AS unknown_codes
FROM (SELECT DISTINCT ON (ingest_seq) ingest_seq, genre_ids FROM tmdb_titles) CROSS JOIN ({_GENRE_MAP}) gm
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT 'IMDB' AS feed, ingest_seq, processed_date, movie_id,
  CASE WHEN NOT coalesce(length(title) > 0, false) THEN 'title'
       WHEN release_date IS NULL THEN 'release_date'
       WHEN NOT coalesce(rating <> 0, false) THEN 'rating'
       WHEN NOT coalesce(vote_count <> 0, false) THEN 'vote_count'
       ELSE 'metascore' END AS reason
FROM ({_CLEAN_IMDB_ROWS}) WHERE NOT ({_IMDB_KEEP})
UNION ALL
SELECT 'TMDB', ingest_seq, processed_date, movie_id,
  CASE WHEN NOT coalesce(length(title) > 0, false) THEN 'title'
       WHEN release_date IS NULL THEN 'release_date'
       WHEN NOT coalesce(rating <> 0, false) THEN 'rating'
       WHEN NOT coalesce(vote_count <> 0, false) THEN 'vote_count'
       ELSE 'popularity' END
FROM ({_CLEAN_TMDB_ROWS}) WHERE NOT ({_TMDB_KEEP})
"""

FEED_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT 'IMDB' AS feed, processed_date, ingest_seq, movie_id, {_IMDB_KEEP} AS ok FROM ({_CLEAN_IMDB_ROWS})
  UNION ALL
  SELECT 'TMDB', processed_date, ingest_seq, movie_id, {_TMDB_KEEP} FROM ({_CLEAN_TMDB_ROWS})),
raw AS (SELECT 'IMDB' AS feed, processed_date, count(*) AS n FROM imdb_titles GROUP BY ALL
        UNION ALL SELECT 'TMDB', processed_date, count(*) FROM tmdb_titles GROUP BY ALL)
SELECT feed, processed_date, CAST(raw.n AS BIGINT) AS raw_rows, count(*) AS records, count_if(ok) AS kept,
       count(*) - count_if(ok) AS dropped, count(DISTINCT movie_id) AS movies
FROM r JOIN raw USING (feed, processed_date) GROUP BY feed, processed_date, raw.n
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (feed, ingest_seq) * FROM (
    SELECT 'IMDB' AS feed, processed_date, ingest_seq, landed_at FROM imdb_titles
    UNION ALL SELECT 'TMDB', processed_date, ingest_seq, landed_at FROM tmdb_titles)),
d AS (SELECT feed, processed_date,
             epoch_us(landed_at) - CAST(date_diff('day', DATE '1970-01-01', processed_date) AS BIGINT) * 86400000000 AS us
      FROM r)
SELECT feed, processed_date, count(*) AS records, count_if(us >= 86400000000) AS late_records,
       CAST(max(floor(us / 1000000)) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY feed, processed_date
"""

CROSSWALK_CONFLICTS_SQL = f"""
WITH ok AS (SELECT tmdb_id, looked_up_at, lookup_id, {_trim('imdb_id')} AS imdb_id FROM id_links
            WHERE status = 200 AND length({_trim('imdb_id')}) > 0)
SELECT tmdb_id, list_sort(list_distinct(list(imdb_id))) AS imdb_ids,
       arg_max(imdb_id, (looked_up_at, lookup_id)) AS latest_imdb_id, count(*) AS answers
FROM ok GROUP BY tmdb_id HAVING count(DISTINCT imdb_id) >= 2
"""

FEED_OVERLAP_BY_DAY_SQL = f"""
WITH i AS (SELECT DISTINCT processed_date, movie_id AS k FROM ({CLEAN_IMDB_FEED_SQL})),
t AS (SELECT DISTINCT processed_date, coalesce(imdb_movie_id, 'TMDB:' || movie_id) AS k FROM ({CLEAN_TMDB_FEED_SQL})),
j AS (SELECT coalesce(i.processed_date, t.processed_date) AS processed_date, i.k IS NOT NULL AS a, t.k IS NOT NULL AS b
      FROM i FULL OUTER JOIN t ON i.processed_date = t.processed_date AND i.k = t.k)
SELECT processed_date, count_if(a AND NOT b) AS imdb_only, count_if(b AND NOT a) AS tmdb_only, count_if(a AND b) AS both
FROM j GROUP BY processed_date
"""

HOT_TITLE_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (feed, ingest_seq) * FROM (
    SELECT 'IMDB' AS feed, ingest_seq, {_trim('id')} AS movie_id FROM imdb_titles
    UNION ALL SELECT 'TMDB', ingest_seq, CAST(id AS VARCHAR) FROM tmdb_titles)),
m AS (SELECT feed, movie_id, count(*) AS records FROM r GROUP BY ALL),
tot AS (SELECT feed, count(*) AS total FROM r GROUP BY feed)
SELECT feed, CAST(position AS INTEGER) AS position, movie_id, records, records / total AS share FROM (
  SELECT m.*, tot.total, row_number() OVER (PARTITION BY m.feed ORDER BY records DESC, movie_id) AS position
  FROM m JOIN tot USING (feed)) WHERE position <= 10
"""

ORACLES = {
    "clean_imdb_feed": CLEAN_IMDB_FEED_SQL,
    "clean_tmdb_feed": CLEAN_TMDB_FEED_SQL,
    "score_imdb_feed": SCORE_IMDB_FEED_SQL,
    "score_imdb_legacy_weight": SCORE_IMDB_LEGACY_WEIGHT_SQL,
    "score_tmdb_feed": SCORE_TMDB_FEED_SQL,
    "calibration_mean": CALIBRATION_MEAN_SQL,
    "merge_daily_feeds": MERGE_DAILY_FEEDS_SQL,
    "row_count_gate": ROW_COUNT_GATE_SQL,
    "vote_bounds": VOTE_BOUNDS_SQL,
    "popularity_bounds": POPULARITY_BOUNDS_SQL,
    "lookup_external_id": LOOKUP_EXTERNAL_ID_SQL,
    "map_genre_codes": MAP_GENRE_CODES_SQL,
    "quarantine_bad_records": QUARANTINE_BAD_RECORDS_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "crosswalk_conflicts": CROSSWALK_CONFLICTS_SQL,
    "feed_overlap_by_day": FEED_OVERLAP_BY_DAY_SQL,
    "hot_title_report": HOT_TITLE_REPORT_SQL,
}

# Legacy crosswalk: the latest successful answer, 'None' when it was null,
# trimmed text otherwise; movies without a successful lookup get '' at the join.
_LEGACY_CROSSWALK = f"""
SELECT tmdb_id, CASE WHEN raw IS NULL THEN 'None' ELSE {_trim('raw')} END AS imdb_id
FROM (SELECT tmdb_id, arg_max({{'v': imdb_id}}, (looked_up_at, lookup_id)).v AS raw
      FROM id_links WHERE status = 200 GROUP BY tmdb_id)
"""

_LEGACY_TMDB_SCORED = SCORE_TMDB_FEED_SQL.replace(_CROSSWALK, _LEGACY_CROSSWALK).replace(
    "x.imdb_id AS imdb_movie_id", "coalesce(x.imdb_id, '') AS imdb_movie_id"
)

MERGE_DAILY_FEEDS_LEGACY_SQL = _merge_sql(SCORE_IMDB_LEGACY_WEIGHT_SQL, _LEGACY_TMDB_SCORED)

_IMDB_FIELDS = (
    '{"id": "VARCHAR", "primaryTitle": "VARCHAR", "type": "VARCHAR", "isAdult": "BOOLEAN", '
    '"releaseDate": "VARCHAR", "spokenLanguages": ["VARCHAR"], "genres": ["VARCHAR"], '
    '"averageRating": "DOUBLE", "numVotes": "INTEGER", "metascore": "INTEGER", "runtimeMinutes": "INTEGER"}'
)
_TMDB_FIELDS = (
    '{"id": "BIGINT", "title": "VARCHAR", "media_type": "VARCHAR", "adult": "BOOLEAN", '
    '"release_date": "VARCHAR", "original_language": "VARCHAR", "genre_ids": ["INTEGER"], '
    '"vote_average": "DOUBLE", "vote_count": "INTEGER", "popularity": "DOUBLE"}'
)


def _ingest_sql(feed: str) -> str:
    """Latest usable response per day and page, one row per list element."""
    if feed == "IMDB":
        usable = "json_valid(body) AND json_type(body) = 'ARRAY'"
        listing = "body"
        shape = _IMDB_FIELDS
        fields = ["id", "primaryTitle", "type", "isAdult", "releaseDate", "spokenLanguages", "genres",
                  "averageRating", "numVotes", "metascore", "runtimeMinutes"]
    else:
        usable = "json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'"
        listing = "json_extract(body, '$.results')"
        shape = _TMDB_FIELDS
        fields = ["id", "title", "media_type", "adult", "release_date", "original_language", "genre_ids",
                  "vote_average", "vote_count", "popularity"]
    cols = ", ".join(f"r.{f} AS {f}" for f in fields)
    return f"""
WITH u AS (SELECT * FROM feed_responses WHERE feed = '{feed}' AND status = 200 AND body IS NOT NULL AND {usable}),
w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY processed_date, page
                                                 ORDER BY requested_at DESC, response_id DESC) = 1),
e AS (SELECT processed_date, page, response_id, unnest(from_json({listing}, '[{shape}]')) AS r,
             unnest(range(CAST(json_array_length({listing}) AS BIGINT))) AS pos FROM w)
SELECT processed_date, page, CAST(pos AS INTEGER) AS position, response_id, {cols} FROM e
"""


INGEST_IMDB_RESPONSES_SQL = _ingest_sql("IMDB")
INGEST_TMDB_RESPONSES_SQL = _ingest_sql("TMDB")

ORACLES.update(
    {
        "merge_daily_feeds_legacy": MERGE_DAILY_FEEDS_LEGACY_SQL,
        "ingest_imdb_responses": INGEST_IMDB_RESPONSES_SQL,
        "ingest_tmdb_responses": INGEST_TMDB_RESPONSES_SQL,
    }
)

GENRE_CODE_DRIFT_SQL = """
SELECT processed_date, genre_id, count(*) AS records FROM (
  SELECT DISTINCT processed_date, ingest_seq, unnest(list_distinct(genre_ids)) AS genre_id
  FROM (SELECT DISTINCT ON (ingest_seq) * FROM tmdb_titles))
WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genre_codes)
GROUP BY ALL
"""

LOOKUP_COVERAGE_BY_DAY_SQL = f"""
SELECT processed_date, count(*) AS records, count(imdb_movie_id) AS resolved, count(imdb_movie_id) / count(*) AS share
FROM ({CLEAN_TMDB_FEED_SQL}) GROUP BY ALL
"""

ORACLES.update({"genre_code_drift": GENRE_CODE_DRIFT_SQL, "lookup_coverage_by_day": LOOKUP_COVERAGE_BY_DAY_SQL})
