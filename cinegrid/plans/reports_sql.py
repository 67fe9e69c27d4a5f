"""Reference SQL (DuckDB) for the history reports, over the landed tables as views."""

from cinegrid.plans.feeds_sql import MERGE_DAILY_FEEDS_SQL, exact_mean

# Genre list text -> list of names: quoted items in order; anything else -> [].
_ITEM = """'[^']*'|"[^"]*\""""
_LIST = r"""^\s*\[\s*(?:(?:'[^']*'|"[^"]*")\s*(?:,\s*(?:'[^']*'|"[^"]*")\s*)*,?\s*)?\]\s*$"""


def _genres(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{_LIST.replace(chr(39), chr(39) * 2)}') "
        f"THEN list_transform(regexp_extract_all({expr}, '{_ITEM.replace(chr(39), chr(39) * 2)}'), lambda s: s[2:-2]) "
        f"ELSE []::VARCHAR[] END"
    )


def _r2_half_up(expr: str) -> str:
    """Two places, halves away from zero, on the shortest decimal text."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


ENRICH_CATALOG_SQL = f"""
SELECT processed_date, source, movie_id, title, media_type, is_adult, release_date, language,
       {_genres('genres')} AS genres, rating, vote_count, coalesce(metascore, 0) AS metascore,
       coalesce(popularity, 0.0) AS popularity, coalesce(runtime, 0) AS runtime, imdb_movie_id, normalized_score,
       CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade,
       year(release_date) < 2000 AS is_classic,
       CAST(len({_genres('genres')}) AS INTEGER) AS genres_count,
       vote_count >= CASE source WHEN 'IMDB' THEN 10000 WHEN 'TMDB' THEN 5000 END AS is_blockbuster
FROM (SELECT DISTINCT * FROM catalog_history) WHERE source IN ('IMDB', 'TMDB')
"""

_E = f"({ENRICH_CATALOG_SQL})"

COUNT_PER_GENRE_SQL = f"""
SELECT processed_date, genre, count(*) AS genre_cnt FROM (SELECT processed_date, unnest(genres) AS genre FROM {_E})
GROUP BY ALL
"""

AVG_RATING_PER_DECADE_SQL = f"""
SELECT processed_date, decade, {_r2_half_up(exact_mean('rating'))} AS avg_rating FROM {_E} GROUP BY ALL
"""

MAX_VOTE_COUNT_SQL = f"SELECT processed_date, max(vote_count) AS max_cnt FROM {_E} GROUP BY ALL"

AVG_SCORE_PER_GENRE_SQL = f"""
SELECT processed_date, genre, {_r2_half_up(exact_mean('normalized_score'))} AS avg_normalized_score
FROM (SELECT processed_date, unnest(genres) AS genre, normalized_score FROM {_E}) GROUP BY ALL
"""

RATING_TREND_BY_YEAR_SQL = f"""
SELECT processed_date, release_year, count(*) AS movies, {_r2_half_up(exact_mean('rating'))} AS avg_rating
FROM {_E} GROUP BY ALL
"""

COUNT_BY_RELEASE_MONTH_SQL = f"""
SELECT processed_date, CAST(month(release_date) AS INTEGER) AS month, count(*) AS movies
FROM {_E} WHERE release_date IS NOT NULL GROUP BY ALL
"""

AVG_NORMALIZED_SCORE_SQL = f"""
SELECT processed_date, count(*) AS rows, {exact_mean('normalized_score')} AS avg_normalized_score FROM {_E} GROUP BY ALL
"""

BLOCKBUSTER_COUNT_SQL = f"""
SELECT processed_date, source, count(*) AS rows, count_if(is_blockbuster) AS blockbusters FROM {_E} GROUP BY ALL
"""

CLASSIC_VS_MODERN_SQL = f"SELECT processed_date, is_classic, count(*) AS movies FROM {_E} GROUP BY ALL"

COUNT_BY_LANGUAGE_SQL = f"SELECT processed_date, language, count(*) AS movies FROM {_E} GROUP BY ALL"

KPI_DRILLDOWN_SQL = f"""
SELECT processed_date, source, decade, release_year,
       CAST(grouping(source, decade, release_year) AS INTEGER) AS level, count(*) AS movies,
       {_r2_half_up(exact_mean('rating'))} AS avg_rating,
       {_r2_half_up(exact_mean('normalized_score'))} AS avg_normalized_score,
       count_if(is_blockbuster) AS blockbusters
FROM {_E}
GROUP BY GROUPING SETS ((processed_date, source, decade, release_year), (processed_date, source, decade),
                        (processed_date, source), (processed_date))
"""

VOTE_HISTOGRAM_SQL = f"""
WITH e AS (SELECT processed_date, vote_count FROM {_E}),
m AS (SELECT processed_date, max(vote_count)::BIGINT AS m FROM e GROUP BY ALL)
SELECT processed_date,
       CAST(CASE WHEN vote_count >= 0 THEN (vote_count::BIGINT * 10) // (m + 1) + 1 ELSE 0 END AS INTEGER) AS bin,
       count(*) AS movies
FROM e JOIN m USING (processed_date) GROUP BY ALL
"""

AVG_POPULARITY_PER_GENRE_SQL = f"""
SELECT processed_date, genre, count(*) AS movies, {_r2_half_up(exact_mean('popularity'))} AS avg_popularity
FROM (SELECT processed_date, unnest(genres) AS genre, popularity FROM {_E}) WHERE popularity <> 0 GROUP BY ALL
"""

AVG_SCORE_PER_DECADE_SQL = f"""
SELECT processed_date, decade, {_r2_half_up(exact_mean('normalized_score'))} AS avg_normalized_score
FROM {_E} GROUP BY ALL
"""

GENRE_DECADE_PIVOT_SQL = f"""
SELECT processed_date, genre, {', '.join(f'count_if(coalesce(decade = {d}, false)) AS d{d}' for d in range(1920, 2021, 10))}
FROM (SELECT processed_date, unnest(genres) AS genre, decade FROM {_E}) GROUP BY ALL
"""

GENRE_SHARE_BY_DAY_SQL = f"""
WITH e AS {_E}, r AS (SELECT processed_date, count(*) AS n FROM e GROUP BY ALL),
g AS (SELECT processed_date, genre, count(*) AS movies
      FROM (SELECT processed_date, unnest(list_distinct(genres)) AS genre FROM e) GROUP BY ALL)
SELECT processed_date, genre, movies, movies / n AS share FROM g JOIN r USING (processed_date)
"""

VOTE_PERCENTILES_BY_SOURCE_SQL = f"""
WITH e AS (SELECT processed_date, source, vote_count,
                  row_number() OVER (PARTITION BY processed_date, source ORDER BY vote_count) AS pos,
                  count(*) OVER (PARTITION BY processed_date, source) AS n FROM {_E})
SELECT processed_date, source,
       max(CASE WHEN pos = (n * 50 + 99) // 100 THEN vote_count END) AS p50,
       max(CASE WHEN pos = (n * 90 + 99) // 100 THEN vote_count END) AS p90,
       max(CASE WHEN pos = (n * 99 + 99) // 100 THEN vote_count END) AS p99
FROM e GROUP BY ALL
"""

TOP_PER_LANGUAGE_SQL = f"""
SELECT * FROM (SELECT processed_date, language, source, movie_id, title, rating,
  CAST(dense_rank() OVER (PARTITION BY processed_date, language ORDER BY rating DESC) AS INTEGER) AS rank_language
  FROM {_E} WHERE rating IS NOT NULL) WHERE rank_language <= 2
"""

TOP_PER_YEAR_SQL = f"""
SELECT * FROM (SELECT processed_date, release_year, source, movie_id, title, rating,
  CAST(dense_rank() OVER (PARTITION BY processed_date, release_year ORDER BY rating DESC) AS INTEGER) AS rank_release_year
  FROM {_E} WHERE rating IS NOT NULL) WHERE rank_release_year <= 2
"""

TOP_PER_GENRE_SQL = f"""
SELECT * FROM (SELECT processed_date, genre, source, movie_id, title, rating,
  CAST(dense_rank() OVER (PARTITION BY processed_date, genre ORDER BY rating DESC) AS INTEGER) AS dense_rank_genre
  FROM (SELECT *, unnest(genres) AS genre FROM {_E}) WHERE rating IS NOT NULL) WHERE dense_rank_genre <= 2
"""

TOP_N_RANK_METHODS_SQL = f"""
SELECT * FROM (SELECT processed_date, genre, source, movie_id, rating,
  CAST(row_number() OVER (w ORDER BY rating DESC, source, movie_id) AS INTEGER) AS row_number,
  CAST(rank() OVER (w ORDER BY rating DESC) AS INTEGER) AS rank, CAST(dense_rank() OVER (w ORDER BY rating DESC) AS INTEGER) AS dense_rank
  FROM (SELECT *, unnest(genres) AS genre FROM {_E}) WHERE rating IS NOT NULL
  WINDOW w AS (PARTITION BY processed_date, genre)) WHERE rank <= 2
"""

TOP_POPULAR_SQL = f"""
SELECT * FROM (SELECT processed_date,
  CAST(row_number() OVER (PARTITION BY processed_date
                           ORDER BY normalized_score DESC, source, movie_id, title NULLS LAST) AS INTEGER)
    AS position, source, movie_id, title, normalized_score
  FROM {_E} WHERE normalized_score IS NOT NULL) WHERE position <= 10
"""

POPULARITY_RANK_PER_YEAR_SQL = f"""
SELECT processed_date, release_year, source, movie_id, popularity,
  CAST(dense_rank() OVER (PARTITION BY processed_date, release_year ORDER BY popularity DESC) AS INTEGER) AS dense_rank
FROM {_E}
"""

RUNNING_AVG_RATING_SQL = f"""
WITH y AS (SELECT processed_date, release_year, sum(CAST(CAST(rating AS VARCHAR) AS DECIMAL(38,18))) AS s,
                  count(*) AS c FROM {_E} WHERE rating IS NOT NULL AND release_year IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(s) OVER w AS rs, sum(c) OVER w AS rc FROM y
      WINDOW w AS (PARTITION BY processed_date ORDER BY release_year))
SELECT processed_date, release_year, CAST(s AS DOUBLE) AS sum_rating, c AS sum_row_count,
       CAST(rs AS DOUBLE) AS running_rating, CAST(rc AS BIGINT) AS running_row_count,
       CAST(round(CAST(CAST(CAST(rs AS DOUBLE) / rc AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS running_avg
FROM r
"""

TITLE_LIFESPAN_SQL = f"""
SELECT movie_id, min(processed_date) AS first_seen, max(processed_date) AS last_seen,
       count(DISTINCT processed_date) AS days_present, max(normalized_score) AS best_score FROM {_E} GROUP BY ALL
"""

NEW_AND_DROPPED_TITLES_SQL = f"""
WITH p AS (SELECT DISTINCT processed_date, movie_id FROM {_E}),
d AS (SELECT processed_date, lag(processed_date) OVER (ORDER BY processed_date) AS prev
      FROM (SELECT DISTINCT processed_date FROM p))
SELECT d.processed_date, c.movie_id, 'new' AS status FROM d JOIN p c ON c.processed_date = d.processed_date
WHERE d.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p o WHERE o.processed_date = d.prev AND o.movie_id = c.movie_id)
UNION ALL
SELECT d.processed_date, o.movie_id, 'dropped' FROM d JOIN p o ON o.processed_date = d.prev
WHERE NOT EXISTS (SELECT 1 FROM p c WHERE c.processed_date = d.processed_date AND c.movie_id = o.movie_id)
"""

TITLE_RANK_MOVEMENT_SQL = f"""
WITH b AS (SELECT processed_date, movie_id, max(normalized_score) AS s FROM {_E}
           WHERE normalized_score IS NOT NULL GROUP BY ALL),
r AS (SELECT processed_date, movie_id,
             CAST(row_number() OVER (PARTITION BY processed_date ORDER BY s DESC, movie_id) AS INTEGER) AS rank FROM b)
SELECT r.processed_date, r.movie_id, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change
FROM r LEFT JOIN r p ON p.movie_id = r.movie_id AND p.processed_date = r.processed_date - INTERVAL 1 DAY
"""

SCORE_DRIFT_BY_SOURCE_SQL = f"""
WITH d AS (SELECT processed_date, source, count(*) AS rows, {exact_mean('normalized_score')} AS avg_score
           FROM {_E} GROUP BY ALL)
SELECT *, lag(avg_score) OVER w AS prev_avg_score, avg_score - lag(avg_score) OVER w AS delta
FROM d WINDOW w AS (PARTITION BY source ORDER BY processed_date)
"""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT processed_date, count(*) AS rows, count_if(processed_date IS NULL) AS null_processed_date,
       count_if(source IS NULL) AS null_source, count_if(movie_id IS NULL) AS null_movie_id,
       count_if(title IS NULL) AS null_title, count_if(release_date IS NULL) AS null_release_date,
       count_if(rating IS NULL) AS null_rating, count_if(vote_count IS NULL) AS null_vote_count,
       count_if(normalized_score IS NULL) AS null_normalized_score
FROM catalog_history GROUP BY ALL
"""

READ_CATALOG_HISTORY_SQL = f"""
SELECT processed_date, source, movie_id, title, media_type, is_adult, release_date, language,
       {_genres('genres')} AS genres, rating, vote_count, metascore, popularity, runtime, imdb_movie_id, normalized_score
FROM (SELECT DISTINCT * FROM catalog_history)
"""

TRANSFORM_CATALOG_EXTRACT_SQL = f"""
SELECT * REPLACE ('[' || array_to_string(genres, ', ') || ']' AS genres) FROM {_E}
"""

ARCHIVE_AND_PUBLISH_LATEST_SQL = f"""
SELECT * FROM ({TRANSFORM_CATALOG_EXTRACT_SQL})
WHERE processed_date = (SELECT max(processed_date) FROM catalog_history WHERE source IN ('IMDB', 'TMDB'))
"""

FASTEST_GROWING_TITLES_SQL = f"""
WITH v AS (SELECT processed_date, source, movie_id, CAST(max(vote_count) AS BIGINT) AS votes FROM {_E} GROUP BY ALL),
g AS (SELECT *, votes - lag(votes) OVER w AS gained, CAST(date_diff('day', lag(processed_date) OVER w, processed_date) AS INTEGER) AS days
      FROM v WINDOW w AS (PARTITION BY source, movie_id ORDER BY processed_date))
SELECT processed_date, source, CAST(row_number() OVER (PARTITION BY processed_date, source ORDER BY gained / days DESC, movie_id) AS INTEGER)
       AS position, movie_id, gained, days, gained / days AS votes_per_day
FROM g WHERE gained > 0 QUALIFY position <= 10
"""

ORACLES = {
    "fastest_growing_titles": FASTEST_GROWING_TITLES_SQL,
    "enrich_catalog": ENRICH_CATALOG_SQL,
    "read_catalog_history": READ_CATALOG_HISTORY_SQL,
    "transform_catalog_extract": TRANSFORM_CATALOG_EXTRACT_SQL,
    "archive_and_publish_latest": ARCHIVE_AND_PUBLISH_LATEST_SQL,
    "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
    "count_per_genre": COUNT_PER_GENRE_SQL,
    "avg_rating_per_decade": AVG_RATING_PER_DECADE_SQL,
    "max_vote_count": MAX_VOTE_COUNT_SQL,
    "avg_score_per_genre": AVG_SCORE_PER_GENRE_SQL,
    "rating_trend_by_year": RATING_TREND_BY_YEAR_SQL,
    "count_by_release_month": COUNT_BY_RELEASE_MONTH_SQL,
    "avg_normalized_score": AVG_NORMALIZED_SCORE_SQL,
    "blockbuster_count": BLOCKBUSTER_COUNT_SQL,
    "classic_vs_modern": CLASSIC_VS_MODERN_SQL,
    "count_by_language": COUNT_BY_LANGUAGE_SQL,
    "kpi_drilldown": KPI_DRILLDOWN_SQL,
    "vote_histogram": VOTE_HISTOGRAM_SQL,
    "avg_popularity_per_genre": AVG_POPULARITY_PER_GENRE_SQL,
    "avg_score_per_decade": AVG_SCORE_PER_DECADE_SQL,
    "genre_decade_pivot": GENRE_DECADE_PIVOT_SQL,
    "genre_share_by_day": GENRE_SHARE_BY_DAY_SQL,
    "vote_percentiles_by_source": VOTE_PERCENTILES_BY_SOURCE_SQL,
    "top_per_language": TOP_PER_LANGUAGE_SQL,
    "top_per_year": TOP_PER_YEAR_SQL,
    "top_per_genre": TOP_PER_GENRE_SQL,
    "top_n_rank_methods": TOP_N_RANK_METHODS_SQL,
    "top_popular": TOP_POPULAR_SQL,
    "popularity_rank_per_year": POPULARITY_RANK_PER_YEAR_SQL,
    "running_avg_rating": RUNNING_AVG_RATING_SQL,
    "title_lifespan": TITLE_LIFESPAN_SQL,
    "new_and_dropped_titles": NEW_AND_DROPPED_TITLES_SQL,
    "title_rank_movement": TITLE_RANK_MOVEMENT_SQL,
    "score_drift_by_source": SCORE_DRIFT_BY_SOURCE_SQL,
}

_DIMENSION_PICK = f"""
SELECT movie_id,
       arg_min({{'source': source, 'title': title, 'language': language, 'genres': genres, 'rating': rating,
                 'vote_count': vote_count, 'normalized_score': normalized_score}},
               (-epoch(processed_date), normalized_score IS NULL, -coalesce(normalized_score, 0), -vote_count,
                title IS NULL, coalesce(title, ''), rating IS NULL, -coalesce(rating, 0),
                language IS NULL, coalesce(language, ''))) AS b,
       min(processed_date) AS first_seen, max(processed_date) AS last_seen
FROM {_E} GROUP BY movie_id
"""

UPSERT_TITLE_DIMENSION_SQL = f"""
SELECT movie_id, b.source, b.title, b.language, b.genres, b.rating, b.vote_count, b.normalized_score,
       first_seen, last_seen FROM ({_DIMENSION_PICK})
"""

# Genre names printed as list text; a name with a single quote takes double quotes.
_LIST_TEXT = (
    "'[' || array_to_string(list_transform(r.genres, lambda g: CASE WHEN contains(g, chr(39)) "
    "AND NOT contains(g, chr(34)) THEN chr(34) || g || chr(34) ELSE chr(39) || g || chr(39) END), ', ') || ']'"
)

TITLE_ATTRIBUTE_HISTORY_SQL = f"""
WITH d AS (SELECT movie_id, processed_date,
             arg_min({{'title': title, 'language': language, 'release_date': release_date, 'genres': genres}},
                     (normalized_score IS NULL, -coalesce(normalized_score, 0), title IS NULL, coalesce(title, ''),
                      -vote_count, -len(genres), language IS NULL, coalesce(language, ''),
                      release_date IS NULL, coalesce(release_date, DATE '1970-01-01'))) AS r
      FROM {_E} GROUP BY movie_id, processed_date),
f AS (SELECT movie_id, processed_date, r.title, r.language, r.release_date, {_LIST_TEXT} AS genres FROM d),
c AS (SELECT *, lag(processed_date) OVER w IS NULL
                OR title IS DISTINCT FROM lag(title) OVER w OR language IS DISTINCT FROM lag(language) OVER w
                OR release_date IS DISTINCT FROM lag(release_date) OVER w OR genres IS DISTINCT FROM lag(genres) OVER w
                AS start
      FROM f WINDOW w AS (PARTITION BY movie_id ORDER BY processed_date)),
v AS (SELECT movie_id, processed_date AS valid_from, title, language, release_date, genres FROM c WHERE start)
SELECT movie_id, valid_from, CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       title, language, release_date, genres, lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY movie_id ORDER BY valid_from)
"""

ORACLES.update(
    {
        "upsert_title_dimension": UPSERT_TITLE_DIMENSION_SQL,
        "title_attribute_history": TITLE_ATTRIBUTE_HISTORY_SQL,
    }
)

# ----------------------------------------------------------- pipeline jobs


_PASSING = f"""
WITH m AS ({MERGE_DAILY_FEEDS_SQL}),
ok AS (SELECT processed_date FROM m GROUP BY processed_date HAVING count(*) > 10)
SELECT * FROM m WHERE processed_date IN (SELECT processed_date FROM ok)
"""

DAILY_CATALOG_SQL = f"""
SELECT processed_date, source, movie_id, title, media_type, is_adult, release_date, language, genres, rating,
       vote_count, coalesce(metascore, 0) AS metascore, coalesce(popularity, 0.0) AS popularity,
       coalesce(runtime, 0) AS runtime, imdb_movie_id, normalized_score,
       CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade,
       year(release_date) < 2000 AS is_classic, CAST(len(genres) AS INTEGER) AS genres_count,
       vote_count >= CASE source WHEN 'IMDB' THEN 10000 WHEN 'TMDB' THEN 5000 END AS is_blockbuster
FROM ({_PASSING})
"""

BACKFILL_CATALOG_RANGE_SQL = f"""
SELECT * FROM ({DAILY_CATALOG_SQL}) WHERE processed_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""

LOAD_CATALOG_HISTORY_SQL = f"""
WITH p AS ({_PASSING})
SELECT * FROM p
UNION ALL
SELECT * FROM ({READ_CATALOG_HISTORY_SQL}) WHERE processed_date NOT IN (SELECT DISTINCT processed_date FROM p)
"""

LOAD_HISTORY_JDBC_SQL = f"""
SELECT * REPLACE ({_LIST_TEXT.replace('r.genres', 'genres')} AS genres) FROM ({_PASSING})
"""

ORACLES.update(
    {
        "daily_catalog": DAILY_CATALOG_SQL,
        "backfill_catalog_range": BACKFILL_CATALOG_RANGE_SQL,
        "load_catalog_history": LOAD_CATALOG_HISTORY_SQL,
        "load_history_jdbc": LOAD_HISTORY_JDBC_SQL,
    }
)

SIMILAR_TITLES_BY_GENRE_SQL = f"""
WITH e AS {_E},
d AS (SELECT * FROM e WHERE processed_date = (SELECT max(processed_date) FROM e) AND len(genres) > 0),
m AS (SELECT movie_id,
             arg_max({{'g': list_sort(list_distinct(genres)), 's': normalized_score}},
                     (normalized_score IS NOT NULL, coalesce(normalized_score, 0), vote_count, len(genres), genres)) AS b
      FROM d GROUP BY movie_id),
p AS (SELECT a.movie_id, o.movie_id AS similar_movie_id, o.b.s AS other_score,
             len(list_intersect(a.b.g, o.b.g)) / len(list_distinct(list_concat(a.b.g, o.b.g))) AS similarity
      FROM m a JOIN m o ON a.movie_id <> o.movie_id)
SELECT movie_id, CAST(position AS INTEGER) AS position, similar_movie_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY similarity DESC, other_score DESC NULLS LAST, similar_movie_id) AS position
  FROM p WHERE similarity > 0)
WHERE position <= 5
"""

ORACLES["similar_titles_by_genre"] = SIMILAR_TITLES_BY_GENRE_SQL
