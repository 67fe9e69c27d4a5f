"""cinegrid: a Spark-native engine for a daily movie-catalog job.

Two popularity feeds (an IMDb-style most-popular list and a TMDB-style trending
list) are landed as API responses, conformed to one schema, filtered for
completeness, scored per day, merged into one catalog row per movie and day,
gated, loaded into a date-partitioned history and turned into rankings,
trends and dashboard tables.  Every step is a DataFrame transformation, so a
multi-day input is one distributed plan and a one-day input gives the
single-day answer.
"""

__version__ = "0.1.0"
