"""Report jobs over the stored history, quality jobs over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinegrid.operators import approx, graph, quality, rankings, reports
from cinegrid.operators.enrich import enriched_catalog
from cinegrid.plans.feeds import FeedInputs, clean_imdb_frame, clean_tmdb_frame
from cinegrid.sources import tables


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The analysed catalog: distinct stored history rows of IMDB and TMDB, enriched."""
    return enriched_catalog(tables.catalog_history(spark, root))


def _on_catalog(op):
    """Wrap a catalog operator as a job over the stored history of ``root``."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return op(catalog(spark, root))

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


count_per_genre = _on_catalog(reports.count_per_genre)
avg_rating_per_decade = _on_catalog(reports.avg_rating_per_decade)
max_vote_count = _on_catalog(reports.max_vote_count)
avg_score_per_genre = _on_catalog(reports.avg_score_per_genre)
rating_trend_by_year = _on_catalog(reports.rating_trend_by_year)
count_by_release_month = _on_catalog(reports.count_by_release_month)
avg_normalized_score = _on_catalog(reports.avg_normalized_score)
blockbuster_count = _on_catalog(reports.blockbuster_count)
classic_vs_modern = _on_catalog(reports.classic_vs_modern)
count_by_language = _on_catalog(reports.count_by_language)
kpi_drilldown = _on_catalog(reports.kpi_drilldown)
vote_histogram = _on_catalog(reports.vote_histogram)
avg_popularity_per_genre = _on_catalog(reports.avg_popularity_per_genre)
avg_score_per_decade = _on_catalog(reports.avg_score_per_decade)
genre_decade_pivot = _on_catalog(reports.genre_decade_pivot)
genre_share_by_day = _on_catalog(reports.genre_share_by_day)

top_per_language = _on_catalog(rankings.top_per_language)
top_per_year = _on_catalog(rankings.top_per_year)
top_per_genre = _on_catalog(rankings.top_per_genre)
running_avg_rating = _on_catalog(rankings.running_avg_rating)
popularity_rank_per_year = _on_catalog(rankings.popularity_rank_per_year)
top_n_rank_methods = _on_catalog(rankings.top_n_rank_methods)
top_popular = _on_catalog(rankings.top_popular)
fastest_growing_titles = _on_catalog(rankings.fastest_growing_titles)
title_rank_movement = _on_catalog(rankings.title_rank_movement)
similar_titles_by_genre = _on_catalog(rankings.similar_titles_by_genre)
new_and_dropped_titles = _on_catalog(rankings.new_and_dropped_titles)


def vote_percentiles_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of vote counts per day and source."""
    return reports.vote_percentiles_by_source(catalog(spark, root))


# ------------------------------------------------------------------ quality


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: landed rows, distinct records, kept, dropped and distinct movies."""
    return quality.feed_quality_report(tables.imdb_titles(spark, root), tables.tmdb_titles(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: records landed after their day and the longest delay."""
    return quality.late_arrival_report(tables.imdb_titles(spark, root), tables.tmdb_titles(spark, root))


def hot_title_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies with most distinct records per feed and their share, to expose skew."""
    return quality.hot_title_report(tables.imdb_titles(spark, root), tables.tmdb_titles(spark, root))


def feed_overlap_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: movies only IMDb lists, only TMDB lists, or both, matched on the IMDb id."""
    inp = FeedInputs.load(spark, root)
    return quality.feed_overlap_by_day(clean_imdb_frame(inp), clean_tmdb_frame(inp))


def resolve_title_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected TMDB and IMDb ids (through successful lookups) grouped into clusters."""
    return graph.resolve_title_clusters(tables.id_links(spark, root))


# ------------------------------------------------------------------- approx


def approx_distinct_titles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct movies per feed and day (within a few percent)."""
    return approx.approx_distinct_titles_per_day(tables.imdb_titles(spark, root), tables.tmdb_titles(spark, root))


def approx_vote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch median, 90th and 99th percentile of vote counts per feed and day."""
    return approx.approx_vote_quantiles(tables.imdb_titles(spark, root), tables.tmdb_titles(spark, root))


def approx_top_trending(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent TMDB movies per day, counted exactly over distinct records."""
    return approx.top_trending(tables.tmdb_titles(spark, root))


def sample_titles_by_language(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of TMDB records, stratified by original language."""
    return approx.sample_by_stratum(tables.tmdb_titles(spark, root), seed=seed)



def genre_code_drift(spark: SparkSession, root: str) -> DataFrame:
    """Unknown TMDB genre codes per day with the records listing them."""
    return quality.genre_code_drift(tables.tmdb_titles(spark, root), tables.genre_codes(spark, root))


def lookup_coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's clean TMDB records that resolved to an IMDb id."""
    return quality.lookup_coverage_by_day(clean_tmdb_frame(FeedInputs.load(spark, root)))
