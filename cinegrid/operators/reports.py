"""Aggregate reports over the enriched catalog, per day.

Every report groups by ``processed_date`` first, so a many-day catalog gives
each day's report side by side.  Means are exact (decimal sums) and, where a
report shows two places, rounded half away from zero.  Genre reports count a
row once per genre it lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.numbers import exact_mean, round_half_up_2

DAY = "processed_date"
# Decades that get their own column in the genre-by-decade matrix.
PIVOT_DECADES = tuple(range(1920, 2021, 10))
HISTOGRAM_BINS = 10


def _by_genre(enriched: DataFrame, *cols: str) -> DataFrame:
    """One row per listed genre (repeats kept; rows without genres vanish)."""
    return enriched.select(DAY, F.explode("genres").alias("genre"), *cols)


def count_per_genre(enriched: DataFrame) -> DataFrame:
    """Movies per genre and day (a row counts once per genre it lists), most frequent first."""
    return (
        _by_genre(enriched)
        .groupBy(DAY, "genre")
        .agg(F.count(F.lit(1)).alias("genre_cnt"))
        .orderBy(DAY, F.desc("genre_cnt"), "genre")
    )


def avg_rating_per_decade(enriched: DataFrame) -> DataFrame:
    """Mean rating per release decade and day, two places, highest first."""
    return (
        enriched.groupBy(DAY, "decade")
        .agg(round_half_up_2(exact_mean("rating")).alias("avg_rating"))
        .orderBy(DAY, F.desc_nulls_last("avg_rating"), F.asc_nulls_first("decade"))
    )


def max_vote_count(enriched: DataFrame) -> DataFrame:
    """The largest vote count of each day's catalog."""
    return enriched.groupBy(DAY).agg(F.max("vote_count").alias("max_cnt"))


def avg_score_per_genre(enriched: DataFrame) -> DataFrame:
    """Mean normalized score per genre and day, two places, highest first."""
    return (
        _by_genre(enriched, "normalized_score")
        .groupBy(DAY, "genre")
        .agg(round_half_up_2(exact_mean("normalized_score")).alias("avg_normalized_score"))
        .orderBy(DAY, F.desc_nulls_last("avg_normalized_score"), "genre")
    )


def rating_trend_by_year(enriched: DataFrame) -> DataFrame:
    """Movies and mean rating per release year and day, for the rating trend."""
    return (
        enriched.groupBy(DAY, "release_year")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            round_half_up_2(exact_mean("rating")).alias("avg_rating"),
        )
        .orderBy(DAY, F.asc_nulls_first("release_year"))
    )


def count_by_release_month(enriched: DataFrame) -> DataFrame:
    """Movies per calendar month of release (1-12) and day; undated movies are left out."""
    return (
        enriched.filter(F.col("release_date").isNotNull())
        .groupBy(DAY, F.month("release_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def avg_normalized_score(enriched: DataFrame) -> DataFrame:
    """Rows and exact mean normalized score of each day's catalog."""
    return enriched.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        exact_mean("normalized_score").alias("avg_normalized_score"),
    )


def blockbuster_count(enriched: DataFrame) -> DataFrame:
    """Rows and blockbusters per day and source."""
    return enriched.groupBy(DAY, "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_blockbuster")).alias("blockbusters"),
    )


def classic_vs_modern(enriched: DataFrame) -> DataFrame:
    """Movies released before 2000 (classic), later, or undated, per day."""
    return enriched.groupBy(DAY, "is_classic").agg(F.count(F.lit(1)).alias("movies"))


def count_by_language(enriched: DataFrame) -> DataFrame:
    """Movies per language and day; languages compare exactly."""
    return enriched.groupBy(DAY, "language").agg(F.count(F.lit(1)).alias("movies"))


def kpi_drilldown(enriched: DataFrame) -> DataFrame:
    """KPIs at four levels per day: (source, decade, year)=0, (source, decade)=1,
    (source)=3 and the day total=7, from one rollup.
    """
    rolled = enriched.rollup(DAY, "source", "decade", "release_year").agg(
        F.grouping(DAY).alias("_all_days"),
        (F.grouping("source") * 4 + F.grouping("decade") * 2 + F.grouping("release_year")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("movies"),
        round_half_up_2(exact_mean("rating")).alias("avg_rating"),
        round_half_up_2(exact_mean("normalized_score")).alias("avg_normalized_score"),
        F.count_if(F.col("is_blockbuster")).alias("blockbusters"),
    )
    return rolled.filter(F.col("_all_days") == 0).select(
        DAY, "source", "decade", "release_year", "level", "movies", "avg_rating", "avg_normalized_score", "blockbusters"
    )


def vote_histogram(enriched: DataFrame) -> DataFrame:
    """Ten equal-width bins from 0 to the day's largest count; negatives in bin 0.

    The per-day maximum is one row per day and is broadcast to the rows.
    """
    top = enriched.groupBy(DAY).agg(F.max("vote_count").cast("bigint").alias("_m"))
    v = F.col("vote_count").cast("bigint")
    # Integer division: exact for any count, no double rounding at bin edges.
    bin_ = F.when(v >= 0, F.expr(f"(cast(vote_count as bigint) * {HISTOGRAM_BINS}) div (_m + 1)") + 1).otherwise(0)
    return (
        enriched.select(DAY, "vote_count")
        .join(F.broadcast(top), DAY)
        .groupBy(DAY, bin_.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def avg_popularity_per_genre(enriched: DataFrame) -> DataFrame:
    """Mean popularity per genre and day over movies with a popularity (IMDb rows have none)."""
    return (
        _by_genre(enriched, "popularity")
        .filter(F.col("popularity") != 0)
        .groupBy(DAY, "genre")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            round_half_up_2(exact_mean("popularity")).alias("avg_popularity"),
        )
    )


def avg_score_per_decade(enriched: DataFrame) -> DataFrame:
    """Mean normalized score per release decade and day, two places."""
    return enriched.groupBy(DAY, "decade").agg(
        round_half_up_2(exact_mean("normalized_score")).alias("avg_normalized_score")
    )


def genre_decade_pivot(enriched: DataFrame) -> DataFrame:
    """Genre-by-decade counts as one conditional aggregate per decade column."""
    decade = F.col("decade")
    return _by_genre(enriched, "decade").groupBy(DAY, "genre").agg(
        *[F.count(F.when(decade == d, 1)).alias(f"d{d}") for d in PIVOT_DECADES]
    )


def genre_share_by_day(enriched: DataFrame) -> DataFrame:
    """Share of the day's rows listing each genre (a repeated genre counts once)."""
    rows = enriched.groupBy(DAY).agg(F.count(F.lit(1)).alias("_rows"))
    per_genre = (
        enriched.select(DAY, F.explode(F.array_distinct("genres")).alias("genre"))
        .groupBy(DAY, "genre")
        .agg(F.count(F.lit(1)).alias("movies"))
    )
    return per_genre.join(F.broadcast(rows), DAY).select(
        DAY, "genre", "movies", (F.col("movies") / F.col("_rows")).alias("share")
    )


def vote_percentiles_by_source(enriched: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of vote counts per day and source.

    pXX is the value at 1-based position ceil(XX * n / 100) (integer
    arithmetic).  Rows are first reduced to one row per distinct vote count
    with its multiplicity (a count repeated by a third of the rows is one row);
    the running count over those values is a distributed running sum, so no
    day is sorted in one task.
    """
    from cinegrid.operators.rankings import running_total

    values = enriched.groupBy(DAY, "source", "vote_count").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_total(values, [DAY, "source"], [F.asc("vote_count")], F.col("_c"), "_cum")
    sizes = enriched.groupBy(DAY, "source").agg(F.count(F.lit(1)).alias("_n"))
    joined = cum.join(F.broadcast(sizes), [DAY, "source"])
    aggs = []
    for p in percents:
        position = F.expr(f"(_n * {p} + 99) div 100")
        aggs.append(F.min(F.when(F.col("_cum") >= position, F.col("vote_count"))).alias(f"p{p}"))
    return joined.groupBy(DAY, "source").agg(*aggs)
