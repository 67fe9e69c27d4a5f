"""Readers for the landed tables.

Every reader takes the folder holding the tables and returns a lazy
DataFrame; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "tmdb_titles",
    "imdb_titles",
    "id_links",
    "feed_responses",
    "feed_lines",
    "genre_codes",
    "catalog_history",
)


def table_path(root: str, name: str) -> str:
    """Location of a table under ``root`` (a ``<name>.parquet`` file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def tmdb_titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tmdb_titles")


def imdb_titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "imdb_titles")


def id_links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "id_links")


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def genre_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "genre_codes")


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_history")
