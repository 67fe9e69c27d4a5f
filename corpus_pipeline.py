"""From raw documents to training tokens in five stages.

Every stage takes the documents that the one before it kept and returns a
DataFrame; ``run`` writes each result as Parquet in the cluster's shared folder
and hands it on, so a stopped executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinegrid.llm import mixing, pieces, quality, secrets, simhash
from cinegrid.llm.common import documents
from cinegrid.session import stored
from cinegrid.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the ``labels`` table under ``root``."""
    return quality.drop_low_quality(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secret values in the texts by a mark; all documents stay."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mix(docs, copy="copy")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts as piece ids, each copy of a document in its own way: doc_id and token_ids."""
    return pieces.encode(docs, pieces.model_path(), copy="copy")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
