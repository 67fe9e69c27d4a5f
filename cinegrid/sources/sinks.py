"""Stage sinks.

Stage outputs are partitioned by ``processed_date`` and written with dynamic
partition overwrite, so rewriting a day replaces exactly that day's folder.
Before a partitioned write the rows are rebalanced on the partition column:
AQE then packs small days into few files and splits a heavy day over several
tasks, instead of one file per task and day or one task per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinegrid.functions.genres import parse_genre_text


def genres_to_list_text(col: Column | str) -> Column:
    """Print a genre array as list text, e.g. ``['Action', "Children's"]``.

    Names holding a single quote (and no double quote) take double quotes, as
    Python prints them; the text parses back with ``parse_genre_text``.
    """
    c = F.col(col) if isinstance(col, str) else col
    quoted = F.transform(
        c,
        lambda x: F.when(x.contains("'") & ~x.contains('"'), F.concat(F.lit('"'), x, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), x, F.lit("'"))
        ),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def write_parquet_by_day(df: DataFrame, path: str, partition_by: str = "processed_date") -> None:
    """Write ``df`` as Parquet partitioned by day, replacing only the days present."""
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def read_parquet_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned Parquet stage back with its declared schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_csv_by_day(df: DataFrame, path: str, partition_by: str = "processed_date") -> None:
    """Write a stage as headed CSV per day; genre arrays become list text.

    Quotes inside values are doubled (``escape='"'``), nulls are empty fields.
    """
    out = df
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            out = out.withColumn(field.name, genres_to_list_text(field.name))
    (
        out.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy(partition_by)
        .csv(path)
    )


def read_csv_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV stage back; list-text columns become arrays again."""
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    df = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = [
        parse_genre_text(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)
