import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """A function that makes a documents table of (doc_id, text[, source]) rows, with a column of a clashing name."""

    def make(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS).withColumn("fingerprint", F.lit("own")).withColumn("times", F.lit(3))

    return make
