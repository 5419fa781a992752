import pytest

from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def odd_documents(spark: SparkSession):
    """Nulls in every column, empty and long texts, repeated rows, clashing names (all made up)."""
    prose = " ".join(f"word{i % 97} and others{i % 13}" for i in range(400)) + "."
    rows = [
        (1, prose, "en", "a", 5), (1, prose, "en", "a", 5), (2, None, "en", None, None), (3, "", None, "b", 0),
        (None, prose, None, None, 1), (4, "one", "de", "b", 3), (5, "x" * 200_000, "en", "a", 200_000), (None, None, None, None, None),
        (6, " \n\t ", "fr", "b", 4),
    ]
    extra = ", kept int, size string, shard string, score string, fingerprint int, _q int, spans int"
    return spark.createDataFrame([(*r, 1, "s", "t", "u", 2, 3, 4) for r in rows], DOCUMENTS + extra)


@pytest.fixture
def no_documents(spark: SparkSession):
    return spark.createDataFrame([], DOCUMENTS)
