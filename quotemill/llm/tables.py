"""Shared helpers for the corpus tables, each stored as ``<data_dir>/<name>.parquet``.

Operators read only the columns they reference, so other columns may have any name. Null text is
treated as an empty string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.lookup import Lookup


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitise_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, aliased as ``text``."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the ``text`` column cleaned by ``sanitise_text``."""
    return docs_df.select(F.col("doc_id").cast("long"), sanitise_text())


def exclude_docs(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``excluded_df`` on ``doc_id``. Rows with a null id are kept."""
    excluded_ids = Lookup.of(excluded_df.select("doc_id").distinct(), ["doc_id"])
    keyed_df = docs_df.select("doc_id", F.struct("*").alias("row"))
    return excluded_ids.attach_to(keyed_df, "left_anti").select("row.*")
