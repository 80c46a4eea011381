"""Helpers that several text operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.arrays import word_counts


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so other columns can neither clash nor be shuffled."""
    return docs.select("doc_id", whole_text().alias("text"))


def merged(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus, without gathering either of them in the driver.

    A table of ids takes many times its file size once it is built up for a
    broadcast, so file sizes don't tell whether the driver has room for it.
    """
    return left.join(right.hint("merge"), on, how)


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the ASCII control spaces."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(word_counts(texts))

    return count(text)
