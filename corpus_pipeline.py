"""Clean a corpus in five stages, from raw documents to a training mix.

Every stage takes the documents that its predecessor kept, is written as a
Parquet table in the session's shared folder, and is read again by the next one.

Null texts count as empty, and null sources are one source. Rows with the same or
no id are documents of their own; of equal rows one stays. Other columns stay as
they are, whatever their names. Empty tables give empty tables.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import read_table
from gridcast.llm.decontamination import benchmark_hits
from gridcast.llm.exact_dedup import exact_duplicates
from gridcast.llm.mixing import mix_sources
from gridcast.llm.near_dedup import near_duplicates
from gridcast.llm.quality import fit_neighbours, quality_score
from gridcast.sources.sinks import cut_lineage


#: Bits of a row's number that tell apart rows with the same id and text.
PLACE = (1 << 24) - 1


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled ones most like them call good (score of 0.5 or more)."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.filter(quality_score(docs, fit_neighbours(docs, labels))(F.col("text")) >= 0.5)


def _with_number(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number for each row, since ids may repeat or be missing, and the number's column.

    Its high bits are a hash of id and text, so a stage that keeps the smallest or
    largest number keeps the same document in every run. Only rows that are equal
    in both are told apart by their place in the table's files, which lets every
    read of the table give the same numbers.
    """
    name = next(n for k in count() if (n := f"row_{k}") not in map(str.lower, docs.columns))
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").bitwiseAND(F.lit(PLACE))
    return docs.select("*", F.xxhash64("doc_id", "text").bitwiseAND(F.lit(~PLACE)).bitwiseOR(place).alias(name)), name


def _kept(rows: DataFrame, number: str, decisions: DataFrame) -> DataFrame:
    """The rows whose decision is to keep them."""
    return rows.join(decisions.filter("kept").select(F.col("doc_id").alias(number)), number, "left_semi").drop(number)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows, number = _with_number(docs)
    return _kept(rows, number, exact_duplicates(rows.select(F.col(number).alias("doc_id"), "text")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its 5-word shingles."""
    rows, number = _with_number(docs)
    return _kept(rows, number, near_duplicates(rows.select(F.col(number).alias("doc_id"), "text")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows, number = _with_number(docs)
    hits = benchmark_hits(rows.select(F.col(number).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(hits.select(F.col("doc_id").alias(number)), number, "left_anti").drop(number)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the training mix, once for each time they are taken, with their source's sizes.

    The columns ``size``, ``source_size``, ``target`` and ``copy`` are added, or replaced.
    """
    rows, number = _with_number(docs)
    named = rows.select(F.col(number).alias("doc_id"), "text", "source", F.col("doc_id").alias("own_id"))
    taken = mix_sources(named, draw="own_id").filter("copies > 0").select(
        F.col("doc_id").alias(number), F.col("copies").alias(f"{number}_copies"), "size", "source_size", "target")
    return (
        rows.drop("size", "source_size", "target", "copy").join(taken, number)
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), f"{number}_copies"))).drop(number, f"{number}_copies")
    )


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
