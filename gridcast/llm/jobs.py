"""Named queries over a folder of corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import read_table
from gridcast.llm.decontamination import benchmark_hits
from gridcast.llm.exact_dedup import exact_duplicates
from gridcast.llm.filter_audit import filter_interactions, text_filters
from gridcast.llm.line_dedup import remove_repeated_lines
from gridcast.llm.main_text import extract_main_text, fit_scores
from gridcast.llm.mixing import mix_sources
from gridcast.llm.near_dedup import near_duplicates
from gridcast.llm.passage_dedup import remove_repeated_passages
from gridcast.llm.quality import fit_neighbours, quality_score
from gridcast.llm.substring_dedup import remove_repeated_strings
from gridcast.llm.token_alignment import align_tokens
from gridcast.llm.token_counts import count_tokens


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with identical texts; the largest id of each group stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document gives to a mix with sources weighted 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document for the 50k byte-level BPE vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier documents."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    cut = remove_repeated_strings(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 85 per cent."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labelled ids is held out to measure it."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality_score(docs, fit_neighbours(docs, known))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, its blocks parted by empty lines."""
    pages = read_table(spark, folder, "pages")
    text = extract_main_text(fit_scores(pages))(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without later copies of repeated lines, however short."""
    return remove_repeated_lines(read_table(spark, folder, "documents"), min_chars=1)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Links between the tokens of a byte-level and a sentencepiece vocabulary in every document."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, folder, "documents"), *paths)


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, by source."""
    docs, failing = text_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_interactions(docs, failing)
