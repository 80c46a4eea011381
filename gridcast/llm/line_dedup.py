"""Delete runs of lines that stand earlier in the corpus, by a distributed suffix array over line ids.

Every line has an id, so a document is a sequence of ids. Prefix doubling ranks
the suffixes by their first 1, 2, 4, ... lines: a rank is the place of the pair
(rank of the first half, rank of the second half) among all such pairs in sort
order. Suffixes with equal ranks form a longest-common-prefix interval.
Those that no other suffix agrees with drop out after each step, so the tables
shrink, and doubling stops at the depth that the shortest wanted runs need.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import whole_text
from gridcast.sources.sinks import cut_lineage

#: A document: its id, and its text's hash, which parts rows that share an id.
DOC = ["id", "copy"]


def _ranks(rows: DataFrame, pair: Sequence[str]) -> DataFrame:
    """Places in sort order of all pairs that occur more than once: the pair and ``rank``."""
    common = cut_lineage(rows.groupBy(*pair).count().filter("count > 1").drop("count"))
    return cut_lineage(common.repartitionByRange(*pair).sortWithinPartitions(*pair).withColumn(
        "rank", F.monotonically_increasing_id()))


def _doubled(suffixes: DataFrame, size: int) -> DataFrame:
    """Ranks by the first ``2 * size`` lines from ranks by the first ``size``."""
    ahead = Window.partitionBy(*DOC).orderBy("line").rangeBetween(size, size)
    pairs = cut_lineage(suffixes.select(*DOC, "line", F.col("rank").alias("a"), F.max("rank").over(ahead).alias("b")).filter(
        "b is not null"))
    return cut_lineage(pairs.join(_ranks(pairs, ["a", "b"]), ["a", "b"]).select(*DOC, "line", "rank"))


def _shortest_runs(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Runs of repeated lines that have ``min_chars`` characters, but not without their first or last line.

    Together they cover every longer run. Which runs these are depends on their
    own lines only, so a copy of one is one of them too.
    """
    stretch = F.col("line") - F.dense_rank().over(Window.partitionBy(*DOC).orderBy("line"))
    lines = suffixes.select(*DOC, "line", "chars", stretch.alias("stretch")).distinct()
    within = Window.partitionBy(*DOC, "stretch")
    lines = lines.withColumn("end", F.sum("chars").over(within.orderBy("line"))).withColumn("start", F.col("end") - F.col("chars"))
    after = within.orderBy("start").rangeBetween(0, min_chars - 1)
    before = within.orderBy("end").rangeBetween(-(min_chars - 1), 0)
    forward = F.struct(F.col("line").alias("first"), F.max("line").over(after).alias("last"),
                       (F.max("end").over(after) - F.col("start")).alias("chars"))
    backward = F.struct(F.min("line").over(before).alias("first"), F.col("line").alias("last"),
                        (F.col("end") - F.min("start").over(before)).alias("chars"))
    found = lines.select(*DOC, forward.alias("f"), backward.alias("b")).select(*DOC, F.explode(F.array("f", "b")).alias("run"))
    return found.select(*DOC, "run.*").filter(F.col("chars") >= min_chars).drop("chars").distinct()


def _later_copies(runs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Runs that an earlier document, or an earlier place in the same one, has as well."""
    lines = F.col("last") - F.col("first") + 1
    runs = cut_lineage(runs.withColumn("level", F.floor(F.log2(lines) + 1e-9).cast("int")))
    deepest = runs.agg(F.max("level")).first()[0]
    found = None
    for level in range(-1 if deepest is None else deepest + 1):
        if level:
            suffixes = _doubled(suffixes, 1 << level - 1)
        # Two runs of 2 ** level lines that may overlap cover the whole run.
        at = lambda name, line: suffixes.select(*DOC, F.col("line").alias(line), F.col("rank").alias(name)).distinct()
        here = runs.filter(F.col("level") == level).withColumn("half", F.col("last") - (1 << level) + 1)
        named = here.join(at("a", "first"), [*DOC, "first"]).join(at("b", "half"), [*DOC, "half"]).select(
            *DOC, "first", "last", "level", "a", "b")
        found = named if found is None else found.unionByName(named)
    if found is None:
        return runs.select(*DOC, "first", "last")
    same = ["lines", "level", "a", "b"]
    found = cut_lineage(found.withColumn("lines", lines).withColumn("place", F.struct(*DOC, "first")))
    earliest = found.groupBy(*same).agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return found.join(earliest, same).filter("place > earliest").select(*DOC, "first", "last")


def _maximal(runs: DataFrame) -> DataFrame:
    """Runs that touch or overlap as one, and all runs of a document in one row."""
    order = Window.partitionBy(*DOC).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = runs.withColumn("new", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
    merged = begins.withColumn("run", F.sum("new").over(order)).groupBy(*DOC, "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the lines of their runs."""
    out = []
    for text, gone in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
        if gone:
            lines, after = text.split("\n"), 0
            kept = []
            for run in gone:
                kept += lines[after:run["first"]]
                after = run["last"] + 1
            text = "\n".join(kept + lines[after:])
        out.append(text)
    return pa.array(out, pa.string())


def remove_repeated_lines(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """Delete later copies of repeated runs of whole lines.

    A run is one line or several neighbouring ones with at least ``min_chars``
    characters together, so a short line goes only along with its neighbours. A
    line is deleted if such a run over it also stands in a document with a
    smaller id, or further up in the same document. Runs are judged on the input.

    Returns ``doc_id, n_lines, n_removed, runs, text`` for every row: ``runs``
    lists the first and last line (from 0) of each maximal deleted run. Lines
    end at ``\\n`` only. Null texts count as empty, which is one empty line.
    Rows without an id come after all others. Rows that share an id stand in the
    order of their texts' hashes; fully equal rows are one document and are both
    returned. No rows give no rows. Other columns are ignored.
    """
    named = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("copy"))
    value = F.col("value")
    lines = cut_lineage(named.select(*DOC, F.posexplode(F.split("text", "\n")).alias("line", "value")).select(
        *DOC, "line", F.char_length(value).cast("long").alias("chars"), F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b")))
    suffixes = cut_lineage(lines.join(_ranks(lines, ["a", "b"]), ["a", "b"]).select(*DOC, "line", "chars", "rank"))
    later = _later_copies(_shortest_runs(suffixes, min_chars), suffixes.drop("chars"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    runs = F.coalesce("runs", none)
    return named.join(cut_lineage(_maximal(later)), DOC, "left").select(
        "doc_id", (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
        F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1).alias("n_removed"),
        runs.alias("runs"), F.arrow_udf(_without, "string")("text", "runs").alias("text"))
