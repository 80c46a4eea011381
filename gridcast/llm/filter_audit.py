"""What every filter of a chain removes, in each order of the filters, from tables of failing ids."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import whole_text
from gridcast.sources.sinks import cut_lineage, new_job_dir

#: Parts into which the copies of a text are dealt, as one text may fill a third of the table.
SALTS = 16


def store_failing(failing: Mapping[str, DataFrame]) -> DataFrame:
    """One stored table of failing ids for each filter, read back together as ``filter, id``."""
    tables = [ids.select(F.lit(name).alias("filter"), "id") for name, ids in failing.items()]
    path = new_job_dir(tables[0].sparkSession, "failing_ids")
    for table in tables[1:]:
        tables[0] = tables[0].unionByName(table)
    tables[0].write.partitionBy("filter").parquet(path)
    return tables[0].sparkSession.read.schema("id long, filter string").parquet(path)


def removals(docs: DataFrame, fails: DataFrame, names: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """What each filter removes after every set of other filters: ``part, bit, before, removed``, lost labels.

    A filter is a bit and a set of filters the sum of its bits. An id that fails
    a filter is removed by it unless it is in the table of a filter that ran
    before. What ran before matters, but not in which order, so the sets of
    filters stand for all prefixes of all orders. Sets are unrolled where the ids
    already lie, so they aren't shuffled.
    """
    bit = F.element_at(F.create_map(*(F.lit(x) for k, name in enumerate(names) for x in (name, 1 << k))), F.col("filter"))
    fails = fails.select("id", bit.alias("bit"))
    sets = F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))
    tried = docs.join(fails, "id").withColumn("all_sets", sets).withColumn(
        "before", F.explode(F.expr("filter(all_sets, s -> (s & bit) = 0)"))).drop("all_sets")
    earlier = fails.select(F.col("id").alias("earlier_id"), F.col("bit").alias("earlier_bit"))
    removed = tried.join(earlier, (F.col("id") == F.col("earlier_id")) & (
        F.col("before").bitwiseAND(F.col("earlier_bit")) != 0), "left_anti")
    return removed.groupBy("part", "bit", "before").agg(
        F.count(F.lit(1)).alias("removed"), *[F.count_if(F.col(x)).alias(f"{x}_lost") for x in labels])


def filter_interactions(docs: DataFrame, failing: Mapping[str, DataFrame],
                        labels: Sequence[str] = ("good", "toxic")) -> DataFrame:
    """Apply filters in every order and count what each step removes.

    ``docs`` has a unique ``id``, a ``part`` and a boolean column for each label;
    ``failing`` has a table of ids for each filter. All orders are tried, so
    keep to a handful of filters (five have 120 orders and 16 sets before each).

    Returns a row for each part, order and step, also where nothing is removed:
    ``part, filter_order, step``, how many documents are ``kept`` after it and
    ``removed`` by it, how many fail its filter but were removed earlier
    (``redundant``) or fail no other filter (``unique_fails``), how many of each
    label it removes, and what its filter removes over all orders together
    (``shapley``). Null labels count as false; a null part is the empty string.
    No documents give no rows. Repeated ids in a failing table change nothing.
    """
    names = sorted(failing)
    docs = docs.select("id", F.coalesce("part", F.lit("")).alias("part"), *labels)
    fails = store_failing({name: failing[name].distinct() for name in names})
    counts = cut_lineage(removals(docs, fails, names, labels))
    everything, most = (1 << len(names)) - 1, len(names) - 1
    # Orders in which the filters of a set, and no others, come before a filter.
    orders = F.element_at(F.array(*(F.lit(factorial(k) * factorial(most - k)) for k in range(most + 1))),
                          F.bit_count("before") + 1)
    of_filter = counts.groupBy("part", "bit").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("failing"),
        F.sum(F.when(F.col("before") + F.col("bit") == everything, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders).alias("shapley"))
    steps = [{"filter_order": "".join(order), "step": k + 1, "bit": 1 << names.index(name),
              "before": sum(1 << names.index(x) for x in order[:k])}
             for order in permutations(names) for k, name in enumerate(order)]
    shape = "array<struct<filter_order: string, step: int, bit: int, before: int>>"
    rows = docs.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", "n", F.inline(F.from_json(F.lit(json.dumps(steps)), shape)))
    found = rows.join(counts, ["part", "bit", "before"], "left").join(of_filter, ["part", "bit"], "left").fillna(0)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return found.select(
        "part", "filter_order", "step", (F.col("n") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
        *[f"{x}_lost" for x in labels], "shapley")


def later_copies(texts: DataFrame) -> DataFrame:
    """``id`` of rows whose ``text_hash`` also stands in a row with a smaller ``doc_id``.

    Null ids are neither smaller nor larger than others.
    """
    first = texts.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter(
        "first < last").select("text_hash", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    dealt = texts.withColumn("salt", F.pmod("id", F.lit(SALTS)).cast("int"))
    return dealt.join(first, ["text_hash", "salt"]).filter("doc_id > first").select("id")


def text_filters(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Documents by source, and the ids that fail each of five filters.

    A: under 50 words. B: fewer than 65 per cent of the words differ. C: over 5
    per cent capitals (A to Z). D: a character that tables and markup use. E: a
    copy of a text with a smaller id. Words are runs of characters other than
    space and the ASCII control spaces. Null texts count as empty. Rows are
    numbered, so repeated and null ids are documents of their own. A document is
    good or toxic if any of its labels says so.
    """
    text = whole_text()
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    # One scan of the texts; the numbers stay as written.
    rows = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("id"), "doc_id", F.col("source").cast("string").alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_hash"),
        (F.size(words) < 50).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 65 * F.size(words)).alias("B"),
        (100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text)).alias("C"),
        text.rlike(r"[#$%&*|]").alias("D")))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failing = {name: rows.filter(name).select("id") for name in "ABCD"}
    failing["E"] = later_copies(rows.select("id", "doc_id", "text_hash"))
    return rows.select("id", "doc_id", "part").join(marks, "doc_id", "left"), failing
