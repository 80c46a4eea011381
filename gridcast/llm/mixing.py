"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import whole_text, word_count
from gridcast.sources.sinks import cut_lineage

#: Steps in which a source's order is gone through: each prime gives another order of the same documents.
STRIDES = (1, 7, 11, 13, 17, 19, 23, 29)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Words that each source should give: ``source, source_size, target, rate``.

    ``sizes`` has one row for each source. Sources take the weights in turn, in
    code point order with null last, and share the total size by weight. No
    target passes ``max_repeat`` times its source's size; what is cut there goes
    to the others by weight. Sources reach their limit in the order of
    limit / weight, so running sums over that order find the final share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    filled = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("reach", F.col("limit") / F.col("weight"))
    )
    order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The share of one unit of weight if all sources before this one are at their limit.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    level = F.max(F.when(F.col("share") <= F.col("reach"), F.col("share"))).over(everything)
    return (
        filled.withColumn("share", share)
        .withColumn("level", level)
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
        .withColumn("rate", F.when(F.col("target") >= F.col("limit"), F.lit(float(max_repeat)))
                    .otherwise(F.col("target") / F.col("source_size")))
        .select("source", "source_size", "target", "rate")
    )


def _copies(position: Column, rate: Column, offset: Column) -> Column:
    """Integers that the sum of expected copies crosses with the document at ``position``."""
    return (F.floor((position + 1) * rate + offset) - F.floor(position * rate + offset)).cast("long")


def _place(stride: int) -> Column:
    """A document's position if its source is gone through in steps; only a stride that divides the source leaves the order."""
    total = F.col("total")
    return F.when(total % stride == 0, F.col("position")).otherwise(F.col("position") * stride % total)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: float = 3,
                offsets: int = 8, draw: str = "doc_id") -> DataFrame:
    """How often each document goes into a mix whose sources meet target sizes.

    A document's size is its number of words. Within a source every document
    expects target / source size copies. Documents stand in a random but fixed
    order, expected copies are summed along it, one offset between 0 and 1 is
    added, and a document is emitted once for each integer that the sum crosses
    with it. The order follows a hash of the column ``draw``, gone through in
    one of several strides. Each source uses that stride and that one of
    ``offsets`` evenly spaced offsets whose words come nearest to its target, so
    small sources meet theirs too. The same input gives the same mix.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` for
    every row; ``taken`` is ``copies`` x ``size``, and ``copies`` is at most
    ``max_repeat`` rounded up. Null or empty texts have size 0, and a source
    without words has target 0. Null sources form one source. Repeated rows are
    documents of their own. No rows give no rows.

    The sums span partitions: each one knows its rows' positions, and a table
    with one row for each partition and source gives what stands before them.
    """
    # Written first, as sampling the splitters would count all words once more.
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.xxhash64(draw).alias("draw"),
        word_count(whole_text()).alias("size")))
    placed = cut_lineage(
        sized.repartitionByRange("source", "draw", "doc_id")
        .sortWithinPartitions("source", "draw", "doc_id", "size")
        .drop("draw")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
    )
    parts = placed.groupBy("source", "part").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn(
        "total", F.sum("n").over(Window.partitionBy("source")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeat)
    # One row for each partition and source: at most partitions + sources, as the rows are sorted by source.
    starts = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        F.col("p.source").alias("of"), F.col("part").alias("in_part"), "first", "earlier", "total",
        "source_size", "target", "rate")
    located = (
        placed.join(starts, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of")))
        .withColumn("position", F.col("earlier") + F.col("place") - F.col("first"))
    )
    tries = [(stride, (k + 0.5) / offsets) for stride in STRIDES for k in range(offsets)]
    words = [F.sum(_copies(_place(stride), F.col("rate"), F.lit(offset)) * F.col("size")) for stride, offset in tries]
    best = located.groupBy(F.col("source").alias("of_source")).agg(F.array_min(F.array(*(
        F.struct(F.abs(w - F.first("target")).alias("miss"), F.lit(stride).alias("stride"), F.lit(offset).alias("offset"))
        for w, (stride, offset) in zip(words, tries, strict=True)))).alias("best"))
    place = F.coalesce(*(F.when(F.col("best.stride") == stride, _place(stride)) for stride in STRIDES))
    return (
        located.join(best, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", _copies(place, F.col("rate"), F.col("best.offset")))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )
