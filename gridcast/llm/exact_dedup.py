"""Exact duplicates by sorting contents.

Spark samples splitters and range-partitions the normalised texts, each
partition is sorted (spilling to disk as needed), and equal texts become
neighbours that are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import id_and_text
from gridcast.sources.sinks import cut_lineage

#: Leading characters used for the splitters; the sort itself compares whole texts.
SPLIT_CHARS = 64


def _mark_runs(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """Compare each text with its neighbour, and give every row its run's best id and size.

    Ids ascend within a run, so its last row has the largest one. A run at either
    end of a batch may go on elsewhere: its rows are ``open``, and its ``part``,
    the size, stands in its last row only. ``again`` marks a row that repeats its
    predecessor's id too.
    """
    before = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids, texts = batch.column("doc_id"), batch.column("text")
        equal = pc.equal(texts.slice(1), texts.slice(0, n - 1)).to_numpy(zero_copy_only=False).astype(bool)
        same_id = pc.fill_null(pc.equal(ids.slice(1), ids.slice(0, n - 1)), False)
        again = np.zeros(n, bool)
        again[1:] = equal & same_id.to_numpy(zero_copy_only=False)
        if before is not None:
            again[0] = before == (ids[0].as_py(), texts[0].as_py())
        before = (ids[n - 1].as_py(), texts[n - 1].as_py())
        starts = np.append(0, np.flatnonzero(~equal) + 1)
        sizes = np.diff(starts, append=n)
        known = np.append(0, np.cumsum(ids.is_valid().to_numpy(zero_copy_only=False)))
        nulls = sizes - (known[starts + sizes] - known[starts])  # they come first
        best = starts + (sizes - 1 if largest else np.minimum(nulls, sizes - 1))
        run = np.repeat(np.arange(len(starts)), sizes)
        part = np.zeros(n, np.int64)
        part[starts + sizes - 1] = sizes
        yield pa.RecordBatch.from_arrays(
            [ids, batch.column("text_sha256"), ids.take(pa.array(best[run])), pa.array(sizes[run]), pa.array(part),
             pa.array((run == 0) | (run == run[-1])), pa.array(again)],
            ["doc_id", "text_sha256", "keep_id", "group_size", "part", "open", "again"])


def exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] | None = None,
                     keep: str = "largest") -> DataFrame:
    """Group documents with equal normalised texts; one row of each group stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of
    ``docs``. ``keep`` names whether the ``largest`` or ``smallest`` id stays.

    A null text counts as empty, and empty texts are equal to each other. A
    null id never wins over another id. When rows repeat both id and text, all
    of them count towards ``group_size`` and one of them is kept. No rows give
    no rows. Columns besides ``doc_id`` and ``text`` are ignored.

    A group may hold any share of all rows: the splitters include the id, so
    equal texts spread over partitions. Only runs at the ends of a sorted batch
    are put together afterwards, from one row for each part.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    rows = id_and_text(docs)
    if normalise is not None:
        rows = rows.withColumn("text", normalise(F.col("text")))
    ordered = (
        rows.repartitionByRange(F.substring("text", 1, SPLIT_CHARS), F.xxhash64("text"), "doc_id")
        .sortWithinPartitions("text", "doc_id")
        .withColumn("text_sha256", F.sha2("text", 256))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = cut_lineage(ordered.mapInArrow(
        partial(_mark_runs, largest=keep == "largest"),
        f"doc_id {id_type}, text_sha256 string, keep_id {id_type}, group_size long, part long, open boolean, again boolean"))
    parts = marked.filter("open and part > 0").groupBy("text_sha256").agg(
        best("keep_id").alias("keep_id"), F.sum("part").alias("group_size"))
    whole = marked.filter("open").drop("keep_id", "group_size").join(parts, "text_sha256")
    return marked.filter("not open").unionByName(whole.select(marked.columns)).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & ~F.col("again")).alias("kept"), "text_sha256")
