"""Slices of a corpus that ask each other which fingerprints they share.

Texts are dealt into slices of bounded size. A slice sends its distinct
fingerprints, packed by bucket, and gets back those that answer its question.
A fingerprint that most documents hold is sent once by each slice, so hot ones
need no special care, and there are never more messages than fingerprints.
Spark reuses the one shuffle of the texts for every pass over the slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import whole_text

#: Text bytes in a slice; a longer single text makes a larger one.
SLICE_BYTES = 12_000_000
MESSAGE = "bucket long, slice long, data binary"


@dataclass(frozen=True)
class Slices:
    rows: DataFrame  # slice, doc_id, text
    count: int

    def ask(self, question: Callable[[pa.Table], pa.Table], schema: str = MESSAGE) -> DataFrame:
        return self.rows.groupBy("slice").applyInArrow(question, schema)

    def ask_again(self, replies: DataFrame, question: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str = MESSAGE) -> DataFrame:
        return self.rows.groupBy("slice").cogroup(replies.groupBy("slice")).applyInArrow(question, schema)


def sliced(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> Slices:
    """Deal whole texts into slices by document id; null texts are empty.

    The number of slices follows the bytes of all texts. A null id becomes the
    largest id, so it never stands before another document.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
                       whole_text().alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = max(1, math.ceil(size / slice_bytes))
    dealt = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("long"))
    return Slices(dealt.repartition(count, "slice"), count)


def bucket_of(prints: np.ndarray, count: int) -> np.ndarray:
    return (prints >> np.uint64(32)).astype(np.int64) * count >> 32


def pack(slice_id: int, count: int, prints: np.ndarray, *more: np.ndarray) -> pa.Table:
    """Messages of one slice: its sorted fingerprints and what goes with them, by bucket."""
    edges = np.searchsorted(bucket_of(prints, count), np.arange(count + 1))
    filled = np.flatnonzero(np.diff(edges))
    data = [b"".join(x[edges[b]:edges[b + 1]].tobytes() for x in (prints, *more)) for b in filled]
    return pa.table({"bucket": pa.array(filled, pa.int64()),
                     "slice": pa.array(np.full(len(filled), slice_id), pa.int64()),
                     "data": pa.array(data, pa.binary())})


def unpack(messages: pa.Table, *kinds: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The slice of each packed entry, and its fields of the given NumPy kinds."""
    width = sum(np.dtype(k).itemsize for k in kinds)
    fields: list[list[np.ndarray]] = [[] for _ in kinds]
    sizes = []
    for data in messages.column("data"):
        raw = data.as_buffer()
        n, at = raw.size // width, 0
        sizes.append(n)
        for field, kind in zip(fields, kinds, strict=True):
            field.append(np.frombuffer(raw, kind, n, at))
            at += n * np.dtype(kind).itemsize
    slices = np.repeat(messages.column("slice").to_numpy(), sizes) if sizes else np.zeros(0, np.int64)
    return slices, [np.concatenate([np.zeros(0, k), *f]) for f, k in zip(fields, kinds, strict=True)]


def reply(slices: np.ndarray, prints: np.ndarray, bucket: int) -> pa.Table:
    """One message of fingerprints for each slice."""
    order = np.argsort(slices, kind="stable")
    slices, prints = slices[order], prints[order]
    firsts = np.flatnonzero(np.diff(slices, prepend=-1))
    data = [part.tobytes() for part in np.split(prints, firsts[1:])] if len(firsts) else []
    return pa.table({"bucket": pa.array(np.full(len(firsts), bucket), pa.int64()),
                     "slice": pa.array(slices[firsts], pa.int64()), "data": pa.array(data, pa.binary())})


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def shared_prints(bucket_key: tuple, messages: pa.Table) -> pa.Table:
    """Tell each slice which of its fingerprints others hold, or itself more than once.

    The lowest bit of a fingerprint says that its slice has it more than once.
    """
    slices, (prints,) = unpack(messages, "u8")
    order = np.argsort(prints, kind="stable")
    slices, prints = slices[order], prints[order]
    keys, many = prints | np.uint64(1), (prints & np.uint64(1)).astype(bool)
    first = runs(keys)
    if not len(first):
        return reply(slices, prints, 0)
    sizes = np.diff(first, append=len(keys))
    common = np.repeat((sizes > 1) | np.logical_or.reduceat(many, first), sizes)
    return reply(slices[common], keys[common], bucket_key[0].as_py())


def is_in(prints: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which fingerprints are among the sorted ones."""
    if not len(ordered):
        return np.zeros(len(prints), bool)
    return ordered[np.minimum(np.searchsorted(ordered, prints), len(ordered) - 1)] == prints
