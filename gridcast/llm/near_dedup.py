"""Near-duplicate documents by HyperMinHash sketches, verified on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.common import id_and_text, merged
from gridcast.llm.components import connected_components
from gridcast.sources.sinks import cut_lineage

_U = np.uint64
#: Registers of a sketch, and how many of them form a band. Two sets with a
#: similarity of 0.8 miss each other in all 32 bands once in ten million times.
REGISTERS, BAND = 128, 4
#: A register keeps the count of leading zeros and so many bits after them.
MANTISSA_BITS = 10
#: Standard errors below the threshold at which an estimate still sends a pair to verification.
MARGIN = 5.0
#: 64-bit words of the bit map of a member's differences; a power of two.
MAP_WORDS = 8
#: Members that may share a difference and still be compared with each other; more form a group of their own.
FEW = 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of blocks of texts: first row, end row, row of each shingle, its fingerprint.

    Words are lower-cased (A to Z). A text with fewer than ``size`` words has
    one shingle, the whole sequence; a text without words has none.
    """
    data, offsets = arrays.text_bytes(texts)
    for a, b in arrays.blocks(offsets):
        part = _LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, counts = arrays.words(part, offsets[a:b + 1] - offsets[a])
        prints = arrays.word_prints(part, starts, ends)
        rows = np.repeat(np.arange(b - a), counts)
        whole = arrays.within(counts, size)
        found, at = arrays.window_prints(prints, size)[whole], rows[:len(whole)][whole]
        short = np.flatnonzero((counts > 0) & (counts < size))
        first = np.cumsum(counts) - counts
        few = [arrays.mixed((prints[first[row]:first[row] + counts[row]] * (
            2 * np.arange(counts[row], dtype=_U) + _U(3))).sum(keepdims=True) + _U(counts[row])) for row in short]
        found, at = np.concatenate([found, *few]), np.concatenate([at, short])
        order = np.lexsort((found, at))
        found, at = found[order], at[order]
        new = np.append(True, (found[1:] != found[:-1]) | (at[1:] != at[:-1])) if len(at) else np.zeros(0, bool)
        yield a, b, at[new], found[new]


def sketches(n: int, rows: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of ``n`` sets.

    The first bits of a shingle's hash choose a register. It keeps the smallest
    rest of the hash, cut to its leading zeros and some bits after them, so
    small sets and very large ones fit the same 16 bits. A register that no
    shingle chose takes over that of another one, drawn by its own number.
    """
    hashes = arrays.mixed(prints ^ _U(0xA5A5A5A5A5A5A5A5))
    slot = (hashes >> _U(57)).astype(np.int64)
    rest = (hashes & _U((1 << 52) - 1)).astype(np.float64) + 1.0
    mantissa, exponent = np.frexp(rest)
    # Larger registers stand for smaller hashes.
    value = (53 - exponent).astype(np.int64) << MANTISSA_BITS | ((1.0 - mantissa) * 2 * ((1 << MANTISSA_BITS) - 1)).astype(np.int64)
    out = np.zeros(n * REGISTERS, np.int64)
    np.maximum.at(out, rows * REGISTERS + slot, value + 1)
    out = out.reshape(n, REGISTERS)
    filled = out > 0
    some = filled.any(axis=1)
    draw, missing = np.random.default_rng(5), ~filled & some[:, None]
    while missing.any():
        pick = draw.integers(0, REGISTERS, REGISTERS)
        take = missing & filled[:, pick]
        out = np.where(take, out[:, pick], out)
        missing &= ~take
    return out.astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    bands = registers.astype(_U).reshape(len(registers), -1, BAND)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=_U), bands.shape[:2])
    for k in range(BAND):
        keys = arrays.mixed(keys * _U(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys.view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similarity of sketched sets, without the equal registers that chance alone explains."""
    equal = (a == b).mean(axis=1)
    edges = 0.5 ** np.arange(0, 54)
    share = lambda n: -np.diff((1 - edges[::-1]) ** np.maximum(n[:, None] / REGISTERS, 1.0), axis=1)
    chance = (share(size_a) * share(size_b)).sum(axis=1) / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def _sketch_rows(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for a, b, rows, prints in shingle_sets(batch.column("text"), size):
                n = b - a
                counts = np.bincount(rows, minlength=n)
                digest = np.zeros((2, n), _U)
                np.add.at(digest[0], rows, arrays.mixed(prints + _U(1)))
                np.add.at(digest[1], rows, arrays.mixed(prints + _U(2)))
                registers = sketches(n, rows, prints)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(a, n), pa.array(counts), pa.array(digest[0].view(np.int64)),
                    pa.array(digest[1].view(np.int64)), pa.array([r.tobytes() for r in registers], pa.binary())],
                    ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])
    return sketch


def _set_rows(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for a, b, rows, prints in shingle_sets(batch.column("text"), size):
                edges = np.searchsorted(rows, np.arange(b - a + 1))
                yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), pa.array(
                    [prints[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:], strict=True)], pa.binary())],
                    ["doc_id", "shingles"])
    return sets


def _likely(pairs: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sketches don't rule out the threshold."""
    least = threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        grid = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS)
        return pa.array(estimate(grid(a), grid(b), size_a.to_numpy(), size_b.to_numpy()) >= least)

    side = lambda k: sketched.select(F.col("doc_id").alias(k), F.col("sketch").alias(f"sketch_{k}"),
                                     F.col("n_shingles").alias(f"n_{k}"))
    return (merged(merged(pairs, side("a"), "a"), side("b"), "b")
            .filter(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(threshold - 1e-9))
            .filter(near("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b"))


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}"))
    return merged(merged(pairs, side("a"), "a"), side("b"), "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets meet the threshold."""

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    return cut_lineage(_with_sets(pairs, sets).filter(linked("set_a", "set_b")).select("a", "b"))


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """In which shingles the members of undecided groups differ from their head.

    ``a, b, component, size, shingles, own``: ``own`` counts further differences that no other member shares.
    """

    @F.arrow_udf("struct<size: long, shingles: array<long>>")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        sizes, found = [], []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
            found.append(np.setxor1d(x, y, assume_unique=True).view(np.int64))
            sizes.append(len(y))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["size", "shingles"])

    pairs = members.filter("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b"), "component")
    return cut_lineage(_with_sets(pairs.distinct(), sets).select(
        "a", "b", "component", compared("set_a", "set_b").alias("d")).select("a", "b", "component", "d.*", F.lit(0).alias("own")))


def _recentred(differences: DataFrame) -> DataFrame:
    """The same members with their differences from the shingles that most of their group hold.

    What over half of a group's members differ in changes sides. So at most half
    of them share any difference that is left.
    """
    members = differences.groupBy("a").agg(F.count(F.lit(1)).alias("members"))
    often = differences.select("a", F.explode("shingles").alias("shingle")).groupBy("a", "shingle").agg(F.count(F.lit(1)).alias("n"))
    sides = merged(often, members, "a").filter(2 * F.col("n") > F.col("members")).groupBy("a").agg(F.collect_list("shingle").alias("sides"))
    changed = F.array_union(F.array_except("shingles", "sides"), F.array_except("sides", "shingles"))
    return merged(differences, sides, "a", "left").withColumn(
        "shingles", F.when(F.col("sides").isNull(), F.col("shingles")).otherwise(changed)).drop("sides")


def _links_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that share a group.

    Sets x and y with dx and dy differences from a common centre differ in dx +
    dy shingles, less two for each difference that they share. ``over`` says by how
    much a set's differences pass its part of what a link allows. If two sets
    aren't over it together, they are linked; then both are linked to the set
    that is least over it, and one link to this one is enough. Any other two
    linked sets share differences, and meet where they share one of their rarest.

    Where few members share a difference, they are compared. Where many do, they
    form a group of their own with its own centre. It has at most half the
    members, so groups soon are small. Pairs thus grow in step with the members.
    """
    differences, candidates = _differences(members, sets), []
    while not differences.isEmpty():
        over = (100 + percent) * (F.size("shingles") + F.col("own")) - (100 - percent) * F.col("size")
        table = cut_lineage(_recentred(differences).withColumn("over", over))
        best = table.groupBy("a").agg(F.min(F.struct("over", "b", "component")).alias("best"))
        proven = F.col("over") + F.col("best.over") <= 0
        table = merged(table, best, "a").withColumn("proven", proven)
        candidates.append(table.filter("proven and component <> best.component").select(F.col("best.b").alias("a"), "b"))
        table = table.select(
            "a", "b", "size", "over", "own", "shingles", F.when(F.col("proven"), F.col("best.component")).otherwise(F.col("component")).alias("component"),
            F.greatest(F.lit(1), F.ceil((F.col("over") + F.col("best.over")) / (2 * (100 + percent)) - 1e-9)).cast("int").alias("least"))
        able, placed = _placed(table)
        candidates.append(_compared(placed.filter(F.col("sharing") <= FEW), percent))
        many = placed.filter(F.col("sharing") > FEW).select("a", "b", "shingle")
        differences = cut_lineage(merged(many, able.select("a", "b", "component", "size", "own", "shared"), ["a", "b"]).select(
            F.xxhash64("a", "shingle").alias("a"), "b", "component", "size", F.col("shared").alias("shingles"), "own"))
    found = members.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    for pairs in candidates:
        found = found.union(pairs)
    return _verified(found.distinct(), sets, percent)


def _placed(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members at each of their rarest shared differences, as many as a link can't do without.

    Each carries a bit map of its shared differences. Differences that only members
    of one component share are left out; ``sharing`` is how many members meet.
    The first table has a row for each member, with all its shared differences.
    """
    single = table.select("a", "b", F.explode("shingles").alias("shingle"))
    common = single.groupBy("a", "shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = merged(single, common, ["a", "shingle"]).groupBy("a", "b").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).getField("shingle").alias("shared"),
        *[F.bit_or(F.when(F.expr(f"(shingle >> 6 & {MAP_WORDS - 1}) = {k}"), F.expr("shiftleft(1L, int(shingle & 63))"))
                   .otherwise(F.lit(0).cast("long"))).alias(f"map_{k}") for k in range(MAP_WORDS)])
    able = cut_lineage(merged(table, shared, ["a", "b"]).filter(F.size("shared") >= F.col("least")).withColumn(
        "own", F.col("own") + F.size("shingles") - F.size("shared")).drop("shingles"))
    placed = able.withColumn("n", F.size("shared")).withColumn(
        "shingle", F.explode(F.expr("slice(shared, 1, size(shared) - least + 1)"))).drop("shared", "least")
    mixed = placed.groupBy("a", "shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("sharing"))
    return able, cut_lineage(merged(placed, mixed.filter("low <> high").select("a", "shingle", "sharing"), ["a", "shingle"]))


def _compared(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet and whose bit maps don't rule out a link.

    A bit that only one of two members has set stands for a difference they don't share.
    """
    alone = lambda x, y: sum(F.bit_count(F.expr(f"{x}.map_{k} & ~{y}.map_{k}")) for k in range(MAP_WORDS))
    most = F.least(F.col("x.n") - alone("x", "y"), F.col("y.n") - alone("y", "x"))
    return cut_lineage(merged(placed.alias("x"), placed.alias("y"), (
        F.col("x.a") == F.col("y.a")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
        & (F.col("x.over") + F.col("y.over") <= 2 * (100 + percent) * most)
    ).select(F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct())


def _undecided(members: DataFrame) -> DataFrame:
    """Groups that hold several components, with the smallest id of each group as its head."""
    groups = members.groupBy("key").agg(
        F.min("doc_id").alias("head"), F.min("component").alias("low"), F.max("component").alias("high"))
    return cut_lineage(merged(members, groups.filter("low <> high").select("key", "head"), "key"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Two documents are linked if the shingles they share are at least ``percent``
    per cent of the shingles that either has. Returns ``doc_id, n_shingles,
    component_id, kept`` for every row: the component's id is the smallest
    document that links lead to, and that document is kept.

    Documents with equal sets are one class, so copies of a text cost no pairs.
    Classes that share a band are compared with its smallest id first. Where that
    leaves several components, only members that share rare differences from
    this id are compared, since no others can be linked.

    Null texts count as empty. A text without words is linked to nothing; one
    with fewer words than a shingle has its whole sequence as its only shingle.
    Rows with the same id are one document. A row without an id links nothing;
    it gets the component of documents with its very shingles, or none. No rows give no rows. Other columns are ignored.
    """
    rows = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    sketched = cut_lineage(rows.mapInArrow(
        _sketch_rows(shingle_words), "doc_id long, n_shingles long, print_a long, print_b long, sketch binary"))
    same = ["n_shingles", "print_a", "print_b"]
    classes = cut_lineage(sketched.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.min_by("sketch", "doc_id").alias("sketch")))
    firsts = classes.select(F.col("first").alias("doc_id"), "n_shingles", "sketch")

    @F.arrow_udf("array<long>")
    def keys(sketch: pa.Array) -> pa.Array:
        grid = band_keys(np.frombuffer(b"".join(sketch.to_pylist()), np.uint16).reshape(-1, REGISTERS))
        return pa.ListArray.from_arrays(np.arange(0, grid.size + 1, grid.shape[1], dtype=np.int32), grid.ravel())

    bands = firsts.select("doc_id", F.col("doc_id").alias("component"), F.explode(keys("sketch")).alias("key"))
    members = _undecided(bands)
    named = cut_lineage(members.select("doc_id").distinct())
    sets = cut_lineage(merged(rows, named, "doc_id", "left_semi").mapInArrow(
        _set_rows(shingle_words), "doc_id long, shingles binary"))
    sketches_of = cut_lineage(merged(firsts, named, "doc_id", "left_semi"))
    heads = members.filter("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _verified(_likely(heads, sketches_of, percent / 100), sets, percent)
    part = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = merged(members.drop("component", "head"), part, "doc_id", "left")
    mixed = _undecided(placed.withColumn("component", F.coalesce("component", "doc_id")))
    links = links.union(_links_across(mixed, sets, percent))
    groups = connected_components(links).withColumnRenamed("node", "first")
    of_class = merged(classes, groups, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    joined = merged(sketched.drop("sketch"), of_class, same, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
