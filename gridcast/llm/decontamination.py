"""Find documents that hold passages of a benchmark, also reworded ones, by latent semantic retrieval.

Texts are read in steps of 32 words, and two neighbouring steps form a passage.
Only words of the benchmark count. One pass over the corpus multiplies the
TF-IDF matrix of its passages with a random one; a truncated SVD follows from
that. A second pass compares every passage with every benchmark passage in the
latent space and checks the similar ones word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.common import id_and_text, whole_text

_U = np.uint64
STEP = 32
#: Words from one passage of a long benchmark item to the next. Any 64 words of the item then
#: miss at most 6 words of some passage, which leaves enough of the passage and of its answer.
STRIDE = 12
#: Benchmark passages that one pass over the corpus looks for; more of them take more passes.
BLOCK = 1000
#: Steps whose word vectors are held in memory at once.
STEPS_AT_ONCE = 1024
#: Steps at once that have a term, from which on a dense product is faster.
OFTEN = 16
#: Small letters, and spaces for ASCII punctuation.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
_PLAIN[65:91] += 32


def word_steps(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first text, all words' fingerprints, and each step's first word and text."""
    data, offsets = arrays.text_bytes(texts)
    for a, b in arrays.blocks(offsets):
        part = _PLAIN[data[offsets[a]:offsets[b]]]
        starts, ends, counts = arrays.words(part, offsets[a:b + 1] - offsets[a])
        steps = -(-counts // STEP)
        of = np.repeat(np.arange(b - a), steps)
        place = np.arange(len(of)) - np.repeat(np.cumsum(steps) - steps, steps)
        yield a, arrays.word_prints(part, starts, ends), (np.cumsum(counts) - counts)[of] + place * STEP, of


def _lookup(words: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Place of each word among the sorted terms, or -1."""
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return np.where(terms[at] == words, at, -1)


def _step_sums(places: np.ndarray, first: np.ndarray,
               vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some steps at a time: the first one, the places of their words, and the sums of these words' vectors.

    Places form a row of ``STEP`` words for each step. The last vector is zero;
    it stands for unknown words and fills up a text's last step.
    """
    sizes = np.diff(first, append=len(places))
    for k in range(0, len(first), STEPS_AT_ONCE):
        some = slice(k, k + STEPS_AT_ONCE)
        slots = first[some, None] + np.arange(STEP)
        words = np.where(np.arange(STEP) < sizes[some, None], places[np.minimum(slots, len(places) - 1)], -1)
        sums = np.zeros((len(words), vectors.shape[1]), np.float32)
        for column in words.T:
            sums += vectors[column]
        yield k, words, sums


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _random(terms: int, rank: int) -> np.ndarray:
    return np.random.default_rng(3).standard_normal((terms, min(rank + 8, terms))).astype(np.float32)


def _sketch(texts: Iterator[pa.Array], terms: np.ndarray, rank: int) -> np.ndarray:
    """Sums over all steps: counts' products with (counts x random matrix), squared counts, and steps with each term."""
    random = np.pad(_random(len(terms), rank), ((0, 1), (0, 0)))
    out = np.zeros((len(terms), random.shape[1] + 2))
    for column in texts:
        for _, words, first, _ in word_steps(column):
            for _, places, sums in _step_sums(_lookup(words, terms), first, random):
                step, slot = np.nonzero(places >= 0)
                # One entry for each term of a step, in order of the terms.
                pairs, n = np.unique(places[step, slot] * STEPS_AT_ONCE + step, return_counts=True)
                term, step = np.divmod(pairs, STEPS_AT_ONCE)
                begins = np.flatnonzero(np.diff(term, prepend=-1))
                sizes = np.diff(begins, append=len(term))
                out[term[begins], -2] += np.add.reduceat(n * n, begins) if len(term) else 0
                out[term[begins], -1] += sizes
                # Terms of many steps go through one dense product, the others are added up.
                often = sizes >= OFTEN
                dense = np.zeros((often.sum(), len(sums)), np.float32)
                many = np.repeat(often, sizes)
                dense[np.repeat(np.arange(len(dense)), sizes[often]), step[many]] = n[many]
                out[term[begins[often]], :-2] += dense @ sums
                for k in range(min(OFTEN - 1, sizes.max(initial=0))):
                    at = begins[~often & (sizes > k)] + k
                    out[term[at], :-2] += sums[step[at]] * n[at, None].astype(np.float32)
    return out


def _corpus_sketch(docs: DataFrame, terms: np.ndarray, rank: int) -> np.ndarray:
    """The sketch of the whole corpus: one matrix of bounded size from each task, summed in lots of eight."""
    shape = (len(terms), min(rank + 8, len(terms)) + 2)
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _sketch((b.column("text") for b in batches), shared.value, rank)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["data"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in table.column("data"))
        return pa.table({"part": table.column("lot").slice(0, 1), "data": pa.array([total.tobytes()], pa.binary())})

    texts = docs.select(whole_text().alias("text"))
    parts = texts.mapInArrow(sketch, "data binary").select(F.spark_partition_id().cast("long").alias("part"), "data")
    left = texts.rdd.getNumPartitions()
    while left > 8:
        left = math.ceil(left / 8)
        parts = parts.withColumn("lot", F.col("part") % left).groupBy("lot").applyInArrow(add, "part long, data binary")
    rows = parts.select("data").toArrow().column("data")
    return sum((np.frombuffer(x.as_buffer()).reshape(shape) for x in rows), np.zeros(shape))


def latent_axes(sketch: np.ndarray, items: np.ndarray, idf: np.ndarray, rank: int) -> np.ndarray:
    """Leading singular vectors of the corpus' and the benchmark's passages together, from the sketch.

    ``items`` holds TF-IDF rows of the benchmark. Both sides have the same total
    weight, so a large corpus does not crowd out what tells benchmark passages apart.
    """
    test, upper = np.linalg.qr(_random(len(idf), rank) / idf[:, None])
    corpus = np.linalg.solve(upper.T, (sketch[:, :-2] * idf[:, None]).T).T
    weight = (items**2).sum() / max((sketch[:, -2] * idf**2).sum(), 1e-9)
    product = corpus * weight + items.T @ (items @ test)
    shift = 1e-7 * np.linalg.norm(product) + 1e-12
    product = product + shift * test
    core = test.T @ product
    lower = np.linalg.cholesky((core + core.T) / 2 + shift * np.eye(len(core)))
    return np.linalg.svd(np.linalg.solve(lower, product.T).T, full_matrices=False)[0][:, :rank]


@dataclass(frozen=True)
class Benchmark:
    terms: np.ndarray  # sorted fingerprints of the benchmark's words
    vectors: np.ndarray  # latent vector of each term, and a zero for other words
    passages: np.ndarray  # latent vectors of length 1
    words: list[list[int]]
    items: pa.Array

    def find(self, texts: pa.Array, cosine: float, share: float) -> Iterator[tuple[int, int, float, float]]:
        """Text, passage, cosine and share of the passage's words, for what passes both checks."""
        for base, words, first, of in word_steps(texts):
            sums = np.zeros((len(first) + 1, self.vectors.shape[1]), np.float32)
            for k, _, part in _step_sums(_lookup(words, self.terms), first, self.vectors):
                sums[k:k + len(part)] = part
            sums[:-1][np.append(of[1:] == of[:-1], False)] += sums[1:][np.append(of[1:] == of[:-1], False)]
            ends = np.searchsorted(of, of, "right")
            begins = np.searchsorted(of, of)
            for k in range(0, len(first), STEPS_AT_ONCE):
                near = _unit(sums[k:min(k + STEPS_AT_ONCE, len(first))]) @ self.passages.T
                for step, passage in zip(*np.nonzero(near >= cosine), strict=True):
                    at = k + step
                    a, b = max(at - 1, begins[at]), min(at + 3, ends[at])
                    around = words[first[a]:first[b] if b < len(first) else len(words)].tolist()
                    found = matched(self.words[passage], around, share)
                    if found:
                        yield base + int(of[at]), int(passage), float(near[step, passage]), found


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; each bit of ``row`` stands for a word of ``a``."""
    masks: dict[int, int] = {}
    for k, word in enumerate(a):
        masks[word] = masks.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        if hit := row & masks.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def matched(passage: list[int], around: list[int], share: float) -> float:
    """Share of the passage's words that stand in order in a text, or 0 if too few do.

    The last quarter of a passage has its answer; half of that must be there too.
    """
    found = common_subsequence(passage, around) / len(passage)
    answer = passage[-max(1, len(passage) // 4):]
    return found if found >= share and 2 * common_subsequence(answer, around) >= len(answer) else 0.0


def _passages(benchmark: DataFrame) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Blocks of benchmark passages of two steps each: their items and words.

    Passages of a long item overlap, and the last one ends with the item.
    """
    rows = benchmark.select("item_id", whole_text().alias("text")).filter("text <> ''")
    size = F.length("text")
    passages = F.greatest(size / (STEP * 4), (size - 2 * STEP * 5) / (STRIDE * 5))
    blocks = max(1, math.ceil((rows.agg(F.sum(passages)).first()[0] or 0) / BLOCK))
    for k in range(blocks):
        items, found = [], []
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        for base, words, first, of in word_steps(part.column("text")):
            for text in np.unique(of):
                own = words[first[np.searchsorted(of, text)]:np.append(first, len(words))[np.searchsorted(of, text, "right")]]
                last = max(len(own) - 2 * STEP, 0)
                for a in (*range(0, last, STRIDE), last):
                    items.append(base + int(text))
                    found.append(own[a:a + 2 * STEP])
        if found:
            yield part.column("item_id").combine_chunks().take(pa.array(items)), found


def fit_benchmark(docs: DataFrame, items: pa.Array, words: list[np.ndarray], rank: int) -> Benchmark:
    terms = np.unique(np.concatenate(words))
    sketch = _corpus_sketch(docs, terms, rank)
    idf = np.log1p((1 + sketch[:, -1].max(initial=0)) / (1 + sketch[:, -1]))
    rows = np.zeros((len(words), len(terms)))
    for row, own in zip(rows, words, strict=True):
        np.add.at(row, np.searchsorted(terms, own), 1)
    rows = _unit(rows * idf)
    axes = latent_axes(sketch, rows, idf, rank)
    vectors = np.vstack([axes * idf[:, None], np.zeros((1, axes.shape[1]))]).astype(np.float32)
    return Benchmark(terms, vectors, _unit(rows @ axes).astype(np.float32),
                     [w.tolist() for w in words], items)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, rank: int = 128, cosine: float = 0.5,
                   share: float = 0.8) -> DataFrame:
    """Documents that hold benchmark passages: ``doc_id, item_id, cosine, share``.

    ``benchmark`` has ``item_id`` and ``text``. A document is returned once for
    each item of which it holds at least ``share`` of a passage's words in order,
    with the best passage's values. Case and ASCII punctuation don't matter.
    Items longer than 64 words count as several passages that overlap, so a
    document may hold any 64 neighbouring words of them.

    Null and empty texts hit nothing, and neither do items without words. Rows
    that share an id are one document; a null id is returned as such. Without
    documents or items there are no rows. Other columns are ignored.
    """
    rows = id_and_text(docs)
    kinds = {name: table.schema[name].dataType.simpleString() for name, table in (("doc_id", docs), ("item_id", benchmark))}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, cosine double, share double"
    result = docs.sparkSession.createDataFrame([], schema)
    for items, words in _passages(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(fit_benchmark(docs, items, words, rank))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [*shared.value.find(batch.column("text"), cosine, share)]
                ids = batch.column("doc_id")
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array([x[0] for x in found], pa.int64())),
                    shared.value.items.take(pa.array([x[1] for x in found], pa.int64())),
                    pa.array([x[2] for x in found], pa.float64()), pa.array([x[3] for x in found], pa.float64())],
                    ["doc_id", "item_id", "cosine", "share"])

        result = result.unionByName(rows.mapInArrow(search, schema))
    return result.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("share").alias("share"))
