"""Text quality by a vote of the most similar labelled documents.

A text's terms are its hashed words and its patterns of three neighbouring
characters, in which all small letters are alike, and so are capitals and digits.
A truncated SVD of their TF-IDF weights gives latent semantic vectors. Every
document is compared with every labelled vector.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.common import id_and_text

_U = np.uint64
#: Bits of a hashed word, and of a hashed character pattern.
TERM_BITS = 11
TERMS = 2 << TERM_BITS
#: Texts whose term counts are held in memory at once.
ROWS = 512
_COUNTED = pa.schema([("label", pa.float64()), ("terms", pa.binary()), ("counts", pa.binary())])
#: Which kind of character a byte belongs to; other ASCII characters are kinds of their own.
_KIND = np.arange(256, dtype=_U)
_KIND[[*range(97, 123), *range(128, 256)]] = 97
_KIND[65:91] = 65
_KIND[48:58] = 48


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Term counts of consecutive blocks of texts, a row for each text."""
    data, offsets = arrays.text_bytes(texts)
    slot = lambda prints: (prints >> _U(64 - TERM_BITS)).astype(np.int64)
    for first, last in arrays.blocks(offsets):
        for a in range(first, last, ROWS):
            b = min(a + ROWS, last)
            part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            kinds, row = _KIND[part], np.repeat(np.arange(b - a), np.diff(at))
            inside = row[:-2] == row[2:]
            patterns = slot(arrays.mixed(kinds[:-2] << _U(16) | kinds[1:-1] << _U(8) | kinds[2:])[inside])
            starts, ends, n = arrays.words(part, at)
            words, of = arrays.word_prints(part, starts, ends), np.repeat(np.arange(b - a), n)
            terms = slot(words)
            # A word that only repeats its neighbour is one term, whichever word it is.
            terms[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])] = 0
            places = np.concatenate([row[:-2][inside] * TERMS + patterns, of * TERMS + (1 << TERM_BITS) + terms])
            yield np.bincount(places, minlength=(b - a) * TERMS).reshape(b - a, TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Neighbours:
    """Labelled documents as latent semantic vectors of length 1, one in each column."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit((np.log1p(counts) * self.idf).astype(np.float32) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Mean label of the most similar documents, weighted by the fourth power of their cosine.

        The mean of all labels has a small say, so it decides where nothing is similar.
        """
        mean = self.labels.mean() if len(self.labels) else 0.5
        most = min(self.votes, len(self.labels))
        if not most:
            return np.full(len(counts), mean)
        cosines = self.latent(counts) @ self.vectors
        near = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
        weights = np.clip(np.take_along_axis(cosines, near, 1), 0, 1).astype(np.float64) ** 4
        return ((weights * self.labels[near]).sum(axis=1) + 1e-3 * mean) / (weights.sum(axis=1) + 1e-3)


class _Weights:
    """Term weights of the labelled texts. Only a block of rows is ever spelled out, which keeps the fit small."""

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray]):
        self.terms, self.counts = terms, counts
        used = np.bincount(np.concatenate([np.zeros(0, np.int32), *terms]), minlength=TERMS)
        self.idf = np.log((1 + len(terms)) / (1 + used)).astype(np.float32)

    def blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        for a in range(0, len(self.terms), ROWS):
            rows = slice(a, min(a + ROWS, len(self.terms)))
            block = np.zeros((rows.stop - a, TERMS), np.float32)
            for row, terms, counts in zip(block, self.terms[rows], self.counts[rows], strict=True):
                row[terms] = np.log1p(counts, dtype=np.float32) * self.idf[terms]
            yield rows, _unit(block)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros((0, matrix.shape[1]), np.float32), *(block @ matrix for _, block in self.blocks())])

    def axes(self, rank: int) -> np.ndarray:
        """Leading right singular vectors by subspace iteration from a random start."""
        rank = min(rank, len(self.terms), TERMS)
        basis = np.random.default_rng(7).standard_normal((TERMS, rank + 8)).astype(np.float32)
        for _ in range(6):
            basis = np.linalg.qr(sum(block.T @ (block @ basis) for _, block in self.blocks()))[0]
        _, _, turn = np.linalg.svd(self.times(basis), full_matrices=False)
        return basis @ turn[:rank].T


def fit_neighbours(docs: DataFrame, labels: DataFrame, sample: int = 6000, rank: int = 32,
                   votes: int = 9) -> Neighbours:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and ``label`` (0 to 1).

    At most ``sample`` labelled ids take part, drawn by a hash of the id, so the
    model keeps its size however many labels there are. Repeated labels of an
    id are averaged; null ids and labels are ignored. Without any labels all
    scores are 0.5.
    """
    known = (
        labels.filter("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for block in term_counts(batch.column("text")) for r in block]
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), pa.array([np.flatnonzero(r).astype(np.int32).tobytes() for r in rows], pa.binary()),
                pa.array([r[r > 0].astype(np.int32).tobytes() for r in rows], pa.binary())], ["label", "terms", "counts"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(batches, _COUNTED)
        numbers = lambda name: [np.frombuffer(row.as_buffer(), np.int32) for chunk in found.column(name).chunks for row in chunk]
        weights = _Weights(numbers("terms"), numbers("counts"))
        axes = weights.axes(rank) if found.num_rows else np.zeros((TERMS, 1), np.float32)
        vectors = _unit(weights.times(axes)).T
        parts = weights.idf, axes, vectors, found.column("label").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(parts)], pa.binary())], ["model"])

    # One task fits the bounded sample, in a fixed order so that every run gives the same scores.
    counted = id_and_text(docs).join(F.broadcast(known), "doc_id").mapInArrow(count, "label double, terms binary, counts binary")
    rows = counted.repartition(1).sortWithinPartitions("terms", "counts", "label").mapInArrow(fit, "model binary").collect()
    idf, axes, vectors, marks = pickle.loads(rows[0]["model"]) if rows else (
        np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 0), np.float32), np.zeros(0))
    return Neighbours(idf, axes, np.ascontiguousarray(vectors), marks, votes)


def quality_score(docs: DataFrame, model: Neighbours) -> Callable[[Column], Column]:
    """A column function that scores whole texts from 0 to 1; higher means that label 1 is likelier.

    Null texts count as empty. Texts without terms get the mean label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(shared.value.score, term_counts(texts))]))

    return lambda text: score(F.coalesce(text.cast("string"), F.lit("")))
