"""Remove passages that stand in an earlier document, found by difference-cover anchors.

Windows of words are hashed only at positions whose remainder lies in a
difference cover. Two equal passages, wherever they begin, then have an anchor
at the same offset, as every difference of remainders occurs in the cover. Where
two documents share an anchor the match is extended to full windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays, exchange
from gridcast.llm.exchange import Slices, sliced

#: Differences of 0, 1 and 3 give every remainder modulo 7.
PERIOD, COVER = 7, (0, 1, 3)


def _blocks(table: pa.Table) -> Iterator[tuple]:
    """For blocks of a slice: rows, bytes, words, and the prints of words."""
    data, offsets = arrays.text_bytes(table.column("text"))
    for a, b in arrays.blocks(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends, counts = arrays.words(part, at)
        yield (a, b), part, starts, ends, counts, arrays.word_prints(part, starts, ends)


def _anchors(counts: np.ndarray, prints: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Words where an anchor begins, and the anchors' fingerprints."""
    size = window - PERIOD + 1
    place = np.arange(len(prints)) - np.repeat(np.cumsum(counts) - counts, counts)
    n = max(len(prints) - size + 1, 0)
    in_cover = np.isin(np.arange(PERIOD), COVER)[place[:n] % PERIOD]
    at = np.flatnonzero(in_cover & arrays.within(counts, size) & np.repeat(counts >= window, counts)[:n])
    return at, arrays.window_prints(prints, size)[at] | np.uint64(1)


def _send_anchors(table: pa.Table, window: int, count: int) -> pa.Table:
    prints, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    ids = table.column("doc_id").to_numpy()
    for (a, b), _, _, _, counts, words in _blocks(table):
        at, found = _anchors(counts, words, window)
        prints.append(found)
        docs.append(np.repeat(ids[a:b], counts)[at])
    prints, docs = np.concatenate(prints), np.concatenate(docs)
    order = np.argsort(prints, kind="stable")
    prints, docs = prints[order], docs[order]
    first = exchange.runs(prints)
    if len(first):
        one = np.minimum.reduceat(docs, first) == np.maximum.reduceat(docs, first)
        prints = prints[first] - one.astype(np.uint64)
    return exchange.pack(table.column("slice")[0].as_py(), count, prints)


def _candidates(table: pa.Table, shared: np.ndarray, window: int) -> Iterator[tuple]:
    """Windows around shared anchors: block data, where they begin, and two fingerprints of each."""
    for rows, part, starts, ends, counts, words in _blocks(table):
        at, prints = _anchors(counts, words, window)
        n = max(len(words) - window + 1, 0)
        near = at[exchange.is_in(prints, shared)] - (PERIOD - 1)
        # A window may begin up to six words before its anchor; ``near`` can start before the block.
        begin = np.flatnonzero(arrays.covered(near + PERIOD, PERIOD, n + PERIOD)[PERIOD:] & arrays.within(counts, window))
        yield (rows, part, starts, ends, counts, begin, arrays.window_prints(words, window, 1)[begin],
               arrays.window_prints(words, window, 2)[begin].astype(np.uint32))


def _shared(replies: pa.Table) -> np.ndarray:
    return np.sort(exchange.unpack(replies, "u8")[1][0])


def _firsts(table: pa.Table, shared: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct candidate windows of a slice, sorted, with the smallest id that has each."""
    ids = table.column("doc_id").to_numpy()
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.int64))]
    for (a, b), _, _, _, counts, begin, prints, more in _candidates(table, shared, window):
        found.append((prints, more, np.repeat(ids[a:b], counts)[begin]))
    prints, more, docs = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(prints, kind="stable")
    prints, more, docs = prints[order], more[order], docs[order]
    first = exchange.runs(prints)
    return prints[first], more[first], np.minimum.reduceat(docs, first) if len(first) else docs


def _earlier(bucket_key: tuple, messages: pa.Table) -> pa.Table:
    """Tell each slice which of its windows another slice has in a document with a smaller id."""
    slices, (prints, more, docs) = exchange.unpack(messages, "u8", "u4", "i8")
    order = np.lexsort((docs, more, prints))
    slices, prints, more, docs = slices[order], prints[order], more[order], docs[order]
    new = np.append(True, (prints[1:] != prints[:-1]) | (more[1:] != more[:-1])) if len(prints) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    least = np.repeat(docs[first], np.diff(first, append=len(docs)))
    late = docs > least
    return exchange.reply(slices[late], prints[late], bucket_key[0].as_py())


def join_words(part: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray,
               keep: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one space."""
    sizes = (ends - starts + 1)[keep]
    after = np.cumsum(sizes)
    pick = np.arange(after[-1] if len(after) else 0) + np.repeat(starts[keep] - (after - sizes), sizes)
    out = np.append(part, np.uint8(32))[pick]
    out[after - 1] = 32
    text_of = np.repeat(np.arange(len(counts)), counts)[keep]
    edges = np.append(0, after)[np.searchsorted(text_of, np.arange(len(counts) + 1))]
    whole = out.tobytes()
    return [whole[a:max(a, b - 1)] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


def _clean(table: pa.Table, anchors: np.ndarray, late: np.ndarray, window: int) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    known, _, least = _firsts(table, anchors, window)
    n_words, n_removed, texts = [], [], []
    for (a, b), part, starts, ends, counts, begin, prints, _ in _candidates(table, anchors, window):
        docs = np.repeat(ids[a:b], counts)[begin]
        again = exchange.is_in(prints, late)
        if len(known):
            again |= least[np.searchsorted(known, prints)] < docs
        gone = arrays.covered(begin[again], window, len(starts))
        text_of = np.repeat(np.arange(b - a), counts)
        n_words.append(counts)
        n_removed.append(np.bincount(text_of[gone], minlength=b - a))
        texts += join_words(part, starts, ends, counts, ~gone)
    whole = lambda x: pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64))
    return pa.table({"doc_id": table.column("doc_id"), "n_words": whole(n_words), "n_removed": whole(n_removed),
                     "text": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, window: int = 13, slices: Slices | None = None) -> DataFrame:
    """Remove every word that an earlier document's passage covers.

    A passage is ``window`` consecutive words (at least 7) of one document. A
    word goes if a window over it also stands in a document with a smaller id.
    All windows are judged on the input. Returns ``doc_id, n_words, n_removed,
    text`` for every row, where ``text`` has the kept words joined by one space.

    Null and empty texts have no words. Rows with the same id are one document
    as to order, so they remove nothing from each other. A null id is returned as the
    largest possible id and removes nothing. Other columns are ignored.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    parts = slices or sliced(docs)
    count = parts.count
    anchors = parts.ask(lambda t: _send_anchors(t, window, count)).groupBy("bucket").applyInArrow(
        exchange.shared_prints, exchange.MESSAGE)

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.pack(0, count, np.zeros(0, np.uint64))
        return exchange.pack(table.column("slice")[0].as_py(), count, *_firsts(table, _shared(replies), window))

    late = parts.ask_again(anchors, send).groupBy("bucket").applyInArrow(_earlier, exchange.MESSAGE)

    def clean(table: pa.Table, replies: pa.Table) -> pa.Table:
        kinds = replies.column("kind").to_numpy() if replies.num_rows else np.zeros(0)
        anchors, found = (_shared(replies.filter(pa.array(kinds == k))) for k in (0, 1))
        return _clean(table, anchors, found, window)

    both = anchors.withColumn("kind", F.lit(0)).unionByName(late.withColumn("kind", F.lit(1)))
    return parts.ask_again(both, clean, "doc_id long, n_words long, n_removed long, text string")
