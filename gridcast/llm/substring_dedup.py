"""Find long byte strings that occur more than once, with suffix arrays over sampled contexts.

A suffix array of a whole corpus is far larger than the corpus, and most of its
suffixes have no long match. So every string of the sought length is first
represented by one gram in it, the one with the smallest hash. Equal strings
have equal grams. Strings that share a gram lie side by side and overlap, so
they travel together as one context. Only contexts whose gram occurs twice are
gathered, by gram, and each lot gets a suffix array. In suffix order the nearest
suffix with a smaller position shows an earlier match, the next one a later match.

A gram of a widespread passage can have more contexts than one task can hold, as
the text around the passage differs. The strings of such a gram are dealt out
one by one instead, each by its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm import arrays, exchange
from gridcast.llm.exchange import Slices, sliced

_U = np.uint64
CONTEXTS = "bucket long, gram long, starts binary, context binary"
MARKS = "slice long, starts binary, windows binary"
#: Low bits of a sort key that hold a place; the rest is the gram's hash.
PLACE_BITS = 24
#: Strings whose hashes are held in memory at once.
AT_ONCE = 1 << 18
#: Bytes of contexts that share a suffix array.
LOT_BYTES = 1 << 20
#: Bytes of contexts that one gram may bring together; above that, its strings are dealt out.
GRAM_BYTES = 1 << 21


def _ordered(table: pa.Table) -> pa.Table:
    """Rows of a slice in an order that each pass repeats."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings that have the same gram.

    Gives the first string, the number of strings, the gram, and whether it
    stands at several places, as in a text that repeats a few bytes many times.
    Strings have ``length`` bytes and stay in one text. Of equal hashes in a
    string the first one represents it.
    """
    gram = max(1, length // 3)
    step = max(AT_ONCE, 2 * length)
    ends = offsets[1:]
    for base in range(0, max(len(data) - length + 1, 0), step):
        part = data[base:base + step + length - 1]
        prints = arrays.gram_prints(part, gram)
        keys = prints >> _U(PLACE_BITS) << _U(PLACE_BITS) | np.arange(len(prints), dtype=_U)
        least = arrays.window_minimum(keys, length - gram + 1)
        at = np.arange(base, base + len(least))
        # A text's last strings begin ``length`` bytes before its end.
        bad = np.zeros(len(least) + 1, np.int64)
        last = ends[(ends > base) & (ends - length + 1 < base + len(least))]
        np.add.at(bad, np.clip(last - length + 1 - base, 0, len(least)), 1)
        np.add.at(bad, np.clip(last - base, 0, len(least)), -1)
        valid = np.cumsum(bad[:-1]) <= 0
        least, at = least[valid], at[valid]
        if len(at):
            own = prints[(least & _U((1 << PLACE_BITS) - 1)).astype(np.int64)]
            gap = np.diff(at) > 1
            first = np.flatnonzero(np.append(True, gap | (own[1:] != own[:-1])))
            places = np.add.reduceat(np.append(True, gap | (least[1:] != least[:-1])).astype(np.int64), first)
            # The smallest hashes are mixed anew, or they would all fall into the first bucket.
            yield at[first], np.diff(first, append=len(at)), arrays.mixed(own[first]), places > 1


def _send_grams(table: pa.Table, length: int, count: int) -> pa.Table:
    """The slice's grams, and how many bytes their contexts have; the lowest bit says that a gram stands at several places."""
    data, offsets = arrays.text_bytes(table.column("text"))
    found = [(grams | _U(1), sizes + length - 1, again) for _, sizes, grams, again in contexts(data, offsets, length)]
    if not found:
        return exchange.pack(0, count, np.zeros(0, _U))
    prints, sizes, again = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(prints)
    prints, sizes = prints[order], sizes[order]
    first = exchange.runs(prints)
    once = (np.diff(first, append=len(prints)) == 1) & ~np.logical_or.reduceat(again[order], first)
    total = np.minimum(np.add.reduceat(sizes, first), 2**32 - 1).astype(np.uint32)
    return exchange.pack(table.column("slice")[0].as_py(), count, prints[first] - once.astype(_U), total)


def _shared_grams(bucket_key: tuple, messages: pa.Table, gram_bytes: int) -> pa.Table:
    """Tell each slice which of its grams stand at several places; the lowest bit is 0 if their contexts are too many."""
    slices, (prints, sizes) = exchange.unpack(messages, "u8", "u4")
    order = np.argsort(prints, kind="stable")
    slices, prints, sizes = slices[order], prints[order], sizes[order].astype(np.int64)
    keys, again = prints | _U(1), (prints & _U(1)).astype(bool)
    first = exchange.runs(keys)
    if not len(first):
        return exchange.reply(slices, prints, 0)
    holders = np.diff(first, append=len(keys))
    shared = np.repeat((holders > 1) | np.logical_or.reduceat(again, first), holders)
    frequent = np.repeat(np.add.reduceat(sizes, first) > gram_bytes, holders)
    return exchange.reply(slices[shared], (keys - frequent.astype(_U))[shared], bucket_key[0].as_py())


def _string_prints(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of each string, and a second one that tells apart strings whose first ones agree by chance."""
    return arrays.gram_prints(data, length), (arrays.gram_prints(data, length, arrays.OTHER_BYTE) >> _U(32)).astype(np.uint32)


def _by_string(prints: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of strings by their fingerprints, and where in it a new string begins."""
    order = np.lexsort((checks, prints))
    prints, checks = prints[order], checks[order]
    return order, np.append(True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1]))[:len(order)]


def _send_contexts(table: pa.Table, replies: pa.Table, length: int, count: int) -> pa.Table:
    """Each distinct context around a shared gram, with all places where the slice has it.

    Rows without a gram hold the fingerprints of strings whose gram has too many
    contexts. A string is in them once, or twice if the slice has it more often.
    """
    rows: dict[bytes, list[int]] = {}
    grams: list[int] = []
    strings = [(np.zeros(0, _U), np.zeros(0, np.uint32))]
    if table.num_rows and replies.num_rows:
        shared = np.sort(exchange.unpack(replies, "u8")[1][0])
        few = (shared & _U(1)).astype(bool)
        shared, frequent = shared[few], shared[~few]
        data, offsets = arrays.text_bytes(_ordered(table).column("text"))
        for starts, sizes, prints, _ in contexts(data, offsets, length):
            hit = exchange.is_in(prints | _U(1), shared)
            for start, size, gram in zip(starts[hit].tolist(), sizes[hit].tolist(), prints[hit].tolist(), strict=True):
                places = rows.setdefault(data[start:start + size + length - 1].tobytes(), [])
                if not places:
                    grams.append(gram)
                places.append(start)
            hit = exchange.is_in(prints & ~_U(1), frequent)
            if hit.any():
                begin, sizes, starts = starts[0], sizes[hit], starts[hit]
                at = np.repeat(starts - begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                strings.append(tuple(x[at] for x in _string_prints(data[begin:begin + at[-1] + length], length)))
    keys = np.array(grams, _U)
    slice_id = table.column("slice")[0].as_py() if table.num_rows else 0
    prints, checks = map(np.concatenate, zip(*strings, strict=True))
    order, new = _by_string(prints, checks)
    order = order[new | np.append(False, new)[:len(new)]]
    dealt = exchange.pack(slice_id, count, prints[order], checks[order])
    found = pa.table({
        "bucket": pa.array(exchange.bucket_of(keys, count)), "gram": pa.array(keys.view(np.int64)),
        "starts": pa.array([np.array([slice_id, *p]).tobytes() for p in rows.values()], pa.binary()),
        "context": pa.array([*rows], pa.binary())})
    return pa.concat_tables([found, pa.table({
        "bucket": dealt.column("bucket"), "gram": pa.nulls(len(dealt), pa.int64()),
        "starts": pa.array([np.int64(slice_id).tobytes()] * len(dealt), pa.binary()), "context": dealt.column("data")})])


def suffix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` bytes, by prefix doubling.

    Suffixes with equal beginnings have equal ranks. Those that end earlier
    take part too, but their ranks mean nothing.
    """
    have = min(4, length)
    padded = np.append(data, np.zeros(length, np.uint8)).astype(np.int64)
    keys = sum(padded[k:k + len(data)] << 8 * (have - 1 - k) for k in range(have))
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        if have == length:
            return ranks
        step = min(have, length - have)
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        have += step


def repeated_strings(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes occur elsewhere in the texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = sizes - length + 1
    starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    ranks = suffix_classes(data, length)[starts]
    # Suffix order, equal beginnings by position: the neighbours are the previous and the next match.
    order = np.argsort(ranks << 32 | np.arange(len(ranks)))
    equal = np.diff(ranks[order]) == 0
    found = np.zeros(len(ranks), bool)
    found[order] = np.append(False, equal) | np.append(equal, False)
    return np.split(found, np.cumsum(counts)[:-1])


def _lots(groups: Iterator[dict[bytes, list[int]]]) -> Iterator[list[bytes]]:
    """Contexts in lots of about ``LOT_BYTES``; those of one gram stay together, as only they can match."""
    lot, size = [], 0
    for same in groups:
        lot += same
        size += sum(map(len, same))
        if size >= LOT_BYTES:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def _match_strings(table: pa.Table) -> pa.Table:
    """Tell the slices which of their fingerprinted strings stand at several places."""
    senders = np.frombuffer(b"".join(table.column("starts").to_pylist()), np.int64)
    slices, (prints, checks) = exchange.unpack(
        pa.table({"slice": pa.array(senders), "data": table.column("context")}), "u8", "u4")
    order, new = _by_string(prints, checks)
    again = order[~(new & np.append(new[1:], True))]
    found = exchange.reply(slices[again], prints[again], 0)
    return pa.table({"slice": found.column("slice"), "starts": pa.array([b""] * len(found), pa.binary()),
                     "windows": found.column("data")})


def _match(table: pa.Table, length: int) -> pa.Table:
    """Mark the repeated strings of all contexts in a bucket and tell the slices that hold them.

    Marks without starts hold the fingerprints of repeated strings.
    """
    if table.column("gram").null_count:
        strings = _match_strings(table.filter(table.column("gram").is_null()))
        return pa.concat_tables([strings, _match(table.filter(table.column("gram").is_valid()), length)])
    grams = table.column("gram").to_numpy()
    texts, starts = table.column("context").to_pylist(), table.column("starts").to_pylist()
    by_gram: dict[int, dict[bytes, list[int]]] = {}
    for row, (gram, text) in enumerate(zip(grams.tolist(), texts, strict=True)):
        by_gram.setdefault(gram, {}).setdefault(text, []).append(row)
    copied = lambda rows: len(rows) > 1 or len(starts[rows[0]]) > 16
    marks: dict[bytes, np.ndarray] = {}
    for lot in _lots(same for same in by_gram.values() if len(same) > 1 or not any(map(copied, same.values()))):
        marks.update(zip(lot, repeated_strings(lot, length), strict=True))
    out: list[tuple[int, bytes, bytes]] = []
    for same in by_gram.values():
        for text, rows in same.items():
            found = np.ones(len(text) - length + 1, bool) if copied(rows) else marks.get(text, np.zeros(1, bool))
            if found.any():
                bits = np.flatnonzero(found).astype(np.int32).tobytes()
                out += ((int(np.frombuffer(starts[row], np.int64, 1)[0]), starts[row][8:], bits) for row in rows)
    columns = zip(*out, strict=True) if out else ((), (), ())
    return pa.table([pa.array([*c], kind) for c, kind in
                     zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], ["slice", "starts", "windows"])


def _places(data: np.ndarray, offsets: np.ndarray, prints: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Where strings with the given fingerprints begin."""
    prints = np.unique(prints)
    # Most strings differ from all of these in their first bits already.
    likely = np.zeros(1 << 22, bool)
    likely[prints >> _U(42)] = True
    step = max(AT_ONCE, 2 * length)
    for base in range(0, max(len(data) - length + 1, 0), step):
        own = arrays.gram_prints(data[base:base + step + length - 1], length)
        at = np.flatnonzero(likely[own >> _U(42)])
        at = at[exchange.is_in(own[at], prints)] + base
        yield at[at + length <= offsets[np.searchsorted(offsets, at, "right")]]


def _cut(table: pa.Table, marks: pa.Table, length: int) -> pa.Table:
    table = _ordered(table)
    data, offsets = arrays.text_bytes(table.column("text"))
    found, prints = [np.zeros(0, np.int64)], []
    for starts, windows in zip(marks.column("starts").to_pylist(), marks.column("windows"), strict=True):
        if starts:
            places = np.frombuffer(starts, np.int64)
            found.append((places[:, None] + np.frombuffer(windows.as_buffer(), np.int32)).ravel())
        else:
            prints.append(np.frombuffer(windows.as_buffer(), _U))
    if prints:
        found += _places(data, offsets, np.concatenate(prints), length)
    gone = arrays.covered(np.concatenate(found), length, len(data))
    before = lambda marks: np.append(np.int32(0), np.cumsum(marks, dtype=np.int32))[offsets].astype(np.int64)
    removed = before(gone)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = gone[filled]
    spans = before(begins)
    kept = data[~gone].tobytes()
    edges = (offsets - removed).tolist()
    return pa.table({
        "doc_id": table.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
        "n_removed": pa.array(np.diff(removed)), "n_spans": pa.array(np.diff(spans)),
        "kept": pa.array([kept[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())})


def remove_repeated_strings(docs: DataFrame, length: int = 400, slices: Slices | None = None,
                            gram_bytes: int = GRAM_BYTES) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also begins anywhere else.

    Texts are UTF-8 bytes. A string lies in one document; its other occurrence
    may be in any document, the same one included, and may overlap it. All
    strings are judged on the input, and every copy goes. Returns ``doc_id,
    n_bytes, n_removed, n_spans, kept`` for every row: ``n_spans`` counts the
    removed runs, ``kept`` has the remaining bytes, which may begin or end
    within a character.

    Null texts count as empty; texts shorter than ``length`` stay whole. Rows
    are texts of their own even if their ids repeat. A null id is returned as
    the largest possible id. Other columns are ignored.

    ``gram_bytes`` bounds the text that is compared in one piece, not the result.
    """
    parts = slices or sliced(docs)
    count = parts.count
    shared = parts.ask(lambda t: _send_grams(t, length, count)).groupBy("bucket").applyInArrow(
        lambda k, t: _shared_grams(k, t, gram_bytes), exchange.MESSAGE)
    # Contexts compress well, so their size would lead Spark to put many buckets into one task.
    marks = parts.ask_again(shared, lambda t, r: _send_contexts(t, r, length, count), CONTEXTS).repartition(
        count, "bucket").groupBy("bucket").applyInArrow(lambda t: _match(t, length), MARKS)
    return parts.ask_again(marks, lambda t, m: _cut(t, m, length),
                           "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
