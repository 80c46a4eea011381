"""Token counts of a byte-level BPE vocabulary, merged in batches of ragged arrays."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import whole_text

#: How byte-level BPE vocabularies split a text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split in Python's own classes, which is faster; it holds for texts without ``odd_characters``.
PLAIN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
#: Where a very long text may be cut: a letter, a space and a letter always part two pre-tokens.
CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
PIECE_CHARS = 1_000_000
#: Counts that a worker remembers; it starts anew beyond them, which changes no result.
CACHE = 500_000
NONE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """A vocabulary as arrays.

    ``pairs`` stand in order of their slot, with ``ranks`` and ``merged`` beside
    them; ``first`` is where a slot begins, and none holds over ``depth`` pairs.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    first: np.ndarray
    depth: int
    special: tuple[str, ...]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in ``pairs``, or -1."""
        at, found = self.first[slots(keys)], np.full(len(keys), -1)
        for k in range(self.depth):
            here = np.minimum(at + k, len(self.pairs) - 1)
            found = np.where(self.pairs[here] == keys, here, found)
        return found


def slots(keys: np.ndarray) -> np.ndarray:
    """A number below 2 ** 18 for each pair."""
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes take the
    code points from 256 on in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def load_merges(path: str) -> Merges:
    """Read the vocabulary, merges and special tokens of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab = spec["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
    order = np.argsort(slots(pairs), kind="stable")
    sizes = np.bincount(slots(pairs), minlength=1 << 18)
    return Merges(
        np.array([vocab[x] for x in byte_letters()], np.int64),
        pairs[order],
        order.astype(np.int32),
        np.array([vocab[a + b] for a, b in merges], np.int64)[order],
        np.cumsum(sizes) - sizes,
        int(sizes.max()),
        tuple(t["content"] for t in spec.get("added_tokens", ())),
    )


def count_symbols(words: list[bytes], merges: Merges) -> np.ndarray:
    """Symbols that are left of each word when no pair can be merged any more.

    All words lie in one array. Each round finds every word's pair of lowest
    rank and merges all its occurrences, left to right, in all words at once.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    left = sizes.copy()
    word = np.repeat(np.arange(len(words)), sizes)
    symbols = merges.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    while len(symbols) > 1:
        keys = symbols[:-1] << 32 | symbols[1:]
        at = merges.find(keys)
        found = (at >= 0) & (word[:-1] == word[1:])
        ranks = np.append(np.where(found, merges.ranks[at], NONE), NONE)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.minimum.reduceat(ranks, starts)
        lengths = np.diff(starts, append=len(word))
        hit = (ranks == np.repeat(lowest, lengths)) & (ranks != NONE)
        # Of overlapping pairs (x x x) every second one merges, counted from the left.
        place = np.arange(len(hit))
        run_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
        hit &= (place - run_start) % 2 == 0
        where = np.flatnonzero(hit)
        symbols[where] = merges.merged[at[where]]
        np.subtract.at(left, word[where], 1)
        stay = np.repeat(lowest != NONE, lengths)
        stay[where + 1] = False
        symbols, word = symbols[stay], word[stay]
    return left


def pieces(text: str) -> Iterator[str]:
    """The text in parts of bounded length, cut only where pre-tokens part anyway."""
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := CUT.search(text, start + PIECE_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def blocks(texts: pd.Series, special: regex.Pattern | None, totals: np.ndarray) -> Iterator[list[tuple[int, str]]]:
    """Pieces of the texts with their rows, about ``PIECE_CHARS`` at a time.

    Special tokens part the texts; each one is counted in ``totals`` right away.
    """
    block, chars = [], 0
    for row, text in enumerate(texts):
        parts = special.split(text) if special else [text]
        totals[row] += len(parts) - 1
        for piece in chain.from_iterable(map(pieces, parts)):
            block.append((row, piece))
            chars += len(piece)
            if chars >= PIECE_CHARS:
                yield block
                block, chars = [], 0
    yield block


@cache
def odd_characters() -> frozenset[str]:
    """Characters that Python's own classes see differently from ``\\p{L}``, ``\\p{N}`` and white space."""
    odd = {c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and unicodedata.category(c)[0] != "L"
           and not c.isdecimal()}
    return frozenset(odd | {*"\x1c\x1d\x1e\x1f"})


def token_counter(merges: Merges, pre_token: str = PRE_TOKEN) -> Column:
    """A column function that counts the tokens of a text column."""
    special = "|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        split, known, odd = regex.compile(special), {}, odd_characters()
        find, plain = regex.compile(pre_token).findall, re.compile(PLAIN).findall
        for texts in batches:
            totals = np.zeros(len(texts), np.int64)
            for block in blocks(texts, split if special else None, totals):
                words = [(row, (plain if pre_token == PRE_TOKEN and odd.isdisjoint(piece) else find)(piece)) for row, piece in block]
                if len(known) > CACHE:
                    known.clear()
                if new := [*{w for _, found in words for w in found}.difference(known)]:
                    known.update(zip(new, count_symbols([w.encode() for w in new], merges).tolist(), strict=True))
                for row, found in words:
                    totals[row] += sum(map(known.__getitem__, found))
            yield pd.Series(totals)

    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, read
    once where the job is planned. A special token's string inside a text is
    one token; none is added, and nothing is cut. ``over_limit`` tells whether
    there are more than ``limit`` tokens. Null texts count as empty and have no
    tokens; repeated rows are counted each; other columns are ignored.
    """
    count = token_counter(load_merges(tokenizer))
    return docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
