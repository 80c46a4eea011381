"""Links between the tokens that two tokenizers make of the same texts.

Tokens and the bytes they cover form a sparse matrix: A for one tokenizer, B for
the other. The product of A and B transposed has an entry for each pair of tokens
that share bytes. With groups in place of bytes (the stretches between places
where both tokenizers end a token) it has one for each pair within a group.

Neither tokenizer has tokens that reach over the end of a word into the next
space. Texts are cut there, and each distinct word is aligned once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.common import id_and_text
from gridcast.llm.token_counts import byte_letters
from gridcast.sources.sinks import cut_lineage

#: Bytes of text whose links are found at once, and whose id pairs are numbered together.
BLOCK_BYTES, LOT_BYTES = 1 << 17, 1 << 22
#: Words, and their characters, that a worker remembers; it starts anew beyond them, which changes no result.
CACHE, CACHE_CHARS = 200_000, 1 << 22
#: What sentencepiece writes for a space.
SPACE = "▁"
#: A space that parts two words, and one that str.split would wrongly take for such.
_PART, _ODD = re.compile(r"(?<=\S) (?!\Z)"), re.compile(r"\s |\A | \Z")


class Matrix(NamedTuple):
    """A sparse matrix of ones: row i has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def product(a: Matrix, b: Matrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the entries of ``a`` times ``b``, in order (Gustavson's algorithm).

    Each row of the product adds up those rows of ``b`` that the row of ``a`` names.
    """
    sizes = np.diff(b.starts)[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    places = rows * b.width + b.columns[ranges(b.starts[a.columns], sizes)]
    if (places[1:] < places[:-1]).any():
        places.sort()
    first = np.flatnonzero(np.append(places[:1] >= 0, places[1:] != places[:-1]))
    return places[first] // b.width, places[first] % b.width, np.diff(first, append=len(places))


class Vocabulary(NamedTuple):
    """The bytes that each token id stands for, and where they are in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spelled: list[bytes]) -> Vocabulary:
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        return cls(np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.sizes[ids])]


def _flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and how many each list has."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), sizes


def _open_end(word: str) -> bool:
    """Whether white space after the word could change how the word is read."""
    return not word or word[-1].isspace()


def byte_tokenizer(spec: str):
    """A function from words to token ids and each word's number of them, and the vocabulary, of a byte-level BPE tokenizer's JSON."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(spec)
    library.encode_special_tokens = True
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    vocab = json.loads(spec)["model"]["vocab"]
    spelled = [b""] * (max(vocab.values()) + 1)
    for entry, i in vocab.items():
        spelled[i] = bytes(byte[x] for x in entry)
    vocabulary = Vocabulary.of(spelled)

    def read(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([t.ids for t in library.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # No token reaches from a visible character into the next space, so such words are read as one text.
        whole = [f" {word}" for word in words]
        cut = next((k for k, word in enumerate(words) if _open_end(word)), len(words))
        text = "".join(whole[:cut])
        (ids, _), (more, sizes) = read([text]), read(whole[cut:])
        ends = np.cumsum(vocabulary.sizes[ids])
        words_end = np.cumsum(np.fromiter(map(len, map(str.encode, whole[:cut])), np.int64, cut))
        last = np.searchsorted(ends, words_end)
        if cut and (last[-1] != len(ids) - 1 or (ends[last] != words_end).any()):
            return read(whole)  # this tokenizer changes the text
        return np.concatenate([ids, more]), np.concatenate([np.diff(last, prepend=-1), sizes])

    return encode, vocabulary


def piece_tokenizer(model: bytes):
    """The same for a sentencepiece model, and whether none of its pieces reaches over the end of a word."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    vocabulary = Vocabulary.of([bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode()
                                for i, p in enumerate(pieces)])
    apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
    return lambda words: _flat(library.encode(words, num_threads=1)), vocabulary, apart


def _faithful(of_byte: np.ndarray, data: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary,
              ids: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which words their tokens spell exactly."""
    good = np.bincount(of, vocabulary.sizes[ids], len(sizes)) == sizes
    inside = good[of_byte]
    good[of_byte[inside][vocabulary.spell(ids[good[of]]) != data[inside]]] = False
    return good


class Links(NamedTuple):
    """Words and their links: whether both tokenizers spell them, counts, groups as text, id pairs of all links."""

    good: np.ndarray
    counts: np.ndarray
    groups: list[bytes]
    pairs: np.ndarray


class Aligner:
    """Aligns words and remembers them by number."""

    def __init__(self, spec: str, model: bytes):
        self.encode_a, self.vocabulary_a = byte_tokenizer(spec)
        self.encode_b, self.vocabulary_b, self.apart = piece_tokenizer(model)
        names = np.arange(max(len(self.vocabulary_a.sizes), len(self.vocabulary_b.sizes))).astype("S")
        #: Decimal digits of all ids, a row for each, and how many there are.
        self.digits = names.view(np.uint8).reshape(len(names), -1), np.char.str_len(names).astype(np.int64)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.links = Links(np.zeros(0, bool), np.zeros((0, len(_COUNTS)), np.int64), [], np.zeros(0, np.int64))

    def words(self, text: str) -> list[str]:
        """The text's words without the space before each."""
        if not self.apart:
            return [text]
        return _PART.split(text) if _ODD.search(text) else text.split(" ")

    def numbers(self, texts: list[str]) -> list[list[int]]:
        """The numbers of each text's words."""
        if len(self.known) > CACHE or self.chars > CACHE_CHARS:
            self.forget()
        words = [self.words(text) for text in texts]
        if new := list({*chain.from_iterable(words)}.difference(self.known)):
            new.sort(key=_open_end)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            self.chars += int(sizes.sum())
            blocks = arrays.blocks(np.append(0, np.cumsum(sizes)), BLOCK_BYTES)
            good, counts, groups, pairs = zip(self.links, *(self.align(new[i:j]) for i, j in blocks), strict=True)
            self.links = Links(np.concatenate(good), np.concatenate(counts), [*chain.from_iterable(groups)], np.concatenate(pairs))
        return [list(map(self.known.__getitem__, found)) for found in words]

    def align(self, words: list[str]) -> Links:
        """Link the tokens of each word."""
        whole = [f" {word}".encode() for word in words]
        sizes = np.fromiter(map(len, whole), np.int64, len(whole))
        data, of_byte = np.frombuffer(b"".join(whole), np.uint8), np.repeat(np.arange(len(whole)), sizes)
        good, tokens = np.ones(len(words), bool), []
        for encode, vocabulary in ((self.encode_a, self.vocabulary_a), (self.encode_b, self.vocabulary_b)):
            ids, n = encode(words)
            of = np.repeat(np.arange(len(words)), n)
            good &= _faithful(of_byte, data, sizes, vocabulary, ids, of)
            tokens.append((vocabulary, ids, of))
        (a, of_a, size_a), (b, of_b, size_b) = (
            (ids[good[of]], of[good[of]], vocabulary.sizes[ids[good[of]]]) for vocabulary, ids, of in tokens)
        end_a, end_b, n_bytes = np.cumsum(size_a), np.cumsum(size_b), int(size_a.sum())
        row, column, _ = product(Matrix(np.append(0, end_a), np.arange(n_bytes), n_bytes),
                                 Matrix(np.arange(n_bytes + 1), np.repeat(np.arange(len(b)), size_b), len(b)))
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        first_a, first_b = (np.searchsorted(g, np.arange(len(ends) + 1)) for g in (group_a, group_b))
        # A token's row of the product over groups names all tokens of its group; only its length is needed.
        shared = np.diff(first_b)[group_a]
        of_group = of_a[first_a[:-1]]
        count = lambda of, weights=None: np.bincount(of, weights, len(words)).astype(np.int64)
        counts = np.stack([count(of_a), count(of_b), count(of_group), count(of_a[row]), count(of_a, shared)], axis=1)
        place_a, place_b = np.arange(len(a)) + first_b[group_a], np.arange(len(b)) + first_a[group_b + 1]
        ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = a, b
        marks[place_a[first_a[1:] - 1]], marks[place_b[first_b[1:] - 1]] = ord("|"), ord(";")
        return Links(good, counts, self.written(ids, marks, counts[:, 0] + counts[:, 1]), a[row] << 32 | b[column])

    def written(self, ids: np.ndarray, marks: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The decimal ids of each word, every one but a word's last followed by its mark."""
        letters, lengths = self.digits
        length = lengths[ids] + 1
        end, width = np.cumsum(length), letters.shape[1]
        out = np.empty(int(length.sum()) + width, np.uint8)
        # What a short number writes beyond its end lies further left in the next one, whose turn comes later.
        for k in range(width - 1, -1, -1):
            out[end - length + k] = letters[ids, k]
        out[end - 1] = marks
        at, raw = np.append(0, end)[np.append(0, np.cumsum(sizes))].tolist(), out.tobytes()
        return [raw[i:j - 1] if j > i else b"" for i, j in zip(at[:-1], at[1:], strict=True)]


@lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    """The aligner that all tasks of a worker share."""
    return Aligner(spec, model)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]
_LOT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, "
        "words binary, lot long, pairs array<long>, times array<long>, word_sizes binary, word_links binary")


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 31 as compressed bytes, after how many there are."""
    raw = numbers.astype(np.int32).tobytes()
    return len(numbers).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def _unpacked(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], 4 * n, "zstd", asbytes=True) if n else b"", np.int32)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of neighbouring stretches of values, exact for whole numbers."""
    total = np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))]
    return np.diff(total)


def _aligned(texts: list[str], aligner: Aligner) -> dict[str, list]:
    """Columns for a lot of texts; the first row also carries the lot's words and their distinct id pairs."""
    numbers, links = aligner.numbers(texts), aligner.links
    sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
    words = np.fromiter(chain.from_iterable(numbers), np.int64, sizes.sum())
    bad = (_sums(~links.good[words], sizes) > 0) | np.fromiter((not text for text in texts), bool, len(texts))
    words, sizes = words[~np.repeat(bad, sizes)], np.where(bad, 0, sizes)
    place, distinct = pd.factorize(words)
    n_links, ends = links.counts[distinct, 3], np.cumsum(links.counts[:, 3])
    slots, pairs = pd.factorize(links.pairs[ranges(ends[distinct] - n_links, n_links)])
    often = np.repeat(np.bincount(place, minlength=len(distinct)), n_links)
    order = np.argsort(slots, kind="stable")
    times = _sums(often[order], np.bincount(slots, minlength=len(pairs)))
    rest = [None] * (len(texts) - 1)
    return {
        **{name: _sums(links.counts[words, k], sizes) for k, name in enumerate(_COUNTS)},
        "groups_sha256": ["" if empty else sha256(b";".join(map(links.groups.__getitem__, found))).hexdigest()
                          for empty, found in zip(bad, numbers, strict=True)],
        "words": list(map(_packed, np.split(place, np.cumsum(sizes)[:-1]))),
        "pairs": [pairs, *rest], "times": [times, *rest],
        "word_sizes": [_packed(n_links), *rest], "word_links": [_packed(slots), *rest],
    }


def _lots(files):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, lot = _aligner(*files.value), TaskContext.get().partitionId() << 32
        kinds = {"words": pa.binary(), "word_sizes": pa.binary(), "word_links": pa.binary(),
                 "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()), "groups_sha256": pa.string()}
        for batch in batches:
            _, offsets = arrays.text_bytes(batch.column("text"))
            for i, j in arrays.blocks(offsets, LOT_BYTES):
                found = _aligned(batch.column("text").slice(i, j - i).to_pylist(), aligner)
                columns = {"doc_id": batch.column("doc_id").slice(i, j - i), "lot": pa.array(np.full(j - i, lot))} | {
                    name: pa.array(values, kinds.get(name, pa.int64())) for name, values in found.items()}
                names = [field.split()[0] for field in _LOT.split(", ")]
                yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)
                lot += 1
        aligner.forget()
    return rows


def _add_counts(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the counts of each text's links; both tables hold one lot."""
    slot = pairs.column("slot").to_numpy()
    lot = next(i for i, sizes in enumerate(texts.column("word_sizes")) if sizes.is_valid)
    sizes, links = (_unpacked(texts.column(name)[lot].as_py()) for name in ("word_sizes", "word_links"))
    words = [_unpacked(w) for w in texts.column("words").to_pylist()]
    every = np.concatenate(words)
    result = texts.select(["doc_id", *_COUNTS, "groups_sha256"])
    for name, column in (("n_best", "is_best"), ("count_sum", "links")):
        of_pair = np.zeros(pairs.num_rows, np.int64)
        of_pair[slot] = pairs.column(column).to_numpy()
        sums = _sums(_sums(of_pair[links], sizes)[every], np.fromiter(map(len, words), np.int64, len(words)))
        result = result.append_column(name, pa.array(sums))
    return result


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align the tokens of two vocabularies and tell how common each link is in the whole corpus.

    ``byte_vocabulary`` is the JSON of a byte-level BPE tokenizer (A), which reads
    a space and the text; ``piece_model`` a sentencepiece model (B), which adds the
    space itself. Both paths are read where the job is planned. Special tokens
    aren't added, and their strings are plain text.

    Returns for every row ``doc_id``, the tokens ``n_a`` and ``n_b``, the groups
    ``n_groups``, the pairs of tokens that share bytes (``n_links``) or a group
    (``n_shared``), ``groups_sha256`` of the ids of all groups, ``n_best``: links
    whose id pair is the most common one of its B id, ties included, and
    ``count_sum``: how often the id pairs of the links are linked in the corpus.

    Texts that are null or empty, or that the tokens don't spell exactly, have no
    tokens: zeros and an empty string. Repeated rows count each. No rows give no
    rows. Other columns are ignored. Texts are aligned and counted in lots of some
    megabytes; a longer text is a lot of its own.
    """
    with open(byte_vocabulary, encoding="utf-8") as file:
        spec = file.read()
    with open(piece_model, "rb") as file:
        model = file.read()
    files = docs.sparkSession.sparkContext.broadcast((spec, model))
    rows = id_and_text(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = cut_lineage(rows.mapInArrow(_lots(files), _LOT))
    # Pairs are few next to links: a lot names each one once.
    pairs = texts.filter("pairs is not null").select(
        "lot", F.posexplode(F.arrays_zip("pairs", "times")).alias("slot", "pair")).select(
        "lot", "slot", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times"))
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("links"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    counts = counts.withColumn("is_best", (F.col("links") == F.max("links").over(of_b)).cast("long"))
    known = pairs.join(counts, "pair").select(F.col("lot").alias("in_lot"), "slot", "links", "is_best")
    return texts.drop("pairs", "times").groupBy("lot").cogroup(known.groupBy("in_lot")).applyInArrow(
        _add_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, "
        "groups_sha256 string, n_best long, count_sum long")
