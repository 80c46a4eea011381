"""Token links against a loop over byte ranges, with the libraries' own tokens of whole texts."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridcast.llm.token_alignment import Matrix, align_tokens, product
from gridcast.llm.token_counts import byte_letters

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts):
    a_library, b_library = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_library.encode_special_tokens = True
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    spell_b = lambda i: bytes([int(b_library.id_to_piece(i)[3:5], 16)]) if b_library.is_byte(i) else b_library.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        tokens, links, groups, shared = [], [], [], 0
        for ids, spell in ((a_library.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(byte[x] for x in a_library.id_to_token(i))),
                           (b_library.encode(text or ""), spell_b)):
            at, spans = 0, []
            for i in ids:
                spans.append((i, at, at := at + len(spell(i))))
            tokens.append(spans if b"".join(map(spell, ids)) == f" {text}".encode() else None)
        if text and None not in tokens:
            links = [(i, j) for i, x, y in tokens[0] for j, u, v in tokens[1] if x < v and u < y]
            start = 0
            for end in sorted({t[2] for t in tokens[0]} & {t[2] for t in tokens[1]}):
                inside = [[i for i, _, y in side if start < y <= end] for side in tokens]
                groups.append("|".join(",".join(map(str, ids)) for ids in inside))
                shared += len(inside[0]) * len(inside[1])
                start = end
        else:
            tokens = [[], []]
        counts.update(links)
        found.append((len(tokens[0]), len(tokens[1]), len(groups), links, shared, sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [(a, b, g, len(links), shared, digest, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
            for a, b, g, links, shared, digest in found]


def test_links_equal_brute_force(spark):
    texts = ["", None, " ", "  ", "a  b", " a", "a ", "a\n\nb  c \n ", "▁x y", "x▁y", "<s> hi</s> <unk>", "<|endoftext|> x", "éß 東京 \U0001F600‍\U0001F469",
             "it's 123 \t\tx", "a b  c", "\x00\x01", "ﬁ ½ é", "a" * 300, "\r\n x", "tokenization of unbelievable words, tokenization", "tokenization", "tokenization"]
    docs = spark.createDataFrame([(i % 20, t, 1, "") for i, t in enumerate(texts)], "doc_id long, text string, lot int, pairs string")
    got = [tuple(r) for r in align_tokens(docs, *PATHS).collect()]
    assert sorted(got) == sorted((i % 20, *row) for i, row in enumerate(brute_force(texts)))


def test_very_long_text_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "over and  over " * 600_000)], "doc_id long, text string")
    row = align_tokens(docs, *PATHS).first()
    assert row.doc_id is None and row.n_a > 1_800_000 and row.n_best == row.n_links
    assert align_tokens(docs.limit(0), *PATHS).collect() == []


def test_product_equals_dense_product():
    rng = np.random.default_rng(1)
    a, b = (rng.random(shape) < 0.3 for shape in ((7, 9), (9, 5)))
    sparse = lambda m: Matrix(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1])
    rows, columns, values = product(sparse(a), sparse(b))
    dense = np.zeros((7, 5), int)
    dense[rows, columns] = values
    assert (dense == a.astype(int) @ b.astype(int)).all()
    assert len(rows) == np.count_nonzero(dense)
