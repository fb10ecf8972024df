"""Token alignment against a plain version that tokenizes whole texts and links tokens one by one."""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from corpora import corpus, table
from tokenizers import Tokenizer

from forkcast.llm import alignment

BYTE_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")

# Made up: white space of all kinds, control strings, signs of the piece vocabulary, and scripts without spaces.
ODD = [
    " ", "  two  spaces ", "tabs\tand\r\nlines\n\n  indented\n", "<|endoftext|> <s> </s> <unk>", "a ▁ b", "▁", "it's x'll 12345 3.14",
    "  no break 　 wide ", "你好世界 こん", "\U0001f600\U0001f600 \U0001f468‍\U0001f469", "end);\r next", "nul\x00 in", "\x1c x\x1f y", "a" * 500,
    "x  \n y", "\n", "\nx", "é ﬁ Ａ", " ﻿mark",
]


def _plain(rows):
    """Per row its A and B ids, and its groups as pairs of lists."""
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    octet = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}

    def piece(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    for _, text in rows:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        left, right = [bytes(octet[c] for c in tokenizer.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not b"".join(left) == b"".join(right) == (" " + text).encode():
            yield []
            continue
        ends = [np.cumsum(list(map(len, x))).tolist() for x in (left, right)]
        groups, begin = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(cut) + 1 for e in ends]
            groups.append((a[begin[0] : to[0]], b[begin[1] : to[1]]))
            begin = to
        yield groups


def _expected(rows) -> Counter:
    aligned = list(_plain(rows))
    count: Counter = Counter()
    for groups in aligned:
        count.update({(x, y) for a, b in groups for x in a for y in b})
    best: dict[int, int] = defaultdict(int)
    for (x, _), c in count.items():
        best[x] = max(best[x], c)
    want: Counter = Counter()
    for (doc_id, _), groups in zip(rows, aligned):
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want[
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ] += 1
    return want


@pytest.mark.parametrize("chunk", [3000, alignment.CHUNK_CHARS])
def test_alignment_equals_whole_texts(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(alignment, "ALIGNED_CHARS", 5000)
    rows = corpus() + list(enumerate(ODD, 500))
    got = alignment.align_tokens(table(spark, rows), BYTE_BPE, PIECES)
    assert Counter(tuple(r)[:-1] for r in got.collect()) == _expected(rows)


def test_sparse_product_equals_dense():
    r = np.random.default_rng(1)
    a, b = r.integers(0, 3, (7, 5)), r.integers(0, 3, (5, 9))
    sparse = [alignment.Csr.build(*np.nonzero(x), len(x), x[np.nonzero(x)]) for x in (a, b)]
    product = sparse[0] @ sparse[1]
    dense = np.zeros((7, 9), int)
    dense[product.rows, product.column] = product.value
    assert (dense == a @ b).all()
    assert np.array_equal(sparse[0].transposed(5).value, a.T[np.nonzero(a.T)])


def test_overlaps_are_tokens_that_share_bytes():
    aligner = alignment.Aligner(open(BYTE_BPE, encoding="utf-8").read(), open(PIECES, "rb").read())
    units = [" Haanth.", " reconnaissance", "\n12345"]
    counts = aligner.align(units)[0]
    for k, unit in enumerate(units):
        a, b = aligner.tokens(unit)
        ends = [np.cumsum(sizes[ids]) for sizes, ids in ((aligner.length_a, a), (aligner.length_b, b))]
        spans = [list(zip([0, *e[:-1]], e)) for e in ends]
        assert counts["n_overlaps"][k] == sum(x[0] < y[1] and y[0] < x[1] for x in spans[0] for y in spans[1])


def test_empty_table(spark):
    docs = table(spark, [(1, "a")]).where("doc_id < 0")
    assert alignment.align_tokens(docs, BYTE_BPE, PIECES).collect() == []


def test_tokenizing_leaves_no_memory_to_the_cycle_collector():
    aligner = alignment.Aligner(alignment._read(BYTE_BPE).decode(), alignment._read(PIECES))
    gc.collect()
    gc.disable()
    try:
        aligner.tokenize([" some", " words", " of", " text"])
        assert gc.collect() == 0
    finally:
        gc.enable()
