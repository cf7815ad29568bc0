"""Token alignment against whole-text tokenization and plain counting. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shopmetrics.llm import token_alignment
from shopmetrics.llm.packing import byte_letters

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
BLANKS = (" ", " ", " ", " ", "  ", "\n", " \n", "\t", " ", "　 ", "\x1c", " \r\n ")
WORDS = ("The", "tokenization", "of", "naïve", "façade", "don't", "日本語", "🙂🙃", "x=1.25;", "<|endoftext|>", "<s>", "<0x41>", "Straße", "aaaaaaa", "é", "—", "1234567", "\x00", "Ａ")


def texts() -> list[str | None]:
    draw = random.Random(4)
    out = ["".join(draw.choice(WORDS) + draw.choice(BLANKS) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    return [*out, *(f" {text}" for text in out[:20]), None, "", " ", "   ", "\n", "a▁b", "so ▁ it", "word " * 3000, "a" * 5000, out[0]]


def plain(texts: list[str | None]) -> list[tuple]:
    """The same figures from whole texts, link by link."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    aligned = []
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False)
        b = second.encode(text or "")
        parts_a = [bytes(letters.get(c, ord(c) & 255) for c in token) for token in a.tokens]
        parts_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
            aligned.append([])
            continue
        ends_a, ends_b = (np.cumsum(list(map(len, parts))) for parts in (parts_a, parts_b))
        common = np.intersect1d(ends_a, ends_b)
        groups = defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate(((a.ids, ends_a), (b, ends_b))):
            for i, end in zip(ids, ends):
                groups[int(np.searchsorted(common, end))][side].append(i)
        aligned.append([groups[i] for i in sorted(groups)])
    links = [[(x, y) for own_a, own_b in groups for x in own_a for y in own_b] for groups in aligned]
    counts = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [
        (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(own),
            sum(counts[pair] == most[pair[0]] for pair in own), sum(counts[pair] for pair in own),
            ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups),
        )
        for groups, own in zip(aligned, links)
    ]


@pytest.mark.parametrize("pairs", [token_alignment.PAIRS, 150])
def test_alignment_of_whole_texts(spark, pairs):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, n_best int").repartition(20)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *FILES, pairs).collect()}
    assert found == dict(enumerate(plain([text for _, text in rows])))


@pytest.mark.parametrize("together", [1, 300])
def test_texts_are_aligned_alike_in_any_company(monkeypatch, together):
    monkeypatch.setattr(token_alignment, "TOGETHER", together)
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        own = token_alignment.Aligner(first.read(), second.read())
    some = [text or "" for text in texts()]
    found = []
    for batch in token_alignment._together([pa.record_batch([some], ["text"])]):
        words, number, bounds = own.read(batch.column("text").to_pylist())
        written = words.written().to_pylist()
        found += [";".join(written[i] for i in number[a:b]) for a, b in zip(bounds, bounds[1:])]
    assert found == [row[-1] for row in plain(some)]


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).choice(10**12, size, replace=False)
    table = token_alignment.PairTable(keys)
    assert sorted(table.find(keys)) == list(range(size))
    assert (table.find(np.arange(10**12, 10**12 + 100)) == -1).all()


def test_empty_table_and_rows_without_ids(spark):
    kinds = "doc_id long, text string"
    assert token_alignment.align_tokens(spark.createDataFrame([], kinds), *FILES).collect() == []
    found = token_alignment.align_tokens(spark.createDataFrame([(None, "word"), (1, "word"), (1, "word"), (2, None)], kinds), *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.n_best, r.count_sum) for r in found) == [(0, 1, 1, 3), (1, 1, 1, 3), (1, 1, 1, 3), (2, 0, 0, 0)]
