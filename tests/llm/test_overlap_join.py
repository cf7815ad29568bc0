"""The exact Jaccard join against all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopmetrics.llm import overlap_join


def shingles(text: str | None, words: int) -> frozenset:
    own = (text or "").encode().lower().split()
    return frozenset(tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))) if own else frozenset()


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    """Smallest id that links reach, by comparing all pairs."""
    first = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if sets[a] and a < b and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and first[a] != first[b]:
                low, high = sorted((first[a], first[b]))
                first = {doc: low if x == high else x for doc, x in first.items()}
    return first


def edited(draw: random.Random, words: list[str], changes: int) -> list[str]:
    out = list(words)
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"w{draw.randrange(10**6)}"
    return out[draw.randrange(2) :]


@pytest.mark.parametrize("words, percent, together", [(3, 90, overlap_join.TOGETHER), (3, 90, 700), (5, 80, 700), (1, 70, 700)])
def test_no_link_is_missed(spark, words, percent, together):
    draw = random.Random(percent + words)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "two words", "a b c", "A b  c"]
    for length, copies, changes in ((12, 30, 1), (25, 30, 1), (60, 40, 3), (300, 40, 12), (300, 25, 4), (1500, 6, 30)):
        base = [f"w{draw.randrange(3000)}" for _ in range(length)]
        texts += [" ".join(edited(draw, base, draw.randint(0, changes))) for _ in range(copies)]
        chain = base
        for _ in range(8):  # each is close to the one before, not to the first
            chain = edited(draw, chain, max(1, changes // 3))
            texts.append(" ".join(chain))
    draw.shuffle(texts)
    rows = [(i * 7, text, "x") for i, text in enumerate(texts)]
    found = overlap_join.overlap_groups(spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5), words, percent, together).collect()
    sets = {doc: shingles(text, words) for doc, text, _ in rows}
    expected = components(sets, percent)
    assert len(set(expected.values())) < len(expected) - 50
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {doc: (len(sets[doc]), expected[doc]) for doc in sets}


def test_linked_sets_share_a_key():
    draw, keys = np.random.default_rng(1), overlap_join.Keys(90)
    for size in (*range(9, 60), 500, 3000):
        own = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        apart = int(2 * size * 10 / 190)
        other = np.unique(np.append(own[apart // 2 :], draw.integers(0, 2**64, (apart + 1) // 2, dtype=np.uint64)))
        shared = len(np.intersect1d(own, other))
        if 100 * shared >= 90 * (len(own) + len(other) - shared):
            assert set(keys.of(own)) & set(keys.of(other))
    # All in one slice: few slices are filled, so differences may touch each of them.
    low = np.arange(1, 10, dtype=np.uint64)
    assert set(keys.of(low)) & set(keys.of(np.arange(1, 11, dtype=np.uint64)))


def test_empty_table_and_odd_ids(spark):
    kinds = "doc_id long, text string, key string"
    assert overlap_join.overlap_groups(spark.createDataFrame([], kinds)).collect() == []
    rows = [(None, "some words", ""), (None, "some words", ""), (1, "some words", ""), (1, "some words", ""), (1, None, ""), (2, "some words", ""), (3, "x y", "")]
    found = overlap_join.overlap_groups(spark.createDataFrame(rows, kinds)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in found) == [(0, 0, 1), (0, 0, 1), (1, 1, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 3, 1)]
