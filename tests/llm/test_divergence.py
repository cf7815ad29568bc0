"""The source divergence audit against SQL and against plain loops."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from shopmetrics.llm import divergence


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def in_sql(location: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{location}/documents.parquet')")
    return sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, request, folder):
    location = request.getfixturevalue("sf001" if folder == "sf0.01" else "odd")
    assert rows(divergence.divergence_audit(spark, location)) == in_sql(location)


@pytest.mark.parametrize("shape, filled", [((1, 1), 1), ((3, 9), 5), ((20, 70), 300), ((33, 5), 40), ((5, 40), 0)])
def test_joint_walk_prices_every_pair(shape, filled, monkeypatch):
    monkeypatch.setattr(divergence, "FRONTIER", 50)
    draw = np.random.default_rng(filled)
    cells = draw.choice(shape[0] * shape[1], filled, replace=False)
    empty = draw.integers(1, 9, shape[0])
    whole = np.repeat(empty[:, None], shape[1], axis=1)
    row, column, value = cells // shape[1], cells % shape[1], draw.integers(9, 99, filled)
    whole[row, column] = value
    found = divergence.QuadTree(row, column, value, shape).distances(empty)
    assert (found == np.triu(np.abs(whole[:, None] - whole[None]).sum(axis=2), 1)).all()


def test_prices_are_exact_beyond_64_bits():
    counts, totals = np.array([0, 7, 9 * 10**12, 10**13]), np.array([1, 3, 9 * 10**12 + 7, 3 * 10**13])
    assert divergence.prices(counts, totals).tolist() == [1 + 10**9 * (int(n) + 5) // int(t) for n, t in zip(counts, totals)]


def test_small_and_odd_tables(spark):
    kinds = "lang string, source string, text string, term string, n int"
    assert divergence.source_divergence(spark.createDataFrame([], kinds)).collect() == []
    # Made-up rows: one language without any kept term, one with a null source.
    texts = [("en", "a", "Red red Émile", "", 0), ("en", None, "red blue", "", 0), ("en", "c", None, "", 0), (None, "a", "x1y", "", 0), (None, "b", "?", "", 0)]
    found = rows(divergence.source_divergence(spark.createDataFrame(texts, kinds), least_docs=2, block=1))
    # red is the only kept term, so each source gives it the whole of its price.
    assert [r for r in found if r[0] == ""] == [("", "a", "pair", "b", 0, 1), ("", "b", "pair", "a", 0, 1)]
    assert {(r[1], r[3], r[4]) for r in found if r[0] == "en"} == {(a, b, 0) for a in ("", "a", "c") for b in ("", "a", "c") if a != b}
