"""How the sources of each language differ in their words.

Counts of terms by source form a matrix that is mostly empty. A k-squared tree
halves it again and again in both directions and keeps only the quadrants that
hold a count. All pairs of sources walk down this tree together: where neither
has a count, every term has the same distance, so the whole quadrant is priced at
once; elsewhere the walk goes on to single counts.

The matrix is cut by terms over the cluster. Prices are whole numbers, so the
sums are exact in any order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.llm.arrow import list_bounds
from shopmetrics.llm.tables import read, stored

#: Documents of a language that a term must occur in.
LEAST_DOCS = 30
#: Terms listed for each group.
TOP_TERMS = 50
SCALE_STEPS, STEP = 3, 1000
SMOOTHING = 5
#: Distinct terms that a task counts before it passes them on, and counts in one block of the matrix.
HELD, BLOCK = 500_000, 100_000
#: Quadrant pairs that are walked at once.
FRONTIER = 1 << 20
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and docs (that hold it), added up within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = defaultdict(Counter), defaultdict(Counter), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in counts.items():
                terms = list(own)
                columns = [[lang] * len(terms), [source] * len(terms), terms, list(own.values()), list(map(held[lang, source].__getitem__, terms))]
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                columns[2] = [term.decode() for term in terms]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text"))):
                words = text.as_py().encode().translate(_LETTERS).split()
                group = (lang.as_py(), source.as_py())
                size -= len(counts[group])
                counts[group].update(words)
                held[group].update(set(words))
                size += len(counts[group])
                if size > HELD:
                    yield from rows()
                    counts.clear()
                    held.clear()
                    size = 0
        yield from rows()

    columns = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")]
    return docs.select(*columns).mapInArrow(run, "lang string, source string, term string, n long, docs long")


def prices(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / total), digit by digit so that nothing overflows."""
    rest, out = counts + SMOOTHING, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    whole, rest = np.divmod(rest, totals)
    out += whole
    for _ in range(SCALE_STEPS):
        digit, rest = np.divmod(rest * STEP, totals)
        out = out * STEP + digit
    return out + 1


class QuadTree:
    """The nonzero cells of a matrix, and on each level the quadrants that hold any."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, shape: tuple[int, int]):
        self.shape, self.height = shape, max(1, int(max(shape) - 1).bit_length())
        cell = row << self.height | column
        order = np.argsort(cell)
        self.cells, self.values = cell[order], value[order]
        self.levels = [np.unique((row >> up) << self.height | column >> up) for up in range(self.height + 1)]

    def holds(self, up: int, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Whether quadrants, ``up`` levels above single cells, hold any count."""
        known, wanted = self.levels[up], row << self.height | column
        return known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted if len(known) else np.zeros(len(row), bool)

    def at(self, row: np.ndarray, column: np.ndarray, empty: np.ndarray) -> np.ndarray:
        """The values of cells, and for those without a count their row's ``empty``."""
        wanted = row << self.height | column
        place = np.minimum(np.searchsorted(self.cells, wanted), len(self.cells) - 1)
        return np.where(self.cells[place] == wanted, self.values[place], empty[row])

    def distances(self, empty: np.ndarray) -> np.ndarray:
        """Sum over all columns of the distance between each two rows, the first one lower."""
        rows, columns = self.shape
        out = np.zeros((rows, rows), np.int64)
        start = np.zeros(1, np.int64)
        waiting = [(self.height, start, start, start)]
        while waiting:
            up, a, b, column = waiting.pop()
            if len(a) > FRONTIER:
                half = len(a) // 2
                waiting += [(up, a[:half], b[:half], column[:half]), (up, a[half:], b[half:], column[half:])]
                continue
            filled = self.holds(up, a, column) | self.holds(up, b, column)
            if not filled.all():
                width = np.minimum((column[~filled] + 1) << up, columns) - (column[~filled] << up)
                self._price(out, up, a[~filled], b[~filled], width, empty)
            a, b, column = a[filled], b[filled], column[filled]
            if up == 0:
                np.add.at(out, (a, b), np.abs(self.at(a, column, empty) - self.at(b, column, empty)))
            elif len(a):
                child = np.arange(8)
                a, b, column = ((x[:, None] * 2 + (child >> bit & 1)).ravel() for x, bit in ((a, 2), (b, 1), (column, 0)))
                inside = (a <= b) & (b << (up - 1) < rows) & (column << (up - 1) < columns)
                waiting.append((up - 1, a[inside], b[inside], column[inside]))
        return np.triu(out, 1)

    @staticmethod
    def _price(out: np.ndarray, up: int, a: np.ndarray, b: np.ndarray, width: np.ndarray, empty: np.ndarray) -> None:
        """Add the distances within quadrant pairs that hold no count."""
        pairs, which = np.unique(a << 32 | b, return_inverse=True)
        widths = np.zeros(len(pairs), np.int64)
        np.add.at(widths, which, width)
        for pair, total in zip(pairs.tolist(), widths.tolist()):
            first, second = (slice(x << up, (x + 1) << up) for x in (pair >> 32, pair & 0xFFFFFFFF))
            out[first, second] += total * np.abs(empty[first, None] - empty[None, second])


def _compared(blocks: DataFrame, top: int) -> DataFrame:
    """lang, source, part, item and value of each block of the matrix.

    Expects lang, sources (source, n), kept (terms of the language) and cells
    (source, term, n) with all counts of the block's terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "source", "part", "item", "value"]
        for batch in batches:
            for row in range(batch.num_rows):
                lang, kept = batch.column("lang")[row].as_py(), batch.column("kept")[row].as_py()
                listed, cells = batch.column("sources")[row].values, batch.column("cells")[row].values
                sources, words = listed.field("source").to_pylist(), listed.field("n").to_numpy()
                number = {source: i for i, source in enumerate(sources)}
                own = np.array([number[x] for x in cells.field("source").to_pylist()], np.int64)
                term = cells.field("term").dictionary_encode()
                column, terms = term.indices.to_numpy().astype(np.int64), term.dictionary.to_pylist()
                n = cells.field("n").to_numpy()
                totals = np.maximum(1, words + SMOOTHING * kept)
                price = prices(n, totals[own])
                tree = QuadTree(own, column, price, (len(sources), len(terms)))
                apart = tree.distances(prices(np.zeros(len(sources), np.int64), totals)) if terms else np.zeros((len(sources), len(sources)), np.int64)
                for i, source in enumerate(sources):
                    values = apart[i] + apart[:, i]
                    others = [j for j in range(len(sources)) if j != i]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in ([lang] * len(others), [source] * len(others), ["pair"] * len(others), [sources[j] for j in others], values[others])] if others else [pa.array([], k) for k in (*[pa.string()] * 4, pa.int64())], names)

                whole = np.zeros(len(terms), np.int64)
                np.add.at(whole, column, n)
                above = price - prices(whole, max(1, int(words.sum()) + SMOOTHING * kept))[column]
                best = [(own[i], -above[i], terms[column[i]].encode(), i) for i in np.flatnonzero(above > 0).tolist()]
                best.sort()
                chosen, place, last = [], 0, None
                for source, _, _, i in best:
                    place, last = (place + 1 if source == last else 1), source
                    if place <= top:
                        chosen.append(i)
                found = [[lang] * len(chosen), [sources[own[i]] for i in chosen], ["term"] * len(chosen), [terms[column[i]] for i in chosen], [int(above[i]) for i in chosen]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, (*[pa.string()] * 4, pa.int64()))], names)

    return blocks.select("lang", "sources", "kept", "cells").mapInArrow(run, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS, block: int = BLOCK) -> DataFrame:
    """How far the sources of each language in ``docs`` (lang, source, text) are apart.

    Terms are runs of letters A to Z, in lower case, and of all characters beyond
    ASCII; a language keeps those in at least ``least_docs`` of its documents. A
    source's price of a term is its share of the source's kept words, smoothed by
    5 for each term, in billionths. Returns lang, source, part, item, value, rank:

    * ``pair``: each other source, with the sum of all differences in price;
    * ``term``: the ``top`` terms that the source uses more than its language does.

    Null counts as empty text, language or source. Sources without kept terms are
    compared like others; other columns are ignored; an empty table gives no rows.
    """
    within = Window.partitionBy("lang", "term")
    summed = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(summed.withColumn("docs", F.sum("docs").over(within)).where(F.col("docs") >= least_docs).drop("docs"), "divergence-counts")

    groups = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = groups.join(words, ["lang", "source"], "left").groupBy("lang").agg(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n"))).alias("sources"))
    terms = kept.groupBy("lang", "term").agg(F.count("*").alias("cells")).groupBy("lang").agg(F.count("*").alias("kept"), F.ceil(F.sum("cells") / block).alias("blocks"))
    langs = stored(sources.join(terms, "lang", "left").fillna({"kept": 0, "blocks": 1}), "divergence-sources")

    dealt = kept.join(langs.select("lang", "blocks"), "lang").groupBy("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    cells = dealt.agg(F.collect_list(F.struct("source", "term", "n")).alias("cells"))
    none = F.expr("cast(array() as array<struct<source: string, term: string, n: bigint>>)")
    blocks = langs.join(cells, "lang", "left").withColumn("cells", F.coalesce("cells", none))
    found = stored(_compared(blocks, top), "divergence-values").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def divergence_audit(spark: SparkSession, location: str) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each."""
    return source_divergence(read(spark, location, "documents"))


# Reference SQL of the audit, used to test it.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
found AS (
    SELECT doc_id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM texts
),
kept AS (SELECT lang, term, count(*) AS total FROM found GROUP BY 1, 2 HAVING count(DISTINCT doc_id) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(total) AS words FROM kept GROUP BY 1),
groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (SELECT lang, source, term, count(*) AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (SELECT lang, source, coalesce(sum(n), 0) AS words FROM groups LEFT JOIN counts USING (lang, source) GROUP BY ALL),
priced AS (
    SELECT lang, source, term, coalesce(n, 0) AS n,
        1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // (sizes.words + 5 * v)::HUGEINT AS p,
        1 + 1000000000::HUGEINT * (total + 5) // (langs.words + 5 * v)::HUGEINT AS q
    FROM sizes JOIN langs USING (lang) JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN priced x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN priced y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    WHERE x.term IS NULL OR y.term IS NOT NULL GROUP BY ALL
),
listed AS (SELECT * FROM pairs UNION ALL SELECT lang, source, 'term', term, p - q FROM priced WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)))::INT AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 50
"""
