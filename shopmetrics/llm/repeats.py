"""Removal of long passages that stand earlier in the corpus.

The texts are parsed into phrases, as for the suffix array of a highly
repetitive text: a rolling hash picks trigger positions by content alone, so
equal passages fall into equal phrases. Here the trigger of a string of 100
bytes is its smallest hash, and neighbouring strings with one trigger make up a
phrase. Phrases overlap, and each string lies in exactly one.

The dictionary holds each distinct phrase with its first place in the corpus;
all later copies of a phrase repeat earlier text as a whole. What remains are
distinct phrases with the same trigger, such as those at the ends of a shared
passage. Only their strings are sorted, and all but the first of equal ones are
repeats. Unique text never gets beyond the parse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.llm.arrow import bytes_and_bounds
from shopmetrics.llm.shingles import mixed
from shopmetrics.llm.tables import read, stored, text_bytes

STRING = 100
GRAM = 16
GRAMS = STRING - GRAM + 1
#: String starts parsed at once, which bounds a task's memory whatever a text's length.
BLOCK = 1 << 19
#: Phrases with one trigger that one task searches for equal strings.
TOGETHER = 20_000
_PLACE = np.uint64((1 << 20) - 1)
_RANDOM = np.random.default_rng(17)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class Parser:
    """Phrases and string hashes of byte arrays."""

    def __init__(self):
        steps = np.full(BLOCK + STRING + 1, _BASE, np.uint64)
        back = np.full(len(steps), pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        self.power, self.inverse = np.multiply.accumulate(steps), np.multiply.accumulate(back)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``hashed`` gets the hash of any stretch."""
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self.power[: len(data)], dtype=np.uint64)])

    def hashed(self, sums: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[first]) * self.inverse[first] + (end - first).astype(np.uint64))

    def blocks(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for at in range(0, len(data) - STRING + 1, BLOCK):
            yield at, data[at : at + BLOCK + STRING - 1]

    def phrases(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """First and last string start, trigger position and hash, and phrase hash."""
        sums = self.sums(data)
        place = np.arange(len(data) - GRAM + 1)
        grams = self.hashed(sums, place, place + GRAM)
        least = (grams & ~_PLACE) | place.astype(np.uint64)
        width = 1
        while width * 2 <= GRAMS:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < GRAMS:
            least = np.minimum(least[: width - GRAMS], least[GRAMS - width :])
        trigger = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        last = np.append(first[1:], len(trigger)) - 1
        return first, last, trigger[first], grams[trigger[first]], self.hashed(sums, first, last + STRING)


def parsed(docs: DataFrame) -> DataFrame:
    """trigger, phrase, doc_id, copy, first and last (string starts) of all phrases in (doc_id, copy, body)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, names = Parser(), ["trigger", "phrase", "doc_id", "copy", "first", "last"]
        for batch in batches:
            data, bounds = bytes_and_bounds(batch.column("body"))
            ids, copies, found, size = batch.column("doc_id").to_numpy(), batch.column("copy").to_numpy(), [], 0
            for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                for at, block in parser.blocks(data[a:b]):
                    first, last, _, trigger, phrase = parser.phrases(block)
                    found.append(((trigger >> np.uint64(32)).astype(np.uint32).view(np.int32), phrase.astype(np.int64), np.full(len(first), ids[row]), np.full(len(first), copies[row]), first + at, last + at))
                    size += len(first)
                if found and (size > 200_000 or row == len(ids) - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                    found, size = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return docs.mapInArrow(run, "trigger int, phrase long, doc_id long, copy int, first long, last long")


def _open_strings(texts: DataFrame) -> DataFrame:
    """hash, doc_id, copy and first of each string in the phrases that are still in question.

    Expects doc_id, copy, body and phrases, a list of (first, last) string starts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser()
        for batch in batches:
            data, bounds = bytes_and_bounds(batch.column("body"))
            for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                listed = batch.column("phrases")[row].values
                first, last = (listed.field(name).to_numpy() for name in ("first", "last"))
                for at, block in parser.blocks(data[a:b]):
                    own = (first >= at) & (first < at + BLOCK)
                    length = last[own] - first[own] + 1
                    starts = np.repeat(first[own] - at - np.cumsum(length) + length, length) + np.arange(length.sum())
                    hashes = parser.hashed(parser.sums(block), starts, starts + STRING).astype(np.int64)
                    doc, copy = (np.full(len(starts), batch.column(c)[row].as_py(), k) for c, k in (("doc_id", np.int64), ("copy", np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hashes, doc, copy, starts + at)], ["hash", "doc_id", "copy", "first"])

    return texts.mapInArrow(run, "hash long, doc_id long, copy int, first long")


def _phrase_texts(texts: DataFrame) -> DataFrame:
    """trigger, doc_id, copy, first and text of the phrases listed in (doc_id, copy, body, phrases)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, lists = batch.column("body"), batch.column("phrases")
            phrases = lists.flatten()
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            data, bounds = bytes_and_bounds(bodies)
            first, last = (phrases.field(name).to_numpy() for name in ("first", "last"))
            for at in range(0, len(rows), 10_000):
                part = slice(at, at + 10_000)
                starts, ends = bounds[rows[part]] + first[part], bounds[rows[part]] + last[part] + STRING
                cut = pa.array([data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                ids = [batch.column(c).take(pa.array(rows[part])) for c in ("doc_id", "copy")]
                yield pa.RecordBatch.from_arrays([phrases.field("trigger")[part], *ids, phrases.field("first")[part], cut], ["trigger", "doc_id", "copy", "first", "text"])

    return texts.mapInArrow(run, "trigger int, doc_id long, copy int, first long, text binary")


def _later_strings(groups: DataFrame) -> DataFrame:
    """doc_id, copy and first of each string that has an earlier equal in its group's phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser()
        for batch in batches:
            for row in range(batch.num_rows):
                phrases = batch.column("phrases")[row].values
                data, bounds = bytes_and_bounds(phrases.field("text"))
                length = np.diff(bounds) - STRING + 1
                owner = np.repeat(np.arange(len(length)), length)
                inside = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
                hashes = np.zeros(len(owner), np.uint64)
                for at in range(0, len(length), 1000):
                    low, high = bounds[at], bounds[min(at + 1000, len(length))]
                    own = (owner >= at) & (owner < at + 1000)
                    starts = bounds[owner[own]] + inside[own] - low
                    hashes[own] = parser.hashed(parser.sums(data[low:high]), starts, starts + STRING)
                doc, copy, first = (phrases.field(c).to_numpy()[owner] for c in ("doc_id", "copy", "first"))
                first = first + inside
                order = np.lexsort((first, copy, doc, hashes))
                opens = np.flatnonzero(np.append(True, hashes[order[1:]] != hashes[order[:-1]]))
                lead = order[np.repeat(opens, np.diff(np.append(opens, len(order))))]
                # A row that occurs twice does not repeat itself.
                later = order[(doc[order] != doc[lead]) | (copy[order] != copy[lead]) | (first[order] != first[lead])]
                yield pa.RecordBatch.from_arrays([pa.array(c[later]) for c in (doc, copy, first)], ["doc_id", "copy", "first"])

    return groups.mapInArrow(run, "doc_id long, copy int, first long")


def repeated_strings(docs: DataFrame, keys: list[str], together: int = TOGETHER) -> DataFrame:
    """doc_id, copy, first and last: starts of 100-byte strings that stand earlier in ``docs`` (doc_id, copy, body).

    ``keys`` are the columns that tell texts apart: doc_id, and copy if ids repeat.
    Up to ``together`` phrases with one trigger are searched by one task; the
    strings of more are dealt out over the cluster.
    """
    same_trigger, same_phrase = Window.partitionBy("trigger"), Window.partitionBy("trigger", "phrase").orderBy("doc_id", "copy", "first")
    shared = stored(
        parsed(docs)
        .withColumn("again", F.rank().over(same_phrase) > 1)
        .withColumn("kinds", F.sum(F.when(F.col("again"), 0).otherwise(1)).over(same_trigger))
        .where("again or kinds > 1")
        .select("trigger", "doc_id", "copy", "first", "last", "again", "kinds"),
        "repeat-phrases",
    )

    def texts(which: str) -> DataFrame:
        listed = shared.where("not again").where(which).groupBy(*keys).agg(F.collect_list(F.struct("trigger", "first", "last")).alias("phrases"))
        return docs.join(listed, keys).select("doc_id", "copy", "body", "phrases")

    groups = _phrase_texts(texts(f"kinds <= {together}")).groupBy("trigger").agg(F.collect_list(F.struct("doc_id", "copy", "first", "text")).alias("phrases"))
    by_string = Window.partitionBy("hash").orderBy("doc_id", "copy", "first")
    dealt = _open_strings(texts(f"kinds > {together}")).withColumn("again", F.rank().over(by_string) > 1).where("again")
    later = _later_strings(groups.select("phrases")).union(dealt.select("doc_id", "copy", "first"))
    return shared.where("again").select("doc_id", "copy", "first", "last").union(later.select("doc_id", "copy", "first", F.col("first").alias("last")))


def without_repeats(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Cut from the texts of ``docs`` (doc_id, text) every byte of a repeated passage.

    A passage is repeated when it consists of strings of 100 bytes that also
    start earlier: in a document with a smaller doc_id, or further up in the
    same one. Whether a string repeats is judged on the texts as they came.
    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept
    (the remaining bytes, which may end within a character). Null counts as
    empty; texts under 100 bytes stay whole. Different texts with one id follow each
    other by their hash; rows that repeat both id and text are cut alike, and not
    for repeating each other. Rows without an id stay whole and make nothing else
    repeat. Other columns are ignored; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("body"))
    named = rows.where("doc_id is not null")
    unique = named.groupBy("doc_id").count().where("count > 1").isEmpty()
    keys = ["doc_id"] if unique else ["doc_id", "copy"]
    named = named.select("doc_id", (F.lit(0) if unique else F.hash("body")).alias("copy"), "body")
    cuts = repeated_strings(named, keys, together).groupBy(*keys).agg(F.collect_list(F.struct("first", "last")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for whole in batches:
            for part in range(0, whole.num_rows, 1000):
                batch = whole.slice(part, 1000)
                data, bounds = bytes_and_bounds(batch.column("body"))
                out = []
                for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    text, cut = data[a:b], batch.column("cuts")[row]
                    edges = np.zeros(len(text) + 1, np.int64)
                    if cut.is_valid:
                        np.add.at(edges, cut.values.field("first").to_numpy(), 1)
                        np.add.at(edges, cut.values.field("last").to_numpy() + STRING, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                    out.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
                columns = [pa.array(c, k) for c, k in zip(zip(*out), [*[pa.int64()] * 3, pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    # The same rows in the same order of columns: Spark then moves the texts once for all joins.
    marked = named.join(cuts, keys, "left").select("doc_id", "body", "cuts")
    nameless = rows.where("doc_id is null").select("doc_id", "body", F.lit(None).cast(marked.schema["cuts"].dataType).alias("cuts"))
    return marked.union(nameless).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_removed(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    return without_repeats(read(spark, location, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
