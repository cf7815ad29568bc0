"""Exact Jaccard join of documents on word n-grams, by T-occurrence search.

Two sets that share ``percent`` percent of their union differ in few shingles. A
document's shingles are dealt by hash into a few more slices than that, so at
least one slice is the same in both: its hash is a key under which they meet.
Sets of unlike size never meet, and equal sets count once.

Documents that meet are searched with inverted lists, one for each shingle. A
match must stand on T of a document's lists. Short lists are merged with a heap,
and what stands on enough of them is looked up in the long lists by binary
search (DivideSkip). What reaches the overlap is linked.

Only links that join two groups matter. So each document first meets the one it
shares most keys with, which settles large groups of copies in linear time. Then
documents under one key that are still apart are searched in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.arrow import list_bounds
from shopmetrics.llm.components import connected_components
from shopmetrics.llm.shingles import mixed, shingle_sets
from shopmetrics.llm.tables import read, stored, text_bytes

#: Shingles that one task searches together.
TOGETHER = 1_000_000
#: Cost of a binary search relative to a merge step, which decides how many lists count as long.
PROBE = 0.0085
_CLASS, _SLICE = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD1342543DE82EF95)


def size_classes(percent: int, longest: int) -> list[int]:
    """First size of each class; sets that may be linked lie in the same or neighbouring ones."""
    edges = [max(1, percent // (100 - percent)) if percent < 100 else 1]
    while edges[-1] <= longest:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


class Keys:
    """Keys of sorted sets of hashes, one of which any two linked sets share."""

    def __init__(self, percent: int):
        self.percent, self.edges = percent, size_classes(percent, 1 << 40)

    def of(self, own: np.ndarray) -> np.ndarray:
        at = int(np.searchsorted(self.edges, len(own), "right")) - 1
        return np.concatenate([self.in_class(own, at), self.in_class(own, at + 1)]) if at >= 0 else np.zeros(0, np.int64)

    def in_class(self, own: np.ndarray, at: int) -> np.ndarray:
        """Keys for meeting sets whose larger one is in class ``at``."""
        apart = 2 * (self.edges[at + 1] - 1) * (100 - self.percent) // (100 + self.percent)
        slices = apart + 1 + max(2, apart // 8)
        place = (own >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        own_class = np.array([at], np.uint64) * _CLASS
        keys = mixed(np.add.reduceat(mixed(own), starts) + place[starts] * _SLICE + own_class)
        if len(starts) <= apart:  # differences may touch all slices, but then the other set has as few
            keys = np.append(keys, mixed(own_class))
        return keys.astype(np.int64)


def keyed_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (two numbers) and keys of each row of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Keys(percent)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sizes, sums, others, keys = [], [], [], []
                for own in shingle_sets(batch.column("body"), words):
                    sizes.append(len(own))
                    sums.append(int(np.add.reduce(mixed(own)).astype(np.int64)))
                    others.append(int(np.bitwise_xor.reduce(own).astype(np.int64)))
                    keys.append(finder.of(own))
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *keys]))
                hashes = pa.StructArray.from_arrays([pa.array(sums, pa.int64()), pa.array(others, pa.int64())], ["a", "b"])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), hashes, lists], ["doc_id", "n_shingles", "set_hash", "keys"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("body")).mapInArrow(
        run, "doc_id long, n_shingles long, set_hash struct<a:long,b:long>, keys array<long>"
    )


def shingle_lists(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and its shingles of each row of (doc_id, body)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [own.astype(np.int64) for own in shingle_sets(batch.column("body"), words)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *sets]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


class InvertedLists:
    """For each shingle of some documents, the sorted numbers of those that have it."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray):
        self.sizes = np.diff(bounds)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.lexsort((owner, shingles))
        self.known, self.starts = np.unique(shingles[order], return_index=True)
        self.starts = np.append(self.starts, len(order))
        self.owners = owner[order]
        # List and document in one number: all lists are probed by one binary search.
        self.entries = np.repeat(np.arange(len(self.known)), np.diff(self.starts)) * len(self.sizes) + self.owners

    def search(self, own: np.ndarray, percent: int, wanted: np.ndarray) -> np.ndarray:
        """The ``wanted`` documents that share ``percent`` percent of their union with ``own``."""
        lists = np.searchsorted(self.known, own)
        lists = lists[(lists < len(self.known)) & (self.known[np.minimum(lists, len(self.known) - 1)] == own)]
        least = -(-percent * len(own) // 100)
        if len(lists) < least:
            return np.zeros(0, np.int64)
        length = self.starts[lists + 1] - self.starts[lists]
        lists, longest = lists[np.argsort(length, kind="stable")], int(length.max())
        long = min(least - 1, int(least / (PROBE * math.log2(longest + 1) + 1)))
        short, long_lists = lists[: len(lists) - long], lists[len(lists) - long :]
        merged = merge(*(self.owners[self.starts[x] : self.starts[x + 1]].tolist() for x in short.tolist()))
        counted = [(doc, n) for doc, found in groupby(merged) if (n := sum(1 for _ in found)) >= least - long and wanted[doc]]
        if not counted:
            return np.zeros(0, np.int64)
        docs, shared = np.array(counted).T
        for at in range(0, len(docs), 1000):
            probes = long_lists[None, :] * len(self.sizes) + docs[at : at + 1000, None]
            place = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            shared[at : at + 1000] += (self.entries[place] == probes).sum(axis=1)
        return docs[100 * shared >= percent * (len(own) + self.sizes[docs] - shared)]


def links(blocks: DataFrame, percent: int) -> DataFrame:
    """a, b: documents that connect all that is linked between both sides of a block.

    Expects lists of documents (doc_id, part, shingles), ``asking`` and ``listed``.
    Documents of one part are known to be connected and not compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asking, listed = (batch.column(side)[row].values for side in ("asking", "listed"))
                ids, parts = (listed.field(name).to_numpy() for name in ("doc_id", "part"))
                values, bounds = list_bounds(listed.field("shingles"))
                index = InvertedLists(values.to_numpy(), bounds)
                names, part = np.unique(np.append(parts, asking.field("part").to_numpy()), return_inverse=True)
                part, own_part = part[: len(ids)], part[len(ids) :]
                joined, found = np.arange(len(names)), []  # the group that each part belongs to by now
                values, bounds = list_bounds(asking.field("shingles"))
                values = values.to_numpy()
                for i, doc in enumerate(asking.field("doc_id").to_pylist()):
                    hits = index.search(values[bounds[i] : bounds[i + 1]], percent, joined[part] != joined[own_part[i]])
                    for hit in hits.tolist():
                        if joined[part[hit]] != joined[own_part[i]]:
                            joined[joined == joined[part[hit]]] = joined[own_part[i]]
                            found.append((doc, int(ids[hit])))
                a, b = zip(*found) if found else ([], [])
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return blocks.select("asking", "listed").mapInArrow(run, "a long, b long")


def dealt(members: DataFrame, sets: DataFrame, together: int) -> DataFrame:
    """Blocks in which all that asks in a group meets all that is listed in it.

    ``members`` has group, doc_id, part, n_shingles, asks and is_listed. Each side
    is cut into blocks of about ``together`` shingles.
    """
    amount = [F.ceil(F.sum(F.when(F.col(side), F.col("n_shingles")).otherwise(0)) / together).alias(f"{side}_blocks") for side in ("asks", "is_listed")]
    sizes = stored(members.groupBy("group").agg(*amount).where("asks_blocks > 0 and is_listed_blocks > 0"), "overlap-sizes")
    placed = members.join(sizes, "group").join(sets, "doc_id").withColumn("doc", F.struct("doc_id", "part", "shingles"))
    own = [F.pmod(F.xxhash64("doc_id"), blocks) for blocks in ("asks_blocks", "is_listed_blocks")]
    asking = placed.where("asks").select("group", own[0].alias("row"), F.explode(F.expr("sequence(0L, is_listed_blocks - 1)")).alias("column"), F.lit(True).alias("asks"), "doc")
    listed = placed.where("is_listed").select("group", F.explode(F.expr("sequence(0L, asks_blocks - 1)")).alias("row"), own[1].alias("column"), F.lit(False).alias("asks"), "doc")
    sides = [F.collect_list(F.when(F.col("asks") == side, F.col("doc"))).alias(name) for side, name in ((True, "asking"), (False, "listed"))]
    return asking.union(listed).groupBy("group", "row", "column").agg(*sides).where("size(asking) > 0 and size(listed) > 0")


def overlap_groups(docs: DataFrame, words: int = 5, percent: int = 80, together: int = TOGETHER) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by links between overlapping texts.

    Texts are linked when their sets of shingles of ``words`` words share at
    least ``percent`` percent of their union. No link is missed. Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links reach. Words are
    runs of characters other than ASCII white space, with A to Z in lower case; a
    text of fewer words is one shingle. Null texts and texts without words have
    none and are alone, as are rows without an id. Rows that repeat an id belong
    to one document that has each of their texts. Other columns are ignored; an
    empty table gives no rows.
    """
    keyed = stored(keyed_sets(docs, words, percent), "overlap-keys")
    filled = keyed.where("n_shingles > 0 and doc_id is not null")
    same = stored(filled.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first_id")), "overlap-sets")
    # One row stands for each distinct set.
    firsts = filled.join(same.withColumnRenamed("first_id", "doc_id"), ["n_shingles", "set_hash", "doc_id"], "left_semi").dropDuplicates(["n_shingles", "set_hash", "doc_id"])
    entries = firsts.select(F.explode("keys").alias("key"), "doc_id")
    shared = stored(entries.groupBy("key").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead < last").select("key", "lead"), "overlap-shared")
    # The merge join lets Spark split a key that holds much of the corpus.
    meeting = stored(entries.join(shared.hint("merge"), "key"), "overlap-meeting")
    sizes = firsts.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    needed = stored(meeting.select("doc_id").distinct().join(sizes, "doc_id"), "overlap-needed")
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("body")).join(needed.select("doc_id"), "doc_id")
    sets = stored(shingle_lists(texts, words), "overlap-shingles")

    # First each document asks the one that leads most of its keys.
    nearest = meeting.where("lead <> doc_id").groupBy("doc_id", "lead").count().groupBy("doc_id").agg(F.max_by("lead", F.struct("count", "lead")).alias("group"))
    asking = nearest.join(needed, "doc_id").select("group", "doc_id", F.col("doc_id").alias("part"), "n_shingles", F.lit(True).alias("asks"), F.lit(False).alias("is_listed"))
    leads = needed.join(nearest.select(F.col("group").alias("doc_id")).distinct(), "doc_id")
    leads = leads.select(F.col("doc_id").alias("group"), "doc_id", F.col("doc_id").alias("part"), "n_shingles", F.lit(False).alias("asks"), F.lit(True).alias("is_listed"))
    first_links = stored(links(dealt(stored(asking.union(leads), "overlap-nearest"), sets, together), percent), "overlap-links")

    # Then all that share a key but are still apart. The largest part of a group need not ask.
    parts = stored(connected_components(first_links), "overlap-parts")
    known = meeting.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "lead", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    apart = known.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    open_ = stored(known.join(stored(apart, "overlap-apart").hint("merge"), "key").select("doc_id", "lead", "part").distinct(), "overlap-open")
    groups = stored(connected_components(open_.select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))), "overlap-groups")
    members = open_.select("doc_id", "part").distinct().join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id").join(needed, "doc_id")
    members = stored(members, "overlap-members")
    largest = members.groupBy("group", "part").agg(F.sum("n_shingles").alias("n")).groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    members = members.join(largest, "group").withColumn("asks", F.col("part") != F.col("largest")).withColumn("is_listed", F.lit(True)).drop("largest")
    last_links = links(dealt(members, sets, together), percent)

    final = stored(connected_components(first_links.union(last_links)), "overlap-components")
    return (
        keyed.select("doc_id", "n_shingles", "set_hash")
        .join(same, ["n_shingles", "set_hash"], "left")
        .join(final, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.expr("if(n_shingles > 0 and doc_id is not null, coalesce(component, first_id), doc_id)").alias("component_id"))
    )


def overlapping_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents linked by sharing 90 % of their three-word shingles."""
    return overlap_groups(read(spark, location, "documents"), words=3, percent=90)
