"""Near-duplicate detection with b-bit MinHash.

Of each minimum over a document's shingles only the lowest byte is kept. Bands
of those bytes bring candidates together. Within a bucket, the share of equal
bytes, corrected for chance, estimates the similarity and sorts out unlike
documents; full shingle sets then confirm what is left.

Documents with equal sets count once. Buckets and groups are searched for
connected documents rather than for all pairs. A large one is cut into parts that
are searched by themselves, beside a few documents that all parts share; only what
stays apart from the bulk of its group then meets every part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.arrow import bytes_and_bounds, list_bounds
from shopmetrics.llm.components import connected_components
from shopmetrics.llm.shingles import mixed, shingle_sets
from shopmetrics.llm.tables import read, stored, text_bytes

#: At a similarity of 0.8, all 38 bands miss a pair once in three million.
BANDS, ROWS = 38, 5
HASHES = BANDS * ROWS
#: Documents of a group that one task compares with each other.
SIGNATURE_BLOCK, SET_BLOCK = 2000, 250
#: Documents of a large group that each of its parts is compared with.
LEADS = 8
#: Words of 64 bits in the table that tells most documents without a group apart.
MARKS = 1 << 18
#: Standard errors that an estimate may fall short of the threshold.
DOUBT = 5.0

_RANDOM = np.random.default_rng(5)
_TIMES = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)


def low_bytes(shingles: np.ndarray) -> np.ndarray:
    """The lowest byte of each of the minima of a set of hashed shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at : at + 256, None] * _TIMES + _PLUS).min(axis=0), out=least)
    return least.astype(np.uint8)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.zeros((BANDS, 8), np.uint8)
    keys[:, :ROWS] = signature.reshape(BANDS, ROWS)
    keys[:, 6] = np.arange(BANDS)
    return mixed(keys.view("<u8")[:, 0]).astype(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (a digest of the whole set), signature and bands of each row of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures, bands = [], [], [], []
            for own in shingle_sets(batch.column("body"), words):
                signature = low_bytes(own)
                sizes.append(len(own))
                sets.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                signatures.append(signature.tobytes())
                bands.append(band_keys(signature))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(signatures, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, len(bands) * BANDS + 1, BANDS, dtype=np.int32), np.concatenate([np.zeros(0, np.int64), *bands])),
                ],
                ["doc_id", "n_shingles", "set_hash", "signature", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("body")).mapInArrow(
        run, "doc_id long, n_shingles long, set_hash binary, signature binary, bands array<long>"
    )


def linked(count: int, like: Callable[[int, np.ndarray], np.ndarray]) -> list[list[int]]:
    """The groups of two or more of ``count`` items that links connect.

    ``like(i, others)`` tells which of the others item i is linked to. Items
    that are reached already are not compared with each other again.
    """
    out, left = [], np.arange(count)
    while len(left):
        group, left, done = [int(left[0])], left[1:], 0
        while done < len(group) and len(left):
            hit = like(group[done], left)
            group.extend(left[hit].tolist())
            left, done = left[~hit], done + 1
        if len(group) > 1:
            out.append(group)
    return out


def _links(members: DataFrame, likeness: Callable[[pa.Array], Callable]) -> DataFrame:
    """a, b: each document linked within a block, by ``likeness``, and the first it is connected to.

    ``members`` (group, doc_id, blocks, payload) are compared in each of their blocks.
    """
    rows = members.select("group", F.explode("blocks").alias("block"), F.struct("doc_id", "payload").alias("row"))
    blocks = rows.groupBy("group", "block").agg(F.collect_list("row").alias("rows")).where(F.size("rows") > 1)
    blocks = blocks.select(F.col("rows.doc_id").alias("ids"), F.col("rows.payload").alias("payloads"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values.to_numpy(zero_copy_only=False)
                for group in linked(len(ids), likeness(batch.column("payloads")[row].values)):
                    a.extend(ids[group])
                    b.extend([ids[group].min()] * len(group))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return blocks.mapInArrow(run, "a long, b long")


def connected(groups: DataFrame, most: int, payloads: Callable[[DataFrame], DataFrame], likeness: Callable) -> DataFrame:
    """node and component of all documents that links within ``groups`` connect.

    ``groups`` has group, size and doc_id; ``payloads`` adds to such rows what
    ``likeness`` compares. Groups of more than ``most`` are cut into parts of that
    size. A part is searched together with the group's leads, which as a rule
    connects almost all of the group. Any link that is still missing has an end
    outside the group's largest component, so only those documents go to all parts.
    """
    groups = groups.withColumn("parts", F.ceil(F.col("size") / most))
    home, every = F.pmod(F.xxhash64("doc_id"), "parts"), F.expr("sequence(0L, parts - 1)")
    large = groups.where("parts > 1")
    leads = large.groupBy("group", "parts", F.pmod(F.xxhash64(F.lit("lead"), "doc_id"), F.lit(LEADS))).agg(F.min("doc_id").alias("doc_id"))
    placed = groups.select("group", "doc_id", F.array(home).alias("blocks")).union(leads.select("group", "doc_id", every))
    found = stored(connected_components(_links(payloads(placed), likeness)), "near-parts")

    sides = large.join(found, F.col("doc_id") == F.col("node"), "left").select("group", "parts", "doc_id", F.coalesce("component", "doc_id").alias("side"))
    sides = stored(sides, "near-sides")
    bulk = sides.groupBy("group", "side").agg(F.count("*").alias("n")).groupBy("group").agg(F.max(F.struct("n", "side")).alias("bulk"))
    apart = stored(sides.join(bulk, "group").where("side <> bulk.side").select("group", "parts", "doc_id"), "near-apart")
    if apart.isEmpty():
        return found
    # Those apart are cut into shares too; each share meets each part in one block.
    shares = apart.groupBy("group").agg(F.ceil(F.count("*") / most).alias("shares"))
    share = F.pmod(F.xxhash64(F.lit("share"), "doc_id"), "shares")
    at_home = large.join(shares, "group").select("group", "doc_id", F.sequence(home * F.col("shares"), (home + 1) * F.col("shares") - 1).alias("blocks"))
    guests = apart.join(shares, "group").withColumn("share", share).select("group", "doc_id", F.expr("transform(sequence(0L, parts - 1), part -> part * shares + share)"))
    late = _links(payloads(at_home.union(guests)), likeness)
    return connected_components(late.union(found.select("node", "component")))


def by_signature(least: float) -> Callable:
    """Likeness by the share of equal bytes, less those equal by chance (1 in 256)."""

    def likeness(payloads: pa.Array) -> Callable:
        data, _ = bytes_and_bounds(payloads)
        signatures = data.reshape(-1, HASHES)

        def like(item: int, others: np.ndarray) -> np.ndarray:
            equal = (signatures[others] == signatures[item]).mean(axis=1)
            return (equal - 1 / 256) / (1 - 1 / 256) >= least

        return like

    return likeness


def by_set(percent: int) -> Callable:
    """Likeness by whole sets: the shared part is ``percent`` of the union or more."""

    def likeness(payloads: pa.Array) -> Callable:
        values, bounds = list_bounds(payloads)
        known, place = np.unique(values.to_numpy(), return_inverse=True)
        sizes = np.diff(bounds)

        def like(item: int, others: np.ndarray) -> np.ndarray:
            own = np.zeros(len(known), bool)
            own[place[bounds[item] : bounds[item + 1]]] = True
            if len(others) * 4 > len(sizes):
                shared = np.add.reduceat(own[place], bounds[:-1], dtype=np.int64)[others]
            else:
                shared = np.array([np.count_nonzero(own[place[bounds[o] : bounds[o + 1]]]) for o in others])
            return 100 * shared >= percent * (sizes[item] + sizes[others] - shared)

        return like

    return likeness


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """group, doc_id, blocks and payload (its shingles) of (group, doc_id, blocks, body)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [own.astype(np.int64) for own in shingle_sets(batch.column("body"), words)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *sets]))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("group", "doc_id", "blocks")), lists], ["group", "doc_id", "blocks", "payload"])

    return docs.mapInArrow(run, "group long, doc_id long, blocks array<long>, payload array<long>")


def among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose doc_id is among ``ids``, and a few others whose hash has the same place.

    The table of places stays small however many ids there are, so it is sent to the
    rows. A join with the ids afterwards then shuffles few texts that it drops.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MARKS))
    word, bit = F.floor(place / 64).alias("_word"), F.pmod(place, F.lit(64)).cast("int").alias("_bit")
    marks = ids.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    return rows.select("*", word, bit).join(F.broadcast(marks), "_word").where(F.getbit("_marks", "_bit") == 1).select(*rows.columns)


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by links between similar texts.

    Texts are linked when their sets of shingles of ``words`` words share at
    least ``percent`` percent of their union; groups are all that links connect.
    Returns doc_id, n_shingles, component_id (the group's smallest doc_id) and
    kept (whether that is the row's own). Words are runs of characters other
    than ASCII white space, with A to Z in lower case. A text of fewer words is
    one shingle. Null texts and texts without words have no shingle and are
    alone. Rows that repeat an id share one verdict; a row without an id is
    alone and kept. Other columns are ignored; an empty table gives no rows.
    """
    sketched = stored(sketches(docs, words), "near-sketches")
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    same = stored(filled.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first_id")), "near-sets")
    # An id with several texts takes part with one of them, the same in each run.
    chosen = same.groupBy(F.col("first_id").alias("doc_id")).agg(F.min(F.struct("n_shingles", "set_hash")).alias("set")).select("doc_id", "set.*")
    first = filled.join(chosen, ["doc_id", "n_shingles", "set_hash"], "left_semi").dropDuplicates(["doc_id"])
    first = stored(first.select("doc_id", "signature", "bands"), "near-first")

    # Buckets with the same members are searched once.
    entries = first.select(F.explode("bands").alias("group"), "doc_id")
    buckets = entries.groupBy("group").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("size > 1")
    buckets = stored(buckets.groupBy("size", "members").agg(F.min("group").alias("group")).drop("members"), "near-buckets")
    # Only documents that meet others take their signature along. The merge join
    # lets Spark split a bucket that holds much of the corpus.
    meeting = stored(entries.join(buckets.hint("merge"), "group").select("group", "size", "doc_id"), "near-meeting")
    signatures = first.select("doc_id", F.col("signature").alias("payload"))
    share = percent / 100
    least = share - DOUBT * math.sqrt(share * (1 - share) / HASHES)
    likely = stored(connected(meeting, SIGNATURE_BLOCK, lambda rows: rows.join(signatures, "doc_id"), by_signature(least)), "near-likely")

    sizes = likely.groupBy("component").agg(F.count("*").alias("size"))
    groups = stored(likely.join(sizes, "component").select(F.col("component").alias("group"), "size", F.col("node").alias("doc_id")), "near-groups")
    texts = among(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("body")), groups)
    sure = connected(groups, SET_BLOCK, lambda rows: _sets(rows.join(texts, "doc_id").select("group", "doc_id", "blocks", "body"), words), by_set(percent))

    return (
        sketched.select("doc_id", "n_shingles", "set_hash")
        .join(same, ["n_shingles", "set_hash"], "left")
        .join(stored(sure, "near-components"), F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.expr("if(n_shingles > 0 and doc_id is not null, coalesce(component, first_id), doc_id)").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_groups(read(spark, location, "documents"), words=3, percent=85)
