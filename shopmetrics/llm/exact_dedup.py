"""Exact deduplication by composable polynomial fingerprints.

A text of n bytes b0 ... b(n-1) has the fingerprint sum(bi * base^(n-1-i))
modulo a prime, for two bases. Fingerprints compose: that of two joined parts
is ``left * base^len(right) + right``. So the chunks of a huge document are
hashed side by side and then combined pairwise. Texts of equal length and
fingerprint are candidates; each is compared with its group's representative
chunk by chunk, and texts that differ after all are grouped anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.arrow import bytes_and_bounds
from shopmetrics.llm.tables import read, stored, text_bytes

PRIME = 2**31 - 1
BASES = (1_000_003, 754_974_721)
CHUNK = 1024
#: Bytes hashed at once, which bounds a task's memory whatever a text's length.
BLOCK = 1 << 20
#: Bytes of a piece in the comparison of candidates.
PIECE = 1 << 20


def _powers(modulus: int) -> np.ndarray:
    out = np.ones((CHUNK, len(BASES)))
    for column, base in enumerate(BASES):
        for i in range(CHUNK - 2, -1, -1):
            out[i, column] = int(out[i + 1, column]) * base % modulus
    return out


def combine(left: np.ndarray, right: np.ndarray, right_length: int, modulus: int = PRIME) -> np.ndarray:
    """Fingerprint of joined texts from the parts' fingerprints."""
    shift = np.array([pow(base, right_length, modulus) for base in BASES], np.uint64)
    return (left * shift + right) % np.uint64(modulus)


def fingerprint(data: np.ndarray, powers: np.ndarray, modulus: int = PRIME) -> np.ndarray:
    """Fingerprint of a byte array, one number for each base."""
    total = np.zeros(len(BASES), np.uint64)
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        # Leading zeros add nothing to the sum, so the first chunk can be padded.
        chunks = np.zeros(-(-len(block) // CHUNK) * CHUNK)
        chunks[len(chunks) - len(block) :] = block
        # Below 1024 * 2^8 * 2^31 = 2^49: exact in doubles.
        parts = (chunks.reshape(-1, CHUNK) @ powers).astype(np.uint64) % np.uint64(modulus)
        length = CHUNK
        while len(parts) > 1:
            if len(parts) % 2:
                parts = np.concatenate([np.zeros((1, len(BASES)), np.uint64), parts])
            parts = combine(parts[0::2], parts[1::2], length, modulus)
            length *= 2
        total = combine(total, parts[0], len(block), modulus)
    return total


def fingerprints(docs: DataFrame, modulus: int = PRIME) -> DataFrame:
    """doc_id, n_bytes, print and text_sha256 of each row of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(modulus)
        for batch in batches:
            data, bounds = bytes_and_bounds(batch.column("body"))
            prints = np.array([fingerprint(data[a:b], powers, modulus) for a, b in zip(bounds, bounds[1:])], np.uint64).reshape(-1, len(BASES))
            both = ((prints[:, 0] << np.uint64(31)) | prints[:, 1]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(both), batch.column("text_sha256")],
                ["doc_id", "n_bytes", "print", "text_sha256"],
            )

    body = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("body"))
    return body.withColumn("text_sha256", F.sha2("body", 256)).mapInArrow(
        run, "doc_id long, n_bytes long, print long, text_sha256 string"
    )


#: Rows of one id and text are one document; the hash tells texts that share an id apart.
SAME = "r.doc_id <=> m.doc_id and r.text_sha256 = m.text_sha256"


def _differing(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """doc_id and text_sha256 of candidates whose text is not that of their representative."""
    first = F.expr("doc_id <=> keep.doc_id and text_sha256 = keep.text_sha256")
    grouped = marked.where("group_size > 1").select("doc_id", "text_sha256", "n_bytes", "print", first.alias("first")).distinct()
    bodies = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("body")).withColumn("text_sha256", F.sha2("body", 256))
    pieces = (
        bodies.alias("r")
        .join(grouped.alias("m"), F.expr(SAME))
        .select(
            "m.*",
            F.posexplode(F.expr(f"transform(sequence(0, length(body) div {PIECE}), i -> substring(body, i * {PIECE} + 1, {PIECE}))")).alias("part", "piece"),
        )
    )
    group = ["n_bytes", "print", "part"]
    kept = pieces.where("first").select(*group, F.col("piece").alias("kept_piece")).dropDuplicates(group)
    others = pieces.where("not first")
    return others.join(kept, group).where("piece <> kept_piece").select("doc_id", "text_sha256").distinct()


def exact_groups(docs: DataFrame, modulus: int = PRIME) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal byte for byte.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for each row; the
    row with the largest doc_id of a group is kept. Null texts are empty texts,
    and all empty texts are equal. Rows that repeat an id and text share one
    verdict; rows that repeat an id with another text are judged by their own.
    A row without an id is never the one kept, unless no row of its group has
    one. Other columns are ignored; an empty table gives an empty result.
    ``modulus`` is the fingerprints' prime; a small one only costs time.
    """
    rest, settled = stored(fingerprints(docs, modulus), "exact-prints"), []
    while True:
        groups = rest.groupBy("n_bytes", "print").agg(F.max(F.struct("doc_id", "text_sha256")).alias("keep"), F.count("*").alias("group_size"))
        marked = stored(rest.join(groups, ["n_bytes", "print"]), "exact-groups")
        wrong = stored(_differing(docs, marked), "exact-collisions")
        if wrong.isEmpty():
            settled.append(marked)
            break
        right = marked.alias("r").join(wrong.alias("m"), F.expr(SAME), "left_anti").drop("group_size")
        sizes = right.groupBy("n_bytes", "print").agg(F.count("*").alias("group_size"))
        settled.append(right.join(sizes, ["n_bytes", "print"]))
        rest = rest.alias("r").join(wrong.alias("m"), F.expr(SAME), "left_semi")
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    out = out.withColumn("keep_id", F.col("keep.doc_id"))
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return exact_groups(read(spark, location, "documents"))
