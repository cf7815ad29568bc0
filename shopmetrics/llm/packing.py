"""Packing token sequences along a space-filling curve.

Each document becomes a vector of its hashed token ids, projected to four
dimensions. The Hilbert curve through those dimensions gives the order:
documents with similar wording lie close together on it. The documents are
laid end to end along the curve and cut into sequences of equal length, so
neighbours share sequences and only the very last one needs padding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.arrow import bytes_and_bounds
from shopmetrics.llm.tables import read, stored

DIMENSIONS, BITS = 4, 8
#: Low key bits from the id, so that a large group of copies can be split between tasks.
TIE_BITS = 20
SEQUENCE = 2048
#: Words whose token ids a task remembers before it forgets those not used lately.
CACHED_WORDS = 300_000
#: Stands for the end of a word, where plain words are joined.
CLOSE = "\x00"
#: Settings of tokenizers whose tokens lie within words.
BY_WORD = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of non-negative coordinates.

    Works from the highest bit down. At each level the cell's octant follows
    the Gray code of its coordinate bits, and the lower bits are mirrored or
    swapped into the octant's own orientation.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(n):
            inverted = (x[axis] >> level) & 1 == 1
            swap = np.where(inverted, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def byte_letters() -> dict[int, str]:
    """How byte-level tokenizers write bytes that are not printable: as letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in printable)}


class WordTokenizer:
    """Token ids of whole texts, remembered by word.

    Made for byte-level tokenizers that lower-case a text, drop its white space
    and part letters from other signs: no token then reaches over two words. A
    word of Latin letters goes straight to the tokenizer's merge rules, without
    or with a full stop or comma after it; all others take the whole way. So do
    whole texts, if the tokenizer is of another kind.
    """

    def __init__(self, definition: str, cached: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.cached, self.known, self.older = cached, {}, {}
        settings = json.loads(definition)
        self.by_word = (settings["normalizer"], settings["pre_tokenizer"]) == (BY_WORD["normalizer"], BY_WORD["pre_tokenizer"])
        if self.by_word:
            self._read_merges()

    def _read_merges(self) -> None:
        """The merge rules for plain words, with a byte of its own for the mark of a word's end."""
        from tiktoken import Encoding

        byte = {letter: number for number, letter in byte_letters().items()}
        ranks, self.closes = {}, np.zeros(self.tokenizer.get_vocab_size(), bool)
        for entry, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            letters = entry.removesuffix("</w>")
            self.closes[number] = letters != entry
            ranks[bytes(byte.get(c, ord(c) & 255) for c in letters) + CLOSE.encode() * (letters != entry)] = number
        self.merges = Encoding("words", pat_str=f"[^{CLOSE}]+{CLOSE}", mergeable_ranks=ranks, special_tokens={})

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add the ids of ``words`` to the known ones."""
        if len(self.known) > self.cached:
            self.known, self.older = {}, self.known
        rest, plain, spelled, parts = [], [], [], []
        for word in words - self.known.keys():
            if (ids := self.older.get(word)) is not None:
                self.known[word] = ids
                continue
            end = word[-1:] if word[-1:] in (".", ",") else ""
            letters = word.removesuffix(end).lower()
            if not letters.isalpha() or max(letters) > "\xff" or max(word) > "\xff":
                rest.append(word)
                continue
            plain.append(word)
            spelled.append(f"{letters}{CLOSE}{end}{CLOSE}" if end else f"{letters}{CLOSE}")
            parts.append(2 if end else 1)
        if plain:
            ids = np.array(self.merges.encode_ordinary("".join(spelled)), self.kind)
            ends = (np.flatnonzero(self.closes[ids])[np.cumsum(parts) - 1] + 1) * self.kind.itemsize
            data, bounds = ids.tobytes(), [0, *ends.tolist()]
            self.known.update(zip(plain, (data[a:b] for a, b in zip(bounds, bounds[1:]))))
        for at in range(0, len(rest), 10_000):
            part = rest[at : at + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = self._packed(found.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in little-endian numbers of ``kind``."""
        if not self.by_word:
            return [self._packed(found.ids) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a worker process, which keeps it and its words from task to task."""
    return WordTokenizer(definition)


def curve_cells(ids: list[np.ndarray], projection: np.ndarray) -> np.ndarray:
    """Grid cell of each document: its distinct token ids, projected and scaled to unit length."""
    cells = np.zeros((len(ids), DIMENSIONS))
    for row, own in enumerate(ids):
        seen = np.zeros(len(projection), bool)
        seen[own % len(projection)] = True
        cells[row] = projection[seen].sum(axis=0)
    length = np.linalg.norm(cells, axis=1, keepdims=True)
    unit = cells / np.where(length == 0, 1, length)
    return np.minimum((unit + 1) / 2 * (1 << BITS), (1 << BITS) - 1).astype(np.int64)


def tokenized(docs: DataFrame, tokenizer: Broadcast, end_id: int) -> DataFrame:
    """doc_id, tokens, ids (binary) and curve (sort key) of each row of (doc_id, text, tie)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer.value)
        end = np.array([end_id], words.kind).tobytes()
        projection = np.random.default_rng(7).standard_normal((4096, DIMENSIONS))
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                ids = [x + end for x in words.encode(batch.column("text").to_pylist())]
                key = hilbert_key(curve_cells([np.frombuffer(x, words.kind) for x in ids], projection))
                key = (key << TIE_BITS) | batch.column("tie").to_numpy()
                tokens = np.array([len(x) // words.kind.itemsize for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens), pa.array(ids, pa.binary()), pa.array(key)], ["doc_id", "tokens", "ids", "curve"])

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - TIE_BITS).alias("tie"),
    )
    return rows.mapInArrow(run, "doc_id long, tokens long, ids binary, curve long")


def _cut(bases: Broadcast, sequence: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, stretch = 0, None
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                data, bounds = bytes_and_bounds(batch.column("ids"))
                ids = data.view(f"<u{width}").astype("<u4")
                bounds //= width
                out = []
                for doc, part, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("stretch").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    if part != stretch:
                        stretch, position = part, bases.value[part]
                    done = a
                    while done < b:
                        size = min(b - done, sequence - position % sequence)
                        out.append((doc, done - a, size, b - a, position // sequence, position % sequence, ids[done : done + size].tobytes()))
                        done, position = done + size, position + size
                names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
                kinds = [pa.int64()] * 6 + [pa.binary()]
                columns = zip(*out) if out else [[]] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, sequence: int = SEQUENCE) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of ``sequence`` ids.

    Each document's ids end with ``end_id``. Returns one row for each piece of a
    document: doc_id, start (its ids before the piece), length, doc_tokens,
    sequence_id, offset in the sequence, and ids (little-endian unsigned 32-bit
    numbers). All sequences but the last are full, without gaps. Null and empty
    texts consist of ``end_id`` alone; rows that repeat or lack an id are packed
    like any other. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    width = WordTokenizer(tokenizer.value).kind.itemsize
    rows = stored(tokenized(docs, tokenizer, end_id), "pack-tokens")

    stretches = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    inner = [i / stretches for i in range(1, stretches)]
    edges = sorted(set(rows.approxQuantile("curve", inner, 0.2 / stretches))) if not rows.isEmpty() else []
    cut = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="place", outputCol="stretch") if edges else None
    placed = rows.withColumn("place", F.col("curve").cast("double"))
    placed = (cut.transform(placed) if cut else placed.withColumn("stretch", F.lit(0.0))).withColumn("stretch", F.col("stretch").cast("int"))
    # One number for each stretch: bounded by the number of partitions.
    sizes = dict(placed.groupBy("stretch").agg(F.sum("tokens")).collect())
    bases, total = {}, 0
    for part in sorted(sizes):
        bases[part], total = total, total + sizes[part]
    ordered = (
        placed.select("stretch", "curve", "doc_id", "ids")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "curve", "doc_id", F.crc32("ids"))
    )
    return ordered.mapInArrow(
        _cut(spark.sparkContext.broadcast(bases), sequence, width),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def packed_documents(spark: SparkSession, location: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with
    a checksum of its ids. The tokenizer defaults to the 49k-word one in the
    folder that TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read(spark, location, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
