"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers split the same bytes. Where tokens of both end at one byte, the
text falls into groups, and all tokens of a group are linked. Each distinct pair
of linked ids gets a slot by a minimal perfect hash, so counts are plain vectors,
which are summed up as a tree. A second pass aligns the documents again and looks
their pairs up.

Neither tokenizer joins two words over a single blank. So texts are aligned by
their distinct words, some megabytes of text at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.packing import byte_letters
from shopmetrics.llm.shingles import mixed
from shopmetrics.llm.tables import read, stored

#: Characters of text that are aligned at once. A longer text is aligned alone.
TOGETHER = 6_000_000
#: Pairs that are hashed and counted at once, about 16 bytes each. More take further passes.
PAIRS = 2_000_000
#: Slots in a piece of a count vector, and vectors that one task adds up.
PIECE, FAN = 1 << 16, 16
#: A blank between two words, at which both tokenizers split, and texts that have other blanks.
BLANK = re.compile(r"(?<=\S) (?=\S)")
UNEVEN = re.compile(r"^ | $| \s|\s ")
#: How byte-level tokenizers part a text before they merge bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of a pair that hold the second tokenizer's id.
SECOND_ID = 32


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and the last one's end."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def within(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of whole numbers in each stretch."""
    return np.diff(bounds_of(values)[bounds])


def spread(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its length says, one after another."""
    return np.repeat(first - bounds_of(lengths)[:-1], lengths) + np.arange(lengths.sum())


class Words:
    """Some distinct words and their linked tokens, all in flat arrays by word."""

    def __init__(self, fits: np.ndarray, tokens: list[np.ndarray], owners: list[np.ndarray], ends: list[np.ndarray]):
        count, (first, second) = len(fits), tokens
        self.fits, self.tokens = fits, tokens
        # A group ends where tokens of both end.
        end = np.zeros(max((int(own[-1]) for own in ends if len(own)), default=0) + 1, np.int8)
        for own in ends:
            end[own] += 1
        lasts = [end[own] == 2 for own in ends]
        self.group = [np.cumsum(last) - last for last in lasts]
        self.bounds = [bounds_of(np.bincount(own, minlength=int(lasts[0].sum()))) for own in self.group]
        self.n = [*(np.bincount(own, minlength=count) for own in owners), np.bincount(owners[0][lasts[0]], minlength=count)]
        # Each first token meets all second ones of its group.
        meets = np.diff(self.bounds[1])[self.group[0]]
        partner = spread(self.bounds[1][self.group[0]], meets)
        self.pairs = np.repeat(first.astype(np.int64), meets) << SECOND_ID | second[partner]
        self.links = bounds_of(np.bincount(owners[0], meets, count).astype(np.int64))

    def written(self) -> pa.Array:
        """The groups of each word as text."""
        (first, second), (group_a, group_b), (bounds_a, bounds_b) = self.tokens, self.group, self.bounds
        place = [np.arange(len(first)) + bounds_b[group_a], np.arange(len(second)) + bounds_a[group_b + 1]]
        ids, signs = np.zeros(len(first) + len(second), np.int64), np.zeros(len(first) + len(second), np.int8)
        ids[place[0]], ids[place[1]] = first, second
        signs[place[0][bounds_a[1:] - 1]], signs[place[1][bounds_b[1:] - 1]] = 1, 2
        bounds = bounds_of(self.n[0] + self.n[1])
        signs[bounds[1:][self.fits] - 1] = 3
        each = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(signs)), "")
        return pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), each), "")


class Aligner:
    """Aligns the tokens of a byte-level tokenizer and of a sentence piece model."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        letters = {letter: byte for byte, letter in byte_letters().items()}
        a_bytes = {bytes(letters.get(c, ord(c) & 255) for c in entry): i for entry, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.zeros(max(a_bytes.values()) + 1, np.int64), np.array(list(map(len, self.b_bytes)))]
        self.lengths[0][list(a_bytes.values())] = list(map(len, a_bytes))
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        # Ids that follow the order of merges let a faster encoder read common words.
        parts = json.loads(definition)["pre_tokenizer"] or {}
        ordered = [a_bytes.get(b"".join(bytes(letters.get(c, ord(c) & 255) for c in part) for part in pair)) for pair in self._merges(definition)]
        plain = parts.get("type") == "ByteLevel" and parts.get("use_regex", True) and not parts.get("add_prefix_space") and ordered == sorted(ordered)
        self.fast = Encoding("fast", pat_str=PARTS, mergeable_ranks={b: i for b, i in a_bytes.items() if self.lengths[0][i]}, special_tokens={}) if plain else None

    @staticmethod
    def _merges(definition: str) -> list[list[str]]:
        return [pair.split(" ") if isinstance(pair, str) else pair for pair in json.loads(definition)["model"]["merges"]]

    def split(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct words of ``texts``, the word at each place, and where each text's words begin."""
        if self.by_word:
            parts = [(BLANK.split(text) if UNEVEN.search(text) else text.split(" ")) if text else [] for text in texts]
        else:
            parts = [[text] if text else [] for text in texts]
        found = pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode()
        return found.dictionary.to_pylist(), found.indices.to_numpy().astype(np.int64), bounds_of(np.fromiter(map(len, parts), np.int64, len(parts)))

    def _first_ids(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Ids of all words, each after a blank, and the order in which they were read."""
        common = np.array([self.fast is not None and max(word) <= "\xff" and not word[0].isspace() for word in words], bool)
        order = np.concatenate([np.flatnonzero(common), np.flatnonzero(~common)])
        ids = self.fast.encode_ordinary("".join(f" {words[i]}" for i in np.flatnonzero(common))) if common.any() else []
        for found in self.a.encode_batch_fast([f" {words[i]}" for i in np.flatnonzero(~common)], add_special_tokens=False):
            ids += found.ids
        return ids, order

    def align(self, words: list[str]) -> tuple[Words, np.ndarray]:
        """The linked tokens of ``words``, in another order, and the place of each word in it."""
        found, order = self._first_ids(words)
        words = [words[i] for i in order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        texts = [f" {word}".encode() for word in words]
        starts = bounds_of(np.fromiter(map(len, texts), np.int64, len(texts)))
        first = np.array(found, np.int64)
        ends = np.cumsum(self.lengths[0][first])
        if len(ends) and ends[-1] != starts[-1]:
            raise ValueError("the first tokenizer does not keep all bytes")
        listed = self.b.encode(words, num_threads=1)
        second, tokens = np.fromiter(chain.from_iterable(listed), np.int64), np.fromiter(map(len, listed), np.int64, len(listed))
        spelled = b"".join(map(self.b_bytes.__getitem__, second.tolist()))
        own = bounds_of(self.lengths[1][second])[bounds_of(tokens)].tolist()
        fits = np.array([text == spelled[a:b] for text, a, b in zip(texts, own, own[1:])], bool)
        owners = [np.searchsorted(starts, ends, "left") - 1, np.repeat(np.arange(len(words)), tokens)]
        kept = [fits[owner] for owner in owners]
        tokens, owners = [x[k] for x, k in zip((first, second), kept)], [x[k] for x, k in zip(owners, kept)]
        return Words(fits, tokens, owners, [np.cumsum(n[x]) for n, x in zip(self.lengths, tokens)]), place

    def read(self, texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
        """Linked words, the word at each place, and where each text's words begin.

        Texts that the tokens of either don't make up byte by byte have none.
        """
        words, number, bounds = self.split(texts)
        linked, place = self.align(words)
        number = place[number]
        unfit = within(~linked.fits[number], bounds) > 0
        if unfit.any():
            sizes = np.diff(bounds)
            number, bounds = number[np.repeat(~unfit, sizes)], bounds_of(np.where(unfit, 0, sizes))
        return linked, number, bounds


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of a worker process, which keeps it from task to task."""
    return Aligner(definition, model)


class PairTable:
    """A slot for each of some distinct numbers, by a minimal perfect hash.

    On each level, numbers that fall on a place of their own stay there; the
    others go on to the next. Slots hold their number, so others are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, count, rest = [], 0, keys
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + count, -1).astype(np.int32)
            self.levels.append(slots)
            count, rest = count + int(alone.sum()), rest[~alone[place]]
        self.keys = np.zeros(count, np.int64)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys.astype(np.uint64) + np.array([level + 1], np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            found = slots[self._place(keys[rest], level, len(slots))]
            out[rest] = found
            rest = rest[found < 0]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of ``keys``, and -1 for those that the table doesn't hold."""
        if not len(self.keys) or not len(keys):
            return np.full(len(keys), -1, np.int64)
        slots = self._slots(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys), slots, -1)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, about as many at once as have ``TOGETHER`` characters."""
    for whole in batches:
        ends = np.cumsum(pc.utf8_length(whole.column("text")).to_numpy(zero_copy_only=False))
        at = 0
        while at < whole.num_rows:
            before = ends[at - 1] if at else 0
            size = max(1, int(np.searchsorted(ends, before + TOGETHER, "right")) - at)
            yield whole.slice(at, size)
            at += size


def linked_pairs(docs: DataFrame, made: Callable[[], Aligner]) -> DataFrame:
    """pair and docs: how many of some ``docs`` (text) have each pair of ids linked.

    Pairs come again for other documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches):
            words, number, bounds = made().read(batch.column("text").to_pylist())
            pairs, kind = np.unique(words.pairs, return_inverse=True)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            owner, number = np.divmod(np.unique(owner * max(1, len(words.fits)) + number), max(1, len(words.fits)))
            sizes = np.diff(words.links)[number]
            held = np.unique(np.repeat(owner, sizes) * max(1, len(pairs)) + kind[spread(words.links[number], sizes)])
            counts = np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
            seen = counts > 0
            yield pa.RecordBatch.from_arrays([pa.array(pairs[seen]), pa.array(counts[seen])], ["pair", "docs"])

    return docs.select("text").mapInArrow(run, "pair long, docs long")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            total = sum(np.frombuffer(x, np.int64) for x in batch.column("vectors")[row].as_py())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, 1) for c in ("piece", "part")), pa.array([total.tobytes()], pa.binary())], ["piece", "part", "counts"])


def pair_counts(found: DataFrame, table: Broadcast, slots: int) -> np.ndarray:
    """The sum of ``docs`` for each pair of the table, by slot, from ``found`` (pair, docs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.int64)
        for batch in batches:
            own = table.value.find(batch.column("pair").to_numpy())
            np.add.at(counts, own[own >= 0], batch.column("docs").to_numpy()[own >= 0])
        pieces = [at for at in range(0, slots, PIECE) if counts[at : at + PIECE].any()]
        part = [TaskContext.get().partitionId()] * len(pieces)
        columns = [pa.array(pieces, pa.int64()), pa.array(part, pa.int64()), pa.array([counts[at : at + PIECE].tobytes() for at in pieces], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "part", "counts"])

    kinds = "piece long, part long, counts binary"
    vectors, parts = found.mapInArrow(run, kinds), found.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN)
        grouped = vectors.groupBy("piece", F.floor(F.col("part") / FAN).alias("part")).agg(F.collect_list("counts").alias("vectors"))
        vectors = grouped.mapInArrow(_summed, kinds)
    whole = np.zeros(slots, np.int64)
    for row in vectors.collect():  # the pieces of one vector
        whole[row.piece : row.piece + PIECE] = np.frombuffer(row.counts, np.int64)
    return whole


def _looked_up(docs: DataFrame, made: Callable[[], Aligner], model: Broadcast, last: bool) -> DataFrame:
    """``docs`` (doc_id, text, n_best, count_sum) with the part of one table in both sums.

    The ``last`` table's rows have the sizes and groups of each text in place of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts, best = model.value
        for batch in _together(batches):
            words, number, bounds = made().read(batch.column("text").to_pylist())
            slots = table.find(words.pairs)
            sums = []
            for name, values in (("n_best", best), ("count_sum", counts)):
                each = np.zeros(len(slots), np.int64)
                each[slots >= 0] = values[slots[slots >= 0]]
                sums.append(batch.column(name).to_numpy() + within(within(each, words.links)[number], bounds))
            if last:
                sizes = [within(n[number], bounds) for n in (*words.n, np.diff(words.links))]
                listed = pa.ListArray.from_arrays(bounds.astype(np.int32), words.written().take(pa.array(number)))
                columns = [*map(pa.array, (*sizes, *sums)), pc.binary_join(listed, ";")]
            else:
                columns = [batch.column("text"), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    counted = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    names = ["doc_id", *counted, "groups"] if last else ["doc_id", "text", *counted[4:]]
    return docs.mapInArrow(run, ", ".join(f"{name} {'string' if name in ('text', 'groups') else 'long'}" for name in names))


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, pairs: int = PAIRS) -> DataFrame:
    """Align the tokens of two tokenizers on each text of ``docs`` (doc_id, text).

    The first is a byte-level tokenizer file, the second a sentence piece model,
    which puts a blank before a text; the first one gets the same blank. Returns
    doc_id, n_a and n_b (tokens), n_groups, n_links (linked tokens), n_best (links
    that are the commonest of their first id in all documents, ties included),
    count_sum (over all links, the documents that have a link of the same ids) and
    groups (such as ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and those that
    the tokens of either don't make up byte by byte, have no tokens. Rows that
    repeat or lack an id count like any other; other columns are ignored; an empty
    table gives no rows. ``pairs`` bounds what is counted at once.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as first, open(model_file, "rb") as second:
        files = spark.sparkContext.broadcast((first.read(), second.read()))

    def made() -> Aligner:
        return aligner(*files.value)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(linked_pairs(rows, made), "token-pairs")
    parts = max(1, -(-found.select("pair").distinct().count() // pairs))
    out = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        # All pairs of a first id are in one part, so its commonest is known there.
        own = found.where(F.pmod(F.xxhash64(F.shiftright("pair", SECOND_ID)), F.lit(parts)) == part)
        table = PairTable(own.select("pair").distinct().toArrow().column("pair").to_numpy())
        counts = pair_counts(own, spark.sparkContext.broadcast(table), len(table.keys)) if len(table.keys) else np.zeros(0, np.int64)
        ids, which = np.unique(table.keys >> SECOND_ID, return_inverse=True)
        most = np.zeros(len(ids), np.int64)
        np.maximum.at(most, which, counts)
        out = _looked_up(out, made, spark.sparkContext.broadcast((table, counts, counts == most[which])), part == parts - 1)
        if part < parts - 1:
            out = stored(out, "token-links")
    return out


def aligned_documents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentence piece model align in
    every document. ``tokenizers`` is their folder, by default what TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return align_tokens(read(spark, location, "documents"), *files).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)
