"""Toxicity scores that see through disguised spelling.

Words written with digits for letters, with blanks between letters or with
repeated letters count as noisy copies of plain words. A character model of the
whole corpus, and a price for each kind of change, decide which plain word is
meant: a Viterbi search finds the cheapest path through all readings. Words
without any sign of disguise have a single reading and stay as they are.

The restored text is scored by a lexicon of words and word beginnings, whose
weights are learned from labelled documents by logistic regression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.labelled import labelled_rows, remainder
from shopmetrics.llm.tables import read, stored

#: Letters that a sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
#: Prices in nats: a sign for a letter, a sign that is none after all, a letter
#: left out of a repetition, a gap closed. Many plain words have doubled letters,
#: so reading two as one costs more.
SIGN, KEPT, REPEAT, GAP, DOUBLED = 1.0, 8.0, 0.5, 0.5, 4.0
WORD = re.compile(r"[^\W\d_]+")
LETTER = re.compile(r"[^\W\d_]")
_SIGNS = re.escape("".join(STANDS_FOR))
SIGNED = re.compile(f"[{_SIGNS}]")
REPEATED = re.compile(r"([^\W\d_])\1", re.I)
SPACED = re.compile(rf"(?<![^\W_])[^\W_@$!|+€](?:[ ._*-](?:[^\W_]|[@$!|+€])){{2,}}(?![^\W_])")
#: Symbols of the character model: a to z, the Latin-1 letters, other letters, all else.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SYMBOLS = 64
#: Labelled documents of each class that a lexicon learns from.
PER_CLASS = 2000
BEGINNINGS = (4, 5, 6, 7)
#: Restored words that a task remembers before it starts afresh.
CACHED_WORDS = 200_000
#: Longer words are data such as links or keys, which hardly come again.
CACHED_LENGTH = 64


def _symbol_table() -> np.ndarray:
    table = np.zeros(0x10000, np.uint8)
    for code in range(0x100, 0x10000):
        if 0xD800 <= code < 0xE000:
            continue
        table[code] = (SYMBOLS - 1) * chr(code).isalpha()
    for number, letter in enumerate(LETTERS, 1):
        table[ord(letter)] = number
        if len(letter.upper()) == 1 and ord(letter.upper()) < 0x100:
            table[ord(letter.upper())] = number
    return table


def symbols(text: str, table: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return table[np.minimum(codes, 0xFFFF)]


def character_counts(docs: DataFrame) -> DataFrame:
    """trigram and n: how often each three symbols follow each other in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = _symbol_table(), np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                joined = "  " + "  ".join(batch.column("text").slice(at, 100).to_pylist()) + "  "
                own = symbols(joined, table).astype(np.int32)
                counts += np.bincount((own[:-2] * SYMBOLS + own[1:-1]) * SYMBOLS + own[2:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["trigram", "n"])

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "trigram long, n long")
    return counted.groupBy("trigram").agg(F.sum("n").alias("n"))


def character_model(docs: DataFrame) -> np.ndarray:
    """Price of each symbol after each two others, from all texts of ``docs``."""
    counts = np.full(SYMBOLS**3, 0.1)
    for trigram, n in character_counts(docs).collect():  # at most 64^3 rows
        counts[trigram] += n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return (-np.log(counts / counts.sum(axis=2, keepdims=True))).astype(np.float32)


@lru_cache(maxsize=50_000)
def shows_disguise(word: str) -> bool:
    """Whether a word has repeated letters, or signs among its letters."""
    return bool(REPEATED.search(word) or SIGNED.search(word) and LETTER.search(word))


class Restorer:
    """Reads disguised words as the plain ones that are most likely meant."""

    def __init__(self, prices: np.ndarray):
        # Plain lists and numbers are read faster one by one than arrays.
        self.prices, self.table, self.known = prices.ravel().tolist(), _symbol_table(), {}
        self.pieces: dict[str, list[int]] = {}
        self.signs = np.zeros(0x10000, bool)
        self.signs[[ord(sign) for sign in STANDS_FOR]] = True

    def readings(self, word: str) -> list[list[tuple[str, float]]]:
        """What each run of equal characters may stand for, with its price."""
        out = []
        for run in re.finditer(r"(.)\1*", word, re.S):
            sign, length = run[1], len(run[0])
            if sign in " ._*-":
                out.append([("", GAP), (" ", 0.0)])
                continue
            letters = [(sign, KEPT if sign in STANDS_FOR else 0.0), *((x, SIGN) for x in STANDS_FOR.get(sign, ""))]
            options = [(x * length, price) for x, price in letters]
            if length > 2:
                options += [(x * n, price + REPEAT) for x, price in letters for n in (1, 2)]
            elif length == 2:
                options += [(x, price + DOUBLED) for x, price in letters]
            out.append(options)
        return out

    def coded(self, piece: str) -> list[int]:
        """The symbols of a piece; short ones are remembered."""
        if piece in self.pieces:
            return self.pieces[piece]
        own = symbols(piece, self.table).tolist()
        if len(piece) <= 2:
            self.pieces[piece] = own
        return own

    def restore(self, word: str) -> str:
        """The cheapest reading of a word, by Viterbi search over its last two symbols."""
        word = word.lower()
        if word in self.known:
            return self.known[word]
        # A path ends in its last piece and a link to the pieces before it.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for options in [*self.readings(word), [(" ", 0.0)]]:
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            coded = [(piece, price, self.coded(piece)) for piece, price in options]
            for (a, b), (spent, trail) in paths.items():
                for piece, price, own in coded:
                    x, y, total = a, b, spent + price
                    for symbol in own:
                        total += self.prices[(x * SYMBOLS + y) * SYMBOLS + symbol]
                        x, y = y, symbol
                    if (x, y) not in after or total < after[x, y][0]:
                        after[x, y] = (total, (trail, piece))
            paths = after
        trail, pieces = min(paths.values(), key=lambda path: path[0])[1], []
        while trail:
            trail, piece = trail
            pieces.append(piece)
        plain = "".join(reversed(pieces))
        if len(word) <= CACHED_LENGTH:
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            self.known[word] = plain
        return plain

    def disguised(self, text: str) -> set[str]:
        """The parts of a text that show a sign of disguise."""
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 0xFFFF)
        letter, sign = self.table[codes] > 0, self.signs[codes]
        either = letter | sign
        alone = either.copy()
        alone[1:] &= ~either[:-1]
        alone[:-1] &= ~either[1:]
        out = set()
        if (alone[:-4] & alone[2:-2] & alone[4:]).any():
            out.update(found[0] for found in SPACED.finditer(text))
        own = self.table[codes]
        repeated = letter[1:] & (own[1:] == own[:-1])
        if repeated.any() or (sign[1:] & letter[:-1] | sign[:-1] & letter[1:]).any():
            for word in set(text.split()):
                word = word.strip(".,;:?!\"'()*#%&")
                if (shows_disguise if len(word) <= CACHED_LENGTH else shows_disguise.__wrapped__)(word):
                    out.add(word)
        return out

    def words(self, text: str) -> set[str]:
        """The distinct words of a text in lower case, restored ones among them."""
        out = set(WORD.findall(text.lower()))
        for word in self.disguised(text):
            out.update(WORD.findall(self.restore(word)))
        return out


def marks(words: set[str], lengths: tuple[int, ...] = BEGINNINGS) -> set[str]:
    """Lexicon entries that a set of words may match: the words and their beginnings."""
    out = set(words)
    for length in lengths:
        out.update([w[:length] + "*" for w in words if len(w) > length])
    return out


def marked_texts(sample: DataFrame, prices: Broadcast) -> DataFrame:
    """number, label and marks of each text of ``sample`` (text, label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(prices.value)
        for batch in batches:
            for row in range(batch.num_rows):
                own = pa.array([list(marks(restorer.words(batch.column("text")[row].as_py())))], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, 1) for c in ("number", "label")), own], ["number", "label", "marks"])

    numbered = sample.select(F.monotonically_increasing_id().alias("number"), F.col("label").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(numbered.mapInArrow(run, "number long, label long, marks array<string>"), "toxicity-marks")


def learn_lexicon(sample: DataFrame, prices: Broadcast, least: int = 3, lift: float = 4.0, rounds: int = 400) -> tuple[dict[str, float], float]:
    """Weights of lexicon entries, and the log-odds of a text without any.

    Entries occur in ``least`` toxic texts or more, and ``lift`` times as often
    as in clean ones; only they come back from the cluster. Weights are never
    negative, so a long text is not cleared by its many plain words. A penalty on
    their sum favours entries that explain many texts over words that merely occur
    in copies of a few.
    """
    texts = marked_texts(sample, prices)
    toxic, clean = (texts.where(F.col("label") == kind).count() for kind in (1, 0))
    held = texts.select("number", "label", F.explode("marks").alias("mark"))
    against = lift * max(1, toxic) / max(1, clean)
    entries = held.groupBy("mark").agg(F.sum("label").alias("n"), F.count_if(F.col("label") == 0).alias("clean"))
    entries = entries.where((F.col("n") >= least) & (F.col("n") >= against * (F.col("clean") + 0.5))).select("mark")
    found = held.join(entries, "mark").orderBy("number", "mark").toArrow()

    terms = found.column("mark").combine_chunks().dictionary_encode()
    number = {mark: i for i, mark in enumerate(terms.dictionary.to_pylist())}
    entry = terms.indices.to_numpy().astype(np.int64)
    known, first, text = np.unique(found.column("number").to_numpy(), return_index=True, return_inverse=True)
    label = np.zeros(toxic + clean, bool)  # texts without entries come last
    label[: len(known)] = found.column("label").to_numpy()[first]
    label[len(known) : len(known) + toxic - int(label.sum())] = True
    weights, base, moved = np.zeros(len(number)), -3.0, np.full(len(number), 1e-6)
    for _ in range(rounds if len(label) else 0):
        odds = base + np.bincount(text, weights[entry], len(label))
        error = label - 1 / (1 + np.exp(-odds))
        slope = np.bincount(entry, error[text], len(number)) - 0.5
        moved += slope**2
        weights = np.maximum(0, weights + 0.5 * slope / np.sqrt(moved))
        base += 2 * error.mean()
    return {mark: float(weights[i]) for mark, i in number.items() if weights[i] > 0.01}, float(base)


def toxicity_scores(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) of each row of ``docs`` (doc_id, text).

    The character model counts all of ``docs``; the lexicon learns from
    ``sample`` (text, label), with 1 for toxic. Null and empty texts get the
    score of a text without lexicon entries. Rows that repeat or lack an id are
    scored like any other; other columns are ignored; an empty table gives no
    rows.
    """
    context = docs.sparkSession.sparkContext
    prices = context.broadcast(character_model(docs))
    model = context.broadcast(learn_lexicon(sample, prices))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, base = model.value
        restorer = Restorer(prices.value)
        lengths = tuple({len(m) - 1 for m in lexicon if m.endswith("*")})
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                found = marks(restorer.words(text.as_py()), lengths) & lexicon.keys()
                scores.append(1 / (1 + math.exp(-base - sum(lexicon[m] for m in sorted(found)))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, by a lexicon that never saw the held-out quarter."""
    docs = read(spark, location, "documents")
    known = read(spark, location, "labels").where(remainder(4) != 2)
    scores = toxicity_scores(docs, labelled_rows(docs, known, "toxic", PER_CLASS))
    return scores.select("doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
