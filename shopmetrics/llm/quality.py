"""Text quality classifier on learned subword vectors.

A document is the average of the vectors of its words and of its character
three- and four-grams, each found by a hash; a repeated word adds the vector of
a mark of its own. A softmax layer tells good text from bad. Vectors and layer
are trained together by stochastic gradient descent.

For scoring, the layer is folded into the vectors: what remains of each is the
single number that it adds to the document's log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.arrow import bytes_and_bounds
from shopmetrics.llm.labelled import labelled_sample, remainder
from shopmetrics.llm.shingles import SLICE, word_hashes
from shopmetrics.llm.tables import read, text_bytes

GRAMS = (3, 4)
BUCKETS = 1 << 16
#: Ranges of the table: one for each length of n-grams, one for words, one mark.
WORDS, REPEATED = len(GRAMS) * BUCKETS, (len(GRAMS) + 1) * BUCKETS
SIZE = REPEATED + 1
#: Labelled documents of each class that a model learns from.
PER_CLASS = 3000


def features(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table positions and where each text's begin, for each kind of feature."""
    out = []
    for kind, length in enumerate(GRAMS):
        packed = np.zeros(max(0, len(data) - length + 1), np.uint32)
        for k in range(length):
            packed |= data[k : k + len(packed)].astype(np.uint32) << np.uint32(8 * k)
        places = (packed * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64) + kind * BUCKETS
        # N-grams that reach into the next text belong to none.
        inside = np.ones(len(places), bool)
        for end in bounds[1:-1]:
            inside[max(0, end - length + 1) : end] = False
        kept = np.concatenate([[0], np.cumsum(inside)])
        out.append((places[inside], kept[np.minimum(bounds, len(places))]))
    words, first = word_hashes(data, bounds)
    out.append(((words >> np.uint64(48)).astype(np.int64) + WORDS, first))
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][first[:-1] < len(words)]] = False
    out.append((np.full(again.sum(), REPEATED), np.concatenate([[0], np.cumsum(again)])[first]))
    return out


def train(sample: list[tuple[str, int]], dimensions: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 3) -> tuple[np.ndarray, float]:
    """Log-odds that each table position adds, and the base, from (text, label) pairs."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / dimensions, 1 / dimensions, (SIZE, dimensions)).astype(np.float32)
    layer, base = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    seen = []
    for text, label in sample:
        data = np.frombuffer(text.encode(), np.uint8)
        places, counts = np.unique(np.concatenate([p for p, _ in features(data, np.array([0, len(data)]))]), return_counts=True)
        seen.append((places.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32), label))
    steps, done = epochs * len(seen), 0
    for _ in range(epochs):
        for at in draw.permutation(len(seen)):
            places, shares, label = seen[at]
            step = rate * (1 - done / steps)
            done += 1
            average = shares @ vectors[places]
            odds = average @ layer + base
            chances = np.exp(odds - odds.max())
            error = -chances / chances.sum()
            error[label] += 1
            back = layer @ error
            layer += step * np.outer(average, error)
            base += step * error
            # Shares are small, so vectors take larger steps than the layer.
            vectors[places] += (step * 20) * np.outer(shares, back)
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(base[1] - base[0])


def quality_scores(docs: DataFrame, sample: list[tuple[str, int]]) -> DataFrame:
    """doc_id and score (0 to 1) of each row of ``docs`` (doc_id, text).

    The model learns from ``sample``. Null and empty texts get the score of a
    document without features. Rows that repeat or lack an id are scored like
    any other; other columns are ignored; an empty table gives no rows. Without
    a sample every score is one half.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        adds, base = model.value
        for batch in batches:
            data, bounds = bytes_and_bounds(batch.column("body"))
            odds, row = np.zeros(batch.num_rows), 0
            while row < batch.num_rows:
                last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE, "right")) - 1)
                total, count = np.zeros(last - row), np.zeros(last - row)
                for places, first in features(data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]):
                    sums = np.concatenate([[0.0], np.cumsum(adds[places], dtype=np.float64)])
                    total += np.diff(sums[first])
                    count += np.diff(first)
                odds[row:last] = total / np.maximum(count, 1) + base
                row = last
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("body")).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out fifth."""
    docs = read(spark, location, "documents")
    known = read(spark, location, "labels").where(remainder(5) != 0)
    scores = quality_scores(docs, labelled_sample(docs, known, "quality", PER_CLASS))
    return scores.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
