"""Bounded samples of labelled documents, for training small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(parts: int, doc_id: str = "doc_id") -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """labelled_id, whole text and label (0 or 1) of up to ``per_class`` documents of each class.

    They are chosen by a hash of their id, so reruns draw the same ones. An id
    that occurs again stands for the first of its texts in order.
    """
    rows = labels.select(F.col("doc_id").cast("long").alias("labelled_id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = [rows.where(F.col("label") == kind).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class) for kind in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id").cast("long") == F.col("labelled_id"))
    return sample.groupBy("labelled_id", "label").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """The texts and labels of ``labelled_rows``, for a model that is trained in one place."""
    found = labelled_rows(docs, labels, label, per_class).collect()
    return [(row.text, row.label) for row in sorted(found, key=lambda r: (r.labelled_id, r.text))]
