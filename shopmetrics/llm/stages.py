"""Corpus operators as pipeline stages: (spark, docs, location) -> documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.exact_dedup import exact_groups
from shopmetrics.llm.labelled import labelled_rows
from shopmetrics.llm.mixing import mixture
from shopmetrics.llm.near_dedup import near_groups
from shopmetrics.llm.packing import pack
from shopmetrics.llm.tables import read
from shopmetrics.llm.toxicity import PER_CLASS, toxicity_scores

#: More rows than a Parquet file has.
MOST_ROWS = 1 << 36


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number for each row, and that column's name.

    ``docs`` must be read from Parquet files as they are. Ids may be missing or
    repeated, so rows are told apart by their file and place in it. That stays the
    same at every read, however Spark cuts up the files, which depends on the cores
    it has at that moment.
    """
    taken, row, seed = {name.lower() for name in docs.columns}, "row", 0
    while row in taken:
        row += "_"
    while True:
        # Each file has a stretch of numbers from its hash on; no two may meet.
        first = F.shiftright(F.xxhash64(F.lit(seed), "_metadata.file_path"), 1)
        starts = sorted(found[0] for found in docs.select(first).distinct().collect())  # one for each file
        if all(b - a > MOST_ROWS for a, b in zip(starts, starts[1:])):
            return docs.withColumn(row, first + F.col("_metadata.row_index")), row
        seed += 1


def _by_row(keyed: DataFrame, row: str) -> DataFrame:
    """The texts of ``keyed`` for an operator, which sees row numbers as ids."""
    return keyed.select(F.col(row).alias("doc_id"), "text")


def _only(keyed: DataFrame, row: str, rows: DataFrame) -> DataFrame:
    """The documents of ``keyed`` whose row number is among ``rows`` (doc_id)."""
    return keyed.join(rows.select(F.col("doc_id").alias(row)), row, "left_semi").select(*(c for c in keyed.columns if c != row))


def _ids(keyed: DataFrame, row: str, groups: DataFrame, group: str) -> DataFrame:
    """doc_id (the row number), id and group of each row of ``keyed``, by an operator's ``groups``."""
    ids = keyed.select(F.col(row).alias("doc_id"), F.col("doc_id").cast("long").alias("id"))
    return ids.join(groups.select("doc_id", F.col(group).alias("group")), "doc_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that score below 0.3, by a lexicon learned from all labels.

    Null and empty texts are clean. An empty table stays empty.
    """
    keyed, row = _keyed(docs)
    sample = labelled_rows(keyed, read(spark, location, "labels"), "toxic", PER_CLASS)
    return _only(keyed, row, toxicity_scores(_by_row(keyed, row), sample).where("score < 0.3"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles,
    the one with the smallest id.

    Rows without an id count as the largest. Null texts and texts without words
    are like no other and all stay. An empty table stays empty.
    """
    keyed, row = _keyed(docs)
    rows = _ids(keyed, row, near_groups(_by_row(keyed, row)), "component_id")
    return _only(keyed, row, rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first")).select("first.doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id.

    Rows without an id count as the smallest. Null and empty texts are equal. An
    empty table stays empty.
    """
    keyed, row = _keyed(docs)
    rows = _ids(keyed, row, exact_groups(_by_row(keyed, row)), "keep_id")
    return _only(keyed, row, rows.groupBy("group").agg(F.max(F.struct("id", "doc_id")).alias("last")).select("last.doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often as the mix reads them: not at all, once or twice.

    A pass counts when it takes at least half of a document's words. Documents
    without words have nothing to train on and leave the mix. Null is a source of
    its own. An empty table stays empty.
    """
    keyed, row = _keyed(docs)
    rows = keyed.select(F.col(row).alias("doc_id"), "text", "source")
    taken = mixture(rows).groupBy("doc_id", "size", "pass").agg(F.sum("words").alias("words"))
    chosen = taken.where("size > 0 and 2 * words >= size").select(F.col("doc_id").alias(row))
    return keyed.join(chosen, row).select(*(c for c in keyed.columns if c != row))


def pack_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Where each piece of the documents lies in sequences of 2048 tokens.

    Null and empty texts are one token long. An empty table gives no pieces.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
