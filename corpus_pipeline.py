"""The corpus pipeline: from raw documents to packed training order.

Each stage reads what the one before it kept, as a written table, and returns
documents again; the last returns where each piece of text is packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.llm import stages
from shopmetrics.llm.tables import read, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", stages.drop_toxic),
    ("exact dedup", stages.drop_exact_copies),
    ("near dedup", stages.drop_near_copies),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
