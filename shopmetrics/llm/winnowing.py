"""Document fingerprints by winnowing.

Each run of three neighbouring words is hashed. From every eight neighbouring
hashes the smallest is kept, the rightmost of equal ones, with its position. So
two texts that share ten words in a row share at least one kept hash, wherever
the passage stands. Everything is an expression on array columns.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.llm.tables import read

#: Runs of characters other than white space; very long ones are cut, so that
#: text without blanks has a fingerprint too.
WORD = r"(\S{1,16})"
GRAM, WINDOW = 3, 8
#: A kept value is a 32-bit hash above 31 bits that fall as the position rises.
PLACES = (1 << 31) - 1


def winnowed(text: Column) -> Column:
    """The kept values of a text, in order; none for a text without words."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD)), lambda w: F.xxhash64(w))
    # A text of fewer words than a run is one run, filled up with zeros.
    filled = F.when(F.size(words) > 0, F.concat(words, F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(0), GRAM - F.size(words)))))

    def hashed(values: Column) -> Column:
        return F.transform(
            F.slice(values, 1, F.size(values) - GRAM + 1),
            lambda first, i: F.shiftleft(F.xxhash64(first, *(F.get(values, i + k) for k in range(1, GRAM))).bitwiseAND(0xFFFFFFFF), 31)
            + (PLACES - i),
        )

    def smallest(values: Column) -> Column:
        return F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(values) - WINDOW + 1)), lambda i: F.array_min(F.slice(values, i, WINDOW)))
        )

    return F.coalesce(_once(filled, lambda f: _once(hashed(f), smallest)), F.array().cast("array<bigint>"))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hashes(kept: Column) -> Column:
    return F.transform(kept, lambda v: F.shiftright(v, 31))


def as_text(kept: Column) -> Column:
    """``hash@position`` of each kept value, in hexadecimal and words from the start."""
    return F.array_join(F.transform(kept, lambda v: F.concat(F.lower(F.hex(F.shiftright(v, 31))), F.lit("@"), PLACES - v.bitwiseAND(PLACES))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints' hashes; 1 for two empty ones."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger doc_id; the last row's is the first.

    Rows are dealt out by ranges of ids. The first row of each range also goes
    to the range before, as a guest, so that no task needs more than its range.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf")))
    found = docs.select(place.alias("place")).approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    edges = sorted({x for x in found if abs(x) != float("inf")})
    cut = Bucketizer(splits=[-float("inf"), *(edges or [0.0]), float("inf")], inputCol="place", outputCol="range")
    dealt = cut.transform(docs.withColumn("place", place)).drop("place")
    # One row for each range: bounded by the number of partitions.
    firsts = sorted(tuple(r) for r in cut.transform(docs.select("doc_id", place.alias("place"))).groupBy("range").agg(F.min("doc_id")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    guests = spark.createDataFrame(before, "first_id long, before double")
    order = Window.partitionBy("range").orderBy("guest", F.asc_nulls_last("doc_id"))
    return (
        dealt.join(F.broadcast(guests), F.col("doc_id") == F.col("first_id"), "left")
        .withColumn("seat", F.explode(F.expr("if(first_id is null, array(struct(range, false as guest)), array(struct(range, false as guest), struct(before as range, true as guest)))")))
        .select("doc_id", *columns, "seat.range", "seat.guest")
        .select("doc_id", *columns, "guest", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
        .where("not guest")
        .drop("guest")
    )


def edit_survival(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) before and after an edit.

    The edit replaces the last quarter of a text's characters by the first ones
    of the next document. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: the fingerprint's likeness to
    that of the edited text and of the next document. Null counts as empty, and
    an empty text has an empty fingerprint. Rows that repeat an id follow each
    other in any order; rows without one come last. Other columns are ignored;
    an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("kept", winnowed(F.col("text"))), ["text", "kept"])
    length = F.char_length("text")
    quarter = F.floor(length / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.left("text", length - quarter), F.left(F.coalesce("next_text", F.lit("")), quarter)))
    rows = rows.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "kept",
        winnowed(F.col("edited")).alias("edited_kept"),
        F.coalesce("next_kept", F.array().cast("array<bigint>")).alias("next_kept"),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("kept")).alias("fingerprint"),
        as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(hashes(F.col("kept")), hashes(F.col("edited_kept"))).alias("near_edited"),
        likeness(hashes(F.col("kept")), hashes(F.col("next_kept"))).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of all documents, and how well they survive an edit."""
    return edit_survival(read(spark, location, "documents"))
