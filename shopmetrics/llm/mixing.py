"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a sequence of equally long slots. Golden-ratio points, mapped
through the sources' cumulative weights, name the source of each slot, so
every stretch of the mix holds the sources in close to their target shares.
The n-th slot of a source takes the n-th block of its documents, which are
shuffled and laid end to end; past the last one the source starts again. The
last block ends where the source reaches its target, to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.llm.tables import read, stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: Words of a slot, whatever the corpus size.
SLOT = 128
#: Slots that one task puts in order for a source.
RANGE = 1 << 14
#: Parts in which a source's documents are laid end to end, each by another task.
PARTS = 4096
#: Cells of the unit interval on which points meet the sources' shares.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """source, source_size and target from (source, source_size).

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` times all words by them. No target passes ``repeats`` times its
    source; what is cut off goes to the others by weight. With sources ordered
    by how early they fill up, the common level is the highest of the levels
    that each prefix of full sources would leave to the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_fill = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    cycle = F.array(*map(F.lit, weights))
    return (
        sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(repeats))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("level", F.max((F.col("words") - F.col("full_before")) / F.col("weight_left")).over(everything))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def schedule(targets: DataFrame, total: int, slot: int = SLOT, together: int = RANGE) -> DataFrame:
    """slot, source and block: which slot of the mix takes each block of a source.

    ``total`` words are shared out by ``targets`` (source, target, in whole
    words). A source has as many blocks as its target fills, the last one in
    part. Points come close to that number but may miss it by a few: blocks
    without a point follow at the end, and points without a block are left out.
    """
    spark = targets.sparkSession
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    shares = (
        targets.where("target > 0")
        .withColumn("blocks", F.expr(f"(target + {slot - 1}) div {slot}"))
        .withColumn("high", F.sum("target").over(by_name) / F.sum("target").over(Window.partitionBy()))
        .withColumn("low", F.coalesce(F.lag("high").over(by_name), F.lit(0.0)))
    )
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    slots = -(-total // slot)
    point = F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0))
    points = (
        spark.range(slots)
        .select(F.col("id").alias("slot"), F.expr(f"id div {together}").alias("range"), point.alias("point"))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells.select("source", "blocks", "low", "high", "cell"), "cell")
        .where("point >= low and point < high")
    )
    counts = points.groupBy("source", "range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "mix-ranges")
    inside = F.row_number().over(Window.partitionBy("source", "range").orderBy("slot")) - 1
    placed = (
        points.withColumn("inside", inside)
        .alias("p")
        .join(counts.alias("c"), F.expr("p.source <=> c.source and p.range = c.range"))
        .select("slot", "p.source", (F.col("before") + F.col("inside")).alias("block"), "blocks")
        .where("block < blocks")
        .drop("blocks")
    )
    reached = counts.groupBy("source").agg(F.sum("n").alias("n"))
    missing = (
        shares.alias("s")
        .join(reached.alias("c"), F.expr("s.source <=> c.source"), "left")
        .where("blocks > coalesce(n, 0)")
        .select("s.source", F.explode(F.expr("sequence(coalesce(n, 0), blocks - 1)")).alias("block"))
        .select((F.lit(slots - 1) + F.row_number().over(Window.orderBy("block", F.asc_nulls_last("source")))).alias("slot"), "source", "block")
    )
    return placed.unionByName(missing)


def mixture(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, slot: int = SLOT, carried: tuple[str, ...] = ()
) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source), as runs of a document's words.

    Returns slot, doc_id, size, source_size, target, pass (0 for a source's
    first reading, 1 for the second ...), first_word and words, and the columns
    of ``docs`` named in ``carried``. Each source gives its target, rounded to
    whole words. Words are runs of characters other than ASCII white space. A
    document that the mix leaves out comes once, with a null slot and 0 words,
    and so does one without words or text. Null is a source of its own. Rows
    that repeat an id each count. Other columns are ignored; an empty table
    gives an empty mix.
    """
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            # Documents without an id are dealt by their text.
            F.xxhash64(F.lit("mix"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))).alias("shuffle"),
            *carried,
        ).withColumn("part", F.pmod("shuffle", F.lit(PARTS))),
        "mix-sizes",
    )
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("base", F.coalesce(F.sum("words").over(before), F.lit(0)))
    targets = stored(source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, float(repeats)), "mix-targets")
    whole = targets.select("source", F.round("target").cast("long").alias("target"))
    total = whole.agg(F.sum("target")).first()[0] or 0

    known = parts.select("source", "part", "base").alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.*", "source_size", "target")
    inside = Window.partitionBy("source", "part").orderBy("shuffle", "doc_id", *carried)
    placed = (
        sized.withColumn("inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .alias("d")
        .join(known.alias("k"), F.expr("d.source <=> k.source and d.part = k.part"))
        .select("doc_id", "d.source", "size", "source_size", "target", (F.col("base") + F.col("inside")).alias("start"), *carried)
    )
    runs = (
        placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("at", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("end", F.least(F.col("at") + F.col("size"), F.round("target").cast("long")))
        .withColumn("block", F.explode_outer(F.expr(f"if(end > at, sequence(at div {slot}, (end - 1) div {slot}), null)")))
        .where("block is not null or pass = 0")
        .withColumn("from", F.greatest("at", F.col("block") * slot))
        .withColumn("to", F.least("end", (F.col("block") + 1) * slot))
    )
    return (
        runs.alias("r")
        .join(schedule(whole, total, slot).alias("s"), F.expr("r.source <=> s.source and r.block = s.block"), "left")
        .select(
            "slot", "doc_id", "size", "source_size", "target", "pass", "start",
            (F.col("from") - F.col("at")).alias("first_word"),
            F.when(F.col("slot").isNotNull(), F.col("to") - F.col("from")).otherwise(0).alias("words"),
            *carried,
        )
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix takes that brings the sources to
    weights of 3, 1 and 2 and is half again as long as the corpus."""
    return (
        mixture(read(spark, location, "documents"))
        .groupBy("doc_id", "size", "source_size", "target", "start")
        .agg(F.sum("words").alias("taken"))
        .drop("start")
    )
