"""Per-group quantiles: mergeable approximate sketches and an exact refinement.

Both return, for each group, the value at ascending rank ceil(p * n) of its
n values (no interpolation), so a quantile is always one of the values.

``approx_quantiles`` is ``percentile_approx``: a mergeable sketch built by
partial aggregation, so no task ever holds a group's values.

``exact_quantiles`` keeps that property. A first pass computes each group's
count and two approximate quantiles just below and just above p, which
bracket the exact answer. A second pass keeps only the values inside the
bracket (a small fraction of the group) together with the count of values
below it, and finds the exact rank among them. Should the sketch ever
violate its error bound the job fails instead of returning a wrong value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.operators.joins import null_safe_join
from shopmetrics.settings import QUANTILE_ACCURACY


def approx_quantiles(value: Column | str, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles of the non-null values of a group (NULL if none)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(v, list(probs), accuracy)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
    margin: float | None = None,
) -> DataFrame:
    """Exact rank-ceil(p*n) quantiles of ``value`` per group of ``keys``.

    Rows with a NULL value are ignored; groups without values are absent.
    Returns the keys and one column per name in ``names``.
    """
    keys = list(keys)
    margin = 20.0 / accuracy if margin is None else margin
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    lo_p = [max(0.0, p - margin) for p in probs]
    hi_p = [min(1.0, p + margin) for p in probs]
    stats = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_v", hi_p, accuracy).alias("_hi"),
    )
    # One bracket row per group and probability.
    idx = F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "_p")
    brackets = stats.select(*keys, "_n", "_lo", "_hi", idx).select(
        *keys,
        "_i",
        F.ceil(F.col("_p") * F.col("_n")).cast("bigint").alias("_k"),
        F.get("_lo", F.col("_i")).alias("_lo"),
        F.get("_hi", F.col("_i")).alias("_hi"),
    )
    tagged = null_safe_join(vals, brackets, keys, "inner")
    below = tagged.groupBy(*keys, "_i").agg(
        F.count(F.when(F.col("_v") < F.col("_lo"), F.lit(1))).alias("_below"),
        F.first("_k").alias("_k"),
    )
    inside = (
        tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*keys, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = null_safe_join(inside, below, keys + ["_i"], "inner").withColumn(
        "_cum", F.col("_below") + F.sum("_m").over(w)
    )
    picked = ranked.where(F.col("_cum") >= F.col("_k")).groupBy(*keys, "_i").agg(
        F.min("_v").alias("_q"), F.first("_below").alias("_below"), F.first("_k").alias("_k")
    )
    checked = picked.select(
        *keys,
        "_i",
        F.when(
            F.col("_below") < F.col("_k"), F.col("_q")
        ).otherwise(F.raise_error(F.lit("quantile bracket missed its target rank")).cast("double")).alias("_q"),
    )
    wide = checked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)]
    )
    # A group whose target lies above the bracket yields no picked row; find it.
    full = null_safe_join(stats.select(*keys), wide, keys, "left")
    return full.select(
        *keys,
        *[
            F.when(F.col(n).isNotNull(), F.col(n))
            .otherwise(F.raise_error(F.lit("quantile bracket missed its target rank")).cast("double"))
            .alias(n)
            for n in names
        ],
    )


def rank_of(p: float, n: int) -> int:
    """The 1-based rank ceil(p * n), at least 1, used by both methods."""
    return max(1, math.ceil(p * n))
