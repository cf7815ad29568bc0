"""Approximate distinct counts and quantiles for dashboards over very large logs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
registers merge map-side, so the hot account and the largest days cost a
fixed-size sketch instead of a shuffle of their users. Small groups, where
a relative error is worth less than one user and where business thresholds
such as brand pooling live, are recounted exactly: a group whose estimate
is under ``exact_below`` has at most a few hundred users, so its exact
count is cheap, and the recount is restricted to those groups by a join
with their (small) key list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.segments import country_segment
from shopmetrics.functions.time import month_start
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.operators.quantiles import approx_quantiles
from shopmetrics.settings import DEFAULT, KpiSettings

# Relative standard deviation asked of the sketches. 0.005 gives 2^16
# registers, a standard error of about 0.41%, so the 2% budget of the daily
# and monthly counts is almost 5 of them and holds over thousands of days;
# 0.0125 gives 2^13 registers (about 1.15%, over 4 of them within the 5%
# budget of brand counts, whose groups are far more numerous and smaller).
RSD_TIGHT = 0.005
RSD_BRAND = 0.0125
EXACT_BELOW = 200


def approx_distinct_users(
    df: DataFrame,
    keys: Sequence[str],
    user: str = "user_id",
    rsd: float = RSD_TIGHT,
    exact_below: int = EXACT_BELOW,
    name: str = "estimate",
) -> DataFrame:
    """Estimated distinct non-NULL users per group, exact for small groups."""
    keys = list(keys)
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    est = df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(user, registers)).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = (
        null_safe_join(df.select(*keys, user), small, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct(user).alias("_exact"))
    )
    return null_safe_join(est, exact, keys, "left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias(name)
    )


def approx_daily_active_users(activity: DataFrame) -> DataFrame:
    """Estimated distinct active users per JST day from raw activity rows.

    Repeats need no removal first: a sketch ignores them, so the rows go
    straight into map-side sketches and only the sketches are shuffled.
    """
    return approx_distinct_users(activity, ["date"], name="dau_estimate")


def approx_monthly_active_users_by_segment(user_sales: DataFrame) -> DataFrame:
    """Estimated monthly active users per JST month and country segment."""
    rows = user_sales.where(F.col("user_id").isNotNull()).select(
        month_start("date").alias("month"), country_segment("country").alias("country_segment"), "user_id"
    )
    return approx_distinct_users(rows, ["month", "country_segment"], name="mau_estimate")


def approx_brand_buyer_counts(lines: DataFrame) -> DataFrame:
    """Estimated distinct buyers per JST month, department and brand."""
    rows = lines.select(
        month_start("order_time_jst").alias("month"),
        F.col("product_department").alias("department"),
        F.col("product_brand").alias("brand"),
        "user_id",
    )
    return approx_distinct_users(rows, ["month", "department", "brand"], rsd=RSD_BRAND, name="buyers_estimate")


def approx_daily_spend_quartiles(user_sales: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Exact payers and approximate spend quartiles per JST day, over paying user rows."""
    paying = user_sales.where(F.col("user_id").isNotNull() & (F.col("sales") > 0))
    q = paying.groupBy("date").agg(approx_quantiles("sales", (0.25, 0.5, 0.75), settings.quantile_accuracy).alias("_q"))
    payers = paying.select("date", "user_id").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("payers"))
    return q.join(payers, "date").select(
        "date", "payers", *[F.get("_q", i).alias(f"q{i + 1}") for i in range(3)]
    )
