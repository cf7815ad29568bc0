"""Data-quality checks: not-null tests, source freshness, source defect counts,
duplicate dimension keys, revenue reconciliation and KPI invariants.

Each check is a single aggregation that returns a small report DataFrame;
nothing is collected to the driver except the scalar defaults of ``now`` and
``as_of`` when the caller does not pass them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics import settings as S
from shopmetrics.functions.time import as_date, local_date, recent_days
from shopmetrics.sources.tables import EVENTS, ITEMS, ORDERS, PRODUCTS, USERS

_MICROS_PER_HOUR = 3_600_000_000
#: What a row of the daily KPI mart is about; all other columns are values.
KPI_KEYS = ("date", "detail_user_type", "past_d30_payment_segment")


# ------------------------------------------------------------- not null


def check_not_null(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Count rows with a NULL ``column`` among the rows the optional scope keeps."""
    scoped = df if where is None else df.where(where)
    return scoped.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def date_not_null_test(kpis: DataFrame, as_of: dt.date | str, days: int = S.DAILY_LOOKBACK_DAYS) -> DataFrame:
    """The mart's date test, scoped to recent days as declared and over all rows.

    The scope compares the date itself, which drops NULL dates before the test
    looks for them, so the scoped count is always 0; the unscoped count is the
    one that can catch a broken build.
    """
    null_date = F.col("date").isNull()
    in_scope = recent_days("date", as_of, days)
    return kpis.agg(
        F.count_if(null_date & F.coalesce(in_scope, F.lit(False))).alias("scoped_failures"),
        F.count_if(null_date).alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)


# ------------------------------------------------------------ freshness


def latest_instant(df: DataFrame, column: str = "created_at") -> dt.datetime | None:
    """The latest value of a timestamp column as an aware UTC datetime (one scalar).

    The value leaves Spark as epoch microseconds, so no session or process
    time zone touches it.
    """
    micros = df.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def check_freshness(
    df: DataFrame,
    now: dt.datetime,
    column: str = "created_at",
    warn_hours: int = S.FRESHNESS_WARN_HOURS,
    error_hours: int = S.FRESHNESS_ERROR_HOURS,
    scope_days: int = S.FRESHNESS_SCOPE_DAYS,
    offset_hours: int = S.JST_OFFSET_HOURS,
) -> DataFrame:
    """Grade the age of the newest row within the recent JST days.

    Scope: rows whose JST date is on or after the JST date of ``now`` minus
    ``scope_days``. Status is pass up to ``warn_hours`` inclusive, warn up to
    ``error_hours`` inclusive, error beyond that or for an empty scope.
    ``now`` is an aware datetime or a naive one in UTC.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    now_utc = now.astimezone(dt.timezone.utc)
    now_local_date = (now_utc + dt.timedelta(hours=offset_hours)).date()
    cutoff = now_local_date - dt.timedelta(days=scope_days)
    now_micros = int(now_utc.timestamp()) * 1_000_000 + now_utc.microsecond
    scoped = df.where(local_date(column, offset_hours) >= F.lit(cutoff))
    latest = scoped.agg(F.max(column).alias("latest_created_at"))
    age_us = F.lit(now_micros) - F.unix_micros("latest_created_at")
    return latest.select(
        "latest_created_at",
        (age_us / F.lit(float(_MICROS_PER_HOUR))).alias("age_hours"),
        F.when(age_us.isNull(), F.lit("error"))
        .when(age_us <= warn_hours * _MICROS_PER_HOUR, F.lit("pass"))
        .when(age_us <= error_hours * _MICROS_PER_HOUR, F.lit("warn"))
        .otherwise(F.lit("error"))
        .alias("status"),
    )


# ------------------------------------------------------- source defects


def _checks(source: str, agg: DataFrame) -> DataFrame:
    """Unpivot a one-row aggregate into (source, check, count) rows."""
    names = agg.columns
    return agg.unpivot([], names, "check", "count").select(
        F.lit(source).alias("source"), "check", F.col("count").cast("bigint").alias("count")
    )


def source_quality_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Counts of the source defects that change KPI results.

    Repeated rows are counted as rows minus distinct ids: the sources
    guarantee that rows sharing an order, line or event id are copies, so
    the id is the cheap exact dedup key and no full-row shuffle is needed.
    """
    orders, items, products = sources[ORDERS], sources[ITEMS], sources[PRODUCTS]
    users, events = sources[USERS], sources[EVENTS]
    standard = F.col("status").isin(*S.STANDARD_STATUSES)
    order_checks = orders.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("repeated_rows"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(F.col("status").isNotNull() & ~standard).alias("nonstandard_status"),
    )
    known_orders = orders.select("order_id").distinct()
    orphan = items.join(known_orders, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_order"))
    catalog_ids = products.select(F.col("id").alias("product_id")).distinct()
    unknown = (
        items.where(F.col("product_id").isNotNull())
        .join(catalog_ids, "product_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("unknown_product"))
    )
    item_basic = items.agg(
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_rows"),
        F.count_if(F.col("sale_price").isNull()).alias("null_sale_price"),
    )

    def duplicate_ids(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_id"))
        )

    user_nulls = users.agg(F.count_if(F.col("country").isNull()).alias("null_country"))
    event_checks = events.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_rows"),
    )
    parts = [
        _checks(ORDERS, order_checks),
        _checks(ITEMS, item_basic.select("repeated_rows")),
        _checks(ITEMS, orphan),
        _checks(ITEMS, unknown),
        _checks(ITEMS, item_basic.select("null_sale_price")),
        _checks(PRODUCTS, duplicate_ids(products)),
        _checks(USERS, duplicate_ids(users)),
        _checks(USERS, user_nulls),
        _checks(EVENTS, event_checks),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_dimension_keys(products: DataFrame, users: DataFrame) -> DataFrame:
    """Product and user ids listed more than once, with listing and variant counts."""

    def dups(name: str, df: DataFrame) -> DataFrame:
        full_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return (
            full_rows.groupBy("id")
            .agg(F.sum("_n").alias("listings"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("listings") >= 2)
            .select(F.lit(name).alias("dimension"), "id", "listings", "variants")
        )

    return dups(PRODUCTS, products).unionByName(dups(USERS, users))


# ------------------------------------------------------ reconciliation


def sales_reconciliation(totals: Mapping[str, tuple[DataFrame, str]], base: str = "cleansed_orders") -> DataFrame:
    """Total yen of each table and its difference from the base table.

    ``totals`` maps a table name to (frame, sales column). The result has
    one row per table; the difference is computed over the handful of total
    rows in a single small window.
    """
    parts = [
        df.agg(F.sum(col).cast("double").alias("total_sales")).select(F.lit(name).alias("table_name"), "total_sales")
        for name, (df, col) in totals.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    whole = Window.partitionBy(F.lit(0))
    base_total = F.max(F.when(F.col("table_name") == base, F.col("total_sales"))).over(whole)
    return out.select("table_name", "total_sales", (F.col("total_sales") - base_total).alias("difference"))


def kpi_invariant_checks(
    user_days: DataFrame,
    user_months: DataFrame,
    user_sales: DataFrame,
    kpis: DataFrame,
    country: DataFrame,
) -> DataFrame:
    """Count the rows breaking each law the KPI tables must keep."""

    def law(name: str, df: DataFrame, broken: Column) -> DataFrame:
        return df.agg(F.count_if(broken).alias("violations")).select(F.lit(name).alias("law"), "violations")

    nesting = ~(
        (F.col("d1_access_uu") <= F.col("d1_3_access_uu"))
        & (F.col("d1_3_access_uu") <= F.col("d1_7_access_uu"))
        & (F.col("d1_7_access_uu") <= F.col("d1_14_access_uu"))
    )
    quart = (F.col("payment_sales_q1") > F.col("payment_sales_q2")) | (
        F.col("payment_sales_q2") > F.col("payment_sales_q3")
    )
    new_days = (
        user_days.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_if(F.col("user_type") == S.USER_TYPE_NEW).alias("n"))
    )
    new_months = (
        user_months.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_if(F.col("user_type") == S.USER_TYPE_NEW).alias("n"))
    )
    unmatched = user_days.where(F.col("user_id").isNotNull()).join(
        user_sales.select("user_id", "date"), ["user_id", "date"], "left_anti"
    )
    parts = [
        law("retention_nesting", kpis, F.coalesce(nesting, F.lit(False))),
        law("new_not_above_dau", kpis, F.coalesce(F.col("new_uu") > F.col("dau"), F.lit(False))),
        law("payers_not_above_mau", country, F.coalesce(F.col("payment_uu") > F.col("mau"), F.lit(False))),
        law("quartile_order", country, F.coalesce(quart, F.lit(False))),
        law("one_new_day", new_days, F.col("n") != 1),
        law("one_new_month", new_months, F.col("n") != 1),
        unmatched.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("keys_match").alias("law"), "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("law", F.col("violations").cast("bigint").alias("violations"))


def default_as_of(orders: DataFrame, offset_hours: int = S.JST_OFFSET_HOURS) -> dt.date:
    """The latest JST date in the orders source (one scalar); today without any order."""
    row = orders.agg(F.max(local_date("created_at", offset_hours)).alias("d")).first()
    return as_date(row["d"] or dt.date.today())


def changed_days(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Days on which two versions of the daily KPI mart differ.

    They differ when a group is in one of them only, or a value is unequal. Nulls
    equal each other, and so do sales within one part in a billion. Returns date,
    rows_before, rows_after, d1_14_before and d1_14_after, with 0 for a version
    that lacks the day.
    """
    values = [c for c in fresh.columns if c not in KPI_KEYS]
    both = stored.withColumn("is_fresh", F.lit(False)).unionByName(fresh.withColumn("is_fresh", F.lit(True)))
    sides = {"before": ~F.col("is_fresh"), "after": F.col("is_fresh")}
    groups = both.groupBy(*KPI_KEYS).agg(
        *[F.count_if(own).alias(f"rows_{side}") for side, own in sides.items()],
        *[F.sum(F.when(own, F.col(c))).alias(f"{c}_{side}") for side, own in sides.items() for c in values],
    )
    sales = [F.col(f"sales_{side}") for side in sides]
    close = F.coalesce(F.abs(sales[0] - sales[1]) <= 1e-9 * F.greatest(*map(F.abs, sales)), F.lit(False))
    same = F.col("rows_before") == F.col("rows_after")
    for c in values:
        equal = F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
        same &= (equal | close) if c == "sales" else equal
    totals = [F.sum(f"rows_{side}").alias(f"rows_{side}") for side in sides]
    totals += [F.coalesce(F.sum(f"d1_14_access_uu_{side}"), F.lit(0)).alias(f"d1_14_{side}") for side in sides]
    return groups.groupBy("date").agg(F.bool_and(same).alias("same"), *totals).where("not same").drop("same")
