"""User lifecycle: active days, lifecycle types and forward retention flags.

Activity is the distinct (user, JST date) pairs of all orders, whatever
their status, and of signed-in events. Orders without a user form one
pseudo-user whose id is NULL; it is typed like any user.

Scale notes. Events are by far the largest input and one automated account
holds a large share of them. The distinct pairs are produced by a hash
aggregate whose partial (map-side) step collapses a user's many events of a
day into one row before anything is shuffled, so the hot account costs at
most one row per day and task. Only after that is the data clustered by
user for the per-user windows, which then see one row per active day:
at most a few hundred rows per user, never a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.segments import (
    lifecycle,
    retention_flag,
    retention_flag_name,
    user_type_from_rank,
    user_type_rank,
)
from shopmetrics.functions.time import epoch_day, local_date, month_start
from shopmetrics.settings import DEFAULT, KpiSettings

DAILY_USER_TYPE_COLUMNS = (
    "user_id",
    "date",
    "user_type",
    "d1_access_flg",
    "d1_3_access_flg",
    "d1_7_access_flg",
    "d1_14_access_flg",
)


def order_activity(orders: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """(user_id, date) of every order row; a NULL user is kept as a value."""
    return orders.select("user_id", local_date("created_at", settings.offset_hours).alias("date"))


def event_activity(events: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """(user_id, date) of every signed-in event; guest events are dropped."""
    return events.where(F.col("user_id").isNotNull()).select(
        "user_id", local_date("created_at", settings.offset_hours).alias("date")
    )


def activity_rows(orders: DataFrame, events: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Every (user_id, date) activity row of orders and events, repeats kept."""
    return order_activity(orders, settings).unionByName(event_activity(events, settings))


def activity_days(orders: DataFrame, events: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Distinct active (user_id, date) pairs merged from orders and events."""
    return activity_rows(orders, events, settings).distinct()


def user_window() -> Window:
    """Per-user calendar order: one row per active day, keyed by epoch day."""
    return Window.partitionBy("user_id").orderBy(epoch_day("date"))


def user_day_facts(
    orders: DataFrame,
    events: DataFrame,
    lines: DataFrame | None = None,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    """One row per active user-day of orders and events, as ``facts_of_activity`` gives them."""
    return facts_of_activity(activity_rows(orders, events, settings), lines, settings)


def facts_of_activity(
    activity: DataFrame,
    lines: DataFrame | None = None,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    """One row per active user-day with its neighbours and spend history.

    ``activity`` holds (user_id, date) rows, which may repeat. Columns: user_id, date, sales, prev_date, next_date, past_d30_sales,
    past_all_sales. ``lines`` are cleansed order lines; their (user, date)
    pairs are a subset of the order activity, so adding them to the union
    attaches each day's spend without a separate join. Without lines every
    sales figure is 0. The NULL pseudo-user never has spend.

    Both the lifecycle rules and the spend history read the same per-user
    window, so the whole chain costs one aggregation shuffle and one window
    shuffle.
    """
    activity = activity.select("user_id", "date", F.lit(None).cast("double").alias("sales"))
    if lines is not None:
        activity = activity.unionByName(
            lines.select(
                "user_id",
                F.to_date("order_time_jst").alias("date"),
                F.col("sales_jpy").cast("double").alias("sales"),
            )
        )
    daily = activity.groupBy("user_id", "date").agg(F.sum("sales").alias("sales"))
    daily = daily.withColumn(
        "sales",
        F.when(F.col("user_id").isNull(), F.lit(0.0)).otherwise(F.coalesce(F.col("sales"), F.lit(0.0))),
    )
    w = user_window()
    trailing = w.rangeBetween(-settings.trailing_days, -1)
    lifetime = w.rangeBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "user_id",
        "date",
        "sales",
        F.lag("date").over(w).alias("prev_date"),
        F.lead("date").over(w).alias("next_date"),
        F.coalesce(F.sum("sales").over(trailing), F.lit(0.0)).alias("past_d30_sales"),
        F.coalesce(F.sum("sales").over(lifetime), F.lit(0.0)).alias("past_all_sales"),
    )


def lifecycle_columns(settings: KpiSettings = DEFAULT) -> list[Column]:
    """user_type and the four retention flags from prev_date and next_date."""
    cols = [lifecycle("date", "prev_date", settings.dormant_days).alias("user_type")]
    cols += [retention_flag("date", "next_date", h).alias(retention_flag_name(h)) for h in settings.horizons]
    return cols


def daily_user_types_from_facts(facts: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    return facts.select("user_id", "date", *lifecycle_columns(settings))


def daily_user_types(orders: DataFrame, events: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Lifecycle type and forward retention flags for every active user-day.

    New without earlier activity; returning after a gap of more than 14
    days; else existing. A flag is 1 when the next active day is 1, 1-3,
    1-7 or 1-14 days later.
    """
    return daily_user_types_from_facts(user_day_facts(orders, events, None, settings), settings)


def monthly_user_types(user_days: DataFrame) -> DataFrame:
    """One lifecycle type per user and month: new if any day is new, else
    returning if any day is returning, else existing."""
    return (
        user_days.groupBy(month_start("date").alias("month"), "user_id")
        .agg(F.max(user_type_rank("user_type")).alias("_rank"))
        .select("month", "user_id", user_type_from_rank("_rank").alias("user_type"))
    )


# Reference SQL of the distinct active user-days, used to test the job.
ACTIVITY_DAYS_SQL = """
SELECT user_id, CAST(timezone('UTC', created_at) + INTERVAL 9 HOUR AS DATE) AS date FROM shop_orders
UNION
SELECT user_id, CAST(timezone('UTC', created_at) + INTERVAL 9 HOUR AS DATE) AS date
FROM site_events WHERE user_id IS NOT NULL
"""

# Reference SQL of daily_user_types.
DAILY_USER_TYPES_SQL = f"""
WITH acts AS ({ACTIVITY_DAYS_SQL}),
nb AS (
    SELECT user_id, date,
        lag(date) OVER (PARTITION BY user_id ORDER BY date) AS prev_date,
        lead(date) OVER (PARTITION BY user_id ORDER BY date) AS next_date
    FROM acts
)
SELECT
    user_id,
    date,
    CASE WHEN prev_date IS NULL THEN '新規' WHEN date - prev_date > 14 THEN '復帰' ELSE '既存' END AS user_type,
    CAST(CASE WHEN next_date - date = 1 THEN 1 ELSE 0 END AS BIGINT) AS d1_access_flg,
    CAST(CASE WHEN next_date - date BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS BIGINT) AS d1_3_access_flg,
    CAST(CASE WHEN next_date - date BETWEEN 1 AND 7 THEN 1 ELSE 0 END AS BIGINT) AS d1_7_access_flg,
    CAST(CASE WHEN next_date - date BETWEEN 1 AND 14 THEN 1 ELSE 0 END AS BIGINT) AS d1_14_access_flg
FROM nb
"""

# Reference SQL of monthly_user_types.
MONTHLY_USER_TYPES_SQL = f"""
WITH days AS ({DAILY_USER_TYPES_SQL})
SELECT
    CAST(date_trunc('month', date) AS DATE) AS month,
    user_id,
    CASE
        WHEN count(*) FILTER (WHERE user_type = '新規') > 0 THEN '新規'
        WHEN count(*) FILTER (WHERE user_type = '復帰') > 0 THEN '復帰'
        ELSE '既存'
    END AS user_type
FROM days
GROUP BY 1, 2
"""
