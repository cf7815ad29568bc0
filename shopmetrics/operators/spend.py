"""Daily user spend: the day's yen, prior 30-day and lifetime spend, tier, payer flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.segments import has_paid, spend_tier
from shopmetrics.operators.lifecycle import user_day_facts
from shopmetrics.settings import DEFAULT, KpiSettings

DAILY_USER_SALES_COLUMNS = (
    "user_id",
    "country",
    "date",
    "sales",
    "past_d30_sales",
    "past_all_sales",
    "past_d30_payment_segment",
    "payment_experience_flg",
)


def user_countries(users: DataFrame) -> DataFrame:
    """Every listing of a user with its country; a user listed twice gives two rows."""
    return users.select(F.col("id").alias("user_id"), "country")


def attach_country(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join user-days to every listing of their user.

    Spark broadcasts the users only while they are under its own size limit;
    otherwise it shuffles them to the per-user clustering of the facts.
    """
    return facts.join(user_countries(users), "user_id", "left")


def daily_user_sales_from_facts(facts: DataFrame, users: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    return attach_country(facts, users).select(
        "user_id",
        "country",
        "date",
        "sales",
        "past_d30_sales",
        "past_all_sales",
        spend_tier("past_d30_sales", settings.spend_tiers).alias("past_d30_payment_segment"),
        has_paid("past_all_sales").alias("payment_experience_flg"),
    )


def daily_user_sales(
    orders: DataFrame,
    events: DataFrame,
    lines: DataFrame,
    users: DataFrame,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    """Spend, trailing and lifetime spend, tier, payer flag and country per active user-day.

    Prior spend covers calendar days D-30 to D-1 and all days before D, so
    the day of a first purchase is still tier h with flag 0. The frames are
    range frames on the epoch day, never row frames, because days without
    activity have no row.
    """
    return daily_user_sales_from_facts(user_day_facts(orders, events, lines, settings), users, settings)


def _tier_case(amount: str) -> str:
    from shopmetrics.settings import SPEND_TIER_NONE, SPEND_TIERS

    whens = " ".join(f"WHEN {amount} >= {bound} THEN '{label}'" for bound, label in SPEND_TIERS)
    return f"CASE {whens} ELSE '{SPEND_TIER_NONE}' END"


def _daily_user_sales_sql() -> str:
    from shopmetrics.operators.lifecycle import DAILY_USER_TYPES_SQL
    from shopmetrics.operators.orders import CLEANSED_ORDERS_SQL

    return f"""
WITH purchases AS (
    SELECT user_id AS buyer, CAST(order_time_jst AS DATE) AS bought_on, sales_jpy AS yen FROM ({CLEANSED_ORDERS_SQL}) lines
),
ledger AS (
    -- Every active day beside all purchases its user has made by then.
    SELECT a.user_id, a.date,
        coalesce(sum(yen) FILTER (WHERE bought_on = a.date), 0) AS today,
        coalesce(sum(yen) FILTER (WHERE date_diff('day', bought_on, a.date) BETWEEN 1 AND 30), 0) AS recent,
        coalesce(sum(yen) FILTER (WHERE bought_on < a.date), 0) AS ever
    FROM ({DAILY_USER_TYPES_SQL}) a LEFT JOIN purchases ON buyer = a.user_id AND bought_on <= a.date
    GROUP BY a.user_id, a.date
)
SELECT user_id, country, date, today::DOUBLE AS sales, recent::DOUBLE AS past_d30_sales, ever::DOUBLE AS past_all_sales,
    {_tier_case('round(recent, 4)')} AS past_d30_payment_segment,
    (ever > 0)::BIGINT AS payment_experience_flg
FROM ledger LEFT JOIN site_users listed ON listed.id = user_id
"""


# Reference SQL of daily_user_sales.
DAILY_USER_SALES_SQL = _daily_user_sales_sql()
