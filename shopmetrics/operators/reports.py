"""Reports derived from the intermediates: activity, retention, conversion,
sales breakdowns, cohorts and per-user summaries.

Every report is an aggregation over one intermediate, so each costs one
partial-plus-final aggregate. Where a user can repeat within a group (users
listed twice in the user table) the distinct counts are done in two levels:
one row per group and user, then plain counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics import settings as S
from shopmetrics.functions.segments import country_segment, lifecycle, live_line
from shopmetrics.functions.time import month_start
from shopmetrics.operators.marts import FLAG_COLUMNS, ratio
from shopmetrics.operators.orders import order_lines
from shopmetrics.settings import DEFAULT, KpiSettings

def _uid():
    return F.col("user_id")


def _known(df: DataFrame) -> DataFrame:
    return df.where(_uid().isNotNull())


# ------------------------------------------------------------ activity


def daily_active_users(user_days: DataFrame) -> DataFrame:
    """Active, new, returning and existing users per JST day (pseudo-user excluded)."""
    t = F.col("user_type")
    return (
        user_days.groupBy("date")
        .agg(
            F.count(_uid()).alias("dau"),
            F.count(F.when(t == S.USER_TYPE_NEW, _uid())).alias("new_uu"),
            F.count(F.when(t == S.USER_TYPE_RETURNING, _uid())).alias("returning_uu"),
            F.count(F.when(t == S.USER_TYPE_EXISTING, _uid())).alias("existing_uu"),
        )
        .select("date", "dau", "new_uu", "returning_uu", "existing_uu")
    )


def monthly_active_users(user_months: DataFrame) -> DataFrame:
    """Distinct active users per month and monthly lifecycle type."""
    return user_months.groupBy("month", "user_type").agg(F.count(_uid()).alias("mau")).select("month", "user_type", "mau")


def retention_rates_daily(user_days: DataFrame) -> DataFrame:
    """Share of each day's active users coming back within 1, 3, 7 and 14 days."""
    rates = [c.replace("_access_flg", "_rate") for c in FLAG_COLUMNS]
    agg = _known(user_days).groupBy("date", "user_type").agg(
        F.count(F.lit(1)).alias("users"), *[F.sum(c).alias(c) for c in FLAG_COLUMNS]
    )
    return agg.select("date", "user_type", "users", *[ratio(c, "users").alias(r) for c, r in zip(FLAG_COLUMNS, rates)])


def cohort_monthly_retention(user_months: DataFrame) -> DataFrame:
    """Users first active in a month, and how many of them are active in each later month.

    The cohort of a user is the earliest month of that user, found with a
    window over the user's own months (at most one row per month).
    """
    known = _known(user_months)
    w = Window.partitionBy("user_id")
    tagged = known.select(
        "user_id",
        "month",
        F.min("month").over(w).alias("cohort_month"),
    ).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("bigint").alias("months_since"),
        "user_id",
    )
    counts = tagged.groupBy("cohort_month", "months_since").agg(F.count(_uid()).alias("active_users"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_users").alias("cohort_users")
    )
    return counts.join(sizes, "cohort_month", "left").select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        ratio("active_users", "cohort_users").alias("retention"),
    )


def user_lifetime_summary(facts: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per user: first and last active day, active days, lifetime yen, paying days and returns.

    Reads the per-user window facts, which hold each active day once with its
    spend, so repeated user listings never inflate the totals. The input is
    already clustered by user, so this aggregate needs no further shuffle.
    """
    typed = _known(facts).select(
        "user_id", "date", "sales", lifecycle("date", "prev_date", settings.dormant_days).alias("user_type")
    )
    return typed.groupBy("user_id").agg(
        F.min("date").alias("first_active_date"),
        F.max("date").alias("last_active_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("sales").alias("lifetime_sales"),
        F.count(F.when(F.col("sales") > 0, F.lit(1))).alias("paying_days"),
        F.count(F.when(F.col("user_type") == S.USER_TYPE_RETURNING, F.lit(1))).alias("returns"),
    )


def first_purchase(facts: DataFrame) -> DataFrame:
    """Each buyer's first paying day and the days from first activity to it."""
    first_paid = F.min(F.when(F.col("sales") > 0, F.struct("date", "sales")))
    per_user = _known(facts).groupBy("user_id").agg(
        F.min("date").alias("first_active_date"), first_paid.alias("_fp")
    )
    return per_user.where(F.col("_fp").isNotNull()).select(
        "user_id",
        "first_active_date",
        F.col("_fp.date").alias("first_purchase_date"),
        F.datediff(F.col("_fp.date"), F.col("first_active_date")).cast("bigint").alias("days_to_first_purchase"),
        F.col("_fp.sales").alias("first_purchase_sales"),
    )


# ------------------------------------------------------- spend and payers


def payer_conversion_daily(user_sales: DataFrame) -> DataFrame:
    """Share of each day's active users who spent money that day."""
    per_user = _known(user_sales).groupBy("date", "user_id").agg(
        F.sum("sales").alias("sales"), F.max(F.col("sales") > 0).alias("_paid")
    )
    agg = per_user.groupBy("date").agg(
        F.count(_uid()).alias("dau"),
        F.count(F.when(F.col("_paid"), _uid())).alias("payers"),
        F.sum("sales").alias("sales"),
    )
    return agg.select("date", "dau", "payers", ratio("payers", "dau").alias("conversion"), "sales")


def spend_tier_daily(user_sales: DataFrame) -> DataFrame:
    """Users, rows, spend and payers per day and prior 30-day spend tier."""
    keys = ["date", "past_d30_payment_segment"]
    per_user = user_sales.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("sales").alias("sales"),
        F.max(F.col("sales") > 0).alias("_paid"),
    )
    return per_user.groupBy(*keys).agg(
        F.count(_uid()).alias("users"),
        F.sum("_rows").alias("rows"),
        F.sum("sales").alias("sales"),
        F.count(F.when(F.col("_paid"), _uid())).alias("payers"),
    ).select("date", "past_d30_payment_segment", "users", "rows", "sales", "payers")


def daily_sales_by_country_segment(user_sales: DataFrame) -> DataFrame:
    """Active users, payers, revenue and revenue per payer per day and country segment."""
    keys = ["date", "country_segment"]
    per_user = user_sales.select(
        "date", country_segment("country").alias("country_segment"), "user_id", "sales"
    ).groupBy(*keys, "user_id").agg(F.sum("sales").alias("sales"), F.max(F.col("sales") > 0).alias("_paid"))
    agg = per_user.groupBy(*keys).agg(
        F.count(_uid()).alias("dau"),
        F.count(F.when(F.col("_paid"), _uid())).alias("payers"),
        F.sum("sales").alias("sales"),
    )
    return agg.select(*keys, "dau", "payers", "sales", ratio("sales", "payers").alias("arppu"))


# ------------------------------------------------------ sales breakdowns


def daily_sales_by_department(lines: DataFrame) -> DataFrame:
    """Revenue, lines and buyers per JST day and product department."""
    return lines.groupBy(
        F.to_date("order_time_jst").alias("date"), F.col("product_department").alias("department")
    ).agg(
        F.sum("sales_jpy").alias("sales"),
        F.count("product_id").alias("lines"),
        F.count_distinct("user_id").alias("buyers"),
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, buyers and revenue per buyer per JST month."""
    return (
        lines.groupBy(month_start("order_time_jst").alias("month"))
        .agg(F.sum("sales_jpy").alias("sales"), F.count_distinct("user_id").alias("payment_uu"))
        .select("month", "sales", "payment_uu", ratio("sales", "payment_uu").alias("arppu"))
    )


def weekly_kpis(activity: DataFrame, lines: DataFrame) -> DataFrame:
    """Active users, payers, revenue and revenue per payer per JST week, by its Monday."""
    active = activity.groupBy(F.trunc("date", "week").alias("week")).agg(F.count_distinct("user_id").alias("wau"))
    week = F.trunc(F.to_date("order_time_jst"), "week").alias("week")
    spent = lines.groupBy(week, "user_id").agg(F.sum("sales_jpy").alias("spend"))
    paid = spent.groupBy("week").agg(
        F.sum("spend").alias("sales"),
        F.count(F.when(F.col("spend") > 0, F.col("user_id"))).alias("payment_uu"),
    )
    return (
        active.join(paid, "week", "left")
        .select("week", "wau", F.coalesce("payment_uu", F.lit(0)).alias("payment_uu"), F.coalesce("sales", F.lit(0.0)).alias("sales"))
        .withColumn("arppu", ratio("sales", "payment_uu"))
    )


def order_basket_daily(lines: DataFrame) -> DataFrame:
    """Lines, yen and distinct products per order for each JST day.

    Lines shrink to one row per order and product before they count per order,
    so no task gathers all lines of a very large order.
    """
    products = lines.groupBy(F.to_date("order_time_jst").alias("date"), "order_id", "product_id").agg(
        F.count("product_id").alias("lines"), F.sum("sales_jpy").alias("sales")
    )
    baskets = products.groupBy("date", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.count("product_id").alias("products")
    )
    days = baskets.groupBy("date").agg(
        F.count("order_id").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("products").alias("products"),
    )
    return days.select("date", "orders", *[ratio(c, "orders").alias(f"{c}_per_order") for c in ("lines", "sales", "products")])


def monthly_category_sales(lines: DataFrame) -> DataFrame:
    """Revenue, lines and buyers per JST month, department and category."""
    return lines.groupBy(
        month_start("order_time_jst").alias("month"),
        F.col("product_department").alias("department"),
        F.col("product_category").alias("category"),
    ).agg(
        F.sum("sales_jpy").alias("sales"),
        F.count("product_id").alias("lines"),
        F.count_distinct("user_id").alias("buyers"),
    )


def monthly_brand_top10(lines: DataFrame, top: int = 10) -> DataFrame:
    """The best-selling brands per JST month and department, ranked by yen revenue.

    Brands are first summed per month and department (one row per brand, a
    catalog-bounded count), so the ranking window sorts brands, not lines.
    """
    brands = (
        lines.where(F.col("product_brand").isNotNull() & F.col("sales_jpy").isNotNull())
        .groupBy(
            month_start("order_time_jst").alias("month"),
            F.col("product_department").alias("department"),
            F.col("product_brand").alias("brand"),
        )
        .agg(F.sum("sales_jpy").alias("sales"), F.count_distinct("user_id").alias("buyers"))
    )
    w = Window.partitionBy("month", "department").orderBy(F.col("sales").desc(), F.col("brand").asc())
    return (
        brands.withColumn("brand_rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("brand_rank") <= top)
        .select("month", "department", "brand_rank", "brand", "sales", "buyers")
    )


def monthly_user_type_revenue(lines: DataFrame, user_months: DataFrame) -> DataFrame:
    """Revenue and buyers per JST month and the buyer's monthly lifecycle type."""
    per_user = lines.groupBy(month_start("order_time_jst").alias("month"), "user_id").agg(
        F.sum("sales_jpy").alias("sales")
    )
    typed = per_user.join(user_months.select("month", "user_id", "user_type"), ["user_id", "month"], "left")
    agg = typed.groupBy("month", "user_type").agg(F.sum("sales").alias("sales"), F.count(_uid()).alias("buyers"))
    return agg.select("month", "user_type", "sales", "buyers", ratio("sales", "buyers").alias("arppu"))


def unattributed_revenue_daily(lines: DataFrame, daily: DataFrame) -> DataFrame:
    """Kept revenue per day from orders without a user, and its share of the day's sales."""
    anon = (
        lines.where(_uid().isNull())
        .groupBy(F.to_date("order_time_jst").alias("date"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_jpy").alias("sales"))
    )
    totals = daily.select("date", F.col("sales").alias("_day_sales"))
    return anon.join(totals, "date", "left").select(
        "date", "lines", "sales", ratio("sales", "_day_sales").alias("share")
    )


def order_status_matrix(orders: DataFrame, items: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Joined lines and yen by order status and line status, with the keep rule's verdict."""
    joined = order_lines(orders, items)
    return joined.groupBy("order_status", "item_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("sale_price") * F.lit(settings.rate)).alias("sales_jpy"),
    ).select(
        "order_status",
        "item_status",
        F.coalesce(live_line("item_status", "order_status", settings.void_statuses), F.lit(False)).alias("kept"),
        "rows",
        "sales_jpy",
    )


def _reference_sql() -> dict[str, str]:
    from shopmetrics.operators.lifecycle import ACTIVITY_DAYS_SQL, DAILY_USER_TYPES_SQL, MONTHLY_USER_TYPES_SQL
    from shopmetrics.operators.marts import DAILY_SALES_SQL
    from shopmetrics.operators.orders import CLEANSED_ORDERS_SQL
    from shopmetrics.operators.spend import DAILY_USER_SALES_SQL

    segment = (
        "CASE WHEN country = 'Japan' THEN '国内' WHEN country = 'United States' THEN 'US' "
        "ELSE 'その他海外' END"
    )
    return {
        "daily_active_users": f"""
WITH t AS ({DAILY_USER_TYPES_SQL})
SELECT date,
    count(DISTINCT user_id) AS dau,
    count(DISTINCT CASE WHEN user_type = '新規' THEN user_id END) AS new_uu,
    count(DISTINCT CASE WHEN user_type = '復帰' THEN user_id END) AS returning_uu,
    count(DISTINCT CASE WHEN user_type = '既存' THEN user_id END) AS existing_uu
FROM t GROUP BY 1
""",
        "monthly_active_users": f"""
WITH m AS ({MONTHLY_USER_TYPES_SQL})
SELECT month, user_type, count(DISTINCT user_id) AS mau FROM m GROUP BY 1, 2
""",
        "retention_rates_daily": f"""
WITH t AS ({DAILY_USER_TYPES_SQL})
SELECT date, user_type, count(*) AS users,
    sum(d1_access_flg) / count(*) AS d1_rate,
    sum(d1_3_access_flg) / count(*) AS d1_3_rate,
    sum(d1_7_access_flg) / count(*) AS d1_7_rate,
    sum(d1_14_access_flg) / count(*) AS d1_14_rate
FROM t WHERE user_id IS NOT NULL GROUP BY 1, 2
""",
        "cohort_monthly_retention": f"""
WITH m AS (SELECT * FROM ({MONTHLY_USER_TYPES_SQL}) x WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1),
act AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS BIGINT) AS months_since,
        count(DISTINCT m.user_id) AS active_users
    FROM m JOIN c ON m.user_id = c.user_id GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, s.cohort_users, a.active_users,
    CAST(a.active_users AS DOUBLE) / s.cohort_users AS retention
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month
""",
        "payer_conversion_daily": f"""
WITH s AS (SELECT * FROM ({DAILY_USER_SALES_SQL}) x WHERE user_id IS NOT NULL)
SELECT date, count(DISTINCT user_id) AS dau,
    count(DISTINCT CASE WHEN sales > 0 THEN user_id END) AS payers,
    CAST(count(DISTINCT CASE WHEN sales > 0 THEN user_id END) AS DOUBLE) / count(DISTINCT user_id) AS conversion,
    sum(sales) AS sales
FROM s GROUP BY 1
""",
        "spend_tier_daily": f"""
WITH s AS ({DAILY_USER_SALES_SQL})
SELECT date, past_d30_payment_segment,
    count(DISTINCT user_id) AS users, count(*) AS rows, sum(sales) AS sales,
    count(DISTINCT CASE WHEN sales > 0 THEN user_id END) AS payers
FROM s GROUP BY 1, 2
""",
        "daily_sales_by_department": f"""
WITH c AS ({CLEANSED_ORDERS_SQL})
SELECT CAST(order_time_jst AS DATE) AS date, product_department AS department,
    sum(sales_jpy) AS sales, count(product_id) AS lines, count(DISTINCT user_id) AS buyers
FROM c GROUP BY 1, 2
""",
        "daily_sales_by_country_segment": f"""
WITH s AS ({DAILY_USER_SALES_SQL})
SELECT date, {segment} AS country_segment,
    count(DISTINCT user_id) AS dau,
    count(DISTINCT CASE WHEN sales > 0 THEN user_id END) AS payers,
    sum(sales) AS sales,
    CASE WHEN count(DISTINCT CASE WHEN sales > 0 THEN user_id END) = 0 THEN NULL
         ELSE sum(sales) / count(DISTINCT CASE WHEN sales > 0 THEN user_id END) END AS arppu
FROM s GROUP BY 1, 2
""",
        "monthly_sales": f"""
WITH c AS ({CLEANSED_ORDERS_SQL})
SELECT CAST(date_trunc('month', order_time_jst) AS DATE) AS month,
    sum(sales_jpy) AS sales, count(DISTINCT user_id) AS payment_uu,
    CASE WHEN count(DISTINCT user_id) = 0 THEN NULL
         ELSE sum(sales_jpy) / count(DISTINCT user_id) END AS arppu
FROM c GROUP BY 1
""",
        "weekly_kpis": f"""
WITH c AS ({CLEANSED_ORDERS_SQL}), a AS ({ACTIVITY_DAYS_SQL}),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS week FROM a)
SELECT *, sales / nullif(payment_uu, 0) AS arppu FROM (SELECT week,
    (SELECT count(DISTINCT user_id) FROM a WHERE date BETWEEN week AND week + 6) AS wau,
    (SELECT count(*) FROM (
        SELECT user_id FROM c
        WHERE user_id IS NOT NULL AND CAST(date_trunc('week', order_time_jst) AS DATE) = week
        GROUP BY user_id HAVING sum(sales_jpy) > 0)) AS payment_uu,
    (SELECT coalesce(sum(sales_jpy), 0) FROM c WHERE CAST(date_trunc('week', order_time_jst) AS DATE) = week) AS sales
FROM weeks)
""",
        "order_basket_daily": f"""
WITH c AS ({CLEANSED_ORDERS_SQL})
SELECT CAST(order_time_jst AS DATE) AS date, count(DISTINCT order_id) AS orders,
    count(product_id) / count(DISTINCT order_id) AS lines_per_order,
    sum(sales_jpy) / count(DISTINCT order_id) AS sales_per_order,
    count(DISTINCT CASE WHEN product_id IS NOT NULL THEN (order_id, product_id) END) / count(DISTINCT order_id)
        AS products_per_order
FROM c GROUP BY 1
""",
        "monthly_brand_top10": f"""
WITH c AS ({CLEANSED_ORDERS_SQL}),
b AS (
    SELECT CAST(date_trunc('month', order_time_jst) AS DATE) AS month, product_department AS department,
        product_brand AS brand, sum(sales_jpy) AS sales, count(DISTINCT user_id) AS buyers
    FROM c WHERE product_brand IS NOT NULL AND sales_jpy IS NOT NULL GROUP BY 1, 2, 3
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY month, department ORDER BY sales DESC, brand ASC) AS brand_rank
    FROM b
)
SELECT month, department, CAST(brand_rank AS BIGINT) AS brand_rank, brand, sales, buyers
FROM r WHERE brand_rank <= 10
""",
        "monthly_category_sales": f"""
WITH c AS ({CLEANSED_ORDERS_SQL})
SELECT CAST(date_trunc('month', order_time_jst) AS DATE) AS month, product_department AS department,
    product_category AS category, sum(sales_jpy) AS sales, count(product_id) AS lines,
    count(DISTINCT user_id) AS buyers
FROM c GROUP BY 1, 2, 3
""",
        "user_lifetime_summary": f"""
WITH t AS ({DAILY_USER_TYPES_SQL}),
c AS ({CLEANSED_ORDERS_SQL}),
s AS (SELECT user_id, CAST(order_time_jst AS DATE) AS date, sum(sales_jpy) AS sales FROM c GROUP BY 1, 2)
SELECT t.user_id, min(t.date) AS first_active_date, max(t.date) AS last_active_date,
    count(*) AS active_days, CAST(sum(coalesce(s.sales, 0)) AS DOUBLE) AS lifetime_sales,
    count(*) FILTER (WHERE s.sales > 0) AS paying_days,
    count(*) FILTER (WHERE t.user_type = '復帰') AS returns
FROM t LEFT JOIN s ON t.user_id = s.user_id AND t.date = s.date
WHERE t.user_id IS NOT NULL GROUP BY 1
""",
        "first_purchase": f"""
WITH t AS ({DAILY_USER_TYPES_SQL}),
c AS ({CLEANSED_ORDERS_SQL}),
s AS (
    SELECT user_id, CAST(order_time_jst AS DATE) AS date, sum(sales_jpy) AS sales
    FROM c WHERE user_id IS NOT NULL GROUP BY 1, 2
),
p AS (SELECT user_id, min(date) AS first_purchase_date FROM s WHERE sales > 0 GROUP BY 1),
f AS (SELECT user_id, min(date) AS first_active_date FROM t WHERE user_id IS NOT NULL GROUP BY 1)
SELECT p.user_id, f.first_active_date, p.first_purchase_date,
    CAST(p.first_purchase_date - f.first_active_date AS BIGINT) AS days_to_first_purchase,
    s.sales AS first_purchase_sales
FROM p JOIN f ON p.user_id = f.user_id
JOIN s ON s.user_id = p.user_id AND s.date = p.first_purchase_date
""",
        "order_status_matrix": """
SELECT o.status AS order_status, i.status AS item_status,
    coalesce(i.status NOT IN ('Cancelled', 'Returned') OR o.status NOT IN ('Cancelled', 'Returned'), false) AS kept,
    count(*) AS rows, sum(i.sale_price * 150) AS sales_jpy
FROM shop_orders o LEFT JOIN order_items i ON o.order_id = i.order_id
GROUP BY 1, 2
""",
        "unattributed_revenue_daily": f"""
WITH c AS ({CLEANSED_ORDERS_SQL}),
d AS ({DAILY_SALES_SQL}),
a AS (
    SELECT CAST(order_time_jst AS DATE) AS date, count(*) AS lines, sum(sales_jpy) AS sales
    FROM c WHERE user_id IS NULL GROUP BY 1
)
SELECT a.date, a.lines, a.sales,
    CASE WHEN d.sales = 0 THEN NULL ELSE a.sales / d.sales END AS share
FROM a LEFT JOIN d ON a.date = d.date
""",
        "monthly_user_type_revenue": f"""
WITH c AS ({CLEANSED_ORDERS_SQL}),
m AS ({MONTHLY_USER_TYPES_SQL}),
l AS (SELECT *, CAST(date_trunc('month', order_time_jst) AS DATE) AS month FROM c)
SELECT l.month, m.user_type, sum(l.sales_jpy) AS sales, count(DISTINCT l.user_id) AS buyers,
    CASE WHEN count(DISTINCT l.user_id) = 0 THEN NULL
         ELSE sum(l.sales_jpy) / count(DISTINCT l.user_id) END AS arppu
FROM l LEFT JOIN m ON l.user_id = m.user_id AND l.month = m.month
GROUP BY 1, 2
""",
    }


_SQL = _reference_sql()

# Reference SQL of the reports over the raw tables, used to test the jobs.
DAILY_ACTIVE_USERS_SQL = _SQL["daily_active_users"]
MONTHLY_ACTIVE_USERS_SQL = _SQL["monthly_active_users"]
RETENTION_RATES_DAILY_SQL = _SQL["retention_rates_daily"]
COHORT_MONTHLY_RETENTION_SQL = _SQL["cohort_monthly_retention"]
PAYER_CONVERSION_DAILY_SQL = _SQL["payer_conversion_daily"]
SPEND_TIER_DAILY_SQL = _SQL["spend_tier_daily"]
DAILY_SALES_BY_DEPARTMENT_SQL = _SQL["daily_sales_by_department"]
DAILY_SALES_BY_COUNTRY_SEGMENT_SQL = _SQL["daily_sales_by_country_segment"]
MONTHLY_SALES_SQL = _SQL["monthly_sales"]
WEEKLY_KPIS_SQL = _SQL["weekly_kpis"]
ORDER_BASKET_DAILY_SQL = _SQL["order_basket_daily"]
MONTHLY_BRAND_TOP10_SQL = _SQL["monthly_brand_top10"]
MONTHLY_CATEGORY_SALES_SQL = _SQL["monthly_category_sales"]
USER_LIFETIME_SUMMARY_SQL = _SQL["user_lifetime_summary"]
FIRST_PURCHASE_SQL = _SQL["first_purchase"]
ORDER_STATUS_MATRIX_SQL = _SQL["order_status_matrix"]
UNATTRIBUTED_REVENUE_DAILY_SQL = _SQL["unattributed_revenue_daily"]
MONTHLY_USER_TYPE_REVENUE_SQL = _SQL["monthly_user_type_revenue"]
