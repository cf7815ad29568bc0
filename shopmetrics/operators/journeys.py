"""How users move: through a session, from month to month, and back to buy again.

Every report first shrinks its rows to one per session or per user and month,
so a very busy account costs no more after the first aggregate than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.segments import live_line
from shopmetrics.functions.time import days_between, local_date, month_start
from shopmetrics.operators.lifecycle import ACTIVITY_DAYS_SQL, MONTHLY_USER_TYPES_SQL
from shopmetrics.operators.marts import ratio
from shopmetrics.operators.orders import CLEANSED_ORDERS_SQL, order_lines
from shopmetrics.settings import DEFAULT, KpiSettings

STAGES = ("product", "cart", "purchase")
REPEAT_DAYS = 30
#: Path of a product page: the product's id, then nothing or a query string.
PRODUCT_PAGE = r"^/product/(0|[1-9][0-9]{0,18})(?:\?[\s\S]*)?\z"


def session_funnel_daily(events: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Sessions per JST day of their first event, and how many reach each stage."""
    reached = [F.coalesce(F.max(F.col("event_type") == s), F.lit(False)).alias(s) for s in STAGES]
    sessions = events.where("session_id is not null").groupBy("session_id").agg(F.min("created_at").alias("began"), *reached)
    return sessions.groupBy(local_date("began", settings.offset_hours).alias("date")).agg(
        F.count("*").alias("sessions"), *[F.count_if(s).alias(f"{s}_sessions") for s in STAGES]
    )


def repeat_purchase_monthly(lines: DataFrame, user_months: DataFrame) -> DataFrame:
    """Share of each month's buyers who buy again within 30 days of their first
    purchase that month, by monthly lifecycle type."""
    spent = lines.where("user_id is not null").groupBy("user_id", F.to_date("order_time_jst").alias("date"))
    days = spent.agg(F.sum("sales_jpy").alias("sales")).where("sales > 0")
    days = days.withColumn("next", F.lead("date").over(Window.partitionBy("user_id").orderBy("date")))
    buyers = days.groupBy("user_id", month_start("date").alias("month")).agg(
        F.min(F.struct("date", "next")).alias("first")
    )
    again = days_between("first.next", "first.date") <= REPEAT_DAYS
    return (
        buyers.join(user_months, ["user_id", "month"], "left")
        .groupBy("month", "user_type")
        .agg(F.count("*").alias("buyers"), F.count_if(again).alias("repeat_buyers"))
        .withColumn("repeat_rate", ratio("repeat_buyers", "buyers"))
    )


def monthly_user_flow(user_months: DataFrame) -> DataFrame:
    """Users by their lifecycle type in a month and in the month before.

    A null type stands for a month without activity: before it the user is new
    or back, after it the user is lost.
    """
    known = user_months.where("user_id is not null")
    now = known.select("month", "user_id", F.lit(None).cast("string").alias("previous_type"), "user_type")
    latest = user_months.where("user_id is not null").select(F.max("month")).scalar()
    before = known.select(
        F.add_months("month", 1).alias("month"), "user_id", F.col("user_type").alias("previous_type"), F.lit(None).cast("string").alias("user_type")
    ).where(F.col("month") <= latest)
    moves = now.union(before).groupBy("month", "user_id").agg(F.max("previous_type").alias("previous_type"), F.max("user_type").alias("user_type"))
    return moves.groupBy("month", "previous_type", "user_type").agg(F.count("*").alias("users"))


def traffic_source_kpis_monthly(
    events: DataFrame, lines: DataFrame, user_months: DataFrame, settings: KpiSettings = DEFAULT
) -> DataFrame:
    """Active users, buyers and revenue per month and the traffic source of each
    user's first event in it; null without an event that month."""
    month = month_start(local_date("created_at", settings.offset_hours)).alias("month")
    first = events.where("user_id is not null").groupBy("user_id", month).agg(
        F.min_by("traffic_source", F.struct("created_at", "id")).alias("traffic_source")
    )
    spent = lines.groupBy("user_id", month_start("order_time_jst").alias("month")).agg(F.sum("sales_jpy").alias("spend"))
    users = user_months.where("user_id is not null").join(first, ["user_id", "month"], "left").join(spent, ["user_id", "month"], "left")
    return users.groupBy("month", "traffic_source").agg(
        F.count("*").alias("mau"),
        F.count_if(F.col("spend") > 0).alias("payment_uu"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("sales"),
    )


def monthly_return_rates(orders: DataFrame, items: DataFrame, products: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Cancelled and returned order lines per month, department and category.

    Each line counts once, however often its row, its order or its product is
    repeated; a product listed under two categories counts in both.
    """
    month = month_start(local_date("created_at", settings.offset_hours)).alias("month")
    placed = orders.dropDuplicates(["order_id"]).select("order_id", month)
    lines = items.dropDuplicates(["id"]).select("order_id", F.col("product_id"), "status", "sale_price")
    listed = products.select(F.col("id").alias("product_id"), "department", "category").distinct()
    returned = F.col("status") == "Returned"
    rates = lines.join(placed, "order_id").join(listed, "product_id", "left").groupBy("month", "department", "category").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_if(returned).alias("returned"),
        F.coalesce(F.sum(F.when(returned, F.col("sale_price") * settings.rate)), F.lit(0.0)).alias("returned_sales"),
    )
    return rates.select("month", "department", "category", "lines", "cancelled", "returned", ratio("returned", "lines").alias("return_rate"), "returned_sales")


def product_view_conversion(
    orders: DataFrame, items: DataFrame, products: DataFrame, events: DataFrame, settings: KpiSettings = DEFAULT
) -> DataFrame:
    """Signed-in viewers of each product, and how many of them buy it later on.

    A viewer is a buyer when an order of the product was placed at or after
    their first view of it. That holds just when their latest order was, so
    views and orders shrink to two times per user and product before they meet,
    and no purchase is compared with a view one by one.
    """
    viewed = F.regexp_extract("uri", PRODUCT_PAGE, 1)
    views = events.where(F.col("user_id").isNotNull() & (F.col("event_type") == "product") & (viewed != "")).select(
        "user_id", viewed.try_cast("bigint").alias("product_id"), F.col("created_at").alias("viewed_at"), F.lit(None).cast("timestamp").alias("ordered_at")
    )
    kept = order_lines(orders, items).where(live_line("item_status", "order_status", settings.void_statuses))
    bought = kept.where("user_id is not null and product_id is not null").select(
        "user_id", "product_id", F.lit(None).cast("timestamp").alias("viewed_at"), F.col("created_at").alias("ordered_at")
    )
    pairs = views.union(bought).groupBy("user_id", "product_id").agg(F.min("viewed_at").alias("viewed_at"), F.max("ordered_at").alias("ordered_at"))
    shares = pairs.where("viewed_at is not null").groupBy("product_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("ordered_at") >= F.col("viewed_at")).alias("buyers")
    )
    listed = products.select(F.col("id").alias("product_id"))
    return shares.join(listed, "product_id", "left_semi").withColumn("conversion", ratio("buyers", "viewers"))


def cohort_lifetime_value(facts: DataFrame) -> DataFrame:
    """Running revenue per user of each monthly cohort since its first month.

    ``facts`` has one row per active user-day with its sales. Every cohort has a
    row for each month up to the latest one with activity, also for months
    without sales.
    """
    known = facts.where("user_id is not null").select("user_id", "date", "sales")
    first = F.min("date").over(Window.partitionBy("user_id"))
    days = known.select(month_start(first).alias("cohort_month"), month_start("date").alias("month"), (F.col("date") == first).cast("long").alias("joined"), "sales")
    months = days.groupBy("cohort_month", "month").agg(F.sum("sales").alias("sales"), F.sum("joined").alias("joined"))
    since = F.months_between("month", "cohort_month").cast("bigint").alias("months_since")
    latest = months.select(F.max("month")).scalar()
    grid = months.where("month = cohort_month").select(
        "cohort_month", F.col("joined").alias("cohort_users"), F.explode(F.sequence("cohort_month", latest, F.expr("interval 1 month"))).alias("month")
    )
    filled = grid.join(months.drop("joined"), ["cohort_month", "month"], "left").select("cohort_month", since, "cohort_users", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    running = F.sum("sales").over(Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("cumulative_sales", running).withColumn("value_per_user", ratio("cumulative_sales", "cohort_users"))


# Reference SQL, used to test the reports.
_JST_DATE = "CAST(timezone('UTC', created_at) + INTERVAL 9 HOUR AS DATE)"

SESSION_FUNNEL_DAILY_SQL = f"""
WITH opening AS (SELECT session_id, min({_JST_DATE}) AS date FROM site_events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT date, count(DISTINCT session_id) AS sessions,
    count(DISTINCT CASE WHEN event_type = 'product' THEN session_id END) AS product_sessions,
    count(DISTINCT CASE WHEN event_type = 'cart' THEN session_id END) AS cart_sessions,
    count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS purchase_sessions
FROM opening JOIN site_events USING (session_id) GROUP BY 1
"""

REPEAT_PURCHASE_MONTHLY_SQL = f"""
WITH lines AS ({CLEANSED_ORDERS_SQL}), types AS ({MONTHLY_USER_TYPES_SQL}),
days AS (
    SELECT user_id, CAST(order_time_jst AS DATE) AS date FROM lines
    WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING sum(sales_jpy) > 0
),
buyers AS (SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, min(date) AS first FROM days GROUP BY 1, 2),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM days d WHERE d.user_id = b.user_id AND d.date - b.first BETWEEN 1 AND 30
    ) AS again FROM buyers b
)
SELECT month, user_type, count(*) AS buyers, count(*) FILTER (WHERE again) AS repeat_buyers,
    count(*) FILTER (WHERE again) / count(*) AS repeat_rate
FROM marked LEFT JOIN types USING (user_id, month) GROUP BY 1, 2
"""

MONTHLY_USER_FLOW_SQL = f"""
WITH types AS (SELECT * FROM ({MONTHLY_USER_TYPES_SQL}) WHERE user_id IS NOT NULL),
shifted AS (
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, user_id, user_type AS previous_type FROM types
    WHERE month < (SELECT max(month) FROM types)
)
SELECT month, previous_type, user_type, count(*) AS users
FROM types FULL JOIN shifted USING (month, user_id) GROUP BY 1, 2, 3
"""

TRAFFIC_SOURCE_KPIS_MONTHLY_SQL = f"""
WITH lines AS ({CLEANSED_ORDERS_SQL}), types AS ({MONTHLY_USER_TYPES_SQL}),
firsts AS (
    SELECT DISTINCT ON (user_id, month) user_id, CAST(date_trunc('month', {_JST_DATE}) AS DATE) AS month, traffic_source
    FROM site_events WHERE user_id IS NOT NULL ORDER BY user_id, month, created_at, id
),
spent AS (
    SELECT user_id, CAST(date_trunc('month', order_time_jst) AS DATE) AS month, sum(sales_jpy) AS spend FROM lines GROUP BY 1, 2
)
SELECT month, traffic_source, count(*) AS mau, count(*) FILTER (WHERE spend > 0) AS payment_uu,
    coalesce(sum(spend), 0) AS sales
FROM types LEFT JOIN firsts USING (user_id, month) LEFT JOIN spent USING (user_id, month)
WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_RETURN_RATES_SQL = f"""
WITH placed AS (SELECT DISTINCT order_id, CAST(date_trunc('month', {_JST_DATE}) AS DATE) AS month FROM shop_orders),
lines AS (SELECT DISTINCT id AS line_id, order_id, product_id, status, sale_price FROM order_items),
listed AS (SELECT DISTINCT id AS product_id, department, category FROM products)
SELECT month, department, category, count(*) AS lines,
    count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
    count(*) FILTER (WHERE status = 'Returned') AS returned,
    count(*) FILTER (WHERE status = 'Returned') / count(*) AS return_rate,
    coalesce(sum(sale_price * 150) FILTER (WHERE status = 'Returned'), 0) AS returned_sales
FROM lines JOIN placed USING (order_id) LEFT JOIN listed USING (product_id) GROUP BY 1, 2, 3
"""

PRODUCT_VIEW_CONVERSION_SQL = f"""
WITH catalog AS (SELECT DISTINCT id AS product_id, '/product/' || id AS page FROM products),
views AS (
    SELECT product_id, user_id, min(timezone('UTC', created_at) + INTERVAL 9 HOUR) AS first_view
    FROM site_events JOIN catalog ON split_part(uri, '?', 1) = page
    WHERE event_type = 'product' AND user_id IS NOT NULL GROUP BY 1, 2
),
judged AS (
    SELECT v.*, EXISTS (
        SELECT 1 FROM ({CLEANSED_ORDERS_SQL}) l
        WHERE l.user_id = v.user_id AND l.product_id = v.product_id AND l.order_time_jst >= v.first_view
    ) AS bought FROM views v
)
SELECT product_id, count(*) AS viewers, count(*) FILTER (WHERE bought) AS buyers, count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM judged GROUP BY 1
"""

COHORT_LIFETIME_VALUE_SQL = f"""
WITH acts AS (SELECT * FROM ({ACTIVITY_DAYS_SQL}) WHERE user_id IS NOT NULL),
members AS (SELECT user_id, date_trunc('month', min(date)) AS cohort_month FROM acts GROUP BY 1),
steps AS (SELECT unnest(generate_series(0, 600)) AS months_since),
grid AS (
    SELECT cohort_month, months_since, count(*) AS cohort_users FROM members, steps
    WHERE cohort_month + to_months(months_since::INT) <= (SELECT max(date) FROM acts) GROUP BY 1, 2
),
spent AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_time_jst) AS spent_after, sum(sales_jpy) AS yen
    FROM ({CLEANSED_ORDERS_SQL}) JOIN members USING (user_id) GROUP BY 1, 2
)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, months_since, cohort_users,
    coalesce(sum(yen) FILTER (WHERE spent_after = months_since), 0) AS sales,
    coalesce(sum(yen), 0) AS cumulative_sales,
    coalesce(sum(yen), 0) / cohort_users AS value_per_user
FROM grid g LEFT JOIN spent s ON s.cohort_month = g.cohort_month AND spent_after <= months_since
GROUP BY g.cohort_month, months_since, cohort_users
"""
