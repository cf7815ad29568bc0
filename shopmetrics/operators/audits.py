"""Audits of published revenue: what repeated source rows add to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.segments import live_line
from shopmetrics.functions.time import local_date
from shopmetrics.operators.orders import CLEANSED_ORDERS_SQL
from shopmetrics.settings import DEFAULT, KpiSettings


def double_counted_revenue_daily(orders: DataFrame, items: DataFrame, products: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Reported revenue and rows per JST day, beside those of each order line once.

    Redelivered orders and lines and products listed twice multiply the rows of
    the daily revenue. Here every row is kept once with the number of its
    copies, and the joins multiply these numbers instead of the rows. Rows that
    share an order id or a line id must be copies of each other.
    """
    placed = orders.groupBy("order_id", F.col("status").alias("order_status"), "created_at").agg(F.count("*").alias("orders"))
    lines = items.groupBy("id", "order_id", "product_id", "status", "sale_price").agg(F.count("*").alias("lines"))
    listed = products.groupBy(F.col("id").alias("product_id")).agg(F.count("*").alias("listings"))
    # Inner and anti join instead of a left one, so that a hot order can be split.
    lineless = placed.join(items.select("order_id").distinct(), "order_id", "left_anti")
    rows = placed.join(lines, "order_id").unionByName(lineless, allowMissingColumns=True)
    kept = rows.where(live_line("status", "order_status", settings.void_statuses)).join(listed, "product_id", "left")
    copies = F.col("orders") * F.coalesce("lines", F.lit(1)) * F.coalesce("listings", F.lit(1))
    yen = F.col("sale_price") * F.lit(settings.rate)
    return kept.groupBy(local_date("created_at", settings.offset_hours).alias("date")).agg(
        F.sum(yen * copies).alias("reported_sales"),
        F.sum(yen).alias("single_sales"),
        F.sum(copies).alias("reported_rows"),
        F.count("*").alias("single_rows"),
    )


# Reference SQL, used to test the audit: the revenue query over all rows and over distinct ones.
DOUBLE_COUNTED_REVENUE_DAILY_SQL = f"""
WITH reported AS (
    SELECT CAST(order_time_jst AS DATE) AS date, sum(sales_jpy) AS sales, count(*) AS n FROM ({CLEANSED_ORDERS_SQL}) GROUP BY 1
),
single AS (
    WITH shop_orders AS (SELECT DISTINCT ON (order_id) * FROM main.shop_orders),
    order_items AS (SELECT DISTINCT ON (id) * FROM main.order_items),
    products AS (SELECT DISTINCT ON (id) * FROM main.products)
    SELECT CAST(order_time_jst AS DATE) AS date, sum(sales_jpy) AS sales, count(*) AS n FROM ({CLEANSED_ORDERS_SQL}) GROUP BY 1
)
SELECT date, reported.sales AS reported_sales, single.sales AS single_sales, reported.n AS reported_rows, single.n AS single_rows
FROM reported JOIN single USING (date)
"""
