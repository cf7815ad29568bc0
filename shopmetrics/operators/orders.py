"""Cleansed order lines: orders expanded to lines, priced in yen, in Japan time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.segments import live_line
from shopmetrics.functions.time import local_datetime
from shopmetrics.settings import DEFAULT, KpiSettings

CLEANSED_ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "order_time_jst",
    "product_id",
    "inventory_item_id",
    "sales_jpy",
    "product_category",
    "product_name",
    "product_brand",
    "product_department",
)


def order_lines(orders: DataFrame, items: DataFrame, with_item_time: bool = False) -> DataFrame:
    """Every order left-joined to its lines; orders without lines keep one row.

    Lines whose order is unknown are dropped. Repeated rows on either side
    multiply, as the source rows are taken as they are. ``with_item_time``
    keeps the line's own creation time as ``item_created_at``.

    The left join is written as an inner join plus the orders without lines,
    which is the same set of rows. A single order id can carry a large share
    of all lines; adaptive execution may split a skewed partition on either
    side of an inner join, but never the line side of a left outer join.
    The orders without lines come from an anti join with the lines' distinct
    order ids, whose partial aggregate collapses a hot id before the shuffle.
    """
    o = orders.select(
        "order_id",
        "user_id",
        F.col("status").alias("order_status"),
        "created_at",
    )
    line_columns = {
        "product_id": F.col("product_id"),
        "inventory_item_id": F.col("inventory_item_id"),
        "item_status": F.col("status"),
        "sale_price": F.col("sale_price"),
        **({"item_created_at": F.col("created_at")} if with_item_time else {}),
    }
    i = items.select("order_id", *[c.alias(n) for n, c in line_columns.items()])
    matched = o.join(i, "order_id", "inner")
    lineless = o.join(items.select("order_id").distinct(), "order_id", "left_anti").select(
        *o.columns,
        *[F.lit(None).cast(i.schema[n].dataType).alias(n) for n in line_columns],
    )
    return matched.unionByName(lineless)


def cleansed_orders(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    settings: KpiSettings = DEFAULT,
    with_item_time: bool = False,
) -> DataFrame:
    """Kept order lines with product attributes, JST order time and yen amount.

    A line is kept when its own status or its order's status is non-null and
    not void; a returned line of a completed order still counts as revenue.
    The filter sits between the two joins: it reads only order and line
    columns, and the product lookup after it is a broadcast of the small
    catalog, so the large sides shuffle once, on order_id.
    """
    lines = order_lines(orders, items, with_item_time).where(
        live_line("item_status", "order_status", settings.void_statuses)
    )
    catalog = products.select(
        F.col("id").alias("product_id"),
        F.col("category").alias("product_category"),
        F.col("name").alias("product_name"),
        F.col("brand").alias("product_brand"),
        F.col("department").alias("product_department"),
    )
    joined = lines.join(catalog, "product_id", "left")
    return joined.select(
        "order_id",
        "user_id",
        local_datetime("created_at", settings.offset_hours).alias("order_time_jst"),
        "product_id",
        "inventory_item_id",
        (F.col("sale_price") * F.lit(settings.rate)).alias("sales_jpy"),
        "product_category",
        "product_name",
        "product_brand",
        "product_department",
        *(["item_created_at"] if with_item_time else []),
    )


# Reference SQL of cleansed_orders over the raw tables, used to test the job.
CLEANSED_ORDERS_SQL = """
SELECT
    o.order_id,
    o.user_id,
    timezone('UTC', o.created_at) + INTERVAL 9 HOUR AS order_time_jst,
    i.product_id,
    i.inventory_item_id,
    i.sale_price * 150 AS sales_jpy,
    p.category AS product_category,
    p.name AS product_name,
    p.brand AS product_brand,
    p.department AS product_department
FROM shop_orders o
LEFT JOIN order_items i ON o.order_id = i.order_id
LEFT JOIN products p ON i.product_id = p.id
WHERE i.status NOT IN ('Cancelled', 'Returned') OR o.status NOT IN ('Cancelled', 'Returned')
"""
