"""A hand-made shop small enough to check every KPI rule by hand.

The rows are invented for the tests. Each one exercises an edge of the
rules: the JST day boundary, a returned line in a completed order, a
cancelled order that still counts as activity, 14- and 15-day gaps, an
order without lines, an unknown product, an unknown user, an orphan line
and an anonymous event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


ORDERS = [
    (101, 1, "Complete", ts("2024-01-01 14:59:59")),
    (102, 1, "Complete", ts("2024-01-01 15:00:00")),
    (103, 1, "Cancelled", ts("2024-01-16 00:00:00")),
    (104, 1, "Cancelled", ts("2024-01-31 00:00:00")),
    (105, 2, "Complete", ts("2024-01-10 00:00:00")),
    (106, 2, "Complete", ts("2024-02-05 00:00:00")),
    (107, 3, "Returned", ts("2024-01-10 00:00:00")),
    (108, 4, "Complete", ts("2024-02-05 00:00:00")),
]
ITEMS = [
    (1, 101, 10, 1, "Complete", 10.00, ts("2024-01-01 14:59:59")),
    (2, 102, 10, 2, "Returned", 20.00, ts("2024-01-01 15:00:00")),
    (3, 103, 20, 3, "Cancelled", 50.00, ts("2024-01-16 00:00:00")),
    (4, 104, 20, 4, "Complete", 40.00, ts("2024-01-31 00:00:00")),
    (5, 106, 99, 5, "Complete", 6.67, ts("2024-02-05 00:00:00")),
    (6, 108, 10, 6, "Complete", 100.00, ts("2024-02-05 00:00:00")),
    (7, 108, 20, 7, "Complete", 300.00, ts("2024-02-05 00:00:00")),
    (8, 999, 10, 8, "Complete", 1.00, ts("2024-02-05 00:00:00")),
]
PRODUCTS = [(10, "Tops", "Tee", "Acme", "Women"), (20, "Jeans", "Slim", "Bolt", "Men")]
USERS = [(1, "Japan"), (2, "United States"), (3, "France"), (5, "Japan")]
EVENTS = [
    (1, 1, ts("2024-01-01 01:00:00")),
    (2, 1, ts("2024-01-31 15:00:00")),
    (3, 2, ts("2024-02-08 00:00:00")),
    (4, 3, ts("2024-01-17 00:00:00")),
    (5, 4, ts("2024-02-06 00:00:00")),
    (6, None, ts("2024-01-05 00:00:00")),
]

SCHEMAS = {
    "shop_orders": "order_id bigint, user_id bigint, status string, created_at timestamp",
    "order_items": (
        "id bigint, order_id bigint, product_id bigint, inventory_item_id bigint, status string, "
        "sale_price double, created_at timestamp"
    ),
    "products": "id bigint, category string, name string, brand string, department string",
    "site_users": "id bigint, country string",
    "site_events": "id bigint, user_id bigint, created_at timestamp",
}
ROWS = {
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "products": PRODUCTS,
    "site_users": USERS,
    "site_events": EVENTS,
}


def frames(spark: SparkSession, rows: dict | None = None) -> dict[str, DataFrame]:
    """The golden sources as DataFrames (override any table through ``rows``)."""
    from shopmetrics.sources.tables import conform

    data = dict(ROWS, **(rows or {}))
    return {name: conform(spark.createDataFrame(data[name], SCHEMAS[name]), name) for name in SCHEMAS}


def write_sources(spark: SparkSession, folder: str, rows: dict | None = None) -> str:
    """Write the golden sources as ``<folder>/<table>.parquet`` and return the folder."""
    data = dict(ROWS, **(rows or {}))
    for name in SCHEMAS:
        spark.createDataFrame(data[name], SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


D = dt.date
T = dt.datetime

TIER = {
    "a": "a_50,001円~",
    "b": "b_30,001円~50,000円",
    "c": "c_10,001円~30,000円",
    "d": "d_5,001円~10,000円",
    "e": "e_3,001円~5,000円",
    "f": "f_1,001円~3,000円",
    "g": "g_1円~1,000円,",
    "h": "h_0円",
}

EXPECTED_CLEANSED = [
    (101, 1, T(2024, 1, 1, 23, 59, 59), 10, 1, 1500.0, "Tops", "Tee", "Acme", "Women"),
    (102, 1, T(2024, 1, 2, 0, 0, 0), 10, 2, 3000.0, "Tops", "Tee", "Acme", "Women"),
    (104, 1, T(2024, 1, 31, 9, 0, 0), 20, 4, 6000.0, "Jeans", "Slim", "Bolt", "Men"),
    (105, 2, T(2024, 1, 10, 9, 0, 0), None, None, None, None, None, None, None),
    (106, 2, T(2024, 2, 5, 9, 0, 0), 99, 5, 1000.5, None, None, None, None),
    (108, 4, T(2024, 2, 5, 9, 0, 0), 10, 6, 15000.0, "Tops", "Tee", "Acme", "Women"),
    (108, 4, T(2024, 2, 5, 9, 0, 0), 20, 7, 45000.0, "Jeans", "Slim", "Bolt", "Men"),
]

# user_id, date, user_type, flags, country, sales, past_d30, past_all, tier, paid
USER_DAYS = [
    (1, D(2024, 1, 1), "新規", 1, 1, 1, 1, "Japan", 1500.0, 0.0, 0.0, "h", 0),
    (1, D(2024, 1, 2), "既存", 0, 0, 0, 1, "Japan", 3000.0, 1500.0, 1500.0, "f", 1),
    (1, D(2024, 1, 16), "既存", 0, 0, 0, 0, "Japan", 0.0, 4500.0, 4500.0, "e", 1),
    (1, D(2024, 1, 31), "復帰", 1, 1, 1, 1, "Japan", 6000.0, 4500.0, 4500.0, "e", 1),
    (1, D(2024, 2, 1), "既存", 0, 0, 0, 0, "Japan", 0.0, 9000.0, 10500.0, "d", 1),
    (2, D(2024, 1, 10), "新規", 0, 0, 0, 0, "United States", 0.0, 0.0, 0.0, "h", 0),
    (2, D(2024, 2, 5), "復帰", 0, 1, 1, 1, "United States", 1000.5, 0.0, 0.0, "h", 0),
    (2, D(2024, 2, 8), "既存", 0, 0, 0, 0, "United States", 0.0, 1000.5, 1000.5, "g", 1),
    (3, D(2024, 1, 10), "新規", 0, 0, 1, 1, "France", 0.0, 0.0, 0.0, "h", 0),
    (3, D(2024, 1, 17), "既存", 0, 0, 0, 0, "France", 0.0, 0.0, 0.0, "h", 0),
    (4, D(2024, 2, 5), "新規", 1, 1, 1, 1, None, 60000.0, 0.0, 0.0, "h", 0),
    (4, D(2024, 2, 6), "既存", 0, 0, 0, 0, None, 0.0, 60000.0, 60000.0, "a", 1),
]

EXPECTED_DAILY_USER_TYPES = [r[:7] for r in USER_DAYS]
EXPECTED_DAILY_USER_SALES = [
    (r[0], r[7], r[1], r[8], r[9], r[10], TIER[r[11]], r[12]) for r in USER_DAYS
]
EXPECTED_MONTHLY_USER_TYPES = [
    (D(2024, 1, 1), 1, "新規"),
    (D(2024, 1, 1), 2, "新規"),
    (D(2024, 1, 1), 3, "新規"),
    (D(2024, 2, 1), 1, "既存"),
    (D(2024, 2, 1), 2, "復帰"),
    (D(2024, 2, 1), 4, "新規"),
]
EXPECTED_DAILY_SALES = [
    (D(2024, 1, 1), 1500.0, 1, 1500.0),
    (D(2024, 1, 2), 3000.0, 1, 3000.0),
    (D(2024, 1, 10), None, 1, None),
    (D(2024, 1, 31), 6000.0, 1, 6000.0),
    (D(2024, 2, 5), 61000.5, 2, 30500.25),
]
EXPECTED_DAILY_KPIS = [
    (D(2024, 1, 1), "新規", TIER["h"], 1, 1, 1, 1, 1, 1, 1, 1500.0),
    (D(2024, 1, 2), "既存課金経験", TIER["f"], 1, 0, 0, 0, 0, 1, 1, 3000.0),
    (D(2024, 1, 10), "新規", TIER["h"], 2, 2, 0, 0, 1, 1, 0, 0.0),
    (D(2024, 1, 16), "既存課金経験", TIER["e"], 1, 0, 0, 0, 0, 0, 0, 0.0),
    (D(2024, 1, 17), "既存無課金", TIER["h"], 1, 0, 0, 0, 0, 0, 0, 0.0),
    (D(2024, 1, 31), "復帰課金経験", TIER["e"], 1, 0, 1, 1, 1, 1, 1, 6000.0),
    (D(2024, 2, 1), "既存課金経験", TIER["d"], 1, 0, 0, 0, 0, 0, 0, 0.0),
    (D(2024, 2, 5), "復帰無課金", TIER["h"], 1, 0, 0, 1, 1, 1, 1, 1000.5),
    (D(2024, 2, 5), "新規", TIER["h"], 1, 1, 1, 1, 1, 1, 1, 60000.0),
    (D(2024, 2, 6), "既存課金経験", TIER["a"], 1, 0, 0, 0, 0, 0, 0, 0.0),
    (D(2024, 2, 8), "既存課金経験", TIER["g"], 1, 0, 0, 0, 0, 0, 0, 0.0),
]
EXPECTED_MONTHLY_COUNTRY = [
    (D(2024, 1, 1), "US", 1, 0.0, 0, None, None, None, None),
    (D(2024, 1, 1), "その他海外", 1, 0.0, 0, None, None, None, None),
    (D(2024, 1, 1), "国内", 1, 10500.0, 1, 10500.0, 10500.0, 10500.0, 10500.0),
    (D(2024, 2, 1), "US", 1, 1000.5, 1, 1000.5, 1000.5, 1000.5, 1000.5),
    (D(2024, 2, 1), "その他海外", 1, 60000.0, 1, 60000.0, 60000.0, 60000.0, 60000.0),
    (D(2024, 2, 1), "国内", 1, 0.0, 0, None, None, None, None),
]
EXPECTED_MONTHLY_BRAND = [
    (D(2024, 1, 1), "新規", "Men", "Others", 6000.0, 1),
    (D(2024, 1, 1), "新規", None, "Others", None, 1),
    (D(2024, 1, 1), "新規", "Women", "Others", 4500.0, 1),
    (D(2024, 2, 1), "復帰", None, "Others", 1000.5, 1),
    (D(2024, 2, 1), "新規", "Men", "Others", 45000.0, 1),
    (D(2024, 2, 1), "新規", "Women", "Others", 15000.0, 1),
]
