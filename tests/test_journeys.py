"""Reports on how users move, over small invented shops with edge cases."""

from __future__ import annotations

from golden import frames, ts
from shopmetrics import KpiPipeline
from shopmetrics.operators import journeys

EVENTS = "id bigint, user_id bigint, created_at timestamp, event_type string, uri string"


def test_only_purchases_from_the_first_view_on_count(spark):
    times = {1: "2024-01-01 09:59:59", 2: "2024-01-01 10:00:00", 3: "2024-06-01 00:00:00"}
    orders = [(user, user, "Complete", ts(at)) for user, at in times.items()]
    items = [(user, user, 10, user, "Complete", None, ts(at)) for user, at in times.items()]
    tables = frames(spark, {"shop_orders": orders, "order_items": items})
    first, later = ts("2024-01-01 10:00:00"), ts("2024-01-02 10:00:00")
    views = [(0, user, at, "product", "/product/10?ref=a\nb") for user in (1, 2, 3, 4) for at in (later, first, first)]
    no_views = [
        (0, 5, first, "product", "/product/010"),
        (0, 5, first, "product", "/product/10/"),
        (0, 5, first, "product", "/product/10\n"),
        (0, 5, first, "product", "/product/9999999999999999999"),
        (0, 5, first, "product", "/product/77"),
        (0, 5, first, "cart", "/product/10"),
        (0, None, first, "product", "/product/10"),
        (0, 5, first, "product", None),
    ]
    events = spark.createDataFrame(views + no_views, EVENTS)
    got = journeys.product_view_conversion(tables["shop_orders"], tables["order_items"], tables["products"], events)
    assert [tuple(row) for row in got.collect()] == [(10, 4, 2, 0.5)]


def test_all_cohorts_end_in_the_same_month_and_add_up(spark):
    pipe = KpiPipeline(frames(spark))
    rows = [tuple(row) for row in pipe.cohort_lifetime_value().orderBy("cohort_month", "months_since").collect()]
    ends = {(month.month + since) for month, since, *_ in rows if since == max(s for m, s, *_ in rows if m == month)}
    assert ends == {2}
    assert sum(row[3] for row in rows) == 71500.5
    assert [row[2:] for row in rows] == [(3, 10500.0, 10500.0, 3500.0), (3, 1000.5, 11500.5, 3833.5), (1, 60000.0, 60000.0, 60000.0)]
