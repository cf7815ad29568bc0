"""Edge rules of the KPI definitions, each on a few invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from golden import TIER, frames, ts
from shopmetrics import KpiPipeline
from shopmetrics.functions.segments import spend_tier
from shopmetrics.operators import quality
from shopmetrics.operators.quantiles import exact_quantiles


def test_status_rule_keeps_pairs_with_a_live_side(spark):
    statuses = ["Complete", "Cancelled", None]
    orders, items = [], []
    for i, os_ in enumerate(statuses):
        for j, is_ in enumerate(statuses):
            oid = 10 * i + j
            orders.append((oid, 1, os_, ts("2024-01-01 00:00:00")))
            items.append((oid, oid, 10, oid, is_, 1.0, ts("2024-01-01 00:00:00")))
    p = KpiPipeline(frames(spark, {"shop_orders": orders, "order_items": items}))
    kept = {r["order_id"] for r in p.cleansed_orders.collect()}
    # Pairs with a live side: (C, C), (C, X), (C, -), (X, C), (-, C).
    assert kept == {0, 1, 2, 10, 20}
    matrix = {(r["order_status"], r["item_status"]): r["kept"] for r in p.order_status_matrix().collect()}
    assert sum(matrix.values()) == 5 and len(matrix) == 9


def test_null_user_reaches_daily_sales_but_not_user_kpis(spark):
    orders = [(1, None, "Complete", ts("2024-01-01 00:00:00"))]
    items = [(1, 1, 10, 1, "Complete", 10.0, ts("2024-01-01 00:00:00"))]
    p = KpiPipeline(frames(spark, {"shop_orders": orders, "order_items": items, "site_events": []}))
    assert spark_rows(p.daily_sales) == [(dt.date(2024, 1, 1), 1500.0, 0, None)]
    kpis = spark_rows(p.daily_kpis)
    assert kpis == [(dt.date(2024, 1, 1), "新規", None, 0, 0, 0, 0, 0, 0, 0, None)]
    unattributed = spark_rows(p.unattributed_revenue_daily())
    assert unattributed == [(dt.date(2024, 1, 1), 1, 1500.0, 1.0)]


@pytest.mark.parametrize(
    "gap, flags",
    [(1, (1, 1, 1, 1)), (3, (0, 1, 1, 1)), (4, (0, 0, 1, 1)), (7, (0, 0, 1, 1)), (8, (0, 0, 0, 1)),
     (14, (0, 0, 0, 1)), (15, (0, 0, 0, 0)), (None, (0, 0, 0, 0))],
)
def test_retention_flags(spark, gap, flags):
    events = [(1, 7, ts("2024-03-01 00:00:00"))]
    if gap is not None:
        events.append((2, 7, ts("2024-03-01 00:00:00") + dt.timedelta(days=gap)))
    p = KpiPipeline(frames(spark, {"shop_orders": [], "order_items": [], "site_events": events}))
    first = p.daily_user_types.where(F.col("date") == dt.date(2024, 3, 1)).collect()[0]
    assert (first["d1_access_flg"], first["d1_3_access_flg"], first["d1_7_access_flg"], first["d1_14_access_flg"]) == flags


@pytest.mark.parametrize("gap, label", [(14, "既存"), (15, "復帰")])
def test_dormancy_boundary(spark, gap, label):
    events = [(1, 7, ts("2024-03-01 00:00:00")), (2, 7, ts("2024-03-01 00:00:00") + dt.timedelta(days=gap))]
    p = KpiPipeline(frames(spark, {"shop_orders": [], "order_items": [], "site_events": events}))
    types = {r["date"]: r["user_type"] for r in p.daily_user_types.collect()}
    assert types[dt.date(2024, 3, 1)] == "新規"
    assert types[dt.date(2024, 3, 1) + dt.timedelta(days=gap)] == label


def test_jst_midnight(spark):
    events = [(1, 7, ts("2024-03-01 14:59:59")), (2, 8, ts("2024-03-01 15:00:00"))]
    p = KpiPipeline(frames(spark, {"shop_orders": [], "order_items": [], "site_events": events}))
    assert sorted(spark_rows(p.activity_days)) == [(7, dt.date(2024, 3, 1)), (8, dt.date(2024, 3, 2))]


def test_spend_tiers(spark):
    amounts = [0, 0.5, 1, 1000.5, 1001, 3001, 5001, 10001, 30001, 50000.5, 50001]
    df = spark.createDataFrame([(float(a),) for a in amounts], "x double")
    got = [r[0] for r in df.select(spend_tier("x")).collect()]
    assert got == [TIER[c] for c in "hhggfedcbba"]


def test_brand_pooling_threshold(spark):
    # Brand A has 10 buyers; brands B and C share the same 9 buyers.
    orders, items = [], []
    oid = 0
    for user in range(1, 11):
        oid += 1
        orders.append((oid, user, "Complete", ts("2024-05-01 00:00:00")))
        items.append((oid, oid, 10, oid, "Complete", 1.0, ts("2024-05-01 00:00:00")))
    for user in range(1, 10):
        for product in (20, 30):
            oid += 1
            orders.append((oid, user, "Complete", ts("2024-05-02 00:00:00")))
            items.append((oid, oid, product, oid, "Complete", 1.0, ts("2024-05-02 00:00:00")))
    products = [(10, "T", "a", "A", "Women"), (20, "T", "b", "B", "Women"), (30, "T", "c", "C", "Women")]
    tables = {"shop_orders": orders, "order_items": items, "products": products, "site_events": []}
    p = KpiPipeline(frames(spark, tables))
    rows = {r["brand"]: r["payment_uu"] for r in p.monthly_department_brand_sales.collect()}
    assert rows == {"A": 10, "Others": 9}
    labels = {r["brand"]: (r["buyers"], r["pooled_brand"]) for r in p.brand_buyer_counts.collect()}
    assert labels == {"A": (10, "A"), "B": (9, "Others"), "C": (9, "Others")}


def test_null_brand_keeps_null_name_with_ten_buyers(spark):
    orders = [(u, u, "Complete", ts("2024-05-01 00:00:00")) for u in range(1, 11)]
    items = [(u, u, 10, u, "Complete", 1.0, ts("2024-05-01 00:00:00")) for u in range(1, 11)]
    products = [(10, "T", "a", None, "Women")]
    tables = {"shop_orders": orders, "order_items": items, "products": products, "site_events": []}
    p = KpiPipeline(frames(spark, tables))
    assert [(r["brand"], r["payment_uu"]) for r in p.monthly_department_brand_sales.collect()] == [(None, 10)]


def test_exact_quartiles_rank_rule(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (100, 200, 300, 400)], "k string, v double")
    q = exact_quantiles(df, ["k"], "v", (0.25, 0.5, 0.75), ["q1", "q2", "q3"]).collect()[0]
    assert (q["q1"], q["q2"], q["q3"]) == (100.0, 200.0, 300.0)


def test_exact_quartiles_match_sorting_on_many_values(spark):
    import math
    import random

    rnd = random.Random(3)
    values = {g: [float(rnd.randint(1, 500)) for _ in range(n)] for g, n in (("a", 1), ("b", 7), ("c", 5000))}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "k string, v double")
    got = {r["k"]: (r["q1"], r["q2"], r["q3"]) for r in exact_quantiles(df, ["k"], "v", (0.25, 0.5, 0.75), ["q1", "q2", "q3"]).collect()}
    for g, vs in values.items():
        s = sorted(vs)
        assert got[g] == tuple(s[max(1, math.ceil(p * len(s))) - 1] for p in (0.25, 0.5, 0.75))


def test_monthly_quartiles_example(spark):
    # Monthly totals 0, 100, 200, 300, 400 for five users in one segment.
    orders = [(u, u, "Complete", ts("2024-06-01 00:00:00")) for u in range(1, 6)]
    items = [(u, u, 10, u, "Complete", (u - 1) * 100 / 150, ts("2024-06-01 00:00:00")) for u in range(1, 6)]
    users = [(u, "Japan") for u in range(1, 6)]
    tables = {"shop_orders": orders, "order_items": items, "site_users": users, "site_events": []}
    p = KpiPipeline(frames(spark, tables))
    for exact in (False, True):
        row = p.monthly_country_kpis(exact).collect()[0]
        assert (row["mau"], row["payment_uu"]) == (5, 4)
        assert row["arppu"] == pytest.approx(250.0)
        got = (row["payment_sales_q1"], row["payment_sales_q2"], row["payment_sales_q3"])
        assert got == pytest.approx((100.0, 200.0, 300.0))


def test_not_null_scope(spark):
    df = spark.createDataFrame([(None,), (dt.date(2024, 1, 10),)], "date date")
    test = quality.date_not_null_test(df, dt.date(2024, 1, 12)).collect()[0]
    assert (test["scoped_failures"], test["failures"], test["passed"]) == (0, 1, False)


@pytest.mark.parametrize(
    "age, status",
    [(dt.timedelta(hours=24), "pass"), (dt.timedelta(hours=24, seconds=1), "warn"),
     (dt.timedelta(hours=48), "warn"), (dt.timedelta(hours=48, seconds=1), "error")],
)
def test_freshness_grades(spark, age, status):
    latest = ts("2024-06-01 12:00:00")
    df = frames(spark, {"shop_orders": [(1, 1, "Complete", latest)]})["shop_orders"]
    row = quality.check_freshness(df, latest + age).collect()[0]
    assert row["status"] == status
    assert row["age_hours"] == pytest.approx(age.total_seconds() / 3600)


def test_freshness_empty_scope_is_an_error(spark):
    df = frames(spark, {"shop_orders": [(1, 1, "Complete", ts("2024-01-01 00:00:00"))]})["shop_orders"]
    row = quality.check_freshness(df, ts("2024-06-01 00:00:00")).collect()[0]
    assert (row["latest_created_at"], row["age_hours"], row["status"]) == (None, None, "error")


def test_duplicate_product_doubles_revenue_not_buyers(spark):
    products = [(10, "Tops", "Tee", "Acme", "Women"), (10, "Tops", "Tee", "Acme2", "Women"),
                (20, "Jeans", "Slim", "Bolt", "Men")]
    base = KpiPipeline(frames(spark))
    dup = KpiPipeline(frames(spark, {"products": products}))
    b = {r["date"]: r for r in base.daily_sales.collect()}
    d = {r["date"]: r for r in dup.daily_sales.collect()}
    day = dt.date(2024, 2, 5)
    assert d[day]["sales"] == pytest.approx(b[day]["sales"] + 15000.0)
    assert d[day]["payment_uu"] == b[day]["payment_uu"]
    keys = spark_rows(dup.duplicate_dimension_keys())
    assert_same_rows(keys, [("products", 10, 2, 2)])
