"""Approximate counts and quantiles against exact answers computed in DuckDB.

Each estimate must stay within its error budget (2% for daily and monthly
active users, 5% for brand buyers), be exact for small groups, and cover
exactly the groups of its exact counterpart. Quartiles must be one of the
day's values whose rank lies within 1% of the exact rank.
"""

from __future__ import annotations

import math

import pytest

from conftest import duck, scale_dir
from shopmetrics import KpiPipeline
from shopmetrics.operators import lifecycle, orders, spend

SMALL = 50


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def setup(request, spark):
    location = scale_dir(request.param)
    return KpiPipeline.from_location(spark, location), duck(location)


def _check_estimates(estimates: dict, exact: dict, budget: float) -> None:
    assert set(estimates) == set(exact)
    for key, truth in exact.items():
        got = estimates[key]
        if truth < SMALL:
            assert got == truth, key
        else:
            assert abs(got - truth) <= budget * truth, (key, got, truth)


def test_daily_active_users_within_budget(setup):
    pipe, con = setup
    got = {r["date"]: r["dau_estimate"] for r in pipe.approx_daily_active_users().collect()}
    exact = dict(
        con.execute(f"SELECT date, count(DISTINCT user_id) FROM ({lifecycle.ACTIVITY_DAYS_SQL}) GROUP BY date").fetchall()
    )
    _check_estimates(got, exact, 0.02)


def test_monthly_active_users_by_segment_within_budget(setup):
    pipe, con = setup
    got = {
        (r["month"], r["country_segment"]): r["mau_estimate"]
        for r in pipe.approx_monthly_active_users_by_segment().collect()
    }
    sql = f"""
        SELECT CAST(date_trunc('month', date) AS DATE) AS month,
               CASE WHEN country = 'Japan' THEN '国内'
                    WHEN country = 'United States' THEN 'US'
                    ELSE 'その他海外' END AS segment,
               count(DISTINCT user_id)
        FROM ({spend.DAILY_USER_SALES_SQL})
        WHERE user_id IS NOT NULL
        GROUP BY 1, 2
    """
    exact = {(m, s): n for m, s, n in con.execute(sql).fetchall()}
    _check_estimates(got, exact, 0.02)


def test_brand_buyer_counts_within_budget(setup):
    pipe, con = setup
    got = {
        (r["month"], r["department"], r["brand"]): r["buyers_estimate"]
        for r in pipe.approx_brand_buyer_counts().collect()
    }
    sql = f"""
        SELECT CAST(date_trunc('month', order_time_jst) AS DATE), product_department, product_brand,
               count(DISTINCT user_id)
        FROM ({orders.CLEANSED_ORDERS_SQL})
        GROUP BY 1, 2, 3
    """
    exact = {(m, d, b): n for m, d, b, n in con.execute(sql).fetchall()}
    _check_estimates(got, exact, 0.05)


def test_daily_spend_quartiles_within_rank_budget(setup):
    pipe, con = setup
    got = {r["date"]: r for r in pipe.approx_daily_spend_quartiles().collect()}
    sql = f"""
        SELECT date, list(sales ORDER BY sales), count(DISTINCT user_id)
        FROM ({spend.DAILY_USER_SALES_SQL})
        WHERE user_id IS NOT NULL AND sales > 0
        GROUP BY date
    """
    rows = con.execute(sql).fetchall()
    assert set(got) == {r[0] for r in rows}
    for date, values, payers in rows:
        row = got[date]
        assert row["payers"] == payers, date
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            target = math.ceil(p * n)
            allowed = {values[k - 1] for k in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert any(math.isclose(row[name], v, rel_tol=1e-9, abs_tol=1e-6) for v in allowed), (date, name)
