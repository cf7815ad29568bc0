"""The eight pipelines over the hand-made shop, checked row by row."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, spark_rows
from golden import (
    EXPECTED_CLEANSED,
    EXPECTED_DAILY_SALES,
    EXPECTED_DAILY_USER_SALES,
    EXPECTED_DAILY_USER_TYPES,
    EXPECTED_MONTHLY_BRAND,
    EXPECTED_MONTHLY_COUNTRY,
    EXPECTED_MONTHLY_USER_TYPES,
    frames,
)
from shopmetrics import KpiPipeline
from shopmetrics.operators import lifecycle, orders, spend


@pytest.fixture(scope="module")
def pipe(spark):
    return KpiPipeline(frames(spark))


def test_cleansed_orders(pipe):
    assert_same_rows(spark_rows(pipe.cleansed_orders), EXPECTED_CLEANSED)
    assert tuple(pipe.cleansed_orders.columns) == orders.CLEANSED_ORDER_COLUMNS


def test_daily_user_types(pipe):
    assert_same_rows(spark_rows(pipe.daily_user_types), EXPECTED_DAILY_USER_TYPES)
    assert tuple(pipe.daily_user_types.columns) == lifecycle.DAILY_USER_TYPE_COLUMNS


def test_daily_user_types_standalone_equals_shared_pass(spark):
    s = frames(spark)
    alone = lifecycle.daily_user_types(s["shop_orders"], s["site_events"])
    assert_same_rows(spark_rows(alone), EXPECTED_DAILY_USER_TYPES)


def test_monthly_user_types(pipe):
    assert_same_rows(spark_rows(pipe.monthly_user_types), EXPECTED_MONTHLY_USER_TYPES)


def test_daily_user_sales(pipe):
    assert_same_rows(spark_rows(pipe.daily_user_sales), EXPECTED_DAILY_USER_SALES)
    assert tuple(pipe.daily_user_sales.columns) == spend.DAILY_USER_SALES_COLUMNS


def test_daily_sales(pipe):
    assert_same_rows(spark_rows(pipe.daily_sales), EXPECTED_DAILY_SALES)


@pytest.mark.parametrize("exact", [False, True])
def test_monthly_country_kpis(pipe, exact):
    assert_same_rows(spark_rows(pipe.monthly_country_kpis(exact)), EXPECTED_MONTHLY_COUNTRY)


def test_monthly_department_brand_sales(pipe):
    assert_same_rows(spark_rows(pipe.monthly_department_brand_sales), EXPECTED_MONTHLY_BRAND)


def test_revenue_reconciles(pipe):
    totals = {r["table_name"]: r for r in pipe.sales_reconciliation().collect()}
    assert totals["daily_sales"]["difference"] == pytest.approx(0.0)
    assert totals["daily_kpis"]["difference"] == pytest.approx(0.0)
    assert totals["monthly_department_brand_sales"]["difference"] == pytest.approx(0.0)
    assert totals["cleansed_orders"]["total_sales"] == pytest.approx(71500.5)


def test_invariants_hold(pipe):
    assert {r["law"]: r["violations"] for r in pipe.kpi_invariant_checks().collect()} == {
        "retention_nesting": 0,
        "new_not_above_dau": 0,
        "payers_not_above_mau": 0,
        "quartile_order": 0,
        "one_new_day": 0,
        "one_new_month": 0,
        "keys_match": 0,
    }
