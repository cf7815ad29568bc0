"""Published tables: names, layouts and descriptions.

The descriptions are the business documentation of each table and column,
published in Japanese as the analysts wrote them; they are stored with the
written tables so catalog browsers and dashboards show them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from shopmetrics.operators.lifecycle import DAILY_USER_TYPE_COLUMNS
from shopmetrics.operators.marts import (
    DAILY_KPI_COLUMNS,
    DAILY_SALES_COLUMNS,
    MONTHLY_BRAND_COLUMNS,
    MONTHLY_COUNTRY_COLUMNS,
)
from shopmetrics.operators.orders import CLEANSED_ORDER_COLUMNS
from shopmetrics.operators.spend import DAILY_USER_SALES_COLUMNS


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[str, ...]
    partition_by: str
    cluster_by: tuple[str, ...] = ()
    description: str = ""
    comments: dict[str, str] = field(default_factory=dict)
    # Partition column derived for the write only (not a published column).
    derived_partition: bool = False


# Table and column descriptions, as published for each table.
CLEANSED_ORDERS = TableSpec(
    "cleansed_orders",
    CLEANSED_ORDER_COLUMNS,
    "order_date",
    ("user_id",),
    "クレンジングされた注文データ",
    {
        "order_id": "注文ID",
        "user_id": "ユーザーID",
        "order_time_jst": "注文日時",
        "product_id": "商品ID",
        "inventory_item_id": "在庫アイテムID",
        "sales_jpy": "売上金額（日本円）",
        "product_category": "製品カテゴリー",
        "product_name": "製品名",
        "product_brand": "製品ブランド",
        "product_department": "製品部門",
    },
    derived_partition=True,
)
DAILY_USER_TYPES = TableSpec(
    "daily_user_types",
    DAILY_USER_TYPE_COLUMNS,
    "date",
    ("user_id",),
    "日時ユーザータイプ",
    {
        "user_id": "ユーザーID",
        "date": "日付",
        "user_type": "ユーザータイプ",
        "d1_access_flg": "1日後アクセスフラグ",
        "d1_3_access_flg": "1-3日後アクセスフラグ",
        "d1_7_access_flg": "1-7日後アクセスフラグ",
        "d1_14_access_flg": "1-14日後アクセスフラグ",
    },
)
MONTHLY_USER_TYPES = TableSpec(
    "monthly_user_types",
    ("month", "user_id", "user_type"),
    "month",
    ("user_id",),
    "月次ユーザータイプ",
    {"month": "月", "user_id": "ユーザーID", "user_type": "ユーザータイプ"},
)
DAILY_USER_SALES = TableSpec(
    "daily_user_sales",
    DAILY_USER_SALES_COLUMNS,
    "date",
    ("user_id",),
    "日時ユーザー売上",
    {
        "user_id": "ユーザーID",
        "country": "ユーザーの国データ",
        "date": "日付",
        "sales": "売上",
        "past_d30_sales": "過去30日間売上",
        "past_all_sales": "過去累計売上",
        "past_d30_payment_segment": "過去30日間課金セグメント",
        "payment_experience_flg": "課金経験フラグ",
    },
)
DAILY_SALES = TableSpec(
    "daily_sales",
    DAILY_SALES_COLUMNS,
    "date",
    (),
    "日次売上",
    {
        "date": "売上日",
        "sales": "総売上金額（日本円）",
        "payment_uu": "購入ユーザー数",
        "arppu": "ユーザー当たりの平均売上額（日本円）",
    },
)
DAILY_KPIS = TableSpec(
    "daily_kpis",
    DAILY_KPI_COLUMNS,
    "date",
    (),
    "日次KPI",
    {
        "date": "日付",
        "detail_user_type": "詳細ユーザータイプ",
        "past_d30_payment_segment": "過去30日間課金セグメント",
        "dau": "DAU（daily active user）",
        "new_uu": "新規UU",
        "d1_access_uu": "1日後アクセスUU",
        "d1_3_access_uu": "1-3日後アクセスUU",
        "d1_7_access_uu": "1-7日後アクセスUU",
        "d1_14_access_uu": "1-14日後アクセスUU",
        "payment_uu": "購入UU",
        "sales": "売上",
    },
)
MONTHLY_COUNTRY_KPIS = TableSpec(
    "monthly_country_kpis",
    MONTHLY_COUNTRY_COLUMNS,
    "month",
    (),
    "月次国別KPI",
    {
        "month": "月",
        "country_segment": "国セグメント",
        "mau": "月間アクティブユーザー数",
        "sales": "売上",
        "payment_uu": "課金UU",
        "arppu": "課金UU当たりの平均売上額",
        "payment_sales_q1": "課金UUの課金額の第一四分位数",
        "payment_sales_q2": "課金UUの課金額の第二四分位数",
        "payment_sales_q3": "課金UUの課金額の第三四分位数",
    },
)
MONTHLY_DEPARTMENT_BRAND_SALES = TableSpec(
    "monthly_department_brand_sales",
    MONTHLY_BRAND_COLUMNS,
    "month",
    (),
    "月次部門・ブランド別売上",
    {
        "month": "月",
        "user_type": "ユーザータイプ",
        "department": "部門名",
        "brand": "ブランド名",
        "sales": "売上",
        "payment_uu": "購入UU",
    },
)

INTERMEDIATES = (CLEANSED_ORDERS, DAILY_USER_TYPES, MONTHLY_USER_TYPES, DAILY_USER_SALES)
MARTS = (DAILY_SALES, DAILY_KPIS, MONTHLY_COUNTRY_KPIS, MONTHLY_DEPARTMENT_BRAND_SALES)
ALL_TABLES = INTERMEDIATES + MARTS
BY_NAME = {t.name: t for t in ALL_TABLES}
