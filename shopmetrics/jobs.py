"""Job entry points: each takes a Spark session and the folder of the raw tables.

Every function reads the five sources from ``location`` (one
``<table>.parquet`` each), runs one job over all of their rows and returns
its result as a DataFrame. Jobs that write tables take an explicit target
folder, or use a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import quality
from shopmetrics.plans.pipeline import KpiPipeline
from shopmetrics.sources.tables import ORDERS, load_sources, register_views, source_row_counts


def pipeline(spark: SparkSession, location: str) -> KpiPipeline:
    return KpiPipeline.from_location(spark, location)


# ------------------------------------------------------ sources and core


def load_sources_report(spark: SparkSession, location: str) -> DataFrame:
    """Read and check the five sources and expose each to SQL under its name.

    Returns one row per source with its row count.
    """
    tables = load_sources(spark, location)
    register_views(tables)
    return source_row_counts(tables)


def cleansed_orders(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).cleansed_orders


def activity_days(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).activity_days


def daily_user_types(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).daily_user_types


def monthly_user_types(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_user_types


def daily_user_sales(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).daily_user_sales


def daily_sales(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).daily_sales


def daily_kpis(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).daily_kpis


def monthly_country_kpis(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_country_kpis()


def monthly_country_kpis_exact(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_country_kpis(exact=True)


def monthly_department_brand_sales(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_department_brand_sales


def brand_buyer_counts(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).brand_buyer_counts


# ---------------------------------------------------------------- reports


def daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).daily_active_users()


def monthly_active_users(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_active_users()


def retention_rates_daily(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).retention_rates_daily()


def cohort_monthly_retention(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).cohort_monthly_retention()


def payer_conversion_daily(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).payer_conversion_daily()


def spend_tier_daily(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).spend_tier_daily()


def daily_sales_by_department(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).daily_sales_by_department()


def daily_sales_by_country_segment(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).daily_sales_by_country_segment()


def monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_sales()


def weekly_kpis(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).weekly_kpis()


def order_basket_daily(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).order_basket_daily()


def monthly_brand_top10(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_brand_top10()


def monthly_category_sales(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_category_sales()


def user_lifetime_summary(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).user_lifetime_summary()


def first_purchase(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).first_purchase()


def order_status_matrix(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).order_status_matrix()


def unattributed_revenue_daily(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).unattributed_revenue_daily()


def monthly_user_type_revenue(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_user_type_revenue()


def session_funnel_daily(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).session_funnel_daily()


def repeat_purchase_monthly(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).repeat_purchase_monthly()


def monthly_user_flow(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_user_flow()


def traffic_source_kpis_monthly(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).traffic_source_kpis_monthly()


def monthly_return_rates(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).monthly_return_rates()


def product_view_conversion(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).product_view_conversion()


def cohort_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).cohort_lifetime_value()


def double_counted_revenue_daily(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).double_counted_revenue_daily()


def source_quality_report(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).source_quality_report()


def duplicate_dimension_keys(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).duplicate_dimension_keys()


def sales_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).sales_reconciliation()


def kpi_invariant_checks(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).kpi_invariant_checks()


def approx_daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).approx_daily_active_users()


def approx_monthly_active_users_by_segment(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).approx_monthly_active_users_by_segment()


def approx_brand_buyer_counts(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).approx_brand_buyer_counts()


def approx_daily_spend_quartiles(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).approx_daily_spend_quartiles()


# ----------------------------------------------------------------- checks


def source_freshness(spark: SparkSession, location: str, now: dt.datetime | None = None) -> DataFrame:
    """Freshness grade of the orders source at ``now`` (default: latest order + 30 hours).

    Without any order the grade is error.
    """
    orders = load_sources(spark, location, [ORDERS])[ORDERS]
    if now is None:
        latest = quality.latest_instant(orders)
        now = latest + dt.timedelta(hours=30) if latest else dt.datetime.now(dt.timezone.utc)
    return quality.check_freshness(orders, now)


def daily_kpis_date_not_null(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """The daily KPI date test, scoped to recent days and over the whole mart."""
    p = pipeline(spark, location)
    as_of = quality.default_as_of(p.orders) if as_of is None else as_of
    return quality.date_not_null_test(p.daily_kpis, as_of)


# ----------------------------------------------------------------- builds


def full_build(
    spark: SparkSession, location: str, target: str | None = None, database: str | None = None
) -> DataFrame:
    """Build and write all eight tables in full; one row per table with its row count.

    Readers find them with their descriptions in ``database``, by default one
    named after the target folder.
    """
    from shopmetrics.plans.build import KpiBuild
    from shopmetrics.plans.workspace import fresh_dir

    target = fresh_dir(spark, "full_build") if target is None else target
    return KpiBuild(spark, load_sources(spark, location), target, database=database).full_build()


def rebuild_table(
    spark: SparkSession, location: str, table_name: str = "cleansed_orders", target: str | None = None, database: str | None = None
) -> DataFrame:
    """Build and replace one of the eight tables; one row per partition with its rows and sales."""
    from shopmetrics.plans.build import KpiBuild
    from shopmetrics.plans.workspace import fresh_dir

    target = fresh_dir(spark, "rebuild_table") if target is None else target
    return KpiBuild(spark, load_sources(spark, location), target, database=database).rebuild_table(table_name)


def table_comments(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Build the tables with their descriptions registered, and list the stored descriptions.

    One row per table (column_name NULL) and per described column, as the
    catalog gives them. The database they are registered in is dropped again.
    """
    import uuid

    from shopmetrics.plans import catalog, sinks
    from shopmetrics.plans.build import KpiBuild
    from shopmetrics.plans.workspace import fresh_dir

    target = fresh_dir(spark, "table_comments") if target is None else target
    database = f"kpi_{uuid.uuid4().hex[:8]}"
    KpiBuild(spark, load_sources(spark, location), target, database=database).full_build()
    rows = []
    for spec in catalog.ALL_TABLES:
        table = spark.catalog.getTable(f"{database}.{spec.name}")
        rows.append((spec.name, None, table.description))
        stored = sinks.column_comments(spark.table(f"{database}.{spec.name}"))
        rows += [(spec.name, c, stored[c]) for c in spec.columns if c in stored]
    spark.sql(f"DROP DATABASE `{database}` CASCADE")
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def daily_kpis_replayed_refresh(spark: SparkSession, location: str) -> DataFrame:
    """The daily KPI mart as one incremental refresh per day over all history leaves it."""
    from shopmetrics.plans.replay import replayed_daily_kpis

    return replayed_daily_kpis(load_sources(spark, location))


# ------------------------------------------------------------- predictive


def retention_propensity(spark: SparkSession, location: str) -> DataFrame:
    """Scores of recent user-days for a return within seven days."""
    from shopmetrics.operators import models

    p = pipeline(spark, location)
    return models.retention_propensity(p.facts, quality.default_as_of(p.orders), p.settings)


def payer_propensity(spark: SparkSession, location: str) -> DataFrame:
    """Scores of recently active users for spend in the next 30 days."""
    from shopmetrics.operators import models

    p = pipeline(spark, location)
    return models.payer_propensity(p.facts, quality.default_as_of(p.orders))


def daily_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Four weeks of forecast daily yen revenue and buyers."""
    from shopmetrics.operators import models

    return models.daily_revenue_forecast(pipeline(spark, location).daily_sales)


def user_spend_segments(spark: SparkSession, location: str) -> DataFrame:
    """Behavioural segments of users by recency, frequency and spend."""
    from shopmetrics.operators import models

    p = pipeline(spark, location)
    return models.user_spend_segments(p.facts, quality.default_as_of(p.orders))
