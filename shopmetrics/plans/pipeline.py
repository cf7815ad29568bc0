"""The KPI pipeline: sources in, the four intermediates and four marts out.

``KpiPipeline`` wires the operators in dependency order and shares frames
between them: the per-user window pass (``facts``) feeds lifecycle types,
daily spend and the daily KPI mart alike, so within one query Spark reuses
its exchanges instead of recomputing them. Building several outputs in one
run goes through ``plans.build``, which writes each intermediate once and
reads the written table back for the marts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import approx, audits, journeys, lifecycle, marts, orders, quality, reports, spend
from shopmetrics.settings import DEFAULT, KpiSettings
from shopmetrics.sources.tables import EVENTS, ITEMS, ORDERS, PRODUCTS, USERS, load_sources


class KpiPipeline:
    """Lazy frames of every pipeline stage over one set of sources."""

    def __init__(self, sources: Mapping[str, DataFrame], settings: KpiSettings = DEFAULT):
        self.sources = dict(sources)
        self.settings = settings

    @classmethod
    def from_location(cls, spark: SparkSession, location: str, settings: KpiSettings = DEFAULT) -> "KpiPipeline":
        return cls(load_sources(spark, location), settings)

    # ------------------------------------------------------------ sources
    @property
    def orders(self) -> DataFrame:
        return self.sources[ORDERS]

    @property
    def items(self) -> DataFrame:
        return self.sources[ITEMS]

    @property
    def products(self) -> DataFrame:
        return self.sources[PRODUCTS]

    @property
    def users(self) -> DataFrame:
        return self.sources[USERS]

    @property
    def events(self) -> DataFrame:
        return self.sources[EVENTS]

    # ------------------------------------------------------ intermediates
    @cached_property
    def cleansed_orders(self) -> DataFrame:
        return orders.cleansed_orders(self.orders, self.items, self.products, self.settings)

    @cached_property
    def activity_days(self) -> DataFrame:
        return lifecycle.activity_days(self.orders, self.events, self.settings)

    @cached_property
    def activity_facts(self) -> DataFrame:
        """Per-user window pass over activity alone (no spend)."""
        return lifecycle.user_day_facts(self.orders, self.events, None, self.settings)

    @cached_property
    def facts(self) -> DataFrame:
        """Per-user window pass over activity with each day's spend."""
        return lifecycle.user_day_facts(self.orders, self.events, self.cleansed_orders, self.settings)

    @cached_property
    def daily_user_types(self) -> DataFrame:
        return lifecycle.daily_user_types_from_facts(self.activity_facts, self.settings)

    @cached_property
    def monthly_user_types(self) -> DataFrame:
        return lifecycle.monthly_user_types(self.daily_user_types)

    @cached_property
    def daily_user_sales(self) -> DataFrame:
        return spend.daily_user_sales_from_facts(self.facts, self.users, self.settings)

    # -------------------------------------------------------------- marts
    @cached_property
    def daily_sales(self) -> DataFrame:
        return marts.daily_sales(self.cleansed_orders)

    @cached_property
    def kpi_rows(self) -> DataFrame:
        return marts.kpi_rows_from_facts(self.facts, self.users, self.settings)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return marts.aggregate_daily_kpis(self.kpi_rows)

    def monthly_country_kpis(self, exact: bool = False) -> DataFrame:
        return marts.monthly_country_kpis(self.daily_user_sales, exact, self.settings)

    @cached_property
    def monthly_department_brand_sales(self) -> DataFrame:
        return marts.monthly_department_brand_sales(self.cleansed_orders, self.monthly_user_types, self.settings)

    @cached_property
    def brand_buyer_counts(self) -> DataFrame:
        return marts.brand_buyer_counts(self.cleansed_orders, self.settings)

    def table(self, name: str) -> DataFrame:
        """One of the eight published tables by its name."""
        return self.monthly_country_kpis() if name == "monthly_country_kpis" else getattr(self, name)

    # ------------------------------------------------------------ reports
    def daily_active_users(self) -> DataFrame:
        return reports.daily_active_users(self.daily_user_types)

    def monthly_active_users(self) -> DataFrame:
        return reports.monthly_active_users(self.monthly_user_types)

    def retention_rates_daily(self) -> DataFrame:
        return reports.retention_rates_daily(self.daily_user_types)

    def cohort_monthly_retention(self) -> DataFrame:
        return reports.cohort_monthly_retention(self.monthly_user_types)

    def payer_conversion_daily(self) -> DataFrame:
        return reports.payer_conversion_daily(self.daily_user_sales)

    def spend_tier_daily(self) -> DataFrame:
        return reports.spend_tier_daily(self.daily_user_sales)

    def daily_sales_by_department(self) -> DataFrame:
        return reports.daily_sales_by_department(self.cleansed_orders)

    def daily_sales_by_country_segment(self) -> DataFrame:
        return reports.daily_sales_by_country_segment(self.daily_user_sales)

    def monthly_sales(self) -> DataFrame:
        return reports.monthly_sales(self.cleansed_orders)

    def weekly_kpis(self) -> DataFrame:
        return reports.weekly_kpis(self.activity_days, self.cleansed_orders)

    def order_basket_daily(self) -> DataFrame:
        return reports.order_basket_daily(self.cleansed_orders)

    def monthly_brand_top10(self) -> DataFrame:
        return reports.monthly_brand_top10(self.cleansed_orders)

    def monthly_category_sales(self) -> DataFrame:
        return reports.monthly_category_sales(self.cleansed_orders)

    def user_lifetime_summary(self) -> DataFrame:
        return reports.user_lifetime_summary(self.facts, self.settings)

    def first_purchase(self) -> DataFrame:
        return reports.first_purchase(self.facts)

    def order_status_matrix(self) -> DataFrame:
        return reports.order_status_matrix(self.orders, self.items, self.settings)

    def unattributed_revenue_daily(self) -> DataFrame:
        return reports.unattributed_revenue_daily(self.cleansed_orders, self.daily_sales)

    def monthly_user_type_revenue(self) -> DataFrame:
        return reports.monthly_user_type_revenue(self.cleansed_orders, self.monthly_user_types)

    def session_funnel_daily(self) -> DataFrame:
        return journeys.session_funnel_daily(self.events, self.settings)

    def repeat_purchase_monthly(self) -> DataFrame:
        return journeys.repeat_purchase_monthly(self.cleansed_orders, self.monthly_user_types)

    def monthly_user_flow(self) -> DataFrame:
        return journeys.monthly_user_flow(self.monthly_user_types)

    def traffic_source_kpis_monthly(self) -> DataFrame:
        return journeys.traffic_source_kpis_monthly(self.events, self.cleansed_orders, self.monthly_user_types, self.settings)

    def monthly_return_rates(self) -> DataFrame:
        return journeys.monthly_return_rates(self.orders, self.items, self.products, self.settings)

    def product_view_conversion(self) -> DataFrame:
        return journeys.product_view_conversion(self.orders, self.items, self.products, self.events, self.settings)

    def cohort_lifetime_value(self) -> DataFrame:
        return journeys.cohort_lifetime_value(self.facts)

    def double_counted_revenue_daily(self) -> DataFrame:
        return audits.double_counted_revenue_daily(self.orders, self.items, self.products, self.settings)

    def source_quality_report(self) -> DataFrame:
        return quality.source_quality_report(self.sources)

    def duplicate_dimension_keys(self) -> DataFrame:
        return quality.duplicate_dimension_keys(self.products, self.users)

    def sales_reconciliation(self) -> DataFrame:
        return quality.sales_reconciliation(
            {
                "cleansed_orders": (self.cleansed_orders, "sales_jpy"),
                "daily_user_sales": (self.daily_user_sales, "sales"),
                "daily_sales": (self.daily_sales, "sales"),
                "daily_kpis": (self.daily_kpis, "sales"),
                "monthly_country_kpis": (self.monthly_country_kpis(), "sales"),
                "monthly_department_brand_sales": (self.monthly_department_brand_sales, "sales"),
            }
        )

    def kpi_invariant_checks(self) -> DataFrame:
        return quality.kpi_invariant_checks(
            self.daily_user_types,
            self.monthly_user_types,
            self.daily_user_sales,
            self.daily_kpis,
            self.monthly_country_kpis(),
        )

    def approx_daily_active_users(self) -> DataFrame:
        return approx.approx_daily_active_users(lifecycle.activity_rows(self.orders, self.events, self.settings))

    def approx_monthly_active_users_by_segment(self) -> DataFrame:
        listed = spend.daily_user_sales_from_facts(self.activity_facts, self.users, self.settings)
        return approx.approx_monthly_active_users_by_segment(listed)

    def approx_brand_buyer_counts(self) -> DataFrame:
        return approx.approx_brand_buyer_counts(self.cleansed_orders)

    def approx_daily_spend_quartiles(self) -> DataFrame:
        return approx.approx_daily_spend_quartiles(self.daily_user_sales, self.settings)
