"""shopmetrics: e-commerce KPI jobs on Apache Spark.

From the raw tables of an online shop (orders, order lines, products, users
and site events) it derives cleansed sales lines, user lifecycle types,
retention flags and spend tiers, and rolls them up into daily and monthly
KPI marts in Japan time and yen.
"""

from shopmetrics.plans.pipeline import KpiPipeline
from shopmetrics.settings import DEFAULT, KpiSettings

__all__ = ["DEFAULT", "KpiPipeline", "KpiSettings"]
