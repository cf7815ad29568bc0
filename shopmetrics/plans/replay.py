"""The daily KPI mart as a day-by-day incremental refresh leaves it.

Run once per JST day, the incremental refresh rewrites the partitions of
the last eight days from the sources as they stood that day. Day D is
therefore last written on min(D + 7, L), L being the latest order day, and
keeps what was known then: a return to the site after D + 7 never reaches
D's 14-day retention count, and a line created days after its order is
missing from the spend history of the days before it appeared.

``replayed_daily_kpis`` computes that final mart directly, in one pass,
for all days at once. For each user-day it cuts the future exactly as the
refresh of day min(D + 7, L) saw it:

* the next active day counts only when it falls on or before the cut;
* a line counts in the day's own spend when it was created by the cut of
  its order day, and in later days' spend history from the first day whose
  cut it falls under. Lines that appear within a week of their order (all
  of them, normally) are visible from the next day on, so the history is
  the plain range sum of the batch build; the rare late lines are taken
  out again by a running correction over their invisible days.

``replay_daily_refresh`` performs the literal loop (one refresh per day,
replacing recent partitions each time) and is the reference the set-based
version is tested against on short ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics import settings as S
from shopmetrics.functions.time import as_date, epoch_day, local_date
from shopmetrics.operators import lifecycle, marts, orders
from shopmetrics.operators.quality import default_as_of
from shopmetrics.plans import catalog as C
from shopmetrics.plans import sinks
from shopmetrics.settings import DEFAULT, KpiSettings
from shopmetrics.sources.tables import EVENTS, ITEMS, ORDERS, PRODUCTS, USERS


def replayed_facts(
    sources: Mapping[str, DataFrame],
    last_day: dt.date,
    lookback: int = S.DAILY_LOOKBACK_DAYS,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    """Per user-day facts as the refresh of day min(D + lookback, last_day) saw them.

    Same columns as ``lifecycle.user_day_facts``, for days up to ``last_day``.
    """
    off = settings.offset_hours
    last = F.lit(last_day)
    lines = orders.cleansed_orders(sources[ORDERS], sources[ITEMS], sources[PRODUCTS], settings, True).select(
        "user_id",
        F.to_date("order_time_jst").alias("d"),
        local_date("item_created_at", off).alias("e"),
        F.col("sales_jpy").cast("double").alias("s"),
    )
    # A line never visible up to the last day is not part of any refresh.
    seen = lines.where(F.col("e").isNull() | (F.col("e") <= last))
    late = F.col("e") > F.date_add("d", lookback)
    day_parts = [
        lifecycle.order_activity(sources[ORDERS], settings).select("user_id", "date"),
        lifecycle.event_activity(sources[EVENTS], settings).select("user_id", "date"),
    ]
    zero = F.lit(0.0)
    activity = day_parts[0].unionByName(day_parts[1]).select(
        "user_id", "date", F.lit(True).alias("active"), zero.alias("own"), zero.alias("hist"), zero.alias("corr30"),
        zero.alias("corr_all"),
    )
    spend = seen.select(
        "user_id",
        F.col("d").alias("date"),
        F.lit(False).alias("active"),
        F.when(~late | F.col("e").isNull(), F.col("s")).alias("own"),
        F.col("s").alias("hist"),
        zero.alias("corr30"),
        zero.alias("corr_all"),
    )
    # Late lines: hidden from the history of days d+1 .. e-lookback-1, which
    # is added on their first hidden day and taken back after the last one.
    stragglers = seen.where(late)
    first_hidden = F.date_add("d", 1)
    end_all = F.date_sub("e", lookback)
    end_30 = F.least(end_all, F.date_add("d", settings.trailing_days + 1))
    corrections = stragglers.select(
        "user_id", first_hidden.alias("date"), F.col("s").alias("corr30"), F.col("s").alias("corr_all")
    ).unionByName(
        stragglers.select("user_id", end_30.alias("date"), (-F.col("s")).alias("corr30"), zero.alias("corr_all"))
    ).unionByName(
        stragglers.select("user_id", end_all.alias("date"), zero.alias("corr30"), (-F.col("s")).alias("corr_all"))
    ).select(
        "user_id", "date", F.lit(False).alias("active"), zero.alias("own"), zero.alias("hist"), "corr30", "corr_all"
    )
    rows = activity.unionByName(spend).unionByName(corrections)
    per_day = rows.groupBy("user_id", "date").agg(
        F.max("active").alias("active"),
        F.sum("own").alias("own"),
        F.sum("hist").alias("hist"),
        F.sum("corr30").alias("corr30"),
        F.sum("corr_all").alias("corr_all"),
    )
    w = Window.partitionBy("user_id").orderBy(epoch_day("date"))
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    with_hist = per_day.select(
        "user_id",
        "date",
        "active",
        F.coalesce("own", zero).alias("own"),
        F.coalesce(F.sum("hist").over(w.rangeBetween(-settings.trailing_days, -1)), zero).alias("_h30"),
        F.coalesce(F.sum("hist").over(w.rangeBetween(Window.unboundedPreceding, -1)), zero).alias("_hall"),
        F.sum("corr30").over(upto).alias("_c30"),
        F.sum("corr_all").over(upto).alias("_call"),
    ).where(F.col("active") & (F.col("date") <= last))
    anonymous = F.col("user_id").isNull()
    # Neighbours over active days only; the next day counts when within the cut.
    w_active = Window.partitionBy("user_id").orderBy(epoch_day("date"))
    cut = F.least(F.date_add("date", lookback), last)
    nxt = F.lead("date").over(w_active)
    return with_hist.select(
        "user_id",
        "date",
        F.when(anonymous, zero).otherwise(F.col("own")).alias("sales"),
        F.lag("date").over(w_active).alias("prev_date"),
        F.when(nxt <= cut, nxt).alias("next_date"),
        F.when(anonymous, zero).otherwise(F.col("_h30") - F.col("_c30")).alias("past_d30_sales"),
        F.when(anonymous, zero).otherwise(F.col("_hall") - F.col("_call")).alias("past_all_sales"),
    )


def replayed_daily_kpis(
    sources: Mapping[str, DataFrame],
    last_day: dt.date | None = None,
    lookback: int = S.DAILY_LOOKBACK_DAYS,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    """The daily KPI mart left by one incremental refresh per day up to ``last_day``."""
    last_day = default_as_of(sources[ORDERS], settings.offset_hours) if last_day is None else as_date(last_day)
    facts = replayed_facts(sources, last_day, lookback, settings)
    return marts.aggregate_daily_kpis(marts.kpi_rows_from_facts(facts, sources[USERS], settings))


def replay_daily_refresh(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    target: str,
    first_day: dt.date,
    last_day: dt.date,
    lookback: int = S.DAILY_LOOKBACK_DAYS,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    """Run the daily refresh literally, once per day from ``first_day`` to ``last_day``.

    Each run cuts the sources to rows created on or before its day, rebuilds
    the lifecycle and spend facts from that cut and replaces the mart's
    partitions from day - lookback on; the first run builds the mart in
    full. Returns the mart afterwards.
    """
    from shopmetrics.plans.build import cut_sources

    spec = C.DAILY_KPIS
    path = sinks.table_path(target, spec.name)
    day = as_date(first_day)
    first = True
    while day <= as_date(last_day):
        cut = cut_sources(sources, day, settings, inclusive=True)
        lines = orders.cleansed_orders(cut[ORDERS], cut[ITEMS], cut[PRODUCTS], settings)
        facts = lifecycle.user_day_facts(cut[ORDERS], cut[EVENTS], lines, settings)
        if not first:
            facts = facts.where(F.col("date") >= F.lit(day - dt.timedelta(days=lookback)))
        kpis = marts.aggregate_daily_kpis(marts.kpi_rows_from_facts(facts, cut[USERS], settings))
        if first:
            sinks.write_table(kpis, path, spec.partition_by)
        else:
            sinks.overwrite_partitions(kpis, path, spec.partition_by)
        first = False
        day += dt.timedelta(days=1)
    return sinks.read_table(spark, path, spec.columns)
