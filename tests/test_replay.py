"""The replayed daily refresh: one-pass version against the literal day loop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from golden import ITEMS, frames, ts
from shopmetrics.plans.replay import replay_daily_refresh, replayed_daily_kpis

# One line created 12 days after its order: invisible to the spend history
# of the refreshes before it appeared.
LATE_LINE = (9, 104, 10, 9, "Complete", 70.0, ts("2024-02-12 00:00:00"))


def test_one_pass_equals_literal_replay(spark, scratch_dir):
    sources = frames(spark, {"order_items": ITEMS + [LATE_LINE]})
    first, last = dt.date(2024, 1, 1), dt.date(2024, 2, 8)
    literal = replay_daily_refresh(spark, sources, scratch_dir, first, last)
    fast = replayed_daily_kpis(sources, last)
    assert_same_rows(spark_rows(fast), spark_rows(literal))


def test_fourteen_day_retention_is_cut_at_seven(spark):
    rows = replayed_daily_kpis(frames(spark), dt.date(2024, 2, 8)).where(F.col("date") < dt.date(2024, 2, 1))
    for r in rows.collect():
        assert r["d1_14_access_uu"] == r["d1_7_access_uu"]
