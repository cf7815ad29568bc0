"""Written tables: full builds, restarts and incremental partition refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from golden import EXPECTED_DAILY_KPIS, EXPECTED_DAILY_SALES, EXPECTED_DAILY_USER_SALES, ITEMS, ORDERS, frames, ts, write_sources
from shopmetrics import KpiPipeline, jobs
from shopmetrics.plans import catalog, sinks
from shopmetrics.plans.build import KpiBuild, cut_sources, read_mart


def test_full_build_writes_eight_tables_that_read_back(spark, scratch_dir):
    build = KpiBuild(spark, frames(spark), scratch_dir)
    counts = {r["table_name"]: r["row_count"] for r in build.full_build().collect()}
    assert counts == {
        "cleansed_orders": 7,
        "daily_user_types": 12,
        "monthly_user_types": 6,
        "daily_user_sales": 12,
        "daily_sales": 5,
        "daily_kpis": 11,
        "monthly_country_kpis": 6,
        "monthly_department_brand_sales": 6,
    }
    assert_same_rows(spark_rows(read_mart(spark, scratch_dir, "daily_kpis")), EXPECTED_DAILY_KPIS)
    written = read_mart(spark, scratch_dir, "daily_user_types")
    assert "date" in written.columns and sinks.column_comments(written)["user_type"] == "ユーザータイプ"
    for spec in catalog.ALL_TABLES:
        assert spark.catalog.getTable(build.table(spec)).description == spec.description
        assert sinks.column_comments(spark.table(build.table(spec))) == spec.comments
    # A second run changes nothing.
    again = {r["table_name"]: r["row_count"] for r in build.full_build().collect()}
    assert again == counts


def test_rebuild_replaces_stale_partitions(spark, scratch_dir):
    stale = frames(spark, {"shop_orders": [(900, 9, "Complete", ts("2023-06-01 00:00:00"))], "order_items": []})
    KpiBuild(spark, stale, scratch_dir).full_build()
    KpiBuild(spark, frames(spark), scratch_dir).full_build()
    assert_same_rows(spark_rows(read_mart(spark, scratch_dir, "daily_sales")), EXPECTED_DAILY_SALES)


def test_stopped_build_leaves_the_old_tables(spark, scratch_dir, monkeypatch):
    stale = frames(spark, {"shop_orders": [(900, 9, "Complete", ts("2023-06-01 00:00:00"))], "order_items": []})
    KpiBuild(spark, stale, scratch_dir).full_build()
    before = {spec.name: spark_rows(read_mart(spark, scratch_dir, spec.name)) for spec in catalog.ALL_TABLES}
    write = sinks.write_table

    def stopped(df, path, *args):
        write(df.limit(1), path, *args)
        if "/daily_kpis/" in path:
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_table", stopped)
        with pytest.raises(InterruptedError):
            KpiBuild(spark, frames(spark), scratch_dir).full_build()
    assert {name: spark_rows(read_mart(spark, scratch_dir, name)) for name in before} == before
    KpiBuild(spark, frames(spark), scratch_dir).full_build()
    assert_same_rows(spark_rows(read_mart(spark, scratch_dir, "daily_kpis")), EXPECTED_DAILY_KPIS)


@pytest.mark.parametrize("name", [spec.name for spec in catalog.ALL_TABLES])
def test_one_table_is_rebuilt(spark, scratch_dir, name):
    stale = frames(spark, {"shop_orders": [(900, 9, "Complete", ts("2023-06-01 00:00:00"))], "order_items": []})
    KpiBuild(spark, stale, scratch_dir).rebuild_table("daily_sales")
    build = KpiBuild(spark, frames(spark), scratch_dir)
    parts = build.rebuild_table(name).collect()
    rows = KpiPipeline(frames(spark)).table(name)
    assert_same_rows(spark_rows(read_mart(spark, scratch_dir, name)), spark_rows(rows))
    sales = "sales_jpy" if name == "cleansed_orders" else "sales"
    assert sum(r.row_count for r in parts) == rows.count()
    assert sum(r.sales or 0 for r in parts) == (sum(r[sales] or 0 for r in rows.collect()) if sales in rows.columns else 0)
    if name != "daily_sales":
        assert spark_rows(read_mart(spark, scratch_dir, "daily_sales"))[0][0] == dt.date(2023, 6, 1)


def test_repair_replaces_only_days_that_differ(spark, scratch_dir):
    sources, as_of = frames(spark), dt.date(2024, 2, 8)
    old = KpiBuild(spark, cut_sources(sources, dt.date(2024, 1, 15)), scratch_dir)
    old.build_intermediates()
    old.build_marts(["daily_kpis"])
    build = KpiBuild(spark, sources, scratch_dir)
    build.refresh(as_of, ["daily_kpis"])
    files = {f for f in spark.read.parquet(build.path(catalog.DAILY_KPIS)).inputFiles() if "date=2024-01-01" in f or "date=2024-02" in f}
    repaired = sorted(tuple(r) for r in build.repair_daily_kpis().collect())
    # User 3 came back after a week, and user 1 after a fortnight, behind the cut.
    assert repaired == [
        (dt.date(2024, 1, 2), 1, 1, 0, 1),
        (dt.date(2024, 1, 10), 1, 1, 0, 1),
        (dt.date(2024, 1, 16), 0, 1, 0, 0),
        (dt.date(2024, 1, 17), 0, 1, 0, 0),
        (dt.date(2024, 1, 31), 0, 1, 0, 1),
    ]
    assert_same_rows(spark_rows(read_mart(spark, scratch_dir, "daily_kpis")), EXPECTED_DAILY_KPIS)
    assert files <= set(spark.read.parquet(build.path(catalog.DAILY_KPIS)).inputFiles())
    assert build.repair_daily_kpis().collect() == []


def test_repair_after_a_refresh_reads_no_source_again(spark, scratch_dir):
    sources = frames(spark)
    build = KpiBuild(spark, sources, scratch_dir)
    build.refresh(dt.date(2024, 2, 8), ["daily_kpis"])
    build.sources = {"site_users": sources["site_users"]}
    assert build.repair_daily_kpis().collect() == []


def test_repair_empties_days_that_should_not_exist(spark, scratch_dir):
    more = frames(spark, {"shop_orders": [*ORDERS, (900, 9, "Complete", ts("2023-06-01 00:00:00"))]})
    KpiBuild(spark, more, scratch_dir).full_build()
    build = KpiBuild(spark, frames(spark), scratch_dir)
    assert [tuple(r) for r in build.repair_daily_kpis().collect()] == [(dt.date(2023, 6, 1), 1, 0, 0, 0)]
    assert_same_rows(spark_rows(read_mart(spark, scratch_dir, "daily_kpis")), EXPECTED_DAILY_KPIS)


def test_user_sales_refresh_counts_days_that_the_table_lacks(spark, scratch_dir):
    sources, as_of = frames(spark), dt.date(2024, 2, 8)
    KpiBuild(spark, cut_sources(sources, dt.date(2024, 1, 15)), scratch_dir).rebuild_table("daily_user_sales")
    before = spark_rows(read_mart(spark, scratch_dir, "daily_user_sales"))
    replaced = KpiBuild(spark, sources, scratch_dir).refresh_daily_user_sales(as_of).collect()
    recent = [r for r in EXPECTED_DAILY_USER_SALES if r[2] >= dt.date(2024, 2, 1)]
    assert_same_rows(spark_rows(read_mart(spark, scratch_dir, "daily_user_sales")), before + recent)
    assert sum(r.row_count for r in replaced) == len(recent)


def test_refresh_replaces_recent_days_only_and_is_idempotent(spark, scratch_dir):
    sources = frames(spark)
    as_of = dt.date(2024, 2, 8)
    old = KpiBuild(spark, cut_sources(sources, as_of - dt.timedelta(days=10)), scratch_dir)
    old.build_intermediates()
    old.build_marts(["daily_sales"])
    before = spark_rows(read_mart(spark, scratch_dir, "daily_sales"))
    build = KpiBuild(spark, sources, scratch_dir)
    replaced = spark_rows(build.refresh(as_of, ["daily_sales"]))
    assert replaced == [("daily_sales", dt.date(2024, 2, 5), 1)]
    after = spark_rows(read_mart(spark, scratch_dir, "daily_sales"))
    cutoff = as_of - dt.timedelta(days=7)
    assert sorted(r for r in after if r[0] < cutoff) == sorted(before)
    assert [r for r in after if r[0] >= cutoff] == [r for r in EXPECTED_DAILY_SALES if r[0] >= cutoff]
    build.refresh(as_of, ["daily_sales"], rebuild_intermediates=False)
    assert sorted(spark_rows(read_mart(spark, scratch_dir, "daily_sales"))) == sorted(after)


def test_emptied_day_keeps_its_old_row(spark, scratch_dir):
    build = KpiBuild(spark, frames(spark), scratch_dir)
    build.build_intermediates()
    build.build_marts(["daily_sales"])
    voided = [(o, u, "Cancelled" if o == 108 else s, t) for o, u, s, t in ORDERS]
    items = [(i, o, p, v, "Cancelled" if o == 108 else s, pr, t) for i, o, p, v, s, pr, t in ITEMS]
    refreshed = KpiBuild(spark, frames(spark, {"shop_orders": voided, "order_items": items}), scratch_dir)
    refreshed.refresh(dt.date(2024, 2, 8), ["daily_sales"])
    day = {r[0]: r for r in spark_rows(read_mart(spark, scratch_dir, "daily_sales"))}[dt.date(2024, 2, 5)]
    # Order 106 keeps the day present; its old total including order 108 is replaced.
    assert day[1] == 1000.5


def test_monthly_refresh_replaces_whole_months(spark, scratch_dir):
    sources = frames(spark)
    build = KpiBuild(spark, sources, scratch_dir)
    build.full_build()
    replaced = {(r["table_name"], r["partition_start"]) for r in build.refresh("2024-03-01", ["monthly_country_kpis"]).collect()}
    assert replaced == {("monthly_country_kpis", dt.date(2024, 1, 1)), ("monthly_country_kpis", dt.date(2024, 2, 1))}
    mart = read_mart(spark, scratch_dir, "monthly_country_kpis")
    assert mart.where(F.col("month") == dt.date(2024, 1, 1)).count() == 3


def test_descriptions_are_registered(spark, scratch_dir):
    build = KpiBuild(spark, frames(spark), scratch_dir, database="kpi_test_catalog")
    build.full_build()
    for spec in catalog.ALL_TABLES:
        name = f"kpi_test_catalog.{spec.name}"
        assert spark.catalog.getTable(name).description == spec.description
        assert sinks.column_comments(spark.table(name)) == spec.comments
        assert spark.table(name).count() == build.read(spec).count() > 0


def test_listing_descriptions_leaves_no_database(spark, scratch_dir):
    before = {d.name for d in spark.catalog.listDatabases()}
    rows = jobs.table_comments(spark, write_sources(spark, f"{scratch_dir}/raw"), f"{scratch_dir}/built").collect()
    assert len(rows) == sum(1 + len(spec.comments) for spec in catalog.ALL_TABLES)
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_large_day_keeps_each_user_in_one_file(spark, scratch_dir):
    rows = spark.range(20000).select(F.lit(dt.date(2024, 1, 1)).alias("date"), (F.col("id") % 500).alias("user_id"), "id")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small ranges apart
    try:
        sinks.write_table(rows, f"{scratch_dir}/large", "date", ["user_id"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    files = spark.read.parquet(f"{scratch_dir}/large").select("user_id", F.input_file_name().alias("file"))
    assert files.select("file").distinct().count() > 1
    assert files.distinct().count() == 500


def test_first_refresh_builds_marts_in_full(spark, scratch_dir):
    build = KpiBuild(spark, frames(spark), scratch_dir)
    build.refresh("2030-01-01", names=["daily_sales", "monthly_department_brand_sales"])
    for name in ("daily_sales", "monthly_department_brand_sales"):
        assert_same_rows(spark_rows(read_mart(spark, scratch_dir, name)), spark_rows(build.mart(name)))


def test_recent_lines_are_read_from_recent_partitions(spark, scratch_dir):
    build = KpiBuild(spark, frames(spark), scratch_dir)
    build.build_intermediates()
    plan = build.lines(dt.date(2024, 1, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan
