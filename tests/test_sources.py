"""Loading the raw sources: required columns, readable types, instants."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import spark_rows
from golden import write_sources
from shopmetrics import jobs
from shopmetrics.sources.tables import SourceSchemaError, conform, load_sources, source_row_counts


def test_row_counts_keep_repeats_and_nulls(spark, scratch_dir):
    location = write_sources(spark, scratch_dir)
    counts = {r["source"]: r["row_count"] for r in source_row_counts(load_sources(spark, location)).collect()}
    assert counts == {"shop_orders": 8, "order_items": 8, "products": 2, "site_users": 4, "site_events": 6}


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, category string")
    with pytest.raises(SourceSchemaError, match="products.*name"):
        conform(df, "products")


def test_unreadable_type_is_named(spark):
    df = spark.createDataFrame([("a", "Japan")], "id string, country string")
    with pytest.raises(SourceSchemaError, match="site_users.*'id'.*string"):
        conform(df, "site_users")


def test_narrow_ids_widen_and_extra_columns_pass(spark):
    df = spark.createDataFrame([(1, "Japan", 30)], "id int, country string, age int")
    out = conform(df, "site_users")
    assert dict(out.dtypes) == {"id": "bigint", "country": "string", "age": "int"}


def test_wallclock_timestamps_are_read_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(7, dt.datetime(2024, 3, 1, 15, 0, 0))], "user_id bigint, created_at timestamp_ntz")
        out = conform(df, "site_events")
        micros = out.selectExpr("unix_micros(created_at) AS m").collect()[0]["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 3, 1, 15, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_jst_dates_ignore_the_session_zone(spark):
    from shopmetrics.functions.time import local_date, local_datetime

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 15, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        row = df.select(local_date("t").alias("d"), local_datetime("t").alias("w")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == dt.date(2024, 3, 2)
    assert row["w"] == dt.datetime(2024, 3, 2, 0, 0, 0)


def test_loaded_sources_answer_to_their_names(spark, scratch_dir):
    jobs.load_sources_report(spark, write_sources(spark, scratch_dir))
    assert spark.sql("SELECT count(*) AS n FROM shop_orders").first()["n"] == 8


def test_freshness_without_orders_is_an_error(spark, scratch_dir):
    location = write_sources(spark, scratch_dir, {"shop_orders": []})
    assert spark_rows(jobs.source_freshness(spark, location)) == [(None, None, "error")]
