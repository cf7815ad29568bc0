"""KPI tables kept current from append-only source streams.

One Structured Streaming query reads the merged envelope stream and hands
each micro-batch to ``KpiStream.process_batch``, which

1. lands the batch's rows in one pass, in a folder per batch id that is split
   by source (replacing exactly that batch's folder, so a batch replayed after
   a restart lands once), sorted by JST day so that day filters skip row
   groups through the Parquet statistics; all later steps read the landed rows;
2. recomputes the cleansed lines of every order the batch touched (an order
   or a line of it arrived, in either order) for the affected order days;
3. adds the batch's active user-days, in a folder per batch id, to those of
   earlier batches, and recomputes from them the per-user facts (lifecycle
   neighbours and spend history) of every user bucket the batch touched. Old
   events are not read again, of which a user has many on a day. The facts are
   a table partitioned by a hash bucket of the user id, so a batch rewrites only
   the buckets it touched;
4. compares what the marts read of the new and the old facts by a digest of each
   day, notes the changed days under the batch id, and only then replaces the facts;
5. recomputes only the days and months whose facts changed, replacing those
   mart partitions (a whole day or month at a time, so a group that lost its
   rows disappears).

A batch that is replayed after a failure may find its facts already replaced;
the days noted under its id tell which marts it still owes. All else is a
deterministic function of the landed logs, so a replay rewrites the same rows,
and the streaming checkpoint resumes from the last committed batch. Each
recomputation uses the batch operators of the library, so a consumed stream
leaves exactly the tables a batch build gives over the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmetrics.functions.time import local_date, local_hour, month_start
from shopmetrics.operators import lifecycle, marts, orders, reports, spend
from shopmetrics.operators.orders import CLEANSED_ORDER_COLUMNS
from shopmetrics.settings import DEFAULT, KpiSettings
from shopmetrics.streaming.sources import envelope, from_envelope
from shopmetrics.sources.tables import EVENTS, ITEMS, ORDERS

LINE_OUTPUTS = {
    "daily_sales",
    "daily_user_sales",
    "daily_kpis",
    "monthly_country_kpis",
    "monthly_department_brand_sales",
}
FACT_OUTPUTS = {
    "daily_user_types",
    "daily_user_sales",
    "daily_kpis",
    "daily_active_users",
    "monthly_country_kpis",
    "monthly_department_brand_sales",
}
EVENT_OUTPUTS = {"event_counts_hourly"}
LOG_OUTPUTS = {"source_freshness", "late_arrivals"}
ALL_OUTPUTS = LINE_OUTPUTS | FACT_OUTPUTS | EVENT_OUTPUTS | LOG_OUTPUTS

# Each batch writes its rows and what they change once more, so files are packed well.
PACKED = {"compression": "zstd"}

# Published columns of each streamed result, with its partition column.
RESULT_LAYOUT = {
    "daily_sales": (marts.DAILY_SALES_COLUMNS, "date"),
    "daily_kpis": (marts.DAILY_KPI_COLUMNS, "date"),
    "daily_active_users": (("date", "dau", "new_uu", "returning_uu", "existing_uu"), "date"),
    "daily_user_types": (lifecycle.DAILY_USER_TYPE_COLUMNS, "bucket"),
    "daily_user_sales": (spend.DAILY_USER_SALES_COLUMNS, "bucket"),
    "monthly_country_kpis": (marts.MONTHLY_COUNTRY_COLUMNS, "month"),
    "monthly_department_brand_sales": (marts.MONTHLY_BRAND_COLUMNS, "month"),
    "event_counts_hourly": (("hour", "event_type", "events", "users", "guest_events"), "day"),
}


class KpiStream:
    """Maintains the selected KPI outputs under ``state_dir`` from source streams."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        dimensions: Mapping[str, DataFrame],
        outputs: Iterable[str],
        settings: KpiSettings = DEFAULT,
        buckets: int = 16,
    ):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.products = dimensions.get("products")
        self.users = dimensions.get("site_users")
        self.outputs = set(outputs)
        unknown = self.outputs - ALL_OUTPUTS
        if unknown:
            raise ValueError(f"unknown streaming outputs: {sorted(unknown)}")
        self.settings = settings
        self.buckets = buckets
        self.needs_lines = bool(self.outputs & LINE_OUTPUTS)
        self.needs_facts = bool(self.outputs & FACT_OUTPUTS)

    # ------------------------------------------------------------ storage
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, *parts: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(*parts))
        except AnalysisException as error:
            # No folder yet, or one that only had writes without rows.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _replace(self, df: DataFrame, partition_by: Sequence[str], *parts: str) -> None:
        (
            df.write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **PACKED)
            .partitionBy(*partition_by)
            .parquet(self.path(*parts))
        )

    def _replace_dates(self, df: DataFrame, column: str, *parts: str, spread: Sequence[str] = ()) -> None:
        """Replace days or months, many tasks at once; ``spread`` also splits a large one."""
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = df.repartitionByRange(tasks, column, *spread) if spread else df.repartition(tasks, column)
        self._replace(dealt.sortWithinPartitions(column), [column], *parts)

    def bucket(self, col: str = "user_id"):
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets))

    def landed(self, name: str) -> DataFrame:
        """All rows of a source so far, with their JST date."""
        return from_envelope(self._read("landed"), name, "date")

    # ------------------------------------------------------------ running
    def start(
        self,
        streams: Mapping[str, DataFrame],
        checkpoint: str,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the query; with ``available_now`` it stops once all input is consumed."""
        writer = envelope(streams).writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("date", local_date("created_at", self.settings.offset_hours))
        (
            rows.sortWithinPartitions("source", "date")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="static", **PACKED)
            .partitionBy("source")
            .parquet(self.path("landed", f"batch={batch_id}"))
        )
        landed = self._read("landed")
        if landed is not None:
            self._process(landed.where(F.col("batch") == batch_id), batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        sources = [r["source"] for r in batch.select("source").distinct().collect()]
        if self.outputs & LOG_OUTPUTS:
            self._log_batch(batch, batch_id)
        if EVENTS in sources and self.outputs & EVENT_OUTPUTS:
            self._event_counts(from_envelope(batch, EVENTS))
        line_dates: list[dt.date] = []
        if self.needs_lines and (ORDERS in sources or ITEMS in sources):
            line_dates = self._lines(batch)
        if self.needs_facts:
            self._facts(batch, batch_id, line_dates)

    # ---------------------------------------------------------- log views
    def _log_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("source", "id", "order_id", "created_at", "date")
        stats = rows.groupBy("source").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("created_at").alias("earliest_created_at"),
            F.max("created_at").alias("latest_created_at"),
            F.max("date").alias("max_date"),
        )
        earlier = self._read("log", "batches")
        self._replace(stats.withColumn("batch", F.lit(batch_id)), ["batch"], "log", "batches")
        if "late_arrivals" not in self.outputs:
            return
        if earlier is None:
            closed = rows.select("source").distinct().withColumn("closed_through", F.lit(None).cast("date"))
        else:
            closed = (
                earlier.where(F.col("batch") < batch_id)
                .groupBy("source")
                .agg(F.max("max_date").alias("closed_through"))
            )
        late = rows.join(closed, "source").where(F.col("date") < F.col("closed_through"))
        self._replace(
            late.select(
                "source",
                F.coalesce("id", "order_id").alias("row_id"),
                "created_at",
                F.col("date").alias("jst_date"),
                "closed_through",
                F.datediff("closed_through", "date").cast("bigint").alias("days_late"),
                F.lit(batch_id).cast("bigint").alias("batch"),
            ),
            ["batch"],
            "results",
            "late_arrivals",
        )

    def _event_counts(self, events: DataFrame) -> None:
        off = self.settings.offset_hours
        days = [r["d"] for r in events.select(local_date("created_at", off).alias("d")).distinct().collect()]
        logged = self.landed(EVENTS).where(F.col("date").isin(days))
        # Hours take less room than times when the events meet their copies.
        hours = logged.select("id", "user_id", "event_type", local_hour("created_at", off).alias("hour"))
        counts = hours.dropDuplicates(["id"]).groupBy("hour", "event_type").agg(
            F.count("id").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count(F.when(F.col("user_id").isNull(), F.col("id"))).alias("guest_events"),
        )
        self._replace_dates(counts.withColumn("day", F.to_date("hour")), "day", "results", "event_counts_hourly")

    # -------------------------------------------------------------- lines
    def _lines(self, batch: DataFrame) -> list[dt.date]:
        """Recompute cleansed lines of the order days the batch touched."""
        touched = from_envelope(batch, ORDERS).select("order_id").unionByName(
            from_envelope(batch, ITEMS).select("order_id")
        ).distinct()
        landed_orders = self.landed(ORDERS)
        days = [
            r["date"]
            for r in landed_orders.join(touched, "order_id", "left_semi").select("date").distinct().collect()
        ]
        if not days:
            return []
        day_orders = landed_orders.where(F.col("date").isin(days))
        items = self.landed(ITEMS).join(day_orders.select("order_id").distinct(), "order_id", "left_semi")
        lines = orders.cleansed_orders(day_orders, items, self.products, self.settings)
        self._replace_dates(lines.withColumn("odate", F.to_date("order_time_jst")), "odate", "state", "lines", spread=["order_id"])
        if "daily_sales" in self.outputs:
            written = self._read("state", "lines")
            if written is not None:
                fresh = written.where(F.col("odate").isin(days))
                self._replace_dates(marts.daily_sales(fresh), "date", "results", "daily_sales")
        return days

    # -------------------------------------------------------------- facts
    def _facts(self, batch: DataFrame, batch_id: int, line_dates: list[dt.date]) -> None:
        """Recompute per-user facts of the touched user buckets and the marts they change."""
        activity = self._active_days(batch, batch_id)
        touched_users = activity.where(F.col("batch") == batch_id).select("user_id")
        if self.needs_lines:
            item_orders = from_envelope(batch, ITEMS).select("order_id").distinct()
            touched_users = touched_users.unionByName(
                self.landed(ORDERS).join(item_orders, "order_id", "left_semi").select("user_id")
            )
        buckets = [r["b"] for r in touched_users.select(self.bucket().alias("b")).distinct().collect()]
        if not buckets:
            return
        in_buckets = self.bucket().isin(buckets)
        lines_b = None
        if self.needs_lines:
            lines_state = self._read("state", "lines")
            if lines_state is not None:
                lines_b = lines_state.where(in_buckets).select(*CLEANSED_ORDER_COLUMNS)
        new = lifecycle.facts_of_activity(activity.where(in_buckets), lines_b, self.settings)
        new = new.withColumn("bucket", self.bucket())
        new = new.checkpoint()
        old = self._read("state", "facts")
        changed = new if old is None else self._changed(old.where(F.col("bucket").isin(buckets)), new)
        dates = self._noted({r["date"] for r in changed.select("date").distinct().collect()}, batch_id)
        self._replace(new, ["bucket"], "state", "facts")
        self._user_outputs(new)
        self._day_outputs(dates)
        months = sorted({d.replace(day=1) for d in dates + list(line_dates)})
        self._month_outputs(months)

    def _active_days(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Note the user-days of a batch; returns those of all batches so far.

        The first batch noted takes all rows landed by then, so that outputs
        chosen later also cover the batches before.
        """
        noted = self._read("state", "activity")
        if noted is None or noted.where(F.col("batch") < batch_id).isEmpty():
            batch = self._read("landed")
        days = lifecycle.activity_days(from_envelope(batch, ORDERS), from_envelope(batch, EVENTS), self.settings)
        days.write.mode("overwrite").options(**PACKED).parquet(self.path("state", "activity", f"batch={batch_id}"))
        return self._read("state", "activity")

    def _changed(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """The days whose marts differ between two versions of the facts.

        A next visit after the longest retention horizon counts as none: no flag
        reads it, and most users who come back would else change an old day.

        A user-day that is equal in both versions cancels out of its day's digest
        of 128 bits, so tasks exchange one row a day instead of all facts.
        """
        within = F.datediff("next_date", "date") <= max(self.settings.horizons)
        read = ["user_id", "date", "sales", "prev_date", "next_date", "past_d30_sales", "past_all_sales"]
        # Hashes pass over nulls; the flags tell which of the values are missing.
        values = [*read, *(F.col(c).isNull() for c in read)]
        rows = old.select(*read).unionByName(new.select(*read)).withColumn("next_date", F.when(within, F.col("next_date")))
        digests = [F.bit_xor(F.xxhash64(F.lit(half), *values)).alias(f"_half{half}") for half in (0, 1)]
        return rows.groupBy("date").agg(*digests).where("_half0 != 0 or _half1 != 0").select("date")

    def _noted(self, dates: set[dt.date], batch_id: int) -> list[dt.date]:
        """Note the days a batch changes; returns them with those of its earlier attempts."""
        earlier = self._read("state", "changed_days")
        if earlier is not None:
            dates = dates | {r["date"] for r in earlier.where(F.col("batch") == batch_id).collect()}
        noted = self.spark.createDataFrame([(d, batch_id) for d in sorted(dates)], "date date, batch bigint")
        self._replace(noted.coalesce(1), ["batch"], "state", "changed_days")
        return sorted(dates)

    def _user_outputs(self, facts_b: DataFrame) -> None:
        if "daily_user_types" in self.outputs:
            types = lifecycle.daily_user_types_from_facts(facts_b, self.settings)
            self._replace(types.withColumn("bucket", self.bucket()), ["bucket"], "results", "daily_user_types")
        if "daily_user_sales" in self.outputs:
            sales = spend.daily_user_sales_from_facts(facts_b, self.users, self.settings)
            self._replace(sales.withColumn("bucket", self.bucket()), ["bucket"], "results", "daily_user_sales")

    def _facts_on(self, dates: list[dt.date]) -> DataFrame:
        return self._read("state", "facts").where(F.col("date").isin(dates)).drop("bucket")

    def _day_outputs(self, dates: list[dt.date]) -> None:
        if not dates:
            return
        if "daily_kpis" in self.outputs:
            rows = marts.kpi_rows_from_facts(self._facts_on(dates), self.users, self.settings)
            self._replace_dates(marts.aggregate_daily_kpis(rows), "date", "results", "daily_kpis")
        if "daily_active_users" in self.outputs:
            types = lifecycle.daily_user_types_from_facts(self._facts_on(dates), self.settings)
            self._replace_dates(reports.daily_active_users(types), "date", "results", "daily_active_users")

    def _month_outputs(self, months: list[dt.date]) -> None:
        if not months:
            return
        facts = self._read("state", "facts").where(month_start("date").isin(months)).drop("bucket")
        if "monthly_country_kpis" in self.outputs:
            user_sales = spend.daily_user_sales_from_facts(facts, self.users, self.settings)
            self._replace(
                marts.monthly_country_kpis(user_sales, False, self.settings), ["month"], "results", "monthly_country_kpis"
            )
        if "monthly_department_brand_sales" in self.outputs:
            lines = self._read("state", "lines")
            if lines is None:
                return
            lines = lines.where(F.trunc("odate", "month").isin(months)).select(*CLEANSED_ORDER_COLUMNS)
            user_months = lifecycle.monthly_user_types(lifecycle.daily_user_types_from_facts(facts, self.settings))
            self._replace(
                marts.monthly_department_brand_sales(lines, user_months, self.settings),
                ["month"],
                "results",
                "monthly_department_brand_sales",
            )

    # ------------------------------------------------------------ results
    def result(self, name: str) -> DataFrame:
        """The current content of a streamed output."""
        if name == "source_freshness":
            stats = self._read("log", "batches")
            return stats.groupBy("source").agg(
                F.sum("rows").cast("bigint").alias("rows"),
                F.min("earliest_created_at").alias("earliest_created_at"),
                F.max("latest_created_at").alias("latest_created_at"),
            )
        if name == "late_arrivals":
            late = self._read("results", "late_arrivals")
            if late is None:
                return self.spark.createDataFrame(
                    [],
                    "source string, row_id bigint, created_at timestamp, jst_date date, "
                    "closed_through date, days_late bigint, batch bigint",
                )
            return late
        columns, _ = RESULT_LAYOUT[name]
        return self._read("results", name).select(*columns)
