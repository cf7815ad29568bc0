"""Full and incremental builds of the published tables.

Full build: the four intermediates and four marts are computed from all
source rows in dependency order and each is written to a folder of its own.
Readers find the tables by name in the catalog, which is switched to the new
folders when all of them are complete. A build that is stopped leaves the old
tables as they were, and a rerun starts afresh. Folders that no name leads to
any more are not removed.

Between the stages the written tables are read back, which cuts lineage: a
lost executor costs a recomputation from the last written table, never from
the raw sources. The per-user window pass that feeds three intermediates
and two marts is checkpointed to the shared folder once, so it is
not repeated for each of them.

Incremental refresh: intermediates are rebuilt from all history (lifecycle
types and spend history need it), then each mart is recomputed for its
recent days or whole recent months only and written with dynamic partition
overwrite.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import settings as S
from shopmetrics.functions.time import as_date, local_date, recent_months_cutoff
from shopmetrics.operators import lifecycle, marts, orders, quality, spend
from shopmetrics.plans import catalog as C
from shopmetrics.plans import sinks
from shopmetrics.plans.catalog import TableSpec
from shopmetrics.plans.pipeline import KpiPipeline
from shopmetrics.settings import DEFAULT, KpiSettings
from shopmetrics.sources.tables import EVENTS, ITEMS, ORDERS, PRODUCTS, USERS

DAILY_MARTS = ("daily_sales", "daily_kpis")
MONTHLY_MARTS = ("monthly_country_kpis", "monthly_department_brand_sales")


class KpiBuild:
    """Writes the published tables under ``target`` from one set of sources."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, DataFrame],
        target: str,
        settings: KpiSettings = DEFAULT,
        database: str | None = None,
    ):
        self.spark = spark
        self.sources = dict(sources)
        self.target = target.rstrip("/")
        self.settings = settings
        self.database = database or default_database(self.target)
        self._facts: DataFrame | None = None
        self._facts_of_sources = False  # whether the lines in the facts were built from these sources
        self._unpublished: dict[str, str] = {}  # folders of complete tables that readers don't see yet

    # ------------------------------------------------------------ helpers
    def table(self, spec: TableSpec) -> str:
        """The name under which readers find a table in the catalog."""
        return f"`{self.database}`.`{spec.name}`"

    def path(self, spec: TableSpec) -> str:
        """The folder that this build wrote last for a table, or else the published one."""
        folder = self._unpublished.get(spec.name) or sinks.published_folder(self.spark, self.table(spec))
        if folder is None:
            raise ValueError(f"{self.table(spec)} has not been built")
        return folder

    def read(self, spec: TableSpec) -> DataFrame:
        return sinks.read_table(self.spark, self.path(spec), spec.columns)

    def _prepared(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.derived_partition:
            df = df.withColumn(spec.partition_by, F.to_date("order_time_jst"))
        return df

    def write(self, spec: TableSpec, df: DataFrame) -> None:
        """Write a whole table to a new folder, for ``publish``."""
        folder = f"{sinks.table_path(self.target, spec.name)}/{uuid.uuid4().hex}"
        sinks.write_table(self._prepared(spec, df.select(*spec.columns)), folder, spec.partition_by, spec.cluster_by, spec.comments)
        self._unpublished[spec.name] = folder

    def publish(self) -> None:
        """Show readers all tables written since the last time."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.target}/_database'")
        for name, folder in self._unpublished.items():
            spec = C.BY_NAME[name]
            sinks.publish(self.spark, self.table(spec), folder, spec.columns, spec.description, spec.comments)
        self._unpublished = {}

    def replace_partitions(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Write a slice of a table; returns its rows per replaced partition.

        A table that does not exist yet is written as a whole.
        """
        slice_ = df.select(*spec.columns).checkpoint()
        if self.is_written(spec):
            rows = self._prepared(spec, slice_)
            sinks.overwrite_partitions(rows, self.path(spec), spec.partition_by, spec.cluster_by, spec.comments)
        else:
            self.write(spec, slice_)
            self.publish()
        counts = sinks.partition_counts(slice_, spec.partition_by)
        return counts.select(F.lit(spec.name).alias("table_name"), "partition_start", "row_count")

    # ----------------------------------------------------- intermediates
    def lines(self, since: dt.date | None = None) -> DataFrame:
        """Written lines, from the partitions of ``since`` on when it is given."""
        spec = C.CLEANSED_ORDERS
        rows = sinks.read_table(self.spark, self.path(spec))
        return (rows if since is None else rows.where(F.col(spec.partition_by) >= F.lit(since))).select(*spec.columns)

    def is_written(self, spec: TableSpec) -> bool:
        return sinks.published_folder(self.spark, self.table(spec)) is not None

    def facts(self) -> DataFrame:
        """The per-user window pass over activity and written lines, checkpointed once."""
        if self._facts is None:
            s = self.sources
            self._facts = lifecycle.user_day_facts(s[ORDERS], s[EVENTS], self.lines(), self.settings).checkpoint()
        return self._facts

    def build_intermediates(self, publish: bool = True) -> None:
        s = self.sources
        self._facts, self._facts_of_sources, self._unpublished = None, False, {}
        self.write(C.CLEANSED_ORDERS, orders.cleansed_orders(s[ORDERS], s[ITEMS], s[PRODUCTS], self.settings))
        facts = self.facts()
        self._facts_of_sources = True
        self.write(C.DAILY_USER_TYPES, lifecycle.daily_user_types_from_facts(facts, self.settings))
        self.write(C.MONTHLY_USER_TYPES, lifecycle.monthly_user_types(self.read(C.DAILY_USER_TYPES)))
        self.write(C.DAILY_USER_SALES, spend.daily_user_sales_from_facts(facts, s[USERS], self.settings))
        if publish:
            self.publish()

    # ------------------------------------------------------------- marts
    def mart(self, name: str, since: dt.date | None = None) -> DataFrame:
        """A mart over all history, restricted to partitions from ``since`` on.

        The restriction is applied after the per-user windows, to the
        intermediates each mart reads, so recent rows see all history.
        """
        s = self.sources
        if name == "daily_sales":
            return marts.daily_sales(self.lines(since))
        if name == "daily_kpis":
            facts = self.facts()
            if since is not None:
                facts = facts.where(F.col("date") >= F.lit(since))
            return marts.aggregate_daily_kpis(marts.kpi_rows_from_facts(facts, s[USERS], self.settings))
        if name == "monthly_country_kpis":
            user_sales = spend.daily_user_sales_from_facts(self.facts(), s[USERS], self.settings)
            if since is not None:
                user_sales = user_sales.where(F.col("date") >= F.lit(since))
            return marts.monthly_country_kpis(user_sales, False, self.settings)
        if name == "monthly_department_brand_sales":
            lines, months = self.lines(since), self.read(C.MONTHLY_USER_TYPES)
            if since is not None:
                months = months.where(F.col("month") >= F.lit(since))
            return marts.monthly_department_brand_sales(lines, months, self.settings)
        raise KeyError(name)

    def build_marts(self, names: Iterable[str] = DAILY_MARTS + MONTHLY_MARTS) -> None:
        for name in names:
            self.write(C.BY_NAME[name], self.mart(name))
        self.publish()

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """One row per written table with the number of rows read back."""
        parts = [
            self.read(C.BY_NAME[n]).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def partitions(self, spec: TableSpec) -> DataFrame:
        """partition_start, row_count and sales of each stored partition of a table."""
        sales = next((F.sum(c) for c in ("sales_jpy", "sales") if c in spec.columns), F.lit(None).cast("double"))
        rows = sinks.read_table(self.spark, self.path(spec)).groupBy(F.col(spec.partition_by).alias("partition_start"))
        return rows.agg(F.count(F.lit(1)).alias("row_count"), sales.alias("sales"))

    # ------------------------------------------------------------ entries
    def full_build(self) -> DataFrame:
        """Build all eight tables in full; one row per table with its row count.

        Readers keep the old tables until all eight new ones are complete.
        """
        self.build_intermediates(publish=False)
        self.build_marts()
        return self.row_counts([t.name for t in C.ALL_TABLES])

    def rebuild_table(self, name: str) -> DataFrame:
        """Build one of the eight tables from all source rows and replace it as a whole.

        The others stay as they are. Returns the partitions of the new table.
        """
        spec = C.BY_NAME[name]
        self._unpublished = {}
        self.write(spec, KpiPipeline(self.sources, self.settings).table(name))
        self.publish()
        return self.partitions(spec)

    def refresh_daily_user_sales(self, as_of: dt.date | str, lookback: int = S.DAILY_LOOKBACK_DAYS) -> DataFrame:
        """Replace the days from ``as_of - lookback`` on in the spend of each user and day.

        The spend before counts every earlier day, also those that the stored
        table lacks. Returns one row per replaced day.
        """
        rows = KpiPipeline(self.sources, self.settings).daily_user_sales
        if self.is_written(C.DAILY_USER_SALES):
            rows = rows.where(F.col("date") >= F.lit(as_date(as_of) - dt.timedelta(days=lookback)))
        return self.replace_partitions(C.DAILY_USER_SALES, rows)

    def repair_daily_kpis(self) -> DataFrame:
        """Find the days of the daily KPI mart that differ from a full build, and replace only those.

        A refresh leaves days behind its lookback as they are, so an outage leaves
        gaps, and retention counts miss later visits. Returns date, rows_before,
        rows_after, d1_14_before and d1_14_after of each replaced day; running
        again replaces nothing. After a refresh by this build, the user-days that it
        derived from all source rows are read again instead of derived anew.
        """
        spec = C.DAILY_KPIS
        if self._facts_of_sources:
            fresh = self.mart("daily_kpis").checkpoint()
        else:
            fresh = KpiPipeline(self.sources, self.settings).daily_kpis.checkpoint()
        changed = quality.changed_days(self.read(spec), fresh).checkpoint()
        if changed.where("rows_after = 0").isEmpty():
            rows = fresh.join(changed.select("date"), "date", "left_semi").select(*spec.columns)
            sinks.overwrite_partitions(rows, self.path(spec), spec.partition_by, spec.cluster_by, spec.comments)
        else:  # a partition write cannot empty a day
            self.write(spec, fresh)
            self.publish()
        return changed

    def refresh(
        self,
        as_of: dt.date | str,
        names: Iterable[str] = DAILY_MARTS + MONTHLY_MARTS,
        daily_lookback: int = S.DAILY_LOOKBACK_DAYS,
        monthly_lookback: int = S.MONTHLY_LOOKBACK_DAYS,
        rebuild_intermediates: bool = True,
    ) -> DataFrame:
        """Rebuild the intermediates, then replace the recent partitions of each mart.

        Daily marts: dates from ``as_of - daily_lookback``. Monthly marts:
        whole months from the start of the month holding
        ``as_of - monthly_lookback``, so a month is never replaced by a part
        of itself. Returns one row per replaced partition.
        """
        as_of = as_date(as_of)
        if rebuild_intermediates:
            self.build_intermediates()
        parts = []
        for name in names:
            if name in DAILY_MARTS:
                since = as_of - dt.timedelta(days=daily_lookback)
            else:
                since = recent_months_cutoff(as_of, monthly_lookback)
            # A mart that does not exist yet is built over all history.
            spec = C.BY_NAME[name]
            parts.append(self.replace_partitions(spec, self.mart(name, since if self.is_written(spec) else None)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def scheduled_run(self, as_of: dt.date | str | None = None, now: dt.datetime | None = None) -> DataFrame:
        """The daily scheduled run: rebuild, refresh recent partitions, run checks.

        The data test and the freshness grade are written next to the
        tables (``data_tests`` and ``source_freshness``); the result lists
        the replaced mart partitions.
        """
        orders_df = self.sources[ORDERS]
        as_of = quality.default_as_of(orders_df, self.settings.offset_hours) if as_of is None else as_of
        replaced = self.refresh(as_of).checkpoint()
        test = quality.date_not_null_test(self.read(C.DAILY_KPIS), as_of)
        sinks.write_table(test.withColumn("as_of", F.lit(as_date(as_of))), f"{self.target}/data_tests")
        if now is None:
            latest = quality.latest_instant(orders_df)
            now = latest + dt.timedelta(hours=30) if latest else dt.datetime.now(dt.timezone.utc)
        sinks.write_table(quality.check_freshness(orders_df, now), f"{self.target}/source_freshness")
        return replaced


def default_database(target: str) -> str:
    """The catalog database of the tables under a folder, if none is named."""
    return f"kpi_{zlib.crc32(target.rstrip('/').encode()):08x}"


def read_mart(spark: SparkSession, target: str, name: str) -> DataFrame:
    return spark.table(f"{default_database(target)}.{name}")


def cut_sources(
    sources: Mapping[str, DataFrame],
    before: dt.date,
    settings: KpiSettings = DEFAULT,
    inclusive: bool = False,
) -> dict[str, DataFrame]:
    """Sources as they stood before a JST date: rows created on or after it are
    left out (or after it with ``inclusive``); dimensions stay whole."""
    out = dict(sources)
    for name in (ORDERS, ITEMS, EVENTS):
        d = local_date("created_at", settings.offset_hours)
        cond = d <= F.lit(before) if inclusive else d < F.lit(before)
        out[name] = sources[name].where(cond)
    return out

