"""Table sinks: whole-table replacement, partition replacement, comments.

Tables are Parquet folders partitioned by a date column. Before a write the
rows of tables clustered by user are dealt out by ranges of day and user, and
sorted in that order: a large day spreads over several files, yet each user's
rows of a day sit together in one, and min/max statistics skip files on user
lookups. Other tables are dealt out by the partition column only. Both use as
many tasks as the session has shuffle partitions: a table of few rows still has
a folder for each day, and opening those files one by one is what takes long.

Whole tables are written to a new folder, and the catalog is switched to it when
it is complete. Incremental refreshes use dynamic partition overwrite, which
replaces only the partitions present in the new result and leaves every other
partition as it was.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def with_comments(df: DataFrame, comments: Mapping[str, str] | None) -> DataFrame:
    """Attach column descriptions as field metadata, which Parquet keeps."""
    if not comments:
        return df
    for column, text in comments.items():
        if column in df.columns:
            df = df.withMetadata(column, {"comment": text})
    return df


def _layout(df: DataFrame, partition_by: str | None, cluster_by: Sequence[str]) -> DataFrame:
    if partition_by is None:
        return df.sortWithinPartitions(*cluster_by) if cluster_by else df
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if cluster_by:
        return df.repartitionByRange(tasks, partition_by, *cluster_by).sortWithinPartitions(partition_by, *cluster_by)
    return df.repartition(tasks, partition_by).sortWithinPartitions(partition_by)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    cluster_by: Sequence[str] = (),
    comments: Mapping[str, str] | None = None,
) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    out = _layout(with_comments(df, comments), partition_by, cluster_by)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: str,
    cluster_by: Sequence[str] = (),
    comments: Mapping[str, str] | None = None,
) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    A partition whose new result is empty is therefore not replaced and keeps
    its earlier rows.
    """
    out = _layout(with_comments(df, comments), partition_by, cluster_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written table; ``columns`` restores the published column order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def column_comments(df: DataFrame) -> dict[str, str]:
    """Column descriptions stored in a table's field metadata."""
    return {f.name: f.metadata["comment"] for f in df.schema.fields if "comment" in f.metadata}


def partition_counts(df: DataFrame, partition_by: str) -> DataFrame:
    """Rows per partition value of a result: what a partition write replaces."""
    return df.groupBy(F.col(partition_by).alias("partition_start")).agg(F.count(F.lit(1)).alias("row_count"))


def published_folder(spark: SparkSession, table: str) -> str | None:
    """The folder whose rows readers find under a catalog name, or none."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('folder')").first()["value"]


def publish(
    spark: SparkSession, table: str, path: str, columns: Sequence[str], description: str | None, comments: Mapping[str, str]
) -> None:
    """Let readers find the folder ``path`` under a catalog name from now on.

    The name is a view, which Spark replaces in one step: readers see the rows
    of the folder before or those of the new one. It holds the descriptions of
    the table and of all its columns, the partition column among them.
    """

    def comment(text: str | None) -> str:
        return f" COMMENT {json.dumps(text, ensure_ascii=False)}" if text else ""

    listed = ", ".join(f"`{c}`{comment(comments.get(c))}" for c in columns)
    selected = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} ({listed}){comment(description)} "
        f"TBLPROPERTIES ('folder' = {json.dumps(path)}) AS SELECT {selected} FROM parquet.`{path}`"
    )
