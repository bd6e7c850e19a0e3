"""Reading input tables and publishing layer tables.

Published tables are immutable parquet versions under
``<root>/<layer>/<name>/v<time>-<id>``; publishing a new version re-points
the view ``<layer>.<name>`` to it, so readers switch from the old
data and schema to the new ones at once and a failed write never leaves a
half-replaced table behind.  Old versions are kept for rollback and are left
to a retention job.

Tables that refer to each other are published as a set.  A manifest lists the
versions of every set; all lines of a set arrive in one file, so ``active_set``
finds either the old tables or the new ones, never a mixture.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def write_version(df: DataFrame, layer: str, name: str, root: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, not yet active version of ``layer.name``."""
    version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{layer}/{name}/{version}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def activate_version(spark: SparkSession, layer: str, name: str, root: str,
                     *paths: str) -> DataFrame:
    """Point the catalog entry ``layer.name`` at a written version, or at the parts of one.

    The entry is a view, which the catalog replaces in one step: readers see
    the old version or the new one, and there is never a moment without either.
    """
    view = f"{_quote(layer)}.{_quote(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer)} "
              f"LOCATION '{root.rstrip('/')}/{layer}'")
    parts = " UNION ALL ".join(f"SELECT * FROM parquet.{_quote(path)}" for path in paths)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {parts}")
    return spark.table(view)


def publish_table(df: DataFrame, layer: str, name: str, root: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``layer.name`` and return the table.

    The version folder is new for every call; the catalog entry is replaced
    (data and schema) only after the write has committed.
    """
    path = write_version(df, layer, name, root, partition_by)
    return activate_version(df.sparkSession, layer, name, root, path)


def scan_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """A published layer table by name."""
    return spark.table(f"{_quote(layer)}.{_quote(name)}")


@dataclass(frozen=True)
class TableSet:
    """Where the tables of a set lie, and a mark of what they were made from."""

    paths: dict[str, str]
    made_from: str = ""

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The tables by name."""
        return {name: spark.read.parquet(path) for name, path in self.paths.items()}


_SET_LINES = "version string, made_from string, table string, path string"


def switch_set(spark: SparkSession, layer: str, root: str, tables: TableSet) -> None:
    """Make written tables the active set of ``layer``, all at once."""
    version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    lines = [(version, tables.made_from, name, path) for name, path in tables.paths.items()]
    (spark.createDataFrame(lines, _SET_LINES).coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/{layer}/_sets"))


def publish_set(spark: SparkSession, layer: str, root: str, tables: TableSet) -> None:
    """``switch_set``, and then the catalog entries one by one, for readers of a single table."""
    switch_set(spark, layer, root, tables)
    for name, path in tables.paths.items():
        activate_version(spark, layer, name, root, path)


def active_set(spark: SparkSession, layer: str, root: str) -> TableSet:
    """The active set of ``layer``; without tables before the first one."""
    try:
        lines = spark.read.schema(_SET_LINES).parquet(f"{root.rstrip('/')}/{layer}/_sets")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return TableSet({})
    newest = (lines.groupBy("version", "made_from").agg(F.collect_list(F.struct("table", "path")).alias("tables"))
              .orderBy(F.desc("version")).first())
    return TableSet({t["table"]: t["path"] for t in newest["tables"]}, newest["made_from"]) if newest else TableSet({})


def add_new(rows: DataFrame, layer: str, name: str, root: str, key: str, reload: bool = False) -> tuple[TableSet, DataFrame]:
    """Add to a kept table the rows whose ``key`` it does not hold yet; returns its parts and the added rows.

    Every call adds one part, which counts only once it is complete, so a
    stopped run leaves no key half written and may simply be repeated.  With
    ``reload`` all rows are written anew and replace the earlier parts.
    """
    spark, columns = rows.sparkSession, rows.columns
    known = TableSet({}) if reload else active_set(spark, f"{layer}/{name}", root)
    if known.paths:
        keys = spark.read.parquet(*known.paths.values()).select(key).distinct()
        rows = rows.join(keys, key, "left_anti").select(*columns)
    path = write_version(rows, layer, name, root)
    added = spark.read.schema(rows.schema).parquet(path)
    if known.paths and added.isEmpty():
        return known, added
    parts = TableSet({**known.paths, path.rsplit("/", 1)[-1]: path})
    switch_set(spark, f"{layer}/{name}", root, parts)
    return parts, added


def input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Changes whenever a file of the input tables ``names`` is added, removed or rewritten.

    Only lists files; no content is read.
    """
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    digest = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    return "-".join(str(v) for v in files.agg(F.count(F.lit(1)), digest).first())
