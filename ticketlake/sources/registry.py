"""A registry of the columns that landed files have carried.

One row per file: its name and its columns.  Files are registered once, by
name, so registering them in any grouping or again gives the same registry.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.policy import ADDED_COLUMNS, SOURCE_COLUMNS
from ticketlake.session import ship_with_tasks
from ticketlake.sources.tables import TableSet, active_set, add_new


def extract_columns(extracts: DataFrame) -> DataFrame:
    """Columns per extract file: the source columns, and added ones of which the file has a value."""
    used = extracts.groupBy("source_file").agg(*[F.count(c).alias(c) for c in ADDED_COLUMNS])
    added = [F.when(F.col(c) > 0, F.lit(c)) for c in ADDED_COLUMNS]
    return used.select(F.col("source_file").alias("file_name"),
                       F.array_compact(F.array(*map(F.lit, SOURCE_COLUMNS), *added)).alias("columns"))


def column_history(registry: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per column: how many files carry or lack it, and the first that carried it.

    Files are ordered by landing time, then name; files not listed come last.
    """
    carriers = (registry.join(landed_files.select("file_name", "landed_at"), "file_name", "left")
                .select(F.explode("columns").alias("column_name"),
                        F.struct(F.col("landed_at").isNull().alias("unlisted"), "landed_at", "file_name").alias("file")))
    total = registry.where(F.size("columns") > 0).agg(F.count(F.lit(1)).alias("all_files"))
    return (carriers.groupBy("column_name").agg(F.count(F.lit(1)).alias("files"), F.min("file").alias("first"))
            .crossJoin(F.broadcast(total))
            .select("column_name", "files", (F.col("all_files") - F.col("files")).alias("files_without"),
                    F.col("first.file_name").alias("first_file"), F.col("first.landed_at").alias("first_landed_at")))


def columns_lacking(history: DataFrame, table: DataFrame) -> list[str]:
    """Landed columns that ``table`` does not have."""
    return sorted(r[0] for r in history.where(~F.col("column_name").isin(*table.columns)).select("column_name").collect())


ship_with_tasks(sys.modules[__name__])
