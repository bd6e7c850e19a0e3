"""Quality figures per landed file that add up to figures over any number of files.

Counts are exact.  Distinct values are kept as sketches, which can be merged,
unlike numbers of distinct values; their error stays below about 2%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 15  # 2**15 registers


def profile_files(rows: DataFrame, columns: tuple[str, ...], file_col: str = "source_file") -> DataFrame:
    """Per file and column: rows, missing values and a sketch of the others, in one pass.

    NULL and the text ``nan`` are missing.
    """
    def present(c: str):
        return F.when(F.col(c) != "nan", F.col(c))

    figures = [F.struct(F.lit(c).alias("column_name"), F.count_if(present(c).isNull()).alias("file_missing"),
                        F.hll_sketch_agg(present(c), F.lit(SKETCH_SIZE)).alias("sketch")) for c in columns]
    return (rows.groupBy(file_col).agg(F.count(F.lit(1)).alias("file_rows"), F.array(*figures).alias("figures"))
            .select(file_col, "file_rows", F.inline("figures")))


def running_profile(profiles: DataFrame, landed_files: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Every file's figures beside those of all files up to it, by landing time and name, unlisted files last."""
    listed = landed_files.select(F.col("file_name").alias(file_col), "landed_at")
    to_date = (Window.partitionBy("column_name").orderBy(F.col("landed_at").asc_nulls_last(), file_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return profiles.join(listed, file_col, "left").select(
        file_col, "column_name", "file_rows", "file_missing",
        F.sum("file_rows").over(to_date).alias("rows_to_date"), F.sum("file_missing").over(to_date).alias("missing_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(to_date)).alias("distinct_to_date"))
