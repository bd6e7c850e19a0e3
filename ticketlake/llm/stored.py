"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ticketlake.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new shared folder and read again.

    Later steps then neither repeat its work nor depend on the executors that
    did it, and columnar files take less room than a checkpoint.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


# Folders written by ``stored`` in this process, by the frame that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned, once all that was computed from it is stored itself."""
    _delete(table.sparkSession, _folders.pop(table))


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Latest:
    """A stored table that each round of an iteration replaces by its next version.

    The version before is deleted once the new one is complete, so an iteration
    needs room for two versions however many rounds it has.
    """

    def __init__(self, purpose: str):
        self.purpose = purpose
        self._path = None

    def store(self, df: DataFrame) -> DataFrame:
        """``df`` written as the newest version and read again."""
        spark, before = df.sparkSession, self._path
        self._path = new_work_dir(spark, self.purpose)
        df.write.option("compression", "zstd").parquet(self._path)
        if before:
            _delete(spark, before)
        return spark.read.schema(df.schema).parquet(self._path)
