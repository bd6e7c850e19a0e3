"""Incremental ingestion on small landing folders built by the test."""

import os
import time

from pyspark.sql import functions as F
from ticketlake.sources.tables import publish_table, scan_table
from ticketlake.policy import SOURCE_COLUMNS


def _extract(spark, ids, with_urgency=False):
    cols = list(SOURCE_COLUMNS) + (["urgency"] if with_urgency else [])
    rows = [tuple([i, "2-High"] + [None] * (len(cols) - 2)) for i in ids]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    return df.withColumn("urgency", F.lit("3")) if with_urgency else df


def test_publish_replaces_data_and_schema(spark, scratch):
    publish_table(spark.range(3), "t_layer", "t_table", scratch)
    second = publish_table(spark.range(2).withColumn("x", F.lit("y")), "t_layer", "t_table", scratch)
    assert second.count() == 2
    assert scan_table(spark, "t_layer", "t_table").columns == ["id", "x"]
    versions = os.listdir(os.path.join(scratch, "t_layer", "t_table"))
    assert len(versions) == 2


def test_sizing_conf_bounds():
    from ticketlake.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert sizing_conf(100 * 1024 ** 4, 8000)["spark.sql.shuffle.partitions"] == "20000"
    assert sizing_conf(1024 ** 4, 100)["spark.sql.shuffle.partitions"] == "4096"
