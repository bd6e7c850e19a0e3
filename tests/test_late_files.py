"""Files that land late, long fields and other inputs that must not be lost."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F
from ticketlake.operators.clean import sla_mapping
from ticketlake.sources.tables import publish_table


def test_long_sla_table(spark):
    table = spark.range(5000).select((F.col("id") % 7).alias("priority_rank"), F.lit(60).alias("sla_seconds"))
    assert sla_mapping(table) == {rank: 60 for rank in range(7)}


def test_republished_table_takes_the_new_schema(spark, scratch):
    assert publish_table(spark.range(2), "scratch_layer", "numbers", scratch).columns == ["id"]
    again = publish_table(spark.range(3).selectExpr("id", "id * 2 as twice"), "scratch_layer", "numbers", scratch)
    assert again.columns == ["id", "twice"] and spark.table("scratch_layer.numbers").count() == 3
