"""Lines are dealt to tasks by load: no load is split without need, and large loads do not meet in one task."""

from pyspark.sql import functions as F

from quayside.operators.ingest import dealt_by_load


def test_loads_stay_whole_and_spread_evenly(spark):
    lines = spark.range(1820).select(F.col("id").alias("file_id"), F.lit(1).alias("line_no"), (F.col("id") % 182).cast("int").alias("_load_id"))
    dealt = dealt_by_load(lines, dict.fromkeys(range(182), 20_000_000)).select("_load_id", F.spark_partition_id().alias("task")).distinct()
    assert dealt.count() == 182
    assert dealt.groupBy("task").count().agg(F.max("count")).first()[0] <= 6
