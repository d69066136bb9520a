"""Joins that hot keys don't hold up."""

from pyspark.sql import functions as F

from headway.llm import common


def test_rows_of_a_hot_key_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_ROWS", 0)
    ids = spark.range(0, 40_000, 1, 8)
    rows = common.settle(ids.select(F.when(F.col("id") % 2 == 0, 5).when(F.col("id") % 100 == 1, None).otherwise(F.col("id")).alias("key"), F.col("id").alias("meta.id")))
    values = common.settle(spark.range(0, 39_000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value")))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = common.attach(rows, values, "key")
        sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
        right = found.where("value <=> if(key < 39000, key * 2, null)").count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert right == sum(sizes) == 40_000 and found.columns == ["key", "meta.id", "value"]
    assert max(sizes) < 40_000 / 4
