"""A hot key (a third of all rows on one vendor) is split, not sent to one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from wharf.operators.lookups import lookup
from wharf.operators.versions import latest_versions


def test_hot_lookup_key_is_split_by_adaptive_execution(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        n = 60_000
        facts = spark.range(n).select(
            F.col("id").alias("transaction_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("entity_id"),
            F.repeat(F.lit("x"), 20).alias("memo"),
        )
        vendors = spark.range(1, 600).select(F.col("id").alias("vendor_id"), F.concat(F.lit("v"), F.col("id")).alias("name"))
        joined = lookup(facts, vendors, "entity_id", "vendor_id", {"vendor_name": "name"})
        rows = joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in final and "SortMergeJoin" in final
        assert "skew=true" in final.replace(" ", "").lower() or "isskew=true" in final.replace(" ", "").lower()
        assert len(rows) == n
        assert joined.where(F.col("vendor_name") == "v1").count() == n // 3
        assert joined.count() == n
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_group_is_pre_aggregated(spark):
    rows = spark.range(30_000).select(
        (F.col("id") % 10).alias("transaction_id"),
        F.col("id").cast("timestamp").cast("timestamp_ntz").alias("date_last_modified"),
        F.lit("Open").alias("status"),
    )
    out = latest_versions(rows)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Aggregate") >= 2
    assert out.count() == 10
