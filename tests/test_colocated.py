"""Tables stored in matching buckets join without a shuffle and give the same fact."""

from __future__ import annotations

import os

from claimlens.jobs import star


def test_bucketed_tables_join_without_a_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables would be broadcast
    try:
        fact = star.colocated_provider_facts(spark, folder)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        rows = fact.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows and sorted(map(repr, rows)) == sorted(map(repr, star.fact_provider_year(spark, folder).collect()))
