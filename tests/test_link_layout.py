"""Links that rounds of joins read again and again."""

from __future__ import annotations

import pytest

from snapgraph.operators.skew import hot_sources, keyed_links, spread_rows


@pytest.mark.parametrize("hot_rows", [100, 3])
def test_cached_links_are_neither_shuffled_nor_sorted_again(spark, hot_rows):
    links = spark.createDataFrame([("g", i % 5, i) for i in range(50)], "snapshot string, src long, dst long")
    hot = hot_sources(links, hot_rows=hot_rows)
    assert (hot is None) == (hot_rows == 100)
    cached = keyed_links(links, hot, 50).persist()
    assert cached.count() == 50  # fills the cache, as the first round does
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        active = spark.createDataFrame([("g", 1), ("g", 2)], "snapshot string, src long")
        joined = cached.join(spread_rows(active, hot), ["snapshot", "src", "salt"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        above = plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
        assert "Exchange" not in above and "Sort [" not in above
        assert joined.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        cached.unpersist()


def test_many_links_get_more_partitions(spark):
    links = spark.createDataFrame([("g", 1, 2)], "snapshot string, src long, dst long")
    assert keyed_links(links, None, 100_000_000).rdd.getNumPartitions() == 50
