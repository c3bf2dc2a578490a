"""Tag resolution picks one current tag per entity by the stated order."""

from __future__ import annotations

import datetime as dt

from snapgraph.operators.services import merge_tags, resolve_tags, upsert_tags
from snapgraph.sources.tables import TABLE_SCHEMAS


def _tags(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["service_tags"])


def test_latest_tag_wins_then_smaller_name_then_smaller_source(spark):
    # Made-up tag rows for three entities.
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 6, 1)
    rows = [
        (1, "Old Name", "Exchange", "feed_a", 0.9, t1),
        (1, "Zeta", " Big  Exchange ", "feed_b", 0.5, t2),
        (1, "Alpha", "Mining Pool", "feed_c", 0.4, t2),
        (1, "Alpha", "Mining Pool", "feed_c", 0.4, t2),  # an exact repeat counts once
        (1, "Alpha", "Gambling", "feed_a", 0.7, t2),
        (2, "Solo", "Mixer", "feed_a", None, t1),
    ]
    got = {r["entity_id"]: r for r in resolve_tags(_tags(spark, rows)).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert (one["name"], one["tag_source"], one["category"], one["confidence"]) == ("Alpha", "feed_a", "gambling", 0.7)
    assert one["tagged_at"] == t2
    assert one["tag_count"] == 4
    assert (got[2]["name"], got[2]["category"], got[2]["confidence"], got[2]["tag_count"]) == ("Solo", "mixer", None, 1)


def test_tags_delivered_again_are_not_counted_again(spark, tmp_root):
    # Made-up deliveries; the second repeats a row of the first, the third brings nothing new.
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    old, new = (1, "Old", "pool", "a", None, t1), (1, "New", "\tBig Pool\n", "a", 1.0, t2)
    upsert_tags(_tags(spark, [old, old]), tmp_root)
    for _ in range(2):
        rows = upsert_tags(_tags(spark, [old, new]), tmp_root).collect()
        assert [(r["name"], r["category"], r["tag_count"]) for r in rows] == [("New", "big_pool", 2)]


def test_merge_replaces_only_with_a_winning_tag(spark):
    # Made-up stored and incoming tags.
    t1, t2, t3 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2019, 1, 1)
    current = resolve_tags(_tags(spark, [(1, "Kept", "exchange", "a", 1.0, t2), (2, "Old", "pool", "a", 1.0, t1)]))
    incoming = _tags(spark, [(1, "Older", "mixer", "b", 1.0, t3), (2, "New", "Pool  Service", "b", 1.0, t2)])
    got = {r["entity_id"]: r for r in merge_tags(current, incoming).collect()}
    assert (got[1]["name"], got[1]["tag_count"]) == ("Kept", 2)
    assert (got[2]["name"], got[2]["category"], got[2]["tag_count"]) == ("New", "pool_service", 2)


def test_repeated_deliveries_raise_the_count_of_a_tag(spark, tmp_root):
    from snapgraph.operators.services import add_to_tag_history

    schema = "entity_id long, name string, category string, tag_source string, confidence double, tagged_at timestamp"
    at = dt.datetime(2020, 1, 1)
    known, other = (1, "Shop", "exchange", "feed", None, at), (1, "Shop", "Exchange ", "feed", None, at)
    add_to_tag_history(spark.createDataFrame([known, known], schema), f"{tmp_root}/history")
    got = add_to_tag_history(spark.createDataFrame([other, known], schema), f"{tmp_root}/history").collect()
    assert {(r.category, r.deliveries) for r in got} == {("exchange", 3), ("Exchange ", 1)}
