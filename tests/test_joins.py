"""Tests for joins on a skewed key when the dimension is too large to broadcast."""

import pytest
from pyspark.sql.functions import col, count, md5, when

from tests.support import get_query_plan, rows_of
from tillhouse.operators.joins import (
    prune_lookup_keys,
    look_up,
    materialize_unless_small,
    join_and_aggregate,
)
from tillhouse.operators.screening import find_rejected_rows
from tillhouse.sources.tables import SNOW_STORE

NUM_ROWS = 40_000


@pytest.fixture
def skew_aware(spark):
    """Return a session with a 4 KB AQE skew threshold, no broadcasts and no forced skew joins."""
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


def stores(session):
    """Build stores with 75% of the rows in region 0 and the rest in regions 1 to 999."""
    region_id = when(col("id") % 4 > 0, 0).otherwise(col("id") % 999 + 1)
    columns = col("id"), region_id, md5(col("id").cast("string"))
    return (
        session.range(0, NUM_ROWS, numPartitions=8)
        .select(*columns)
        .toDF(*SNOW_STORE.columns)
    )


def regions(session):
    return session.range(999).select("id", col("id") > 0).toDF("region_id", "quiet")


def test_dimension_is_broadcast_only_within_session_threshold(spark, skew_aware):
    assert "BroadcastHashJoin" in get_query_plan(look_up(stores(spark), regions(spark)))
    assert "BroadcastHashJoin" not in get_query_plan(
        look_up(stores(skew_aware), regions(skew_aware))
    )


def test_facts_are_preaggregated_before_joining_large_dimension(spark, skew_aware):
    def count_stores(session):
        return join_and_aggregate(
            stores(session), [regions(session)], ["quiet"], {"stores": count("*")}
        )

    plan_tree = get_query_plan(count_stores(skew_aware)).split("\n\n")[0]
    assert "HashAggregate" in plan_tree[plan_tree.index("SortMergeJoin") :]
    assert (
        rows_of(count_stores(skew_aware))
        == rows_of(count_stores(spark))
        == [(False, 30_000), (True, 9_990)]
    )


def test_skewed_partition_is_split_when_joining_rows_to_their_own_aggregate(skew_aware):
    df = stores(skew_aware)
    joined = look_up(df, materialize_unless_small(df.groupBy("region_id").count()))
    assert len(joined.toArrow()) == NUM_ROWS
    assert "skew=true" in get_query_plan(joined)


def test_skewed_partition_is_split_during_foreign_key_validation(skew_aware):
    rejected = find_rejected_rows(
        SNOW_STORE, stores(skew_aware), {"snow_region": regions(skew_aware)}
    )
    assert [row.region_id for row in rejected.collect()] == [999] * 10
    assert "skew=true" in get_query_plan(rejected)


def test_small_probe_side_prunes_lookup_keys_before_shuffle(spark, skew_aware):
    def get_pruned_keys(session):
        probe_df = session.range(2).toDF("region_id")
        return prune_lookup_keys(stores(session).select("region_id"), probe_df)

    assert rows_of(get_pruned_keys(spark)) == [(0,), (1,)]
    assert len(rows_of(get_pruned_keys(skew_aware))) == 1000
