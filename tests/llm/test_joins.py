import random

import pytest
from pyspark.sql.functions import bool_and, count, expr, spark_partition_id

from pixelweir.llm.components import connected_components
from pixelweir.llm.joins import skew_aware_join
from pixelweir.operators import partitioning
from pixelweir.tables import create_small_table
from tests.compare import get_query_plan, settings


def test_salts_hot_key_when_table_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 10)
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 1000, 1)) AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "id + 1 AS value")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = skew_aware_join(skewed_df, lookup_df, "key", "left")
        all_correct = bool_and(expr("value <=> if(key < 500, key + 1, NULL)"))
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), all_correct)
            .collect()
        )
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert sum(size for _, size, _ in partition_stats) == 60_000 and all(
        ok for _, _, ok in partition_stats
    )
    assert max(size for _, size, _ in partition_stats) < 6_000


@pytest.mark.parametrize("in_order", [True, False])
def test_finds_connected_components_in_chain_and_star_graphs(spark, in_order):
    nodes = list(range(60))
    if not in_order:
        random.Random(1).shuffle(nodes)
    chain, star = nodes[:20], nodes[20:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        (chain[1], chain[0]),
    ]
    labels_df = connected_components(
        create_small_table(spark, edges, "left long, right long")
    )
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert dict(labels_df.collect()) == expected

    bridge_df = create_small_table(
        spark, [(chain[5], star[5])], "left long, right long"
    )
    assert dict(connected_components(bridge_df, labels_df).collect()) == dict.fromkeys(
        range(1, 60), 0
    )
