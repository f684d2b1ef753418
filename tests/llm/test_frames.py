import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from millrace.llm import frames
from millrace.llm.components import connected_components
from tests.llm.corpus import sort_rows, table, collect_sorted_tuples


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_when_hot_keys_exceed_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr(frames, "MAX_SALTED_KEYS", 1)
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 0 WHEN id < 4000 THEN 1 ELSE id END AS key"
    )
    key_counts_df = df.filter("key < 5000").groupBy("key").count()
    joined_df = frames.salted_join(df, key_counts_df, "key", "count", col("id"), how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(key_counts_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(50_000).withColumn("key", expr("id div 50000"))
    joined_df = frames.salted_join(
        df, df.groupBy("key").count(), "key", "count", col("id")
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 12_000


def test_running_sum_continues_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(900).selectExpr(
        "id", "if(id % 3 = 0, 'small', 'hot') AS key", "id % 7 AS value"
    )
    result_df = frames.with_running_sum(df, "sum", "value", "key", [col("id")])
    expected = []
    for ids in (range(0, 900, 3), [row_id for row_id in range(900) if row_id % 3]):
        expected += zip(ids, accumulate(row_id % 7 for row_id in ids), strict=True)
    assert collect_sorted_tuples(result_df, "id", "sum") == sort_rows(expected)


def test_connected_components_handles_path_star_and_cycle_graphs(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 160), 60)
    components = [list(range(-20, 20)), shuffled_nodes, [300, 302, 301, 300]]
    edges = [
        edge
        for component in components
        for edge in zip(component, component[1:], strict=False)
    ]
    star_nodes = list(range(1000, 1600))
    edges += (
        [(star_nodes[-1], node) for node in star_nodes[:-1]]
        + edges[:5]
        + [(7000, 7000), (None, 7001)]
    )
    result_df = connected_components(table(spark, edges, "a long, b long"))
    assert collect_sorted_tuples(result_df) == sort_rows(
        {
            (node, min(component))
            for component in [*components, star_nodes]
            for node in component
        }
    )


def test_connected_components_handles_empty_input(spark):
    assert connected_components(table(spark, [], "a long, b long")).count() == 0
