"""Join helpers match plain joins, broadcast only tables measured as small, and mitigate key skew."""

import re
from collections import Counter
from dataclasses import replace

import pytest

from graphdigest.queries import find_queries
from graphdigest.runtime.joins import (
    ROWS_PER_TASK,
    SLICE_ROWS_SETTING,
    many_to_many_join,
    lookup_join,
    semi_join,
    plan_join,
)
from graphdigest.runtime.staging import get_broadcast_threshold, stage
from tests.support import collect_multiset, frame

LEFT = [("hot", n) for n in range(40)] + [
    ("cold", 1),
    ("cold", 1),
    ("alone", 2),
    (None, 3),
]
RIGHT = [("hot", n) for n in range(30)] + [("cold", 9), ("other", 8), (None, 7)]


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_many_to_many_join_matches_plain_join(request, session):
    spark = request.getfixturevalue(session)
    left = frame(spark, LEFT, "key string, a int")
    right = frame(spark, RIGHT, "key string, b int")
    expected = Counter(
        (left_key, a, b)
        for left_key, a in LEFT
        for right_key, b in RIGHT
        if left_key and left_key == right_key
    )
    assert (
        collect_multiset(
            many_to_many_join(left, stage(right), "key").select("key", "a", "b")
        )
        == expected
    )


def test_semi_join_does_not_duplicate_left_rows(strained):
    left = frame(strained, LEFT, "key string, a int")
    right = frame(strained, RIGHT, "key string, b int")
    assert collect_multiset(semi_join(left, right, "key")) == Counter(
        row for row in LEFT if row[0] in ("hot", "cold")
    )


def test_skewed_key_output_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "100")
    df = session.range(300).selectExpr("IF(id < 200, 0, id) AS key", "id")
    joined = many_to_many_join(df, df.toDF("key", "other"), "key")
    rows_per_task = collect_multiset(joined.selectExpr("spark_partition_id()"))
    assert rows_per_task.total() == 200 * 200 + 100
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_uniform_keys_are_not_salted(spark):
    df = spark.range(100)
    assert plan_join(df, df, "id").hot is None


def test_task_count_scales_with_output_size_not_input_size(spark):
    df = spark.range(100_000).selectExpr("id % 10 AS key")
    assert plan_join(df, df, "key").tasks == 10 * 10_000**2 // ROWS_PER_TASK


def test_broadcast_uses_measured_size_not_spark_estimate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert get_broadcast_threshold(session) == 1024
    table = stage(
        session.range(1).selectExpr(
            "explode(sequence(1L, 1000L)) AS id", "repeat('x', 100) AS text"
        )
    )
    assert table.rows == 1000 and table.size > 100_000
    assert "Broadcast" not in get_query_plan(
        lookup_join(session.range(10_000), table, "id"), capsys
    )
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(session.range(10_000), replace(table, size=1000), "id"), capsys
    )


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 60_000, numPartitions=6).selectExpr(
        "IF(id % 4 > 0, 0, id) AS key", "id"
    )
    joined = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("id", "count")
    )
    joined.collect()
    assert "skew=true" in get_query_plan(joined, capsys)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_salts_skewed_key_when_aqe_is_disabled(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(SLICE_ROWS_SETTING, "10")
    skewed_df = session.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -1 END AS key", "id"
    )
    lookup_df = session.range(5).toDF("key")
    joined = lookup_join(skewed_df, lookup_df, "key", how)
    assert collect_multiset(joined) == collect_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(collect_multiset(joined.selectExpr("spark_partition_id()")).values()) < 300
    )


def test_query_plans_have_no_cross_joins_or_python_udfs(on_odd):
    on_odd.start(*find_queries())
    forbidden_operators = re.compile(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    )
    assert [
        name for name in find_queries() if forbidden_operators.search(on_odd.plan(name))
    ] == []
