import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import (global_rank, ntile_of_position, quartile_of_position,
                                          with_global_position)


def _table(spark, n, seed=7, distinct=5):
    rnd = random.Random(seed)
    rows = [(f"id{i:05d}", rnd.randint(1, distinct)) for i in range(n)]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "id string, v int")


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 97])
def test_positions_match_single_partition_window(spark, n):
    df = _table(spark, n).repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = with_global_position(df, order, "pos", total_col="n", partitions=5)
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted((r.id, r.pos) for r in got.collect()) == sorted((r.id, r.pos) for r in expected.collect())
    assert {r.n for r in got.select("n").collect()} == {n}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 8, 9, 58, 59])
def test_ntile_closed_form_equals_sql_ntile(spark, n):
    df = _table(spark, n, distinct=1)
    order = [F.col("v").asc(), F.col("id").asc()]
    got = with_global_position(df, order, "pos", total_col="n", partitions=3) \
        .select("id", ntile_of_position(F.col("pos"), F.col("n")).alias("b"))
    expected = df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("b"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("n,sizes", [(1, [1, 0, 0, 0]), (2, [1, 0, 0, 1]), (4, [1, 1, 1, 1]), (5, [2, 1, 1, 1]),
                                     (6, [2, 1, 1, 2]), (7, [2, 2, 1, 2])])
def test_quartile_of_tied_positions(spark, n, sizes):
    df = _table(spark, n, distinct=1)
    got = with_global_position(df, [F.col("v"), F.col("id")], "pos", total_col="n") \
        .select(quartile_of_position(F.col("pos"), F.col("n")).alias("q"))
    counts = {r.q: r["count"] for r in got.groupBy("q").count().collect()}
    assert [counts.get(q, 0) for q in (1, 2, 3, 4)] == sizes


def test_ntile_sizes_for_ties(spark):
    for n, sizes in [(1, [1, 0, 0, 0]), (2, [1, 1, 0, 0]), (5, [2, 1, 1, 1]), (6, [2, 2, 1, 1]), (7, [2, 2, 2, 1])]:
        df = _table(spark, n, distinct=1)
        got = with_global_position(df, [F.col("v"), F.col("id")], "pos", total_col="n") \
            .select(ntile_of_position(F.col("pos"), F.col("n")).alias("b"))
        counts = {r.b: r["count"] for r in got.groupBy("b").count().collect()}
        assert [counts.get(b, 0) for b in (1, 2, 3, 4)] == sizes


def test_global_rank_shares_ties(spark):
    df = _table(spark, 60, distinct=4)
    got = global_rank(df, "v", "id", "rk")
    expected = df.withColumn("rk", F.rank().over(Window.orderBy(F.desc("v"))))
    assert sorted((r.id, r.rk) for r in got.collect()) == sorted((r.id, r.rk) for r in expected.collect())


def test_no_single_partition_exchange_over_entity_rows(spark):
    df = _table(spark, 50)
    got = with_global_position(df, [F.col("v"), F.col("id")], "pos", total_col="n")
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Rows are numbered inside their range partitions; the only single-partition exchange feeds
    # the window over the per-partition counts (one row per partition).
    single = [ln for ln in plan.splitlines() if "Exchange SinglePartition" in ln]
    assert len(single) <= 1
    below = plan.split("Exchange SinglePartition")[-1] if single else ""
    assert "partial_count" in below and "Window" not in below
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
