"""Joins on hot keys either way, medians by ranges, and statistics per group."""

import random
import statistics
from decimal import Decimal

import pytest

from ledgerline.operators.cleaning import exact_median_decimal
from ledgerline.operators.joins import attach_dimension
from ledgerline.operators.ranking import value_distribution
from ledgerline.operators.stats import anova_from_moments, fixed_effects_regress, group_moments, linregress, merged_moments, pair_moments, welch_test


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_dimension_attaches_alike_below_and_above_the_limit(spark, how):
    facts = spark.createDataFrame([(k, "hot" if k % 3 else f"s{k}") for k in range(90)] + [(90, None), (1, "hot")], "id long, seller string")
    sellers = spark.createDataFrame([("hot", "SP"), ("s0", "RJ"), ("s3", None), ("unused", "MG")], "seller string, state string")
    plain = sorted(map(tuple, facts.join(sellers, "seller", how).select("id", "seller", "state").collect()), key=str)
    for limit in (4, 3):
        joined = attach_dimension(facts, sellers, "seller", how, limit)
        assert sorted(map(tuple, joined.select("id", "seller", "state").collect()), key=str) == plain
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert limit == 3 or "BroadcastHashJoin" in plan


@pytest.mark.parametrize("cents", [[], [5], [1, 2], [7, 7, 7, 9], [0, 10**9], [-5, 3, 10**7], [65535, 65536], "many"])
def test_median_equals_that_of_all_values(spark, cents):
    if cents == "many":
        cents = [int(random.Random(3).lognormvariate(11, 2)) + k % 7 for k in range(999)] + [10**12] * 200
    values = [Decimal(c) / 100 for c in cents]
    got = exact_median_decimal(spark.createDataFrame([(v,) for v in values] + [(None,)], "x decimal(18,2)"), "x").first().median
    assert got == (statistics.median(values).quantize(Decimal("0.01"), "ROUND_HALF_UP") if values else None)


def test_distinct_values_know_what_lies_before(spark):
    rng = random.Random(8)
    values = sorted(Decimal(rng.choice([1, 5, rng.randint(1, 999)])) for _ in range(300))
    got = {r.x: tuple(r)[1:] for r in value_distribution(spark.createDataFrame([(v,) for v in values] + [(None,)], "x decimal(18,2)"), "x").collect()}
    assert got == {v: (values.count(v), values.index(v), sum(values[: values.index(v)])) for v in values}


def test_statistics_by_group_equal_those_of_each_group(spark):
    rng = random.Random(6)
    rows = [(c, rng.choice("ABC"), rng.gauss(0, 2), rng.gauss(k, 1), rng.random() < 0.4) for k, c in enumerate("xyz") for _ in range(40)]
    df = spark.createDataFrame(rows, "kind string, state string, x double, y double, late boolean").cache()

    def welch(frame, by):
        scores = pair_moments(frame, "x", "y", [*by, "late"]).withColumnsRenamed({"mean_y": "mean", "syy": "ss"})
        return welch_test(scores, "late", by)

    tests = [lambda f, by: linregress(f, "x", "y", by), lambda f, by: fixed_effects_regress(f, "x", "y", "state", by),
             lambda f, by: anova_from_moments(group_moments(f, "y", "state", by), by), welch]
    for test in tests:
        every = {r.kind: tuple(r)[1:] for r in test(df, ["kind"]).collect()}
        assert every.keys() == {"x", "y", "z"}
        for kind, got in every.items():
            assert [pytest.approx(v) for v in tuple(test(df.where(f"kind = '{kind}'"), []).first())] == list(got)
    whole, merged = pair_moments(df, "x", "y").first(), merged_moments(pair_moments(df, "x", "y", ["kind", "state"])).first()
    assert list(merged) == [pytest.approx(v) for v in whole]
