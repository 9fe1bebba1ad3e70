"""Predictions against direct solutions in numpy, and return times and review words worked out by hand or by brute force."""

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from ledgerline import jobs
from ledgerline.operators.logistic import with_probability
from ledgerline.plans.cohorts import repurchase_by_first_category
from ledgerline.plans.predictions import category_revenue_forecast, complete_months, repeat_purchase_probability, seasonal_forecast
from ledgerline.plans.reviews import review_complaint_words
from ledgerline.plans.star import Star
from tests.compare import same_rows

ORDERS = ("order_id string, customer_unique_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_purchase_date date, "
          "order_value decimal(18,2), delivery_delay_days double")


def orders(spark, rows):
    """Rows of order id, person, status, day from 2022-01-01, and value."""
    first = dt.datetime(2022, 1, 1, 12)
    return spark.createDataFrame([(o, p, s, first + dt.timedelta(days=d), (first + dt.timedelta(days=d)).date(), Decimal(v), None)
                                  for o, p, s, d, v in rows], ORDERS)


def newton(x, y, penalty=0.001):
    """The weights, intercept first, at the minimum of mean log loss plus penalty times squared weights."""
    scale = np.maximum(np.abs(x).max(0), 1e-9)
    x, w = np.column_stack([np.ones(len(x)), x / scale]), np.zeros(x.shape[1] + 1)
    ridge = 2 * penalty * np.concatenate([[0], scale**-2.0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge), x.T @ (p - y) / len(y) + ridge * w)
        w = w - step
        if np.abs(step).max() < 1e-13:
            break
    return w / np.concatenate([[1], scale])


def test_probabilities_equal_the_exact_minimum(spark):
    rng = np.random.default_rng(2)
    kinds = rng.choice(["a", "b", "rare", "c"], 400, p=[0.5, 0.3, 0.01, 0.19])
    x = np.column_stack([rng.normal(size=400), rng.gamma(1, 300, 400)])
    y = (rng.random(400) < 1 / (1 + np.exp(1 - x[:, 0] - 0.002 * x[:, 1] - (kinds == "b")))).astype(int)
    names = sorted(set(kinds))
    w = newton(np.column_stack([x, *(kinds == name for name in names)]).astype(float), y)
    training = spark.createDataFrame([(float(a), float(b), str(k), int(v)) for (a, b), k, v in zip(x, kinds, y)] + [(None, 1.0, "a", 1), (1.0, 1.0, "a", None)],
                                     "one double, two double, kind string, label int")
    asked = spark.createDataFrame([(1, 0.5, 100.0, "b"), (2, -1.0, 2000.0, "never seen"), (3, None, 1.0, "a"), (4, 1.0, 1.0, None)],
                                  "id int, one double, two double, kind string")
    got = {r.id: r.probability for r in with_probability(asked, training, "label", ["one", "two"], ["kind"]).collect()}
    assert got[1] == pytest.approx(1 / (1 + math.exp(-(w[0] + 0.5 * w[1] + 100 * w[2] + w[3 + names.index("b")]))), abs=1e-9)
    assert got[2] == pytest.approx(1 / (1 + math.exp(-(w[0] - w[1] + 2000 * w[2]))), abs=1e-9)
    assert got[3] is None and got[4] is None and len(got) == 4
    for rows in (training.where("label = 1"), training.where("false")):
        assert {r.probability for r in with_probability(asked, rows, "label", ["one", "two"], ["kind"]).collect()} == {None}


def test_repeat_purchases_equal_the_exact_minimum(spark, sf_small):
    fact = Star.from_raw(spark, sf_small).fact_orders
    got = {r.customer_unique_id: r.repeat_probability for r in repeat_purchase_probability(fact).collect()}
    people = defaultdict(list)
    for r in fact.where("order_status = 'delivered' AND order_purchase_date IS NOT NULL").collect():
        people[r.customer_unique_id].append((r.order_purchase_date, float(r.order_value)))
    latest = max(day for visits in people.values() for day, _ in visits)

    def features(then):
        known = {p: [v for v in visits if v[0] <= then] for p, visits in people.items()}
        return {p: (math.log1p((then - max(d for d, _ in v)).days), len(v), sum(x for _, x in v)) for p, v in known.items() if v}

    then = latest - dt.timedelta(days=180)
    before, now = features(then), features(latest)
    w = newton(np.array([*before.values()]), np.array([any(d > then for d, _ in people[p]) for p in before], float))
    assert got.keys() == now.keys()
    assert all(got[p] == pytest.approx(1 / (1 + math.exp(-(w[0] + np.dot(w[1:], x)))), abs=1e-9) for p, x in now.items())


def test_forecast_follows_trend_and_season():
    revenue = np.array([100.0 + 10 * t for t in range(30)])
    assert seasonal_forecast(revenue, 24264, 3) == pytest.approx([400, 410, 420], abs=1e-9)
    peak = revenue + np.where((24264 + np.arange(30)) % 12 == 6, 50, 0)
    ahead = seasonal_forecast(peak, 24264, 3)
    assert ahead[0] > 420 and ahead[2] < 425
    assert (seasonal_forecast(np.array([9.0, 1.0]), 0, 2) == 0).all()


def test_only_whole_months_count():
    day = dt.date
    assert [*complete_months(day(2022, 1, 1), day(2022, 3, 31))] == [24264, 24265, 24266]
    assert [*complete_months(day(2022, 1, 2), day(2022, 3, 30))] == [24265]
    assert not complete_months(day(2022, 1, 2), day(2022, 1, 30)) and not complete_months(day(2022, 1, 5), day(2022, 2, 5))


def test_categories_without_recent_revenue_keep_rows(spark):
    fact = orders(spark, [("a", "p", "delivered", 0, 1), ("b", "p", "delivered", 179, 1)])
    by_month = spark.createDataFrame([("toys", "2022-01", 10.0), ("toys", "2022-03", 30.0), ("lamps", "2022-06", 5.0)],
                                     "product_category_name string, month string, total_revenue double")
    rows = category_revenue_forecast(by_month, fact).collect()
    assert [(r.product_category_name, r.month) for r in rows] == [(c, m) for c in ("lamps", "toys") for m in ("2022-06", "2022-07", "2022-08")]
    assert all(r.typical_error is not None for r in rows)
    assert rows[3].forecast == pytest.approx(seasonal_forecast(np.array([10.0, 0, 30, 0, 0]), 24264, 3)[0])
    assert category_revenue_forecast(by_month, fact.where("order_id = 'a'")).count() == category_revenue_forecast(by_month, fact.where("false")).count() == 0


def test_returns_count_recent_buyers_for_as_long_as_they_were_watched(spark):
    fact = orders(spark, [
        ("a1", "a", "delivered", 0, 1), ("a2", "a", "delivered", 0, 1), ("a3", "a", "delivered", 10, 1),  # back after 10 days
        ("b1", "b", "delivered", 5, 1), ("b2", "b", "shipped", 9, 1),                                     # watched for 95 days
        ("c1", "c", "delivered", 60, 1), ("c2", "c", "delivered", 100, 1),                                # back after 40 days
        ("d1", "d", "delivered", 95, 1),                                                                  # watched for 5 days
        ("e1", "e", "delivered", 0, 1), ("e2", "e", "delivered", 3, 1)])                                  # no category
    dominant = spark.createDataFrame([(o, "toys") for o in ("a1", "a3", "b1", "c1", "d1", "e2")], "order_id string, product_category_name string")
    got = [tuple(r) for r in repurchase_by_first_category(fact, dominant).collect()]
    assert got == [("none", 3, 1, 1, 1.0), ("toys", 10, 3, 1, pytest.approx(1 / 3)), ("toys", 40, 2, 1, pytest.approx(2 / 3))]


def test_review_words(spark):
    # Made-up comments: accents matter, case and punctuation do not; title and message don't join.
    texts = [("o1", 1, "Bad", "BAD, bad! café 2x"), ("o2", 2, None, "café late"), ("o3", 5, "go", "od"), ("o4", 4, None, " .. "), ("o5", 0, "bad", None),
             ("o1", 5, None, "late")]
    reviews = spark.createDataFrame(texts, "order_id string, review_score int, review_comment_title string, review_comment_message string")
    fact = spark.createDataFrame([("o1", 2.0), ("o2", None), ("o3", -1.0)], "order_id string, delivery_delay_days double")
    got = {r.word: r for r in review_complaint_words(reviews, fact).collect()}
    want = defaultdict(list)
    counted = [r for r in texts if 1 <= r[1] <= 5 and re.search(r"\w", f"{r[2] or ''} {r[3] or ''}")]
    for order, score, title, message in counted:
        for word in {w.lower() for text in (title, message) if text for w in re.findall(r"[^\W_](?:[^\W_]|́)*", text)}:
            want[word].append((order, score))
    low = sum(r[1] <= 2 for r in counted)
    delays = {"o1": 2.0, "o3": -1.0}
    assert got.keys() == want.keys() and "good" not in got and "café" in got and "café" in got
    for word, rows in want.items():
        a, b = sum(s <= 2 for _, s in rows), sum(s > 2 for _, s in rows)
        known = [delays[o] for o, _ in rows if o in delays]
        odds = ((a + 0.5) / (low - a + 0.5)) / ((b + 0.5) / (len(counted) - low - b + 0.5))
        assert tuple(got[word])[1:3] == (a, b) and got[word].odds_ratio == pytest.approx(odds)
        assert got[word].late_pct == (100 * sum(d > 0 for d in known) / len(known) if known else None)


def test_risk_of_orders_under_way(spark, sf_odd):
    star = Star.from_raw(spark, sf_odd)
    got = jobs.late_delivery_risk(spark, sf_odd).collect()
    assert len(got) == star.fact_orders.where("order_status NOT IN ('delivered', 'canceled', 'unavailable')").count()
    assert all(r.late_probability is None or 0 < r.late_probability < 1 for r in got)


def test_features_of_orders_are_built_once(spark, sf_odd):
    assert not jobs.late_delivery_risk(spark, sf_odd).inputFiles()  # scores come from the stored features, not from the extract again


def test_lines_of_dropped_orders_change_no_category(spark, sf_odd):
    a = jobs.analytics(spark, sf_odd)
    kept = a.star.fact_orders.select("order_id").join(a._category_of_order, "order_id")
    assert same_rows(kept, a.dominant_category_per_order)
