"""What is likely to happen next: repeat purchases, late deliveries, and revenue of the coming months."""

from __future__ import annotations

import calendar
import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_key_to_number
from ledgerline.operators.logistic import with_probability
from ledgerline.operators.ranking import reliable_checkpoint
from ledgerline.plans.rfm import delivered_orders

REPEAT_DAYS = 180
FORECAST_MONTHS = 3
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def repeat_purchase_probability(fact_orders: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Per customer with a delivered order, the chance of another one within ``days``.

    Learned from how the customers of ``days`` before the latest purchase behaved since, by the time since their last
    order, their orders and their spend up to then."""
    delivered = delivered_orders(fact_orders).select("customer_unique_id", "order_purchase_date", "order_value")
    latest = delivered.agg(F.max("order_purchase_date")).scalar()

    def customers(then: Column) -> DataFrame:
        until = F.col("order_purchase_date") <= then
        return (delivered.withColumn("_then", then).groupBy("customer_unique_id", "_then").agg(
            F.max(F.when(until, F.col("order_purchase_date"))).alias("_last"), F.count_if(until).cast("double").alias("orders"),
            F.sum(F.when(until, F.col("order_value"))).cast("double").alias("spend"), F.count_if(~until).alias("_later"))
            .where("_last IS NOT NULL")
            .select("customer_unique_id", F.log1p(F.datediff("_then", "_last").cast("double")).alias("idle"), "orders", "spend",
                    (F.col("_later") > 0).cast("int").alias("again")))

    scored = with_probability(customers(latest).drop("again"), customers(F.date_sub(latest, days)), "again", ["idle", "orders", "spend"],
                              name="repeat_probability")
    return scored.select("customer_unique_id", "repeat_probability")


def late_delivery_risk(fact_orders: DataFrame, dim_customer: DataFrame, dominant: DataFrame) -> DataFrame:
    """Per order under way, the chance that it arrives after the promised date.

    Learned from delivered orders by the days promised, the order's value, the buyer's state and the dominant category. The
    features are stored once, for learning and for the orders under way. ``dominant`` may hold further orders."""
    orders = fact_orders.where("order_status NOT IN ('canceled', 'unavailable')").select(
        "order_id", "customer_unique_id", "order_status", F.datediff(F.to_date("order_estimated_delivery_date"), "order_purchase_date").cast("double").alias("promised"),
        F.log1p(F.col("order_value").cast("double")).alias("value"), (F.col("delivery_delay_days") > 0).cast("int").alias("late"))
    described = (orders.join(dominant.select("order_id", "product_category_name"), "order_id", "left")
                 .join(dim_customer.select("customer_unique_id", "customer_state"), "customer_unique_id", "left")
                 .withColumn("category", F.coalesce("product_category_name", F.lit("none"))).drop("product_category_name", "customer_unique_id"))
    described = reliable_checkpoint(described)
    scored = with_probability(described.where(~F.col("order_status").isin(*CLOSED_STATUSES)).drop("late"), described.where("order_status = 'delivered'"),
                              "late", ["promised", "value"], ["customer_state", "category"], name="late_probability")
    return scored.select("order_id", "late_probability")


def complete_months(first: dt.date, last: dt.date) -> range:
    """The months, counted from year 0, of which every day lies from ``first`` to ``last``."""
    start = first.year * 12 + first.month - 1 + (first.day > 1)
    whole = last.day == calendar.monthrange(last.year, last.month)[1]
    return range(start, last.year * 12 + last.month - 1 + whole)


def seasonal_forecast(revenue: np.ndarray, first_month: int, ahead: int) -> np.ndarray:
    """Continue monthly figures by a straight line and an offset for each calendar month, as small as the squared errors
    warrant. ``first_month`` is that of the first figure, counted from year 0. No forecast is below 0."""
    t = np.arange(len(revenue) + ahead)
    design = np.zeros((len(t), 14))
    design[:, 0], design[:, 1] = 1, t
    design[t, 2 + (first_month + t) % 12] = 1
    offsets = np.eye(14)[2:]
    weights = np.linalg.lstsq(np.vstack([design[: len(revenue)], offsets]), np.concatenate([revenue, np.zeros(12)]), rcond=None)[0]
    return np.maximum(design[len(revenue) :] @ weights, 0.0)


def category_revenue_forecast(by_month: DataFrame, fact_orders: DataFrame, ahead: int = FORECAST_MONTHS) -> DataFrame:
    """Per category, the revenue to expect in each of the ``ahead`` months after the last complete one, and the mean error
    that the same method made on the last ``ahead`` complete months.

    ``by_month`` has total_revenue per product_category_name and month. A group holds one row per month."""
    days = fact_orders.agg(F.min("order_purchase_date").alias("first"), F.max("order_purchase_date").alias("last")).first()
    months = complete_months(days.first, days.last) if days.first else range(0)
    schema = "product_category_name string, month string, forecast double, typical_error double"

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        revenue = np.zeros(len(months))
        known = rows[rows["number"].between(months[0], months[-1])]
        revenue[known["number"] - months[0]] = known["revenue"]
        error = None
        if len(months) >= ahead + 2:
            error = float(np.abs(revenue[-ahead:] - seasonal_forecast(revenue[:-ahead], months[0], ahead)).mean())
        names = [f"{k // 12:04d}-{k % 12 + 1:02d}" for k in range(months[-1] + 1, months[-1] + 1 + ahead)]
        return pd.DataFrame({"product_category_name": rows["product_category_name"].iloc[0], "month": names,
                             "forecast": seasonal_forecast(revenue, months[0], ahead), "typical_error": pd.Series([error] * ahead, dtype="float64")})

    if len(months) < 2:
        return fact_orders.sparkSession.createDataFrame([], schema)
    numbered = by_month.select("product_category_name", month_key_to_number("month").alias("number"), F.col("total_revenue").cast("double").alias("revenue"))
    return numbered.groupBy("product_category_name").applyInPandas(forecast, schema).orderBy("product_category_name", "month")
