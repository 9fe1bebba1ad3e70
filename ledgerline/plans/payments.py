"""Payments: primary payment per order, payment-type summary, ANOVA and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import exact_mean
from ledgerline.operators.ranking import rank_by_value
from ledgerline.operators.scalars import with_scalars
from ledgerline.operators.stats import anova_from_moments, group_moments


def primary_payment_per_order(fact_payments: DataFrame) -> DataFrame:
    """Per order: the payment with the largest value, ties to the smallest sequence number."""
    best = F.max_by(F.struct("payment_sequential", "payment_type", "payment_value"),
                    F.struct(F.col("payment_value"), -F.col("payment_sequential")))
    return fact_payments.groupBy("order_id").agg(best.alias("_p")).select(
        "order_id", F.col("_p.payment_sequential").alias("payment_sequential"),
        F.col("_p.payment_type").alias("payment_type"), F.col("_p.payment_value").alias("payment_value"))


def anova_order_value_by_payment_type(fact_orders: DataFrame, primary: DataFrame) -> DataFrame:
    """ANOVA of order value across primary payment types; one row per type with the test repeated."""
    rows = fact_orders.select("order_id", "order_value").join(primary.select("order_id", "payment_type"), "order_id")
    moments = group_moments(rows, "order_value", "payment_type")
    test = anova_from_moments(moments)
    return with_scalars(moments, test).select(
        "payment_type", F.col("n").cast("bigint").alias("orders"), F.round("mean", 2).alias("mean_order_value"),
        "f_statistic", "p_value", "n_groups").orderBy("payment_type")


def payment_summary(fact_payments: DataFrame) -> DataFrame:
    """Per payment type: distinct orders, mean value and instalments, rank by (rounded) mean value."""
    per = fact_payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        exact_mean("payment_value").cast("double").alias("avg_payment_value"),
        F.round(F.avg("payment_installments"), 2).cast("double").alias("avg_installments"))
    return rank_by_value(per, "avg_payment_value", "value_rank").orderBy("value_rank", "payment_type")


def payment_reconciliation(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Orders whose paid total (0.00 without payments) differs from their order value."""
    paid = fact_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    joined = fact_orders.select("order_id", "order_value").join(paid, "order_id", "left") \
        .withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(18,2)"))
    return (joined.withColumn("difference", (F.col("paid") - F.col("order_value")).cast("decimal(18,2)"))
            .filter(F.col("difference") != 0)
            .select("order_id", "order_value", "paid", "difference"))
