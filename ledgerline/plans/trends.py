"""Time series of orders and revenue: months, calendar days, quarters and weekdays.

An order's line revenue (price + freight of its valid lines) is already its ``order_value``, so
all revenue-by-date measures aggregate ``fact_orders`` alone: no join of the line table is needed
to date a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import day_name, is_weekend, month_key, month_key_to_number, parse_mixed_ts
from ledgerline.operators.cleaning import latest_per_key
from ledgerline.plans.rfm import delivered_orders

APPROX_DISTINCT_RSD = 0.01


def monthly_trend(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders and their value per purchase month."""
    return (delivered_orders(fact_orders)
            .groupBy(month_key("order_purchase_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.sum("order_value").cast("decimal(18,2)").alias("revenue"))
            .orderBy("month"))


def daily_line_revenue(orders_with_lines: DataFrame) -> DataFrame:
    """Line revenue per purchase date (all statuses), with the number of lines behind it."""
    return (orders_with_lines.filter(F.col("order_purchase_date").isNotNull())
            .groupBy("order_purchase_date")
            .agg(F.sum("order_value").alias("revenue"), F.sum("n_lines").alias("lines")))


def revenue_mtd(orders_with_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every calendar day: its line revenue (0.00 when none) and the month-to-date running sum."""
    daily = daily_line_revenue(orders_with_lines).select(
        F.date_format("order_purchase_date", "yyyy-MM-dd").alias("date_key"), "revenue")
    days = dim_date.select("date_key").join(daily, "date_key", "left") \
        .withColumn("day_revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)"))
    month_to_date = Window.partitionBy(F.substring("date_key", 1, 7)).orderBy("date_key") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return days.select("date_key", "day_revenue",
                       F.sum("day_revenue").over(month_to_date).cast("decimal(18,2)").alias("revenue_mtd")) \
        .orderBy("date_key")


def revenue_month_over_month(orders_with_lines: DataFrame) -> DataFrame:
    """Line revenue per month with the previous calendar month's revenue (no bridging of gaps)
    and month-over-month growth."""
    monthly = (daily_line_revenue(orders_with_lines)
               .groupBy(month_key("order_purchase_date").alias("month"))
               .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
               .filter(F.col("lines") > 0)
               .withColumn("mnum", month_key_to_number("month")))
    # Range frame [-1, -1] on the month counter: the row of exactly one month before, else NULL.
    prior_window = Window.orderBy("mnum").rangeBetween(-1, -1)
    prior = F.sum("revenue").over(prior_window)
    growth = F.when(prior.isNotNull() & (prior != 0),
                    F.try_divide((F.col("revenue") - prior).cast("double"), prior.cast("double")))
    return monthly.select("month", F.col("revenue").cast("decimal(18,2)").alias("revenue"),
                          prior.cast("decimal(18,2)").alias("revenue_prior_month"),
                          growth.alias("mom_growth")).orderBy("month")


def order_status_by_month(fact_orders: DataFrame) -> DataFrame:
    """Order counts per purchase month and status."""
    return (fact_orders.filter(F.col("order_purchase_date").isNotNull())
            .groupBy(month_key("order_purchase_date").alias("month"), "order_status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
            .orderBy("month", "order_status"))


def approx_distinct_customers_by_month(fact_orders: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per purchase month: exact order count and a HyperLogLog++ estimate of distinct buyers."""
    return (fact_orders.filter(F.col("order_purchase_date").isNotNull())
            .groupBy(month_key("order_purchase_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_customers"))
            .orderBy("month"))


def measures_by_quarter(fact_orders: DataFrame) -> DataFrame:
    """Orders, line revenue and average order value per calendar year and quarter of purchase."""
    d = F.col("order_purchase_date")
    return (fact_orders.filter(d.isNotNull())
            .groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"),
                 F.sum("order_value").cast("decimal(18,2)").alias("total_revenue"))
            .withColumn("avg_order_value",
                        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")))
            .orderBy("year", "quarter"))


def orders_by_weekday(fact_orders: DataFrame) -> DataFrame:
    """Orders and line revenue per day of week of purchase, with the calendar's weekend flag."""
    d = F.col("order_purchase_date")
    return (fact_orders.filter(d.isNotNull())
            .groupBy(day_name(d).alias("day_name"), is_weekend(d).alias("is_weekend"), F.dayofweek(d).alias("_dow"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"),
                 F.sum("order_value").cast("decimal(18,2)").alias("total_revenue"))
            .orderBy("_dow").drop("_dow"))


def revenue_revisions(raw_orders: DataFrame, customer_map: DataFrame, line_totals: DataFrame) -> DataFrame:
    """How the extracts of each month restate delivered orders and revenue of purchase months.

    An order's last row of each extract month replaces what was known of it: it counts for its purchase
    month and takes back the month that the order counted for until then."""
    dated = (raw_orders.filter(F.col("extracted_at").isNotNull())
             .withColumn("as_of_month", month_key(F.to_date("extracted_at"))))
    known = (latest_per_key(dated, ["order_id", "as_of_month"], ["extracted_at"])
             .join(customer_map.select("customer_id", F.lit(True).alias("_known")), "customer_id", "left")
             .join(line_totals, "order_id", "left"))
    counts = (F.col("order_status") == "delivered") & F.col("_known")
    month = F.when(counts, month_key(F.to_date(parse_mixed_ts("order_purchase_timestamp"))))
    versions = known.select("order_id", "as_of_month", month.alias("month"), F.coalesce("_lines_value", F.lit(0)).alias("value")) \
        .withColumn("before", F.lag("month").over(Window.partitionBy("order_id").orderBy("as_of_month")))
    moved = versions.filter(~F.col("month").eqNullSafe(F.col("before")))
    effects = F.array(F.struct(F.col("month").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("month"), F.lit(-1).alias("sign")))
    changes = (moved.select("as_of_month", "value", F.inline(effects)).filter(F.col("month").isNotNull())
               .groupBy("as_of_month", "month")
               .agg(F.sum("sign").alias("orders_change"), F.sum(F.col("value") * F.col("sign")).alias("revenue_change"))
               .filter((F.col("orders_change") != 0) | (F.col("revenue_change") != 0)))
    so_far = Window.partitionBy("month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "as_of_month", "month", F.sum("orders_change").over(so_far).alias("orders"),
        F.sum("revenue_change").over(so_far).cast("decimal(18,2)").alias("revenue"), "orders_change",
        F.col("revenue_change").cast("decimal(18,2)").alias("revenue_change")).orderBy("as_of_month", "month")
