"""Monthly cohort retention.

A person's cohort is the month of their first delivered purchase. Orders are reduced to the set of
months in which a person bought -- map-side, so a person with thousands of orders contributes at
most one value per month -- and the first of them is the cohort. No window is partitioned by
person, so a heavy buyer never becomes one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_key, month_number
from ledgerline.plans.rfm import delivered_orders

MATRIX_MONTHS = 12
CURVE_MAX_INDEX = 8
CURVE_MIN_COHORTS = 5


def customer_first_month(fact_orders: DataFrame) -> DataFrame:
    """Per buying person: cohort month, first delivered purchase date and delivered order count."""
    per = delivered_orders(fact_orders).groupBy("customer_unique_id").agg(
        F.min("order_purchase_date").alias("first_purchase_date"),
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"))
    return per.select("customer_unique_id", month_key("first_purchase_date").alias("cohort_month"),
                      "first_purchase_date", "delivered_orders")


def cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Per (cohort month, months since): distinct active persons and percent of the cohort."""
    active = (delivered_orders(fact_orders).where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id")
              .agg(F.collect_set(month_number("order_purchase_date")).alias("_months")))
    counts = (active.select(F.array_min("_months").alias("c"), F.explode("_months").alias("m"))
              .groupBy("c", (F.col("m") - F.col("c")).alias("month_index"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # The cohort size is the index-0 count of the same cohort: a window over the small aggregate.
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(Window.partitionBy("c"))
    cohort_month = F.format_string("%04d-%02d", F.floor(F.col("c") / 12), F.col("c") % 12 + 1)
    return (counts.withColumn("cohort_customers", size)
            .select(cohort_month.alias("cohort_month"), F.col("month_index").cast("int").alias("month_index"),
                    F.col("active_customers").cast("bigint").alias("active_customers"),
                    F.col("cohort_customers").cast("bigint").alias("cohort_customers"),
                    F.round(F.try_divide(F.col("active_customers") * 100.0, F.col("cohort_customers").cast("double")), 2)
                    .alias("retention_pct")))


def cohort_matrix(retention: DataFrame, months: int = MATRIX_MONTHS) -> DataFrame:
    """Wide form: one row per cohort, retention at month index 0..``months`` as ``m0``..``mN``."""
    cells = [F.max(F.when(F.col("month_index") == i, F.col("retention_pct"))).alias(f"m{i}") for i in range(months + 1)]
    return retention.groupBy("cohort_month").agg(F.max("cohort_customers").alias("cohort_customers"), *cells) \
        .orderBy("cohort_month")


def cohort_curve(retention: DataFrame, max_index: int = CURVE_MAX_INDEX, min_cohorts: int = CURVE_MIN_COHORTS) -> DataFrame:
    """Unweighted mean retention by month index, for indexes seen in enough cohorts."""
    return (retention.filter(F.col("month_index") <= max_index)
            .groupBy("month_index")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_cohorts"),
                 F.round(F.avg("retention_pct"), 2).alias("avg_retention_pct"))
            .filter(F.col("n_cohorts") >= min_cohorts)
            .orderBy("month_index"))


def month1_retention_headline(retention: DataFrame) -> DataFrame:
    """Mean month-1 retention over cohorts (of the already rounded percentages)."""
    idx1 = F.col("month_index") == 1
    return retention.agg(
        F.count_distinct("cohort_month").cast("bigint").alias("n_cohorts"),
        F.round(F.avg(F.when(idx1, F.col("retention_pct"))), 2).alias("avg_month1_retention_pct"),
        F.count_if(idx1).cast("bigint").alias("avg_month1_retention_n_cohorts"))


def repurchase_by_first_category(fact_orders: DataFrame, dominant: DataFrame) -> DataFrame:
    """Per category of a person's first order and days since: who could still return, who did, and the share that has returned.

    Recent buyers count for as long as they have been watched (Kaplan-Meier). A return is the next purchase on a later day."""
    delivered = delivered_orders(fact_orders)
    end = delivered.agg(F.max("order_purchase_date")).scalar()
    days = delivered.groupBy("customer_unique_id", F.col("order_purchase_date").alias("day")).agg(
        F.min(F.struct("order_purchase_timestamp", "order_id"))["order_id"].alias("order_id"))
    visits = F.sort_array(F.collect_list(F.struct("day", "order_id")))  # one for each day at most
    persons = days.groupBy("customer_unique_id").agg(visits.alias("_visits")).select(
        F.col("_visits")[0]["order_id"].alias("order_id"), F.col("_visits")[0]["day"].alias("_first"), F.get("_visits", F.lit(1))["day"].alias("_next"))
    lasting = (persons.join(dominant.select("order_id", "product_category_name"), "order_id", "left")
               .groupBy(F.coalesce("product_category_name", F.lit("none")).alias("first_category"),
                        F.datediff(F.coalesce("_next", end), "_first").alias("days"))
               .agg(F.count(F.lit(1)).alias("_persons"), F.count("_next").alias("returned")))
    later = Window.partitionBy("first_category").orderBy(F.desc("days"))  # over one row for each day
    so_far = Window.partitionBy("first_category").orderBy("days")
    stays = F.lit(1.0) - F.col("returned") / F.col("at_risk")
    return (lasting.withColumn("at_risk", F.sum("_persons").over(later)).filter("returned > 0")
            .withColumn("returned_share", F.lit(1.0) - F.product(stays).over(so_far))
            .select("first_category", "days", "at_risk", "returned", "returned_share").orderBy("first_category", "days"))
