"""Product categories and sellers: revenue, margin, ranks and price variance.

Lines are pre-aggregated to product (or seller) grain before they meet a dimension, so the join
runs on one row per product or seller rather than one per line -- a seller holding a tenth of all
lines is then a single row, not a tenth of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_key
from ledgerline.operators.joins import attach_dimension
from ledgerline.operators.ranking import global_rank, rank_by_value
from ledgerline.operators.scalars import with_scalars
from ledgerline.operators.stats import anova_from_moments, group_moments

TOP_CATEGORIES = 10


def category_lines(fact_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category: lines, revenue (price only) and margin, from product-level partial sums."""
    per_product = fact_order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price_sum"), F.sum("item_margin").alias("margin_sum"))
    return (per_product.join(dim_product.select("product_id", "product_category_name"), "product_id")
            .groupBy("product_category_name")
            .agg(F.sum("lines").alias("lines"), F.sum("price_sum").alias("revenue"),
                 F.sum("margin_sum").alias("margin")))


def category_summary(fact_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category: lines sold, revenue, margin, margin % and ranks (categories are a small domain,
    so the rank window over them is cheap)."""
    per = category_lines(fact_order_items, dim_product).select(
        "product_category_name", F.col("lines").cast("bigint").alias("items_sold"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        F.col("margin").cast("decimal(18,2)").alias("total_margin"),
        F.when(F.col("revenue") != 0,
               F.round(F.col("margin").cast("double") * 100.0 / F.col("revenue").cast("double"), 2)).alias("margin_pct"))
    ranked = rank_by_value(per, "revenue", "revenue_rank")
    return rank_by_value(ranked, "margin_pct", "margin_pct_rank").orderBy(F.desc("revenue"), "product_category_name")


def category_headline(summary: DataFrame) -> DataFrame:
    """Top revenue category, best and worst margin categories and the overall margin %."""
    name = F.col("product_category_name")
    has_pct = F.col("margin_pct").isNotNull()
    top = F.min_by(F.struct(name, F.col("revenue")), F.struct(-F.col("revenue"), name))
    best = F.min_by(F.when(has_pct, F.struct(name, F.col("margin_pct"))),
                    F.when(has_pct, F.struct(-F.col("margin_pct"), name)))
    worst = F.min_by(F.when(has_pct, F.struct(name, F.col("margin_pct"))),
                     F.when(has_pct, F.struct(F.col("margin_pct"), name)))
    agg = summary.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_categories"), top.alias("_top"), best.alias("_best"),
        worst.alias("_worst"), F.sum("total_margin").alias("_m"), F.sum("revenue").alias("_r"))
    return agg.select(
        "n_categories", F.col("_top.product_category_name").alias("top_revenue_category"),
        F.col("_top.revenue").cast("decimal(18,2)").alias("top_revenue_amount"),
        F.col("_best.product_category_name").alias("best_margin_category"),
        F.col("_best.margin_pct").alias("best_margin_pct"),
        F.col("_worst.product_category_name").alias("worst_margin_category"),
        F.col("_worst.margin_pct").alias("worst_margin_pct"),
        F.when(F.col("_r") != 0, F.round(F.col("_m").cast("double") * 100.0 / F.col("_r").cast("double"), 2))
        .alias("overall_margin_pct"))


def top_categories(summary: DataFrame, top: int = TOP_CATEGORIES) -> DataFrame:
    """The ``top`` categories by revenue (ties by name) with their position."""
    order = Window.orderBy(F.desc("revenue"), F.asc("product_category_name"))
    return (summary.withColumn("position", F.row_number().over(order).cast("int"))
            .filter(F.col("position") <= top)
            .select("position", "product_category_name", "revenue", "total_margin", "margin_pct")
            .orderBy("position"))


def anova_price_by_category(fact_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One-way ANOVA of line price across categories, with the dearest and cheapest category."""
    lines = attach_dimension(fact_order_items.select("order_id", "order_item_id", "product_id", "price"),
                             dim_product.select("product_id", "product_category_name"), "product_id")
    moments = group_moments(lines, "price", "product_category_name")
    test = anova_from_moments(moments)
    name = F.col("product_category_name")
    extremes = moments.agg(
        F.min_by(F.struct(name, F.col("mean")), F.struct(-F.col("mean"), name)).alias("_hi"),
        F.min_by(F.struct(name, F.col("mean")), F.struct(F.col("mean"), name)).alias("_lo"))
    return with_scalars(test, extremes).select(
        "f_statistic", "p_value", "n_groups",
        F.col("_hi.product_category_name").alias("highest_avg_price_category"),
        F.round("_hi.mean", 2).alias("highest_avg_price"),
        F.col("_lo.product_category_name").alias("lowest_avg_price_category"),
        F.round("_lo.mean", 2).alias("lowest_avg_price"))


def measures_by_category(fact_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category: distinct orders, line revenue (price + freight), margin and margin fraction."""
    per_pair = fact_order_items.groupBy("product_id", "order_id").agg(
        F.sum("price").alias("p"), F.sum("freight_value").alias("f"), F.sum("item_margin").alias("m"))
    cat = per_pair.join(dim_product.select("product_id", "product_category_name"), "product_id")
    per_order = cat.groupBy("product_category_name", "order_id").agg(
        F.sum("p").alias("p"), F.sum("f").alias("f"), F.sum("m").alias("m"))
    per = per_order.groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("p").alias("p"), F.sum("f").alias("f"),
        F.sum("m").alias("m"))
    return per.select(
        "product_category_name", "orders", (F.col("p") + F.col("f")).cast("decimal(18,2)").alias("total_revenue"),
        F.col("m").cast("decimal(18,2)").alias("total_margin"),
        F.when(F.col("p") != 0, F.col("m").cast("double") / F.col("p").cast("double")).alias("margin_pct")
    ).orderBy("product_category_name")


def measures_by_product_category_month(fact_orders: DataFrame, fact_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue (price + freight), margin and margin fraction per category and purchase month, every order status."""
    lines = (attach_dimension(fact_order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value", "item_margin"),
                              dim_product.select("product_id", "product_category_name"), "product_id")
             .join(fact_orders.filter(F.col("order_purchase_date").isNotNull())
                   .select("order_id", month_key("order_purchase_date").alias("month")), "order_id"))
    sums = lines.groupBy("product_category_name", "month").agg(
        F.sum("price").alias("p"), F.sum("freight_value").alias("f"), F.sum("item_margin").alias("m"))
    return sums.select(
        "product_category_name", "month", (F.col("p") + F.col("f")).cast("decimal(18,2)").alias("total_revenue"),
        F.col("m").cast("decimal(18,2)").alias("total_margin"),
        F.try_divide(F.col("m").cast("double"), F.col("p").cast("double")).alias("margin_pct")).orderBy("product_category_name", "month")


def seller_revenue_ranking(fact_order_items: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller with lines: state, lines, revenue, freight, margin and revenue rank.

    Lines are summed per seller first; the rank over sellers is a distributed global rank, since
    the seller table grows with the data.
    """
    per_seller = fact_order_items.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("price").cast("decimal(18,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(18,2)").alias("freight"),
        F.sum("item_margin").cast("decimal(18,2)").alias("margin"))
    with_state = per_seller.join(dim_seller.select("seller_id", "seller_state"), "seller_id", "left")
    ranked = global_rank(with_state, "revenue", "seller_id", "revenue_rank")
    return ranked.select("seller_id", "seller_state", "lines", "revenue", "freight", "margin", "revenue_rank") \
        .orderBy("revenue_rank", "seller_id")


def category_cross_sell(fact_orders: DataFrame, fact_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of categories that the same persons had delivered, and how much more often than chance (lift).

    Persons are first counted per set of categories. There are few such sets, so pairs are formed from
    them and not from persons."""
    delivered = fact_orders.filter(F.col("order_status") == "delivered").select("order_id", "customer_unique_id")
    bought = attach_dimension(fact_order_items.select("order_id", "order_item_id", "product_id"),
                              dim_product.select("product_id", "product_category_name"), "product_id").join(delivered, "order_id")
    sets = (bought.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("product_category_name")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("persons")).filter(F.size("categories") > 0))
    first = sets.select("categories", "persons", F.explode("categories").alias("category_a"))
    pairs = (first.select("category_a", "persons", F.explode(F.filter("categories", lambda c: c > F.col("category_a"))).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("persons").alias("customers_both")))
    single = first.groupBy("category_a").agg(F.sum("persons").alias("customers_a"))
    counted = (pairs.join(single, "category_a")
               .join(single.select(F.col("category_a").alias("category_b"), F.col("customers_a").alias("customers_b")), "category_b"))
    everyone = with_scalars(counted, sets.agg(F.sum("persons").alias("_n")))
    lift = F.col("customers_both").cast("double") * F.col("_n") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return (everyone.select("category_a", "category_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))
            .orderBy("category_a", "category_b"))
