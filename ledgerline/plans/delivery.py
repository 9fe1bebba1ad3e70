"""Delivery delay versus review score: the review-level dataset, regressions, t-test, state tables.

State is a heavily skewed key (one state holds a large share of buyers), so nothing here uses a
window partitioned by state over order-level rows: per-state means come from a grouped aggregate
(partial aggregation on the map side) and are joined back; the tiny per-state result is
broadcast by adaptive execution from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import fractional_days, parse_mixed_ts
from ledgerline.operators.joins import attach_dimension
from ledgerline.operators.ranking import reliable_checkpoint
from ledgerline.operators.stats import (anova_from_moments, fixed_effects_regress, linregress, merged_moments, pair_moments, regression,
                                        welch_from_moments, welch_test, within_moments)
from ledgerline.plans.measures import review_totals_per_order

SCATTER_POINTS = 1000
SCATTER_SEED = 42


def dominant_category_per_order(fact_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per order: its highest-priced line (ties to the smallest line number) and that line's category."""
    lines = attach_dimension(fact_order_items.select("order_id", "order_item_id", "product_id", "price"),
                             dim_product.select("product_id", "product_category_name"), "product_id", "left")
    best = F.max_by(F.struct("order_item_id", "price", "product_category_name"),
                    F.struct(F.col("price"), -F.col("order_item_id")))
    return lines.groupBy("order_id").agg(best.alias("_b")).select(
        "order_id", F.col("_b.order_item_id").alias("order_item_id"), F.col("_b.price").alias("price"),
        F.col("_b.product_category_name").alias("product_category_name"))


def order_review_dataset(fact_orders: DataFrame, fact_reviews: DataFrame, dim_customer: DataFrame,
                         dominant: DataFrame) -> DataFrame:
    """One row per review of a delivered order: delay, score, buyer state and dominant category.
    Rows without a delay, a score or a state are dropped."""
    delivered = fact_orders.filter(F.col("order_status") == "delivered") \
        .select("order_id", "customer_unique_id", "delivery_delay_days")
    rows = (delivered.join(fact_reviews.select("review_id", "order_id", "review_score"), "order_id")
            .join(dominant.select("order_id", "product_category_name"), "order_id", "left")
            .join(dim_customer.select("customer_unique_id", "customer_state"), "customer_unique_id", "left"))
    return (rows.filter(F.col("delivery_delay_days").isNotNull() & F.col("review_score").isNotNull()
                        & F.col("customer_state").isNotNull())
            .select("review_id", "order_id", "customer_unique_id", "customer_state", "product_category_name",
                    "delivery_delay_days", "review_score"))


def delay_review_regression(dataset: DataFrame) -> DataFrame:
    """Pooled and state-fixed-effects OLS of score on delay, and the confounding share."""
    cols = ["n", "slope", "intercept", "r", "r2", "stderr", "t", "df", "p_value"]
    pooled = linregress(dataset, "delivery_delay_days", "review_score").select(F.lit("pooled").alias("model"), *cols)
    fixed = fixed_effects_regress(dataset, "delivery_delay_days", "review_score", "customer_state") \
        .select(F.lit("state_fixed_effects").alias("model"), *cols)
    both = pooled.unionByName(fixed)
    pooled_slope, fixed_slope = pooled.select("slope").scalar(), fixed.select("slope").scalar()
    confound = F.when(fixed_slope != 0, 100.0 * (pooled_slope - fixed_slope) / fixed_slope)
    return both.withColumn("confound_pct", confound)


def state_means(dataset: DataFrame) -> DataFrame:
    """Per state: rows, mean delay and mean score of the review-level dataset."""
    return dataset.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("delivery_delay_days").alias("mean_delay"),
        F.avg("review_score").alias("mean_score"))


def delay_demeaned_orders(dataset: DataFrame) -> DataFrame:
    """Each row's delay and score minus its state's means."""
    means = F.broadcast(state_means(dataset))  # one row per state
    return dataset.join(means, "customer_state").select(
        "review_id", "customer_state",
        (F.col("delivery_delay_days") - F.col("mean_delay")).alias("delay_demeaned"),
        (F.col("review_score") - F.col("mean_score")).alias("score_demeaned"))


def delay_review_scatter(demeaned: DataFrame, seed: int = SCATTER_SEED, points: int = SCATTER_POINTS) -> DataFrame:
    """A reproducible sample of at most ``points`` demeaned rows: the rows with the smallest seeded
    hash of their review id. Partitioning cannot change the choice, and the top-k keeps only
    ``points`` rows per partition."""
    key = F.xxhash64(F.col("review_id"), F.lit(seed))
    return (demeaned.select("review_id", "delay_demeaned", "score_demeaned", key.alias("_h"))
            .orderBy("_h", "review_id").limit(points).drop("_h"))


def regression_line_ends(demeaned: DataFrame, regression: DataFrame) -> DataFrame:
    """End points of the fixed-effects line over the range of demeaned delays."""
    slope = regression.filter(F.col("model") == "state_fixed_effects").select("slope").scalar()
    ends = demeaned.agg(F.min("delay_demeaned").alias("min"), F.max("delay_demeaned").alias("max"))
    stacked = ends.select(F.explode(F.array(
        F.struct(F.lit("min").alias("end"), F.col("min").alias("x")),
        F.struct(F.lit("max").alias("end"), F.col("max").alias("x")))).alias("e")).select("e.*")
    return stacked.select("end", "x", (slope * F.col("x")).alias("y"))


def ttest_slow_states(dataset: DataFrame) -> DataFrame:
    """Welch t-test of scores: the slower-delivering half of states against the rest.

    Mean and spread of either side follow from those of its states, so the rows are read once."""
    score = F.col("review_score").cast("double")
    means = dataset.groupBy("customer_state").agg(
        F.avg("delivery_delay_days").alias("mean_delay"), F.count(score).alias("n"), F.avg(score).alias("mean"),
        (F.var_pop(score) * F.count(score)).alias("ss"))
    k = F.count(F.lit(1)).over(Window.partitionBy())  # over the per-state rows only
    order = Window.orderBy(F.desc("mean_delay"), F.asc("customer_state"))
    side = Window.partitionBy("is_slow")
    flagged = (means.withColumn("_k", k).withColumn("_rank", F.row_number().over(order))
               .withColumn("is_slow", F.col("_rank") <= F.greatest(F.lit(1), F.floor(F.col("_k") / 2)))
               .withColumn("side_mean", F.sum(F.col("mean") * F.col("n")).over(side) / F.sum("n").over(side)))
    slow, fast = F.col("is_slow"), ~F.col("is_slow")
    spread = F.col("ss") + F.col("n") * (F.col("mean") - F.col("side_mean")) ** 2

    def moments(rows: Column, mark: str) -> list[Column]:
        n = F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
        return [n.alias(f"n{mark}"), F.max(F.when(rows, F.col("side_mean"))).alias(f"m{mark}"),
                F.try_divide(F.sum(F.when(rows, spread)), n - 1).alias(f"v{mark}")]

    c = F.col
    return flagged.agg(
        F.array_sort(F.collect_list(F.when(slow, c("customer_state")))).alias("slow_states"),
        F.round(F.avg(F.when(slow, c("mean_delay"))), 2).alias("slow_avg_delay_days"),
        F.round(F.avg(F.when(fast, c("mean_delay"))), 2).alias("fast_avg_delay_days"),
        *moments(slow, "1"), *moments(fast, "2")).select(
        "slow_states", c("n1").cast("bigint").alias("n_slow"), c("n2").cast("bigint").alias("n_fast"),
        F.round("m1", 3).alias("slow_avg_review"), F.round("m2", 3).alias("fast_avg_review"),
        "slow_avg_delay_days", "fast_avg_delay_days",
        *welch_from_moments(c("n1"), c("m1"), c("v1"), c("n2"), c("m2"), c("v2")))


def state_delay_review(dataset: DataFrame) -> DataFrame:
    """Per state: reviewed delivered orders, mean delay and mean score (rounded to 2)."""
    return state_means(dataset).select(
        "customer_state", F.col("orders").cast("bigint").alias("orders"),
        F.round("mean_delay", 2).alias("avg_delivery_delay_days"), F.round("mean_score", 2).alias("avg_review_score")
    ).orderBy("customer_state")


def review_by_dominant_category(dataset: DataFrame) -> DataFrame:
    """Per dominant category of the review-level dataset: reviews, mean delay and mean score
    (rounded to 2). Orders whose dominant line has no category form the NULL group."""
    return dataset.groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.round(F.avg("delivery_delay_days"), 2).alias("avg_delivery_delay_days"),
        F.round(F.avg("review_score"), 2).alias("avg_review_score")).orderBy("product_category_name")


def delay_effect_by_category(dataset: DataFrame) -> DataFrame:
    """Per dominant category: does late delivery lower the score, and how much of that is the customer's state?

    Gives the slope of score on delay, pooled and within states, the gap between late and other rows with
    Welch's test, and an analysis of variance across states (of states with more than one row). The rows are
    aggregated once, by category, state and lateness; all figures follow from that small table. Amounts below 1e-9
    count as 0; a figure without enough rows or variation is NULL. Rows without a category are left out."""
    name, state, late, tiny = "product_category_name", "customer_state", "_late", 1e-9
    rows = dataset.filter(F.col(name).isNotNull()).withColumn(late, F.col("delivery_delay_days") > 0)
    cells = reliable_checkpoint(pair_moments(rows, "delivery_delay_days", "review_score", [name, state, late]))
    states = merged_moments(cells, [name, state])

    def scores(moments: DataFrame) -> DataFrame:
        return moments.withColumnsRenamed({"mean_y": "mean", "syy": "ss"})

    pooled = regression(merged_moments(states, [name]), [name], tiny).select(name, "n", F.col("slope").alias("pooled_slope"))
    fixed = regression(within_moments(states, [name]), [name], tiny).select(name, F.col("slope").alias("state_slope"), F.col("p_value").alias("state_p_value"))
    gap = welch_test(scores(merged_moments(cells, [name, late])), late, [name], tiny).select(name, F.col("gap").alias("late_gap"), F.col("p_value").alias("late_p_value"))
    across = anova_from_moments(scores(states), [name], tiny).select(name, F.col("f_statistic").alias("state_f"), F.col("p_value").alias("state_f_p_value"))
    confound = F.try_divide(100.0 * (F.col("pooled_slope") - F.col("state_slope")), F.col("state_slope"))
    return (pooled.join(fixed, name).join(gap, name).join(across, name, "left")
            .select(name, "n", "pooled_slope", "state_slope", "state_p_value", confound.alias("confound_pct"), "late_gap", "late_p_value",
                    "state_f", "state_f_p_value").orderBy(name))


def seller_delivery_performance(fact_orders: DataFrame, fact_order_items: DataFrame, fact_reviews: DataFrame,
                                dim_seller: DataFrame) -> DataFrame:
    """Per seller: delivered orders, the share of them that came late, and the mean score of their reviews.

    An order counts once for each seller that it has a line of. Sellers without orders keep a row."""
    delivered = (fact_orders.filter(F.col("order_status") == "delivered").select("order_id", "delivery_delay_days")
                 .join(review_totals_per_order(fact_reviews), "order_id", "left"))
    per_seller = (fact_order_items.select("order_id", "seller_id").distinct().join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("delivery_delay_days") > 0).alias("late"),
        F.count("delivery_delay_days").alias("known"), F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n")))
    return dim_seller.select("seller_id").join(per_seller, "seller_id", "left").select(
        "seller_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.try_divide(100.0 * F.col("late"), F.col("known").cast("double")).alias("late_pct"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n").cast("double")).alias("avg_review_score")).orderBy("seller_id")


def state_delay_review_sql(fact_orders: DataFrame, fact_reviews: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The SQL flavour: every reviewed delivered order counts, NULL delays included in the count."""
    joined = (fact_orders.filter(F.col("order_status") == "delivered")
              .select("order_id", "customer_unique_id", "delivery_delay_days")
              .join(fact_reviews.select("order_id", "review_score"), "order_id")
              .join(dim_customer.select("customer_unique_id", "customer_state"), "customer_unique_id"))
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.round(F.avg("delivery_delay_days"), 2).alias("avg_delivery_delay_days"),
        F.round(F.avg("review_score"), 2).alias("avg_review_score")).orderBy("customer_state")


def busiest_state(dataset: DataFrame) -> DataFrame:
    """One-row frame naming the state with the most reviewed delivered orders (ties by name)."""
    counts = dataset.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("customer_state", F.struct(-F.col("n"), F.col("customer_state"))).alias("customer_state"))


def state_delay_histogram(dataset: DataFrame, state: str | DataFrame) -> DataFrame:
    """Drill-through for one state: reviews and mean score per whole day of delay.

    ``state`` is a state code (matched exactly) or a one-row frame with ``customer_state``.
    """
    if isinstance(state, str):
        rows = dataset.filter(F.col("customer_state") == F.lit(state))
    else:
        rows = dataset.join(state.select("customer_state"), "customer_state", "left_semi")
    return (rows.groupBy(F.floor("delivery_delay_days").cast("int").alias("delay_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"),
                 F.avg("review_score").cast("double").alias("avg_review_score"))
            .orderBy("delay_day"))


def late_delivery_share_by_state(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per buyer state: delivered orders with a known delay and the share that arrived late.

    Orders are first counted per person (partial aggregation absorbs heavy buyers), then the
    per-person counts meet the customer dimension.
    """
    per_person = (fact_orders.filter((F.col("order_status") == "delivered") & F.col("delivery_delay_days").isNotNull())
                  .groupBy("customer_unique_id")
                  .agg(F.count(F.lit(1)).alias("d"), F.count_if(F.col("delivery_delay_days") > 0).alias("l")))
    per_state = (per_person.join(dim_customer.select("customer_unique_id", "customer_state"), "customer_unique_id")
                 .groupBy("customer_state").agg(F.sum("d").alias("delivered_orders"), F.sum("l").alias("late_orders")))
    return per_state.select(
        "customer_state", F.col("delivered_orders").cast("bigint").alias("delivered_orders"),
        F.col("late_orders").cast("bigint").alias("late_orders"),
        (F.col("late_orders") * 100.0 / F.col("delivered_orders")).alias("late_pct")).orderBy("customer_state")


def fulfilment_stages_by_state(fact_orders: DataFrame, raw_order_items: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per buyer state: mean days that delivered orders spend on approval, at the seller and in transit, the
    days promised, and the share of orders handed to the carrier after a shipping limit of their lines.

    Orders with a missing timestamp are left out. Sums are taken per person before persons meet their state."""
    limits = (raw_order_items.select("order_id", parse_mixed_ts("shipping_limit_date").alias("limit"))
              .groupBy("order_id").agg(F.min("limit").alias("limit")))
    purchase, approved, carrier, customer, estimate = (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date")
    stages = {"approval_days": (approved, purchase), "handling_days": (carrier, approved), "transit_days": (customer, carrier),
              "promised_days": (estimate, purchase)}
    complete = fact_orders.filter(F.col("order_status") == "delivered").dropna(subset=[purchase, approved, carrier, customer, estimate])
    per_person = complete.join(limits, "order_id", "left").groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col(carrier) > F.col("limit")).alias("late"),
        *(F.sum(fractional_days(*ends)).alias(name) for name, ends in stages.items()))
    per_state = (per_person.join(dim_customer.select("customer_unique_id", "customer_state"), "customer_unique_id")
                 .groupBy("customer_state").agg(*(F.sum(c).alias(c) for c in ("orders", "late", *stages))))
    return per_state.select("customer_state", "orders", *((F.col(name) / F.col("orders")).alias(name) for name in stages),
                            (100.0 * F.col("late") / F.col("orders")).alias("late_handover_pct")).orderBy("customer_state")
