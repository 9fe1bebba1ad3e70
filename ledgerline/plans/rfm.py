"""Recency / frequency / monetary analysis, revenue concentration and churn risk.

Customer-level tables are ordered three ways (recency, frequency, spend). Each order is a
distributed global ranking (:mod:`ledgerline.operators.ranking`), never a single-partition
window; the scores follow from the positions. Top shares, Gini and Lorenz points need no customers, only
the distinct amounts that they spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import exact_mean
from ledgerline.operators.ranking import (ntile_of_position, quartile_of_position, reliable_checkpoint, value_distribution,
                                          with_global_position)
from ledgerline.operators.scalars import with_scalars
from ledgerline.operators.stats import gini_of_values

AT_RISK_DAYS = 180
TOP_FRACTIONS = ("0.10", "0.20")
LORENZ_POINTS = 100

# Segment rules, first match wins; the monetary score takes no part.
SEGMENTS = ("Champions", "Loyal Customers", "Potential Loyalists", "At Risk (was frequent)", "Hibernating / Lost")

RFM_BASE_COLUMNS = ("customer_unique_id", "last_order_date", "frequency", "monetary", "recency_days")


def delivered_orders(fact_orders: DataFrame) -> DataFrame:
    """Orders with status ``delivered`` and a purchase date."""
    return fact_orders.filter((F.col("order_status") == "delivered") & F.col("order_purchase_date").isNotNull())


def rfm_base(fact_orders: DataFrame) -> DataFrame:
    """Per person with a delivered order: last purchase date, delivered order count and spend, and
    whole days from that date to the latest delivered purchase of anyone (the snapshot)."""
    delivered = delivered_orders(fact_orders)
    per_person = delivered.groupBy("customer_unique_id").agg(
        F.max("order_purchase_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_value").cast("decimal(18,2)").alias("monetary"))
    snapshot = delivered.agg(F.max("order_purchase_date")).scalar()
    return per_person.select(
        "customer_unique_id", "last_order_date", F.col("frequency").cast("bigint").alias("frequency"),
        "monetary", F.datediff(snapshot, F.col("last_order_date")).cast("int").alias("recency_days"))


def rfm_positions(base: DataFrame, orders: str = "rfm") -> DataFrame:
    """rfm_base plus the global positions named in ``orders`` (``r_pos``, ``f_pos``, ``m_pos``) and ``n``.

    r: recency descending; f: frequency ascending; m: spend ascending; ties by person id
    ascending. The base is checkpointed once so the range passes do not recompute it.
    """
    keys = {"r": F.col("recency_days").desc(), "f": F.col("frequency").asc(), "m": F.col("monetary").asc()}
    positions, total = reliable_checkpoint(base), "n"
    for name in orders:
        positions = with_global_position(positions, [keys[name], F.col("customer_unique_id").asc()], f"{name}_pos", total_col=total)
        total = None
    return positions


def _scores(positions: DataFrame, to_score) -> DataFrame:
    n = F.col("n")
    scored = positions.select(
        *RFM_BASE_COLUMNS,
        to_score(F.col("r_pos"), n).alias("r_score"), to_score(F.col("f_pos"), n).alias("f_score"),
        to_score(F.col("m_pos"), n).alias("m_score"))
    return scored.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))


def rfm_scores(positions: DataFrame) -> DataFrame:
    """Scores 1-4 as equal-width quartiles of the positions (so 4 = recent, frequent, big spender)."""
    return _scores(positions, quartile_of_position)


def rfm_scores_ntile(positions: DataFrame) -> DataFrame:
    """Scores 1-4 as NTILE(4) buckets of the same orders (the SQL flavour)."""
    scored = _scores(positions, lambda p, n: ntile_of_position(p, n, 4))
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score", "rfm_score")


def segment_of(r: F.Column, f: F.Column) -> F.Column:
    """Behaviour segment from recency and frequency scores, first rule that holds."""
    return (F.when((r >= 4) & (f >= 4), SEGMENTS[0])
            .when((r >= 3) & (f >= 3), SEGMENTS[1])
            .when(r >= 3, SEGMENTS[2])
            .when(f >= 3, SEGMENTS[3])
            .otherwise(SEGMENTS[4]))


def rfm_segments(scores: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Every scored customer with its segment and home state."""
    states = dim_customer.select("customer_unique_id", "customer_state")
    return (scores.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score")))
            .join(states, "customer_unique_id", "left"))


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: customers, revenue, mean spend / frequency / recency and shares of the total."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("_rev"),
        exact_mean("monetary").alias("_avg_m"), F.avg("frequency").alias("_avg_f"), F.avg("recency_days").alias("_avg_r"))
    everything = Window.partitionBy()  # over at most five segment rows
    return per.select(
        "segment", F.col("customers").cast("bigint").alias("customers"),
        F.col("_rev").cast("decimal(18,2)").alias("total_revenue"),
        F.col("_avg_m").cast("double").alias("avg_monetary"),
        F.round("_avg_f", 2).alias("avg_frequency"), F.round("_avg_r", 2).alias("avg_recency_days"),
        F.round(F.try_divide(F.col("_rev").cast("double") * 100.0, F.sum(F.col("_rev").cast("double")).over(everything)), 2)
        .alias("pct_of_revenue"),
        F.round(F.col("customers") * 100.0 / F.sum("customers").over(everything), 2).alias("pct_of_customers"),
    ).orderBy(F.desc("total_revenue"), "segment")


def customer_spend(base: DataFrame) -> DataFrame:
    """The distinct amounts that customers spent, with how many spent each and what lies below."""
    return value_distribution(base.select("monetary"), "monetary")


def revenue_top_share(spend: DataFrame) -> DataFrame:
    """Share of spend held by the top 10 % / 20 % of customers: k = max(1, round-half-even(n*p)).

    Of the customers with an amount, those count that are among the k last of all n in ascending order."""
    def k_of(n: F.Column, frac: str) -> F.Column:
        return F.greatest(F.lit(1), F.bround(n.cast("decimal(20,0)") * F.lit(frac).cast("decimal(4,2)"), 0)).cast("bigint")

    up_to = F.col("rows_before") + F.col("rows")
    n = spend.agg(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
    placed = spend.withColumn("n", n)
    sums = placed.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.sum(F.col("monetary") * F.col("rows")).alias("total"),
        *[F.sum(F.col("monetary") * F.greatest(F.lit(0), F.least(F.col("rows"), up_to - F.col("n") + k_of(F.col("n"), frac)))).alias(f"_top{i}")
          for i, frac in enumerate(TOP_FRACTIONS)])
    rows = F.array(*[F.struct(F.lit(frac).cast("decimal(4,2)").cast("double").alias("top_fraction"),
                              k_of(F.col("n"), frac).alias("k"), F.col(f"_top{i}").alias("top_sum"))
                     for i, frac in enumerate(TOP_FRACTIONS)])
    return (sums.select(F.explode(rows).alias("r"), "total")
            .select("r.top_fraction", "r.k",
                    F.round(F.try_divide(F.coalesce("r.top_sum", F.lit(0)).cast("double") * 100.0,
                                         F.col("total").cast("double")), 2).alias("top_share_pct"))
            .orderBy("top_fraction"))


def revenue_gini(spend: DataFrame) -> DataFrame:
    """Gini coefficient of customer spend."""
    g = gini_of_values(spend, "monetary")
    return g.select(F.col("n").cast("bigint").alias("n_customers"),
                    F.col("total").cast("decimal(18,2)").alias("total_revenue"), "gini")


def lorenz_curve(spend: DataFrame) -> DataFrame:
    """About a hundred Lorenz points: every ``step``-th customer in ascending order of spend.

    An amount gives the points that fall on its customers, so at most some two hundred rows arise."""
    whole = spend.agg(F.sum("rows").alias("n"), F.sum(F.col("monetary") * F.col("rows")).alias("total"))
    placed = with_scalars(spend, whole).withColumn("step", F.greatest(F.lit(1), F.floor(F.col("n") / LORENZ_POINTS)))
    first, last = F.ceil(F.col("rows_before") / F.col("step")), F.floor((F.col("rows_before") + F.col("rows") - 1) / F.col("step"))
    points = (placed.withColumns({"_first": first, "_last": last}).where("_first <= _last")
              .withColumn("point_no", F.explode(F.sequence("_first", "_last")))
              .withColumn("i", F.col("point_no") * F.col("step") + 1))
    reached = F.col("sum_before") + F.col("monetary") * (F.col("i") - F.col("rows_before"))
    return points.select(F.col("point_no").cast("int").alias("point_no"), (F.col("i") / F.col("n")).cast("double").alias("x"),
                         F.try_divide(reached.cast("double"), F.col("total").cast("double")).alias("y")).orderBy("point_no")


def customer_revenue_pareto(base: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` biggest spenders with percent rank and cumulative share of all spend.

    A distributed top-k (each partition keeps ``top`` rows) feeds a window over those few rows;
    everyone with more spend than a returned row is itself among the rows before it.
    """
    totals = base.agg(F.count(F.lit(1)).alias("n"), F.sum("monetary").alias("grand"))
    leaders = base.select("customer_unique_id", "monetary") \
        .orderBy(F.desc("monetary"), F.asc("customer_unique_id")).limit(top)
    order = Window.orderBy(F.desc("monetary"), F.asc("customer_unique_id"))
    ranked = with_scalars(leaders, totals).select(
        "customer_unique_id", "monetary", "n", "grand",
        F.rank().over(order).alias("rnk"),
        F.sum("monetary").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))
    return ranked.select(
        "customer_unique_id", F.col("monetary").alias("total_revenue"),
        F.when(F.col("n") <= 1, F.lit(0.0))
        .otherwise(F.round((F.col("rnk") - 1) * 100.0 / (F.col("n") - 1), 2)).alias("pct_of_customers_above"),
        F.round(F.try_divide(F.col("running").cast("double") * 100.0, F.col("grand").cast("double")), 2)
        .alias("cum_pct_of_revenue"),
    ).orderBy(F.desc("total_revenue"), "customer_unique_id")


def at_risk_customers(segments: DataFrame, cutoff_days: int = AT_RISK_DAYS) -> DataFrame:
    """Customers with no delivered purchase for more than ``cutoff_days`` (strict)."""
    return (segments.filter(F.col("recency_days") > cutoff_days)
            .select("customer_unique_id", "last_order_date", "recency_days", "frequency", "monetary", "segment"))


def at_risk_summary(base: DataFrame, cutoff_days: int = AT_RISK_DAYS) -> DataFrame:
    """Count and spend of at-risk customers as shares of all customers with a delivered order."""
    risky = F.col("recency_days") > cutoff_days
    agg = base.agg(
        F.max("last_order_date").alias("dataset_end_date"), F.count(F.lit(1)).alias("n"),
        F.count_if(risky).alias("n_at_risk"),
        F.sum(F.when(risky, F.col("monetary"))).alias("risk_rev"), F.sum("monetary").alias("total"))
    risk_rev = F.coalesce(F.col("risk_rev"), F.lit(0)).cast("decimal(18,2)")
    return agg.select(
        F.lit(cutoff_days).cast("int").alias("cutoff_days"), "dataset_end_date",
        F.col("n_at_risk").cast("bigint").alias("n_at_risk_customers"),
        F.round(F.try_divide(F.col("n_at_risk") * 100.0, F.col("n").cast("double")), 2).alias("pct_of_customers_at_risk"),
        risk_rev.alias("at_risk_revenue"),
        F.round(F.try_divide(risk_rev.cast("double") * 100.0, F.col("total").cast("double")), 2)
        .alias("pct_of_revenue_at_risk"),
        F.col("total").cast("decimal(18,2)").alias("total_revenue"))


def segment_by_state(segments: DataFrame) -> DataFrame:
    """Customers, spend and mean recency per (state, segment)."""
    return segments.groupBy("customer_state", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary").cast("decimal(18,2)").alias("revenue"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"))


def top_segment_revenue_pct(segments: DataFrame, total_revenue: DataFrame, segment: str = SEGMENTS[0]) -> DataFrame:
    """Delivered spend of the top segment as a fraction of all-status line revenue."""
    champions = segments.filter(F.col("segment") == segment).agg(
        F.count(F.lit(1)).cast("bigint").alias("champions_customers"),
        F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(18,2)").alias("champions_revenue"))
    return with_scalars(champions, total_revenue.select("total_revenue")).select(
        "champions_customers", "champions_revenue", "total_revenue",
        F.try_divide(F.col("champions_revenue").cast("double"), F.col("total_revenue").cast("double"))
        .alias("top_segment_revenue_pct"))


def rfm_top_spenders(ntile_scores: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` biggest spenders with their NTILE scores (scores computed over everyone)."""
    leaders = ntile_scores.orderBy(F.desc("monetary"), F.asc("customer_unique_id")).limit(top)
    order = Window.orderBy(F.desc("monetary"), F.asc("customer_unique_id"))
    return leaders.select(
        F.row_number().over(order).cast("int").alias("position"), "customer_unique_id", "recency_days",
        "frequency", "monetary", "r_score", "f_score", "m_score").orderBy("position")


def longest_inactive_customers(base: DataFrame, top: int = 20, cutoff_days: int = AT_RISK_DAYS) -> DataFrame:
    """The ``top`` customers longest without a delivered purchase, with an at-risk flag."""
    leaders = base.orderBy(F.desc("recency_days"), F.asc("customer_unique_id")).limit(top)
    order = Window.orderBy(F.desc("recency_days"), F.asc("customer_unique_id"))
    return leaders.select(
        F.row_number().over(order).cast("int").alias("position"), "customer_unique_id", "last_order_date",
        F.col("monetary").alias("lifetime_value"), F.col("recency_days").alias("days_since_last_order"),
        F.when(F.col("recency_days") > cutoff_days, 1).otherwise(0).cast("int").alias("is_at_risk")
    ).orderBy("position")


def rfm_segment_migration(fact_orders: DataFrame, days: int = AT_RISK_DAYS) -> DataFrame:
    """Customers by their segment ``days`` ago and now, with what they have spent since.

    The earlier segment ranks the customers of that time among themselves; who had no delivered order
    then is 'New'."""
    delivered = delivered_orders(fact_orders)
    cut_off = F.date_sub(delivered.agg(F.max("order_purchase_date")).scalar(), days)

    def segments(orders: DataFrame, name: str) -> DataFrame:
        positions = rfm_positions(rfm_base(orders), "rf")  # spend takes no part in the segments
        score = [quartile_of_position(F.col(position), F.col("n")) for position in ("r_pos", "f_pos")]
        return positions.select("customer_unique_id", segment_of(*score).alias(name))

    since = (delivered.filter(F.col("order_purchase_date") > cut_off)
             .groupBy("customer_unique_id").agg(F.sum("order_value").alias("_since")))
    moves = (segments(delivered, "segment_now")
             .join(segments(delivered.filter(F.col("order_purchase_date") <= cut_off), "segment_before"), "customer_unique_id", "left")
             .join(since, "customer_unique_id", "left")
             .groupBy(F.coalesce("segment_before", F.lit("New")).alias("segment_before"), "segment_now")
             .agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("_since"), F.lit(0)).cast("decimal(18,2)").alias("revenue_since")))
    of_before = F.sum("customers").over(Window.partitionBy("segment_before"))  # over at most thirty rows
    return (moves.withColumn("pct_of_before", 100.0 * F.col("customers") / of_before)
            .select("segment_before", "segment_now", "customers", "revenue_since", "pct_of_before").orderBy("segment_before", "segment_now"))
