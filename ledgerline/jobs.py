"""Runnable jobs: one function per query, each taking ``(spark, raw_dir)``.

``raw_dir`` is the folder holding the eight raw tables (``raw_orders`` ...). Every job builds the
star schema lazily from that extract and returns a DataFrame; nothing is collected here. To clean once
and analyse many times, write the star with ``star_schema_load`` and pass its folder as ``star_dir``: every
analysis then reads the stored tables, and ``raw_dir`` may be None. Jobs that
write (the star-schema load, the analytics run) put their output under ``out_dir``, or in a fresh
folder under the session's checkpoint directory when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import delivery, quality, reports, reviews, trends
from ledgerline.plans.analytics import Analytics
from ledgerline.plans.star import PinnedStar, Star, default_output_dir, order_line_totals
from ledgerline.plans.star import star_schema_load as _star_schema_load
from ledgerline.sources.star import StarFiles


def analytics(spark: SparkSession, raw_dir: str | None, star_dir: str | None = None) -> Analytics:
    """All analyses over a stored star schema, or else over that of a raw extract."""
    return Analytics(StarFiles(spark, star_dir) if star_dir else Star.from_raw(spark, raw_dir))


# -- cleaning ----------------------------------------------------------------------------------
def star_schema_load(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _star_schema_load(spark, raw_dir, out_dir)


def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).fact_orders


def build_dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).dim_customer


def build_dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).dim_product


def build_dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).dim_seller


def build_dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).dim_date


def clean_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).fact_order_items


def clean_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).fact_payments


def clean_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).fact_reviews


def cleaning_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star.from_raw(spark, raw_dir).pin_sources().cleaning_log


# -- raw-side quality --------------------------------------------------------------------------
def raw_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.raw_null_profile(Star.from_raw(spark, raw_dir).raw)


def unparseable_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.unparseable_timestamps(Star.from_raw(spark, raw_dir).raw)


def invalid_item_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star.from_raw(spark, raw_dir)
    return quality.invalid_item_quarantine(star.order_items, star.fact_orders)


# -- reports -----------------------------------------------------------------------------------
def pinned_analytics(spark: SparkSession, raw_dir: str | None, star_dir: str | None = None) -> Analytics:
    """Analyses over star tables and shared results materialised once, for jobs that combine many analyses."""
    return (analytics(spark, None, star_dir) if star_dir else Analytics(PinnedStar(Star.from_raw(spark, raw_dir)))).pin()


def findings(spark: SparkSession, raw_dir: str | None, star_dir: str | None = None) -> DataFrame:
    return reports.findings(pinned_analytics(spark, raw_dir, star_dir))


def findings_report(spark: SparkSession, raw_dir: str | None, star_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the findings document, and list the headline figures that it holds."""
    path = reports.write_findings(pinned_analytics(spark, raw_dir, star_dir), out_dir or default_output_dir(spark, "report"))
    return reports.findings_report(reports.read_findings(spark, path))


def kpi_bundle(spark: SparkSession, raw_dir: str | None, star_dir: str | None = None) -> DataFrame:
    return reports.kpi_bundle(pinned_analytics(spark, raw_dir, star_dir))


def analytics_run(spark: SparkSession, raw_dir: str | None, out_dir: str | None = None, star_dir: str | None = None) -> DataFrame:
    return reports.analytics_run(spark, raw_dir=raw_dir, out_dir=out_dir, star_dir=star_dir)


def _analysis(name: str):
    def job(spark: SparkSession, raw_dir: str | None, star_dir: str | None = None) -> DataFrame:
        return getattr(analytics(spark, raw_dir, star_dir), name)

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"The ``{name}`` analysis over a stored star schema, or else over that of the extract in ``raw_dir``."
    return job


rfm_base = _analysis("rfm_base")
rfm_scores = _analysis("rfm_scores")
rfm_scores_ntile = _analysis("rfm_scores_ntile")
rfm_segments = _analysis("rfm_segments")
rfm_segment_summary = _analysis("rfm_segment_summary")
revenue_top_share = _analysis("revenue_top_share")
revenue_gini = _analysis("revenue_gini")
lorenz_curve = _analysis("lorenz_curve")
customer_revenue_pareto = _analysis("customer_revenue_pareto")
at_risk_customers = _analysis("at_risk_customers")
at_risk_summary = _analysis("at_risk_summary")
segment_by_state = _analysis("segment_by_state")
top_segment_revenue_pct = _analysis("top_segment_revenue_pct")
rfm_top_spenders = _analysis("rfm_top_spenders")
longest_inactive_customers = _analysis("longest_inactive_customers")
customer_first_month = _analysis("customer_first_month")
cohort_retention = _analysis("cohort_retention")
cohort_matrix = _analysis("cohort_matrix")
cohort_curve = _analysis("cohort_curve")
month1_retention_headline = _analysis("month1_retention_headline")
repurchase_by_first_category = _analysis("repurchase_by_first_category")
repeat_purchase_probability = _analysis("repeat_purchase_probability")
late_delivery_risk = _analysis("late_delivery_risk")
category_revenue_forecast = _analysis("category_revenue_forecast")
monthly_trend = _analysis("monthly_trend")
revenue_mtd = _analysis("revenue_mtd")
revenue_month_over_month = _analysis("revenue_month_over_month")
order_status_by_month = _analysis("order_status_by_month")
approx_distinct_customers_by_month = _analysis("approx_distinct_customers_by_month")
measures_by_quarter = _analysis("measures_by_quarter")
orders_by_weekday = _analysis("orders_by_weekday")
kpi_measures = _analysis("kpi_measures")
measures_by_state = _analysis("measures_by_state")
measures_by_category = _analysis("measures_by_category")
measures_by_month = _analysis("measures_by_month")
measures_by_seller_state = _analysis("measures_by_seller_state")
customer_orders_history = _analysis("customer_orders_history")
dataset_overview = _analysis("dataset_overview")
dominant_category_per_order = _analysis("dominant_category_per_order")
order_review_dataset = _analysis("order_review_dataset")
delay_review_regression = _analysis("delay_review_regression")
delay_demeaned_orders = _analysis("delay_demeaned_orders")
regression_line_ends = _analysis("regression_line_ends")
ttest_slow_states = _analysis("ttest_slow_states")
state_delay_review = _analysis("state_delay_review")
state_delay_review_sql = _analysis("state_delay_review_sql")
review_by_dominant_category = _analysis("review_by_dominant_category")
delay_effect_by_category = _analysis("delay_effect_by_category")
seller_delivery_performance = _analysis("seller_delivery_performance")
measures_by_product_category_month = _analysis("measures_by_product_category_month")
late_delivery_share_by_state = _analysis("late_delivery_share_by_state")
category_summary = _analysis("category_summary")
category_headline = _analysis("category_headline")
category_cross_sell = _analysis("category_cross_sell")
rfm_segment_migration = _analysis("rfm_segment_migration")
top_categories = _analysis("top_categories")
anova_price_by_category = _analysis("anova_price_by_category")
seller_revenue_ranking = _analysis("seller_revenue_ranking")
primary_payment_per_order = _analysis("primary_payment_per_order")
anova_order_value_by_payment_type = _analysis("anova_order_value_by_payment_type")
payment_summary = _analysis("payment_summary")
payment_reconciliation = _analysis("payment_reconciliation")
dq_primary_keys = _analysis("dq_primary_keys")
dq_not_null = _analysis("dq_not_null")
dq_foreign_keys = _analysis("dq_foreign_keys")
dq_review_score_range = _analysis("dq_review_score_range")
dq_category_domain = _analysis("dq_category_domain")
dq_payment_type_domain = _analysis("dq_payment_type_domain")


def delay_review_scatter(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """A seeded sample of at most 1000 state-demeaned (delay, score) points."""
    return analytics(spark, raw_dir).delay_review_scatter(seed)


def state_delay_histogram(spark: SparkSession, raw_dir: str, state: str | None = None) -> DataFrame:
    """Delay histogram of one state (default: the state with the most reviewed deliveries)."""
    return analytics(spark, raw_dir).state_delay_histogram(state)


def fulfilment_stages_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days for approval, handling and transit per buyer state."""
    star = Star.from_raw(spark, raw_dir)
    return delivery.fulfilment_stages_by_state(star.fact_orders, star.raw.raw_order_items, star.dim_customer)


def revenue_revisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How later extracts restate the monthly trend."""
    star = Star.from_raw(spark, raw_dir)
    return trends.revenue_revisions(star.raw.raw_orders, star.customer_map, order_line_totals(star.valid_items))


def review_complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Words that go with low scores, and with late orders."""
    star = Star.from_raw(spark, raw_dir)
    return reviews.review_complaint_words(star.review_texts, star.fact_orders)
