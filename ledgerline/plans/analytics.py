"""All analyses over one star schema, with shared intermediate results built once.

``Analytics(star)`` accepts the in-memory :class:`~ledgerline.plans.star.Star` built from a raw
extract or :class:`~ledgerline.sources.star.StarFiles` read back from a written star schema. The
RFM positions, the review-level delay dataset, cohort retention and the category summary feed
several analyses each and are built once per object.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerline.operators.ranking import reliable_checkpoint
from ledgerline.plans import category, cohorts, delivery, measures, payments, predictions, quality, rfm, trends


class Analytics:
    """Named analyses of one star schema; every attribute is a DataFrame."""

    def __init__(self, star):
        self.star = star

    def pin(self) -> "Analytics":
        """Store what most analyses of customers and of reviews start from, for jobs that combine many of them."""
        for name in ("rfm_base", "order_review_dataset"):
            self.__dict__[name] = reliable_checkpoint(getattr(self, name))
        return self

    # -- customers: RFM, concentration, churn ------------------------------------------------
    @cached_property
    def rfm_base(self) -> DataFrame:
        return rfm.rfm_base(self.star.fact_orders)

    @cached_property
    def rfm_positions(self) -> DataFrame:
        return rfm.rfm_positions(self.rfm_base)

    @cached_property
    def rfm_scores(self) -> DataFrame:
        return rfm.rfm_scores(self.rfm_positions)

    @cached_property
    def rfm_scores_ntile(self) -> DataFrame:
        return rfm.rfm_scores_ntile(self.rfm_positions)

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return rfm.rfm_segments(self.rfm_scores, self.star.dim_customer)

    @cached_property
    def rfm_segment_summary(self) -> DataFrame:
        return rfm.rfm_segment_summary(self.rfm_segments)

    @cached_property
    def customer_spend(self) -> DataFrame:
        return rfm.customer_spend(self.rfm_base)

    @cached_property
    def revenue_top_share(self) -> DataFrame:
        return rfm.revenue_top_share(self.customer_spend)

    @cached_property
    def revenue_gini(self) -> DataFrame:
        return rfm.revenue_gini(self.customer_spend)

    @cached_property
    def lorenz_curve(self) -> DataFrame:
        return rfm.lorenz_curve(self.customer_spend)

    @cached_property
    def customer_revenue_pareto(self) -> DataFrame:
        return rfm.customer_revenue_pareto(self.rfm_base)

    @cached_property
    def at_risk_customers(self) -> DataFrame:
        return rfm.at_risk_customers(self.rfm_segments)

    @cached_property
    def at_risk_summary(self) -> DataFrame:
        return rfm.at_risk_summary(self.rfm_base)

    @cached_property
    def segment_by_state(self) -> DataFrame:
        return rfm.segment_by_state(self.rfm_segments)

    @cached_property
    def top_segment_revenue_pct(self) -> DataFrame:
        return rfm.top_segment_revenue_pct(self.rfm_segments, measures.total_line_revenue(self.star.fact_order_items))

    @cached_property
    def rfm_segment_migration(self) -> DataFrame:
        return rfm.rfm_segment_migration(self.star.fact_orders)

    @cached_property
    def rfm_top_spenders(self) -> DataFrame:
        return rfm.rfm_top_spenders(self.rfm_scores_ntile)

    @cached_property
    def longest_inactive_customers(self) -> DataFrame:
        return rfm.longest_inactive_customers(self.rfm_base)

    # -- cohorts -------------------------------------------------------------------------------
    @cached_property
    def customer_first_month(self) -> DataFrame:
        return cohorts.customer_first_month(self.star.fact_orders)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return cohorts.cohort_retention(self.star.fact_orders)

    @cached_property
    def cohort_matrix(self) -> DataFrame:
        return cohorts.cohort_matrix(self.cohort_retention)

    @cached_property
    def cohort_curve(self) -> DataFrame:
        return cohorts.cohort_curve(self.cohort_retention)

    @cached_property
    def month1_retention_headline(self) -> DataFrame:
        return cohorts.month1_retention_headline(self.cohort_retention)

    @cached_property
    def repurchase_by_first_category(self) -> DataFrame:
        return cohorts.repurchase_by_first_category(self.star.fact_orders, self._category_of_order)

    # -- predictions ---------------------------------------------------------------------------
    @cached_property
    def repeat_purchase_probability(self) -> DataFrame:
        return predictions.repeat_purchase_probability(self.star.fact_orders)

    @cached_property
    def late_delivery_risk(self) -> DataFrame:
        return predictions.late_delivery_risk(self.star.fact_orders, self.star.dim_customer, self._category_of_order)

    @cached_property
    def category_revenue_forecast(self) -> DataFrame:
        return predictions.category_revenue_forecast(self.measures_by_product_category_month, self.star.fact_orders)

    # -- time series ---------------------------------------------------------------------------
    @cached_property
    def monthly_trend(self) -> DataFrame:
        return trends.monthly_trend(self.star.fact_orders)

    @cached_property
    def revenue_mtd(self) -> DataFrame:
        return trends.revenue_mtd(self.star.orders_with_lines, self.star.dim_date)

    @cached_property
    def revenue_month_over_month(self) -> DataFrame:
        return trends.revenue_month_over_month(self.star.orders_with_lines)

    @cached_property
    def order_status_by_month(self) -> DataFrame:
        return trends.order_status_by_month(self.star.fact_orders)

    @cached_property
    def approx_distinct_customers_by_month(self) -> DataFrame:
        return trends.approx_distinct_customers_by_month(self.star.fact_orders)

    @cached_property
    def measures_by_quarter(self) -> DataFrame:
        return trends.measures_by_quarter(self.star.fact_orders)

    @cached_property
    def orders_by_weekday(self) -> DataFrame:
        return trends.orders_by_weekday(self.star.fact_orders)

    # -- measures ------------------------------------------------------------------------------
    @cached_property
    def kpi_measures(self) -> DataFrame:
        s = self.star
        return measures.kpi_measures(s.fact_orders, s.fact_order_items, s.fact_reviews, s.dim_customer, self.rfm_base)

    @cached_property
    def measures_by_state(self) -> DataFrame:
        s = self.star
        return measures.measures_by_state(s.fact_orders, s.fact_order_items, s.fact_reviews, s.dim_customer)

    @cached_property
    def measures_by_month(self) -> DataFrame:
        s = self.star
        return measures.measures_by_month(s.fact_orders, s.fact_order_items, s.fact_reviews)

    @cached_property
    def measures_by_seller_state(self) -> DataFrame:
        s = self.star
        return measures.measures_by_seller_state(s.fact_orders, s.fact_order_items, s.fact_reviews, s.dim_seller)

    @cached_property
    def measures_by_category(self) -> DataFrame:
        return category.measures_by_category(self.star.fact_order_items, self.star.dim_product)

    @cached_property
    def customer_orders_history(self) -> DataFrame:
        return measures.customer_orders_history(self.star.fact_orders, self.star.dim_customer)

    @cached_property
    def dataset_overview(self) -> DataFrame:
        s = self.star
        return measures.dataset_overview(s.fact_orders, s.dim_customer, s.dim_product, s.dim_seller)

    # -- delivery and reviews ------------------------------------------------------------------
    @cached_property
    def dominant_category_per_order(self) -> DataFrame:
        return delivery.dominant_category_per_order(self.star.fact_order_items, self.star.dim_product)

    @cached_property
    def _category_of_order(self) -> DataFrame:
        """The dominant category, to be joined to orders: dropped orders may have one as well."""
        return delivery.dominant_category_per_order(self.star.order_lines, self.star.dim_product)

    @cached_property
    def order_review_dataset(self) -> DataFrame:
        s = self.star
        return delivery.order_review_dataset(s.fact_orders, s.fact_reviews, s.dim_customer,
                                             self._category_of_order)

    @cached_property
    def delay_review_regression(self) -> DataFrame:
        return delivery.delay_review_regression(self.order_review_dataset)

    @cached_property
    def delay_demeaned_orders(self) -> DataFrame:
        return delivery.delay_demeaned_orders(self.order_review_dataset)

    def delay_review_scatter(self, seed: int = delivery.SCATTER_SEED) -> DataFrame:
        return delivery.delay_review_scatter(self.delay_demeaned_orders, seed)

    @cached_property
    def regression_line_ends(self) -> DataFrame:
        return delivery.regression_line_ends(self.delay_demeaned_orders, self.delay_review_regression)

    @cached_property
    def ttest_slow_states(self) -> DataFrame:
        return delivery.ttest_slow_states(self.order_review_dataset)

    @cached_property
    def state_delay_review(self) -> DataFrame:
        return delivery.state_delay_review(self.order_review_dataset)

    @cached_property
    def review_by_dominant_category(self) -> DataFrame:
        return delivery.review_by_dominant_category(self.order_review_dataset)

    @cached_property
    def delay_effect_by_category(self) -> DataFrame:
        return delivery.delay_effect_by_category(self.order_review_dataset)

    @cached_property
    def seller_delivery_performance(self) -> DataFrame:
        s = self.star
        return delivery.seller_delivery_performance(s.fact_orders, s.fact_order_items, s.fact_reviews, s.dim_seller)

    @cached_property
    def measures_by_product_category_month(self) -> DataFrame:
        return category.measures_by_product_category_month(self.star.fact_orders, self.star.fact_order_items, self.star.dim_product)

    @cached_property
    def state_delay_review_sql(self) -> DataFrame:
        s = self.star
        return delivery.state_delay_review_sql(s.fact_orders, s.fact_reviews, s.dim_customer)

    def state_delay_histogram(self, state: str | None = None) -> DataFrame:
        """Histogram for ``state``; by default the state with the most reviewed deliveries."""
        chosen = state if state is not None else delivery.busiest_state(self.order_review_dataset)
        return delivery.state_delay_histogram(self.order_review_dataset, chosen)

    @cached_property
    def late_delivery_share_by_state(self) -> DataFrame:
        return delivery.late_delivery_share_by_state(self.star.fact_orders, self.star.dim_customer)

    # -- categories, sellers, payments ---------------------------------------------------------
    @cached_property
    def category_summary(self) -> DataFrame:
        return category.category_summary(self.star.fact_order_items, self.star.dim_product)

    @cached_property
    def category_headline(self) -> DataFrame:
        return category.category_headline(self.category_summary)

    @cached_property
    def top_categories(self) -> DataFrame:
        return category.top_categories(self.category_summary)

    @cached_property
    def anova_price_by_category(self) -> DataFrame:
        return category.anova_price_by_category(self.star.fact_order_items, self.star.dim_product)

    @cached_property
    def category_cross_sell(self) -> DataFrame:
        return category.category_cross_sell(self.star.fact_orders, self.star.fact_order_items, self.star.dim_product)

    @cached_property
    def seller_revenue_ranking(self) -> DataFrame:
        return category.seller_revenue_ranking(self.star.fact_order_items, self.star.dim_seller)

    @cached_property
    def primary_payment_per_order(self) -> DataFrame:
        return payments.primary_payment_per_order(self.star.fact_payments)

    @cached_property
    def anova_order_value_by_payment_type(self) -> DataFrame:
        return payments.anova_order_value_by_payment_type(self.star.fact_orders, self.primary_payment_per_order)

    @cached_property
    def payment_summary(self) -> DataFrame:
        return payments.payment_summary(self.star.fact_payments)

    @cached_property
    def payment_reconciliation(self) -> DataFrame:
        return payments.payment_reconciliation(self.star.fact_orders, self.star.fact_payments)

    # -- data quality of the star --------------------------------------------------------------
    @cached_property
    def dq_primary_keys(self) -> DataFrame:
        return quality.dq_primary_keys(self.star)

    @cached_property
    def dq_not_null(self) -> DataFrame:
        return quality.dq_not_null(self.star)

    @cached_property
    def dq_foreign_keys(self) -> DataFrame:
        return quality.dq_foreign_keys(self.star)

    @cached_property
    def dq_review_score_range(self) -> DataFrame:
        return quality.dq_review_score_range(self.star.fact_reviews)

    @cached_property
    def dq_category_domain(self) -> DataFrame:
        return quality.dq_category_domain(self.star.dim_product)

    @cached_property
    def dq_payment_type_domain(self) -> DataFrame:
        return quality.dq_payment_type_domain(self.star.fact_payments)
