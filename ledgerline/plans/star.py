"""The cleaning job: raw extract -> four dimensions and four facts, plus the cleaning log.

:class:`Star` builds every table lazily from a :class:`~ledgerline.sources.raw.RawTables`; nothing
runs until an action. Shuffles are placed so that a hot key never concentrates on one task:

* orders are deduplicated with a struct ``max`` per ``order_id``, and the
  per-order line totals are aggregated by the same key, so the two meet without a further
  exchange before the customer mapping;
* the person of an order-scoped customer id is found with a join on ``customer_id`` (unique per
  row), never on the skewed person key;
* items reach their order only through a left-semi join on ``order_id``.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import (strip, clean_money, day_name, fractional_days, is_weekend, money_to_cents, month_key, month_name,
                                  normalize_category, normalize_payment_type, parse_mixed_ts)
from ledgerline.operators.ranking import reliable_checkpoint
from ledgerline.operators.scalars import with_scalars
from ledgerline.operators.cleaning import collapse_entity, exact_median_decimal, fk_filter, latest_per_key, step_row
from ledgerline.plans.quality import invalid_item_quarantine
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.sources.raw import RawTables
from ledgerline.sources.star import PURCHASE_MONTH, STAR_TABLES, write_table

ORDER_TS_COLUMNS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date")

FACT_ORDER_COLUMNS = ("order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
                      "order_purchase_date", "order_approved_at", "order_delivered_carrier_date",
                      "order_delivered_customer_date", "order_estimated_delivery_date", "delivery_delay_days",
                      "order_value")

# Fallback cost share of the list price for a line whose product has no catalogue entry.
FALLBACK_COST_SHARE = "0.65"


def distinct_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per order-scoped ``customer_id`` (repeated export rows are copies), with their number as n_rows."""
    return latest_per_key(raw_customers, ["customer_id"], [], copies="n_rows")


def valid_item_lines(order_items: DataFrame) -> DataFrame:
    """Lines with their amounts as price and freight_value, kept when both are present and >= 0."""
    return (order_items.filter((F.col("price_amount") >= 0) & (F.col("freight_amount") >= 0)).drop("price", "freight_value")
            .withColumnsRenamed({"price_amount": "price", "freight_amount": "freight_value"}))


def order_line_totals(valid_items: DataFrame) -> DataFrame:
    """Per order: value of its valid lines (price + freight) and their count."""
    return valid_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("_lines_value"),
        F.count(F.lit(1)).alias("n_lines"))


def conform_orders(orders: DataFrame, customer_map: DataFrame, line_totals: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Deduplicated raw orders -> fact_orders rows plus ``n_lines``: parsed timestamps, the person
    of the order, delay and order value. Orders without a known customer are dropped, or with
    ``keep_unknown`` kept without a person."""
    return conform_valued_orders(orders.join(line_totals, "order_id", "left"), customer_map, keep_unknown)


def conform_valued_orders(orders: DataFrame, customer_map: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """``conform_orders`` for orders that are already joined to their line totals."""
    parsed = orders.select(
        "order_id", "customer_id", "order_status",
        *[parse_mixed_ts(c).alias(c) for c in ORDER_TS_COLUMNS], "_lines_value", "n_lines")
    mapped = parsed.join(customer_map, "customer_id", "left" if keep_unknown else "inner")
    return mapped.select(
        "order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
        fractional_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_delay_days"),
        F.coalesce(F.col("_lines_value"), F.lit(0)).cast("decimal(18,2)").alias("order_value"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"))


def build_calendar(lo: F.Column, hi: F.Column, bounds: DataFrame) -> DataFrame:
    """dim_date rows for every day from ``lo`` to ``hi`` (a one-row ``bounds`` frame)."""
    days = bounds.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(
        F.date_format("d", "yyyy-MM-dd").alias("date_key"),
        F.year("d").alias("year"), F.month("d").alias("month_number"),
        month_name("d").alias("month_name"), day_name("d").alias("day_name"),
        F.weekofyear("d").alias("week_of_year"), is_weekend("d").alias("is_weekend"),
        F.quarter("d").alias("quarter"))


class Star:
    """The star schema of one raw extract, built lazily.

    Attributes ``dim_customer``, ``dim_product``, ``dim_seller``, ``dim_date``, ``fact_orders``,
    ``fact_order_items``, ``fact_payments`` and ``fact_reviews`` are DataFrames with the declared
    columns; ``cleaning_log`` reports every step.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> "Star":
        return cls(RawTables(spark, raw_dir, fmt))

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # -- customers -------------------------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return distinct_customers(self.raw.raw_customers)

    @cached_property
    def customer_map(self) -> DataFrame:
        return self.customers.select("customer_id", "customer_unique_id")

    @cached_property
    def dim_customer(self) -> DataFrame:
        filled = self.customers.withColumn("customer_state", F.coalesce("customer_state", F.lit("Unknown")))
        return collapse_entity(
            filled, "customer_unique_id", ["customer_city", "customer_state", "customer_zip_code_prefix"],
            preference=[(F.col("customer_state") == "Unknown"), F.col("customer_id")])

    # -- products and sellers ----------------------------------------------------------------
    @cached_property
    def product_costs(self) -> DataFrame:
        return self.raw.raw_product_costs.select(
            "product_id", F.round("product_cost", 2).cast("decimal(18,2)").alias("catalogue_cost"))

    @cached_property
    def products_with_cost(self) -> DataFrame:
        return self.raw.raw_products.join(self.product_costs, "product_id", "left")

    @cached_property
    def dim_product(self) -> DataFrame:
        with_cost = self.products_with_cost
        median = exact_median_decimal(with_cost.filter(F.col("catalogue_cost").isNotNull()), "catalogue_cost")
        return with_scalars(with_cost, median).select(
            "product_id",
            normalize_category("product_category_name").alias("product_category_name"),
            F.col("product_weight_g").cast("double").alias("product_weight_g"),
            "product_length_cm", "product_height_cm", "product_width_cm",
            F.coalesce("catalogue_cost", "median").cast("decimal(18,2)").alias("product_cost"))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self.raw.raw_sellers.select(
            "seller_id", F.coalesce("seller_city", F.lit("unknown")).alias("seller_city"),
            "seller_state", "seller_zip_code_prefix")

    # -- orders ------------------------------------------------------------------------------
    @cached_property
    def orders_dedup(self) -> DataFrame:
        """The latest state of each order, with the number of its raw rows as n_rows."""
        return latest_per_key(self.raw.raw_orders, ["order_id"], ["extracted_at"], mostly_unique=True, copies="n_rows")

    @cached_property
    def order_items(self) -> DataFrame:
        """The raw lines, and what their price and freight texts amount to."""
        return self.raw.raw_order_items.withColumns({"price_amount": clean_money("price"), "freight_amount": clean_money("freight_value")})

    @cached_property
    def valid_items(self) -> DataFrame:
        return valid_item_lines(self.order_items)

    @cached_property
    def valued_orders(self) -> DataFrame:
        """orders_dedup with the line totals. Both sides are dealt out by order, so they meet without another shuffle."""
        return self.orders_dedup.join(order_line_totals(self.valid_items), "order_id", "left")

    @property
    def order_lines(self) -> DataFrame:
        """What to join to orders: all valid lines, those of dropped orders included, so no order has to be built to find them."""
        return self.valid_items

    @cached_property
    def orders_with_lines(self) -> DataFrame:
        """fact_orders plus ``n_lines``, the number of its valid lines."""
        return conform_valued_orders(self.valued_orders, self.customer_map)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.orders_with_lines.select(*FACT_ORDER_COLUMNS)

    def pin_orders(self) -> "Star":
        """Materialise the conformed orders once in the checkpoint directory.

        Every table built afterwards (facts kept to clean orders, the calendar, the log) reads
        them instead of re-running deduplication, timestamp parsing and the customer mapping.
        Call before any order-derived table is used.
        """
        if "fact_orders" in self.__dict__:
            raise RuntimeError("pin_orders() must run before fact_orders is built")
        self.__dict__["orders_with_lines"] = reliable_checkpoint(self.orders_with_lines)
        return self

    def pin_sources(self) -> "Star":
        """Store what several tables are built from, each once, and then the orders: no raw table is read again but for
        its number of rows, which Parquet tells without reading any.

        The log then counts stored rows. Counts observed on the way would be wrong after the loss of an executor, as
        a stage that runs again counts its rows again."""
        sources = ("customers", "order_items", "products_with_cost", "valued_orders")
        for name in (*sources, "orders_dedup"):
            if name in self.__dict__:
                raise RuntimeError(f"pin_sources() must run before {name} is built")
        for name in sources:
            self.__dict__[name] = reliable_checkpoint(getattr(type(self), name).func(self))
        self.__dict__["orders_dedup"] = self.valued_orders.drop("_lines_value", "n_lines")
        return self.pin_orders()

    @cached_property
    def dim_date(self) -> DataFrame:
        bounds = self.fact_orders.agg(
            F.min("order_purchase_date").alias("lo"),
            F.max(F.to_date("order_estimated_delivery_date")).alias("hi"))
        return build_calendar(F.col("lo"), F.col("hi"), bounds.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull()))

    # -- other facts -------------------------------------------------------------------------
    @cached_property
    def fact_order_items(self) -> DataFrame:
        lines = fk_filter(self.valid_items, self.fact_orders, "order_id")
        costs = self.dim_product.select("product_id", "product_cost")
        fallback = F.col("price").cast("decimal(20,4)") * F.lit(FALLBACK_COST_SHARE).cast("decimal(3,2)")
        cost = F.coalesce(F.col("product_cost").cast("decimal(20,4)"), fallback).cast("decimal(20,4)")
        return (lines.join(costs, "product_id", "left")
                .withColumn("item_cost", cost)
                .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                        "item_cost",
                        F.round(F.col("price") - F.col("item_cost"), 2).cast("decimal(18,2)").alias("item_margin")))

    @cached_property
    def fact_payments(self) -> DataFrame:
        payments = fk_filter(self.raw.raw_payments, self.fact_orders, "order_id")
        return payments.select(
            "order_id", "payment_sequential", normalize_payment_type("payment_type").alias("payment_type"),
            "payment_installments", money_to_cents("payment_value").alias("payment_value"))

    @cached_property
    def review_texts(self) -> DataFrame:
        """Reviews of clean orders whose two dates parse, with title and message."""
        parsed = self.raw.raw_reviews.select(
            "review_id", "order_id", "review_score",
            parse_mixed_ts("review_creation_date").alias("review_creation_date"),
            parse_mixed_ts("review_answer_timestamp").alias("review_answer_timestamp"), "review_comment_title", "review_comment_message")
        dated = parsed.filter(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
        return fk_filter(dated, self.fact_orders, "order_id")

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self.review_texts.drop("review_comment_title", "review_comment_message")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- the log -----------------------------------------------------------------------------
    @cached_property
    def cleaning_log(self) -> DataFrame:
        raw = self.raw
        n = F.count(F.lit(1))
        before = F.coalesce(F.sum("n_rows"), F.lit(0)).alias("before")
        orders = self.orders_dedup.agg(before, n.alias("after"))
        customers = self.customers.agg(before, n.alias("after"), F.count_if(F.col("customer_state").isNull()).alias("nulls"))
        mapped = with_scalars(self.orders_dedup.agg(n.alias("before")), self.fact_orders.agg(n.alias("after")))
        items = with_scalars(self.order_items.agg(n.alias("before")), self.valid_items.agg(n.alias("after")))
        trimmed_cat = strip("product_category_name")
        products = self.products_with_cost.agg(
            n.alias("rows"), F.count_if(trimmed_cat.isNull() | (trimmed_cat == "")).alias("cat"),
            F.count_if(F.col("catalogue_cost").isNull()).alias("cost"))
        sellers = raw.raw_sellers.agg(n.alias("rows"), F.count_if(F.col("seller_city").isNull()).alias("nulls"))
        reviews = with_scalars(raw.raw_reviews.agg(n.alias("before")), self.fact_reviews.agg(n.alias("after")))
        b, a = F.col("before"), F.col("after")
        rows = [
            orders.select(*step_row(1, "drop_duplicate_orders", b, a, b - a)),
            customers.select(*step_row(2, "drop_duplicate_customers", b, a, b - a)),
            mapped.select(*step_row(3, "map_orders_to_customer", b, a, b - a)),
            items.select(*step_row(4, "drop_invalid_item_values", b, a, b - a)),
            customers.select(*step_row(5, "impute_customer_state", a, a, F.col("nulls"))),
            products.select(*step_row(6, "impute_product_category", F.col("rows"), F.col("rows"), F.col("cat"))),
            products.select(*step_row(7, "impute_product_cost", F.col("rows"), F.col("rows"), F.col("cost"))),
            sellers.select(*step_row(8, "impute_seller_city", F.col("rows"), F.col("rows"), F.col("nulls"))),
            reviews.select(*step_row(9, "finalize_reviews", b, a, b - a)),
        ]
        log = rows[0]
        for row in rows[1:]:
            log = log.unionByName(row)
        return log


def default_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the session's (shared) checkpoint directory."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


class PinnedStar:
    """The eight star tables of a build, each materialised once in the checkpoint directory.

    Reports evaluate a dozen analyses over the same tables; pinning them first runs the cleaning
    once and gives every analysis a short lineage to plan and recompute.
    """

    def __init__(self, star: Star):
        star.pin_orders()
        self.orders_with_lines = star.orders_with_lines
        self.fact_orders = self.orders_with_lines.select(*FACT_ORDER_COLUMNS)
        for name in STAR_TABLES:
            if name != "fact_orders":
                setattr(self, name, reliable_checkpoint(star.table(name)))
        self.order_lines = self.fact_order_items


def write_star(star: Star, out_dir: str) -> dict[str, str]:
    """Write the eight star tables (overwrite), the order lines that the cleaning drops, each with its
    reason, and the cleaning log as JSON; return their paths.

    What several tables are built from is stored first, and the log counts the written tables, so the load reads
    each raw table once.
    """
    star.pin_sources()
    paths = {}
    for name in STAR_TABLES:
        df = star.table(name)
        if name == "fact_orders":  # by month, so that a query of some months reads no others
            df = df.withColumn(PURCHASE_MONTH, F.coalesce(month_key("order_purchase_date"), F.lit("none"))).hint("rebalance", PURCHASE_MONTH)
            paths[name] = write_table(df, out_dir, name, [PURCHASE_MONTH])
        else:
            paths[name] = write_table(df, out_dir, name)
            star.__dict__[name] = star.spark.read.parquet(paths[name])
    paths["quarantined_order_items"] = write_table(invalid_item_quarantine(star.order_items, star.fact_orders), out_dir,
                                                   "quarantined_order_items")
    log_path = os.path.join(out_dir, "cleaning_log")
    star.cleaning_log.coalesce(1).write.mode("overwrite").json(log_path)
    paths["cleaning_log"] = log_path
    return paths


def star_schema_load(spark: SparkSession, raw_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Whole cleaning job: read the raw extract, write the star schema and the cleaning log, and
    return one row per written table with the number of rows written."""
    target = out_dir or default_output_dir(spark, "star")
    paths = write_star(Star.from_raw(spark, raw_dir, fmt), target)
    counts = [spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in STAR_TABLES]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result

