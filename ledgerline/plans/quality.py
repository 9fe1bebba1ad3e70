"""Data-quality reports over the raw extract and the star schema.

The star schema's declared keys, NOT NULL columns and relationships are checked explicitly;
raw-side reports profile missing values, unparseable timestamps and the order lines that the
cleaning sets aside (with the reason), so that no row disappears unexplained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import strip, KNOWN_PAYMENT_TYPES, iso_timestamp, us_timestamp
from ledgerline.operators.quality import (check_foreign_key, check_not_null, check_unique, null_or_blank_profile,
                                          out_of_range, union_all)
from ledgerline.sources.raw import RAW_TABLES

# Declared primary keys of the star tables.
PRIMARY_KEYS = {
    "dim_customer": ["customer_unique_id"],
    "dim_product": ["product_id"],
    "dim_seller": ["seller_id"],
    "dim_date": ["date_key"],
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "order_item_id"],
    "fact_payments": ["order_id", "payment_sequential"],
    "fact_reviews": ["review_id"],
}

# Columns the star schema declares NOT NULL.
NOT_NULL_COLUMNS = {
    "dim_customer": ["customer_unique_id", "customer_state"],
    "dim_product": ["product_id", "product_category_name", "product_cost"],
    "dim_seller": ["seller_id", "seller_state"],
    "dim_date": ["date_key", "year", "month_number", "month_name", "day_name", "week_of_year", "is_weekend",
                 "quarter"],
    "fact_orders": ["order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
                    "order_purchase_date", "order_estimated_delivery_date", "order_value"],
    "fact_order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                         "item_cost", "item_margin"],
    "fact_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "fact_reviews": ["review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"],
}

# Declared relationships: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("fact_orders", "customer_unique_id", "dim_customer", "customer_unique_id"),
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_order_items", "product_id", "dim_product", "product_id"),
    ("fact_order_items", "seller_id", "dim_seller", "seller_id"),
    ("fact_payments", "order_id", "fact_orders", "order_id"),
    ("fact_reviews", "order_id", "fact_orders", "order_id"),
)

# Raw timestamp columns and their tables.
RAW_TIMESTAMP_COLUMNS = (
    ("raw_orders", "order_purchase_timestamp"), ("raw_orders", "order_approved_at"),
    ("raw_orders", "order_delivered_carrier_date"), ("raw_orders", "order_delivered_customer_date"),
    ("raw_orders", "order_estimated_delivery_date"), ("raw_order_items", "shipping_limit_date"),
    ("raw_reviews", "review_creation_date"), ("raw_reviews", "review_answer_timestamp"),
)


def dq_primary_keys(star) -> DataFrame:
    return union_all([check_unique(getattr(star, t), t, keys)
                      for t, keys in PRIMARY_KEYS.items()])


def dq_not_null(star) -> DataFrame:
    return union_all([check_not_null(getattr(star, t), t, cols) for t, cols in NOT_NULL_COLUMNS.items()])


def dq_foreign_keys(star) -> DataFrame:
    return union_all([check_foreign_key(getattr(star, c), c, col, getattr(star, p), p, pc)
                      for c, col, p, pc in FOREIGN_KEYS])


def dq_review_score_range(fact_reviews: DataFrame) -> DataFrame:
    return out_of_range(fact_reviews, "review_score", 1, 5, "review_count")


def dq_category_domain(dim_product: DataFrame) -> DataFrame:
    return (dim_product.groupBy("product_category_name").agg(F.count(F.lit(1)).cast("bigint").alias("products"))
            .orderBy("product_category_name"))


def dq_payment_type_domain(fact_payments: DataFrame) -> DataFrame:
    return (fact_payments.groupBy("payment_type").agg(F.count(F.lit(1)).cast("bigint").alias("payments"))
            .withColumn("known", F.col("payment_type").isin(*KNOWN_PAYMENT_TYPES))
            .orderBy("payment_type"))


def raw_null_profile(raw) -> DataFrame:
    """Per raw table and column: rows, NULL-or-blank values and their percentage."""
    return union_all([null_or_blank_profile(raw.table(t), t) for t in RAW_TABLES])


def unparseable_timestamps(raw) -> DataFrame:
    """Per raw timestamp column: NULLs, blanks, unparseable text and the parsed ISO / US counts."""
    frames = []
    for table in dict.fromkeys(t for t, _ in RAW_TIMESTAMP_COLUMNS):
        cols = [c for t, c in RAW_TIMESTAMP_COLUMNS if t == table]
        aggs = []
        for c in cols:
            v = F.col(c)
            blank = v.isNotNull() & (strip(v) == "")
            iso, us = iso_timestamp(v).isNotNull(), us_timestamp(v).isNotNull()
            aggs += [F.count_if(v.isNull()).alias(f"{c}__n"), F.count_if(blank).alias(f"{c}__b"),
                     F.count_if(v.isNotNull() & ~blank & ~iso & ~us).alias(f"{c}__u"),
                     F.count_if(us).alias(f"{c}__us"), F.count_if(iso).alias(f"{c}__iso")]
        counts = raw.table(table).agg(*aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("nulls"),
                                  F.col(f"{c}__b").alias("blanks"), F.col(f"{c}__u").alias("unparseable"),
                                  F.col(f"{c}__us").alias("us_format"), F.col(f"{c}__iso").alias("iso_format"))
                         for c in cols])
        frames.append(counts.select(F.explode(rows).alias("r")).select(
            F.lit(table).alias("table_name"), "r.column_name",
            *[F.col(f"r.{k}").cast("bigint").alias(k) for k in ("nulls", "blanks", "unparseable", "us_format",
                                                               "iso_format")]))
    return union_all(frames)


def invalid_item_quarantine(order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Lines the cleaning drops, each with the first reason that applies. ``order_items`` are the raw lines with their
    amounts (price_amount, freight_amount)."""
    price, freight = F.col("price_amount"), F.col("freight_amount")
    known = fact_orders.select("order_id").withColumn("_known", F.lit(True))
    lines = order_items.join(known, "order_id", "left")
    reason = (F.when(price.isNull(), "unparseable_price")
              .when(freight.isNull(), "unparseable_freight")
              .when(price < 0, "negative_price")
              .when(freight < 0, "negative_freight")
              .when(F.col("_known").isNull(), "unknown_order"))
    return (lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("order_id", "order_item_id", "price", "freight_value", "reason"))
