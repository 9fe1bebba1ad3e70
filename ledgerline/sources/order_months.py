"""fact_orders stored by purchase month, and brought up to date by rewriting only the months that change.

Orders lie in folders by month and by the refresh that wrote them. Files are never changed: a refresh adds the months
that it changes as a whole, and at the end a list of the current refresh of each month. Only that list, once written,
makes the new months count, so a stop at any moment leaves the table as it was, and readers keep what they opened.
Superseded months stay on disk until the owner of the table removes them.

Extracts have to arrive in the order in which they were taken. Repeating the last one changes nothing."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import month_key
from ledgerline.operators.ranking import reliable_checkpoint
from ledgerline.plans.star import FACT_ORDER_COLUMNS
from ledgerline.streaming.orders import committed_versions, version_path

NO_MONTH = "none"
REPORT = "month string, orders_before bigint, orders_after bigint, changed_orders bigint, rewritten boolean"


def _current_months(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The refresh that holds each month, from the newest complete list."""
    versions = committed_versions(spark, os.path.join(table_dir, "lists"))
    if not versions:
        return {}
    path = version_path(os.path.join(table_dir, "lists"), versions[-1])
    return {row.month: row.refresh for row in spark.read.schema("month string, refresh string").parquet(path).collect()}


def read_order_months(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """The current orders with extracted_at and month ('yyyy-MM', or 'none'). A filter on month reads no other month."""
    current = _current_months(spark, table_dir)
    if not current:
        if schema is None:
            raise FileNotFoundError(f"no orders under {table_dir}")
        return spark.createDataFrame([], schema)
    stored = spark.read.option("basePath", os.path.join(table_dir, "orders")).parquet(
        *(os.path.join(table_dir, "orders", f"month={month}", f"refresh={refresh}") for month, refresh in current.items()))
    return stored.drop("refresh")


def _same(columns: tuple[str, ...], left: str, right: str) -> Column:
    return F.struct(*(F.col(f"{left}.{c}") for c in columns)).eqNullSafe(F.struct(*(F.col(f"{right}.{c}") for c in columns)))


def refresh_order_months(spark: SparkSession, table_dir: str, incoming: DataFrame) -> DataFrame:
    """Bring the table under ``table_dir`` up to date with ``incoming``, or create it, and report on the months.

    ``incoming`` holds the latest state of each order of an extract: the columns of fact_orders and extracted_at. An order
    without a person belongs to no known customer and leaves the table. An order changes a month if its row there is new,
    gone or different; one that moves to another month changes both. The report has one row per month."""
    columns = [*FACT_ORDER_COLUMNS, "extracted_at"]
    new = incoming.select(*columns, F.coalesce(month_key("order_purchase_date"), F.lit(NO_MONTH)).alias("month"))
    current = read_order_months(spark, table_dir, new.schema).select(*new.columns)
    pairs = (new.select("order_id", F.struct(*new.columns).alias("new"))
             .join(current.select("order_id", F.struct(*new.columns).alias("old")), "order_id", "left")
             .where("old IS NULL OR new.extracted_at >= old.extracted_at")
             .withColumn("new", F.when(F.col("new.customer_unique_id").isNotNull(), F.col("new"))))
    changed = reliable_checkpoint(pairs.where(~_same(FACT_ORDER_COLUMNS, "new", "old")))
    months = F.array_compact(F.array_distinct(F.array("old.month", "new.month")))
    moves = {row.month: row for row in changed.select("old", "new", F.explode(months).alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("changed"), F.count_if(F.col("new.month") == F.col("month")).alias("came"),
        F.count_if(F.col("old.month") == F.col("month")).alias("left")).collect()}
    before = {row.month: row["count"] for row in current.groupBy("month").count().collect()}
    after = {month: before.get(month, 0) + (moves[month].came - moves[month].left if month in moves else 0) for month in {*before, *moves}}
    if moves:
        stays = current.where(F.col("month").isin(*moves)).join(changed.select("order_id"), "order_id", "left_anti")
        refresh = f"r{uuid.uuid4().hex}"
        (stays.unionByName(changed.where("new IS NOT NULL").select("new.*")).withColumn("refresh", F.lit(refresh)).hint("rebalance", "month")
         .write.mode("append").partitionBy("month", "refresh").parquet(os.path.join(table_dir, "orders")))
        held = {month: refresh if month in moves else old for month, old in {**_current_months(spark, table_dir), **dict.fromkeys(moves, refresh)}.items()
                if after[month]}
        lists = os.path.join(table_dir, "lists")
        spark.createDataFrame([*held.items()], "month string, refresh string").coalesce(1).write.parquet(
            version_path(lists, max(committed_versions(spark, lists, complete=False), default=0) + 1))
    return spark.createDataFrame([(month, before.get(month, 0), after[month], moves[month].changed if month in moves else 0, month in moves)
                                  for month in sorted(after)], REPORT)
