"""The written star schema: Parquet tables under one folder, overwritten on every run."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

STAR_TABLES: tuple[str, ...] = (
    "dim_customer", "dim_product", "dim_seller", "dim_date",
    "fact_orders", "fact_order_items", "fact_payments", "fact_reviews",
)
# The column by which the stored fact_orders is partitioned: yyyy-MM of the purchase, or none.
PURCHASE_MONTH = "purchase_month"


def write_table(df: DataFrame, out_dir: str, name: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``out_dir/name`` with ``df`` as Parquet; a rerun replaces, never appends."""
    path = os.path.join(out_dir, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass
class StarFiles:
    """Star tables read back from a folder written by the star-schema load.

    Exposes the same attribute names as the in-memory build, so every analysis runs unchanged on
    either. ``fact_orders`` has ``purchase_month`` besides; a filter on it reads those months alone.
    """

    spark: SparkSession
    star_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STAR_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(os.path.join(self.star_dir, name))
        return self._cache[name]

    @property
    def order_lines(self) -> DataFrame:
        return self.fact_order_items

    @property
    def orders_with_lines(self) -> DataFrame:
        """fact_orders plus the number of valid lines, derived from the written item table."""
        from pyspark.sql import functions as F

        lines = self.fact_order_items.groupBy("order_id").agg(F.count("*").alias("n_lines"))
        return (self.fact_orders.join(lines, "order_id", "left")
                .withColumn("n_lines", F.coalesce("n_lines", F.lit(0))))
