"""The raw order extract: eight tables with dirty text columns read as strings.

Every reader passes an explicit schema, so nothing is inferred and a malformed value can never
stop a scan: dirty columns are plain strings that the cleaning layer parses.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S), ("extracted_at", T.TimestampNTZType())),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", S), ("freight_value", S)),
    "raw_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "raw_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S)),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_weight_g", I),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "raw_product_costs": _schema(("product_id", S), ("product_cost", D)),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def _table_path(spark: SparkSession, raw_dir: str, name: str, fmt: str) -> str:
    """``<name>.<fmt>`` if the store that Spark reads has it, else ``<name>``."""
    candidate = os.path.join(raw_dir, f"{name}.{fmt}")
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(candidate)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
    return candidate if found else os.path.join(raw_dir, name)


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table under its explicit schema. CSV files are loaded by ``sources.csv_extract``, which sets broken records aside."""
    return spark.read.schema(RAW_SCHEMAS[name]).format(fmt).load(_table_path(spark, raw_dir, name, fmt))


def read_raw_stream(spark: SparkSession, raw_dir: str, name: str, max_files_per_trigger: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Open a raw table as a file stream (new files landing in the folder are new extracts)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = _table_path(spark, raw_dir, name, fmt)
    return reader.load(path)


@dataclass
class RawTables:
    """Lazily opened raw tables of one extract folder."""

    spark: SparkSession
    raw_dir: str
    fmt: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.raw_dir, name, self.fmt)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "RawTables":
        """A copy of this extract with one table replaced (for incremental batches)."""
        other = RawTables(self.spark, self.raw_dir, self.fmt, dict(self._cache))
        other._cache[name] = df
        return other
