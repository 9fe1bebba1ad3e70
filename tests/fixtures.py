"""Small hand-made raw extracts for unit tests.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.sources.raw import RAW_SCHEMAS, RawTables


def raw_tables(spark: SparkSession, **tables: list[tuple]) -> RawTables:
    """A RawTables whose tables are the given rows (missing tables are empty)."""
    raw = RawTables(spark, "in-memory")
    for name, schema in RAW_SCHEMAS.items():
        raw._cache[name] = spark.createDataFrame(tables.get(name, []), schema)
    return raw


def order(order_id, customer_id, status, purchase, delivered=None, estimated="2016-01-20 00:00:00",
          extracted="2016-02-01 00:00:00", approved=None, carrier=None):
    import datetime as dt

    return (order_id, customer_id, status, purchase, approved, carrier, delivered, estimated,
            dt.datetime.fromisoformat(extracted))


def customer(customer_id, person, state="SP", city="city", zip_code=1000):
    return (customer_id, person, zip_code, city, state)


def item(order_id, item_id, price, freight="1.00", product="p1", seller="s1"):
    return (order_id, item_id, product, seller, "2016-01-06 00:00:00", price, freight)


def product(product_id, category="toys"):
    return (product_id, category, 100, 1.0, 1.0, 1.0)
