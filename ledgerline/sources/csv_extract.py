"""Load a raw extract that arrives as CSV files.

Cells may hold line breaks, quotes (doubled), backslashes and white space; all of it arrives as it was. A record
with too few or too many fields, or with text where its column holds numbers, is set aside with its source table.
As a record may span lines, a file is read by one task: a large table should come as many files."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.quality import column_profile, union_all
from ledgerline.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables
from ledgerline.sources.star import write_table

RECORD = "_record"
BROKEN_RECORDS = "broken_records"


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of the CSV files at ``path``, which have a header each. ``_record`` is the text of a broken one, else NULL."""
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": "\n", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "columnNameOfCorruptRecord": RECORD}
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())])).options(**options).csv(path)


def load_csv_extract(spark: SparkSession, csv_dir: str, out_dir: str) -> RawTables:
    """Load the eight raw tables from ``csv_dir``, each a file or folder ``<name>.csv``, into Parquet tables under ``out_dir``,
    replacing those of an earlier run, and give the loaded tables.

    Broken records go to the table ``broken_records`` there, with table_name and record."""
    broken = []
    for name in RAW_TABLES:
        # Kept on disk while both tables are written, so that the text is parsed once.
        records = read_csv_records(spark, os.path.join(csv_dir, f"{name}.csv"), RAW_SCHEMAS[name]).persist(StorageLevel.DISK_ONLY)
        write_table(records.filter(F.col(RECORD).isNull()).drop(RECORD), out_dir, f"{name}.parquet")
        broken.append(write_table(records.filter(F.col(RECORD).isNotNull()).select(F.lit(name).alias("table_name"), F.col(RECORD).alias("record")),
                                  os.path.join(out_dir, BROKEN_RECORDS), f"table={name}"))
        records.unpersist()
    return RawTables(spark, out_dir)


def read_broken_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("table_name string, record string").parquet(os.path.join(out_dir, BROKEN_RECORDS)).select("table_name", "record")


def load_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per table and column of a loaded extract: loaded rows, broken records of the table, and what fills the column."""
    raw = RawTables(spark, out_dir)
    broken = read_broken_records(spark, out_dir).groupBy("table_name").agg(F.count(F.lit(1)).alias("broken_records"))
    profile = union_all([column_profile(raw.table(name), name) for name in RAW_TABLES])
    return profile.join(broken, "table_name", "left").select(
        "table_name", "column_name", F.col("rows").alias("loaded_rows"), F.coalesce("broken_records", F.lit(0)).cast("bigint").alias("broken_records"),
        "filled_values", "distinct_values", "text_length")
