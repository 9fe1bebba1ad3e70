"""Readers and writers: the raw extract (explicit schemas) and the star-schema tables."""

from ledgerline.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables, read_raw, read_raw_stream
from ledgerline.sources.star import STAR_TABLES, StarFiles, write_table

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "read_raw", "read_raw_stream",
           "STAR_TABLES", "StarFiles", "write_table"]
