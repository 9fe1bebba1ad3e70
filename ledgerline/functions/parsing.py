"""Column expressions that turn dirty export text into typed values.

All of them stay JVM-side (regular expressions and ``try_*`` builtins), so they run inside
whole-stage codegen and never raise under ANSI mode: a value that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO text: date, time, optional fraction of 1-9 digits (kept to microseconds).
ISO_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?\z"
# US text: month/day/year with seconds, no fraction.
US_TS_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"
# What remains of a money value after the currency sign and thousands separators are removed.
MONEY_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
WHITE_SPACE = " \t\n\r\f\x0b"
# Payment types the marketplace accepts, after normalisation.
KNOWN_PAYMENT_TYPES = ("credit_card", "bank_transfer", "voucher", "debit_card", "wallet")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """The text without ASCII white space at either end."""
    return F.btrim(_as_col(c), F.lit(WHITE_SPACE))


def _us_as_iso(text: Column) -> Column:
    """``MM/dd/yyyy HH:mm:ss`` with its date parts in ISO order."""
    return F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 4, 2), F.substring(text, 11, 9))


def iso_timestamp(c: Column | str) -> Column:
    """The value as TIMESTAMP_NTZ if it is ISO ``yyyy-MM-dd HH:mm:ss[.f{1,9}]`` text, else NULL."""
    text = strip(c)
    return F.when(text.rlike(ISO_TS_PATTERN), text.try_cast("timestamp_ntz"))


def us_timestamp(c: Column | str) -> Column:
    """The value as TIMESTAMP_NTZ if it is US ``MM/dd/yyyy HH:mm:ss`` text, else NULL."""
    text = strip(c)
    return F.when(text.rlike(US_TS_PATTERN), _us_as_iso(text).try_cast("timestamp_ntz"))


def parse_mixed_ts(c: Column | str) -> Column:
    """Parse a timestamp exported in either ISO or US form; anything else (blank, day-first,
    free text, impossible dates) is NULL. Fractions beyond microseconds are cut, not rounded."""
    text = strip(c)
    return (F.when(text.rlike(ISO_TS_PATTERN), text.try_cast("timestamp_ntz"))
            .when(text.rlike(US_TS_PATTERN), _us_as_iso(text).try_cast("timestamp_ntz")))


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty after trimming."""
    col = _as_col(c)
    return col.isNotNull() & (strip(col) == "")


def clean_money(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """Money text to an exact decimal: drop ``R$``/``r$`` and thousands commas, trim, then require
    a plain decimal number (``nan``, ``n/a``, ``-`` and blanks are NULL, never NaN)."""
    text = strip(F.replace(F.regexp_replace(_as_col(c), r"[Rr]\$", ""), F.lit(","), F.lit("")))
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(dtype))


def normalize_category(c: Column | str, missing: str = "unknown") -> Column:
    """Trim and lower-case a category; NULL or empty becomes ``missing``."""
    text = F.lower(strip(c))
    return F.when(text.isNull() | (text == ""), F.lit(missing)).otherwise(text)


def normalize_payment_type(c: Column | str) -> Column:
    """Trim, lower-case and turn each run of inner white space into one underscore."""
    return F.regexp_replace(F.lower(strip(c)), r"\s+", "_")


def money_to_cents(c: Column | str) -> Column:
    """A double amount rounded half up to cents as DECIMAL(18,2)."""
    return F.round(_as_col(c).cast("double"), 2).cast("decimal(18,2)")
