"""Column expressions shared by the cleaning and analysis layers."""

from ledgerline.functions.dates import (day_name, fractional_days, is_weekend, month_index, month_key,
                                        month_key_to_number, month_name, month_number)
from ledgerline.functions.parsing import (KNOWN_PAYMENT_TYPES, clean_money, is_blank, iso_timestamp,
                                          money_to_cents, normalize_category, normalize_payment_type,
                                          parse_mixed_ts, strip, us_timestamp)

__all__ = [
    "KNOWN_PAYMENT_TYPES", "clean_money", "day_name", "fractional_days", "is_blank", "is_weekend",
    "iso_timestamp", "money_to_cents", "month_index", "month_key", "month_key_to_number", "month_name",
    "month_number", "normalize_category", "normalize_payment_type", "parse_mixed_ts", "us_timestamp",
]
