"""Column-level helpers shared by the operators."""

from timberline.functions.dates import date_from_key, key_from_date, month_start, trailing_window
from timberline.functions.keys import padded_id, sku_key
from timberline.functions.ratios import null_unless_positive, ratio_or_null, ratio_or_zero

__all__ = [
    "date_from_key",
    "key_from_date",
    "month_start",
    "trailing_window",
    "padded_id",
    "sku_key",
    "null_unless_positive",
    "ratio_or_null",
    "ratio_or_zero",
]
