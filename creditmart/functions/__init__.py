"""Column-level rules: lenient parsing, cleaning and derived measures."""

from creditmart.functions.measures import (
    days_past_due,
    default_label,
    dpd_bucket,
    first_missed_date,
    installments_missed,
    positive_flag,
    safe_ratio,
)
from creditmart.functions.parsing import (
    clean_numeric_text,
    floor_at_zero,
    is_missing,
    lenient_float,
    lenient_int,
    null_negatives,
    null_outside_range,
    null_placeholder_pattern,
    null_placeholder_token,
    parse_date,
    parse_duration_months,
    strip_underscores,
    zero_if_missing,
)

__all__ = [
    "clean_numeric_text", "days_past_due", "default_label", "dpd_bucket",
    "first_missed_date", "floor_at_zero", "installments_missed", "is_missing",
    "lenient_float", "lenient_int", "null_negatives", "null_outside_range",
    "null_placeholder_pattern", "null_placeholder_token", "parse_date",
    "parse_duration_months", "positive_flag", "safe_ratio", "strip_underscores",
    "zero_if_missing",
]
