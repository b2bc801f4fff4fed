"""Column expressions shared by the jobs: text predicates, number and date parsing."""

from tillroll.functions.text import (
    DECIMAL_TEXT,
    INT_TEXT,
    TIMESTAMP_TEXT,
    is_blank,
    is_int32_text,
    is_decimal_text,
    longer_than,
    parse_decimal,
    parse_int32,
    parse_timestamp,
    decimal_places,
)
from tillroll.functions.dates import excel_day_to_date, period_start, to_day
from tillroll.functions.money import discount_rate, line_revenue, rounded_mean

__all__ = [
    "DECIMAL_TEXT",
    "INT_TEXT",
    "TIMESTAMP_TEXT",
    "is_blank",
    "is_int32_text",
    "is_decimal_text",
    "longer_than",
    "parse_decimal",
    "parse_int32",
    "parse_timestamp",
    "decimal_places",
    "excel_day_to_date",
    "period_start",
    "to_day",
    "discount_rate",
    "line_revenue",
    "rounded_mean",
]
