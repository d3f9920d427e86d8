"""Column expressions shared by every operator; all run inside the JVM."""

from squadmetrics.functions.parsing import day_first_date, sheet_flag, whole_number
from squadmetrics.functions.encoding import flag_text, date_text, number_text, text_or_empty
from squadmetrics.functions.ratios import pct, hours, half_even_1dp

__all__ = [
    "day_first_date",
    "sheet_flag",
    "whole_number",
    "flag_text",
    "date_text",
    "number_text",
    "text_or_empty",
    "pct",
    "hours",
    "half_even_1dp",
]
