"""Column expressions shared by the operators (built-in Spark functions only)."""

from blotter.functions.counting import incident_count
from blotter.functions.text import label_form, trim_spaces
from blotter.functions.timeparse import clock_hour, elapsed_micros, half_day, hour_start, month_of, parse_report_time

__all__ = [
    "clock_hour",
    "elapsed_micros",
    "half_day",
    "hour_start",
    "incident_count",
    "label_form",
    "month_of",
    "parse_report_time",
    "trim_spaces",
]
