"""Reading the export's 12-hour text times and deriving clock fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout: MM/dd/yyyy hh:mm:ss followed by AM or PM, hh 01-12.
REPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# The same with every digit as 0.
REPORT_TIME_SHAPES = ("00/00/0000 00:00:00 AM", "00/00/0000 00:00:00 PM")


def parse_report_time(text: Column | str) -> Column:
    """Wall-clock timestamp (no zone) of a report time, or null.

    Text that is not in the exact layout, or names an impossible date, gives
    null rather than an error.  ``try_to_timestamp`` only decides whether the
    text is valid; the value comes from ``to_timestamp_ntz`` so that a time in
    a daylight-saving gap keeps the hour written.
    """
    text = F.col(text) if isinstance(text, str) else text
    fmt = F.lit(REPORT_TIME_FORMAT)
    in_layout = F.translate(text, "123456789", "0" * 9).isin(*REPORT_TIME_SHAPES) & F.substring(text, 12, 2).between("01", "12")
    readable = in_layout & F.try_to_timestamp(text, fmt).isNotNull()
    return F.when(readable, F.to_timestamp_ntz(text, fmt))


def clock_hour(ts: Column | str) -> Column:
    """Hour on a 12-hour clock, 1-12; 12 for the midnight and noon hours."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ((F.hour(ts) + 11) % 12 + 1).cast("int")


def half_day(ts: Column | str) -> Column:
    """'AM' before noon, 'PM' from noon on, null for a null time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(F.hour(ts) < 12, F.lit("AM")).when(F.hour(ts) >= 12, F.lit("PM"))


def month_of(ts: Column | str) -> Column:
    """Calendar month 1-12."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.month(ts).cast("int")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from one wall-clock time to another, whatever the session time zone."""
    gap = end - start
    field = lambda name: F.extract(F.lit(name), gap)
    seconds = (field("DAY") * 24 + field("HOUR")).cast("long") * 3600 + field("MINUTE") * 60
    return seconds * 1_000_000 + (field("SECOND") * 1_000_000).cast("long")


def hour_start(ts: str) -> Column:
    """A wall-clock time cut to its hour, whatever the session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero)
