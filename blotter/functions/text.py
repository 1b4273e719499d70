"""Text normalisation for labels and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c)


def label_form(c: Column | str) -> Column:
    """Cleaned label: trimmed, lower case, each inner space replaced by '_'.

    Runs of spaces are not collapsed, so a doubled space becomes '__'.
    """
    return F.translate(F.lower(trim_spaces(c)), " ", "_")
