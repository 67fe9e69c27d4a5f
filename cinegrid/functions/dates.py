"""Date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two ASCII digits; \z so a trailing newline never passes.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def valid_iso_date(col: Column | str) -> Column:
    """The date a `YYYY-MM-DD` text names, or null if it is not a real calendar date.

    `2024-02-30`, `2024`, `15/03/2024`, `TBA`, empty and null all give null.
    Year 0000 is rejected as it has no calendar date.
    """
    c = F.col(col) if isinstance(col, str) else col
    well_formed = c.rlike(_ISO_DATE) & ~c.startswith("0000")
    return F.when(well_formed, F.try_to_date(c, "yyyy-MM-dd"))
