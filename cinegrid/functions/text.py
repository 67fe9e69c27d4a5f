"""String cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space: (?U) makes \s match the
# White_Space property (tabs, CR/LF, no-break space, ideographic space, ...).
# Plain trim() only removes ASCII spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = unicode_trim(col)
    return F.when(F.length(t) > 0, t)
