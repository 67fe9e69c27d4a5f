"""Genre list handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted item of a printed list: 'Action' or "Children's".
_QUOTED_ITEM = r"""'([^']*)'|"([^"]*)\""""
# A whole printed list of quoted items, such as ['Action', "Children's"] or [].
_LIST_TEXT = r"""^\s*\[\s*(?:(?:'[^']*'|"[^"]*")\s*(?:,\s*(?:'[^']*'|"[^"]*")\s*)*,?\s*)?\]\s*$"""


def parse_genre_text(col: Column | str) -> Column:
    """Parse list text like ``['Action', 'Drama']`` into ``array<string>``.

    Items may use single or double quotes and keep their order.  Null, ``[]``
    and text that is not such a list give an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    items = F.regexp_extract_all(c, F.lit(_QUOTED_ITEM), 0)
    unquoted = F.transform(items, lambda s: F.substring(s, 2, F.length(s) - 2))
    empty = F.array().cast("array<string>")
    return F.when(c.rlike(_LIST_TEXT), unquoted).otherwise(empty)


def map_genre_codes(codes: Column | str, code_map: Column) -> Column:
    """Map integer genre codes to names through a map column.

    Unknown codes are dropped, order and repeats are kept; null gives ``[]``.
    """
    c = F.col(codes) if isinstance(codes, str) else codes
    names = F.filter(F.transform(c, lambda x: F.try_element_at(code_map, x)), lambda n: n.isNotNull())
    return F.coalesce(names, F.array().cast("array<string>"))


def count_unknown_codes(codes: Column | str, code_map: Column) -> Column:
    """Number of codes of the list missing from the map (0 for a null list)."""
    c = F.col(codes) if isinstance(codes, str) else codes
    unknown = F.filter(c, lambda x: F.try_element_at(code_map, x).isNull())
    return F.coalesce(F.size(unknown), F.lit(0))


def genres_to_text(col: Column | str) -> Column:
    """Flatten a genre array to ``[Action, Drama]`` text, without quotes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("["), F.array_join(c, ", "), F.lit("]"))
