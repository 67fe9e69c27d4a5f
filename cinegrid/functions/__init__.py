"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from cinegrid.functions.dates import valid_iso_date
from cinegrid.functions.genres import genres_to_text, map_genre_codes, parse_genre_text
from cinegrid.functions.numbers import exact_mean, exact_sum, round_half_even_2, round_half_up_2
from cinegrid.functions.text import blank_to_null, unicode_trim

__all__ = [
    "blank_to_null",
    "exact_mean",
    "exact_sum",
    "genres_to_text",
    "map_genre_codes",
    "parse_genre_text",
    "round_half_even_2",
    "round_half_up_2",
    "unicode_trim",
    "valid_iso_date",
]
