"""Text expressions: blank trimming, title and year splitting, genre sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (controls, tab, newline, space) count as blanks
# at the ends of a title; Spark's own trim removes only spaces.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A trimmed title that ends with a bracketed, all-digit release year.
_TITLE_WITH_YEAR = r"(?s)^(.*)[(]([0-9]+)[)]\z"

# ASCII whitespace (space, tab, LF, CR, FF, VT) at either end of a field or answer.
_ASCII_SPACE_EDGES = r"^[ \t\n\r\f\x0b]+|[ \t\n\r\f\x0b]+\z"


def trim_control_blanks(c: Column) -> Column:
    """Remove characters <= U+0020 at both ends."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def trim_ascii_whitespace(c: Column) -> Column:
    """Remove ASCII whitespace (space, tab, CR, LF, FF, VT) at both ends."""
    return F.regexp_replace(c, _ASCII_SPACE_EDGES, "")


def title_has_year(trimmed: Column) -> Column:
    return trimmed.rlike(_TITLE_WITH_YEAR)


def title_without_year(trimmed: Column) -> Column:
    """The trimmed text before the last '(' when the title ends in '(digits)'."""
    return F.when(
        title_has_year(trimmed), trim_control_blanks(F.regexp_extract(trimmed, _TITLE_WITH_YEAR, 1))
    ).otherwise(trimmed)


def title_year(trimmed: Column) -> Column:
    """The bracketed digits at the end of the title as an int, else NULL."""
    digits = F.regexp_extract(trimmed, _TITLE_WITH_YEAR, 2)
    return F.when(title_has_year(trimmed), digits.try_cast("int"))


def genre_set(genres: Column) -> Column:
    """Split at '|', drop empty pieces and duplicates, sort by code point; NULL gives []."""
    pieces = F.split(F.coalesce(genres, F.lit("")), r"[|]", -1)
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda g: g != F.lit(""))))
