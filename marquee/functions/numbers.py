"""Exact numeric expressions: star validation, floor division, half-up labels.

Labels such as '4.13' or '12.50%' round the exact fraction half up. They are
computed in integer arithmetic so that a mean like 4.125 never turns into
4.12 through its binary floating-point value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid star values: half steps from 0.5 to 5.0.
STAR_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def is_star_value(rating: Column) -> Column:
    """True only for one of the ten half-star values (NULL and NaN are false)."""
    return F.coalesce(rating.isin(*STAR_VALUES), F.lit(False))


def floor_div(num: Column, den: Column) -> Column:
    """floor(num / den) for integral ``num`` and positive integral ``den``, exactly."""
    return F.call_function("div", num - F.pmod(num, den), den)


def half_up_hundredths(num: Column, den: Column, scale: int = 100) -> Column:
    """round_half_up(scale * num / den) for integers, with ``den`` > 0, as a long."""
    return floor_div(F.lit(2 * scale) * num + den, F.lit(2) * den)


def hundredths_label(hundredths: Column, suffix: str = "") -> Column:
    """Format an integer count of hundredths as text with two decimals, e.g. 413 -> '4.13'."""
    magnitude = F.abs(hundredths)
    body = F.format_string(
        "%d.%02d" + suffix.replace("%", "%%"),
        F.call_function("div", magnitude, F.lit(100)),
        F.pmod(magnitude, F.lit(100)),
    )
    return F.when(hundredths < 0, F.concat(F.lit("-"), body)).otherwise(body)


def half_stars(rating: Column) -> Column:
    """A valid star value as an exact count of half stars (0.5 -> 1, 5.0 -> 10)."""
    return (rating * 2).cast("long")
