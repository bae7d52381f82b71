"""Column expressions that turn label counts into what the report page shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.scoring import NEGATIVE, POSITIVE

# Emoji and colour per label; any other label, including NULL, is neutral.
NEGATIVE_EMOJI, NEGATIVE_COLOR = "\U0001F621", "#cc422c"   # pouting face
POSITIVE_EMOJI, POSITIVE_COLOR = "\U0001F604", "#2cca3a"   # smiling face with open mouth
OTHER_EMOJI, OTHER_COLOR = "\U0001F610", "#e8da3a"         # neutral face


def parse_count(count_text: Column) -> Column:
    """Leading integer of a count given as text.

    Optional leading white space, an optional sign, then decimal digits;
    anything after is ignored. NULL when there are no digits or the value
    does not fit a BIGINT.
    """
    digits = F.regexp_extract(count_text, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def emoji(label: Column) -> Column:
    return (
        F.when(label == NEGATIVE, F.lit(NEGATIVE_EMOJI))
        .when(label == POSITIVE, F.lit(POSITIVE_EMOJI))
        .otherwise(F.lit(OTHER_EMOJI))
    )


def color(label: Column) -> Column:
    return (
        F.when(label == NEGATIVE, F.lit(NEGATIVE_COLOR))
        .when(label == POSITIVE, F.lit(POSITIVE_COLOR))
        .otherwise(F.lit(OTHER_COLOR))
    )


def share(count: Column, total: Column) -> Column:
    """Percentage of the total as a double; NULL for a NULL or zero total."""
    return F.when(total != 0, count.cast("double") * F.lit(100.0) / total.cast("double"))


def basis_points(count: Column, total: Column) -> Column:
    """round_half_up(10000 * count / total), computed exactly on integers.

    floor((20000 * count + total) / (2 * total)). NULL when either input is
    NULL or the total is 0.
    """
    c = count.cast("decimal(38,0)")
    t = total.cast("decimal(38,0)")
    num = c * F.lit(20000) + t
    den = t * F.lit(2)
    q = _floor_div_exact(num, den)
    return F.when(count.isNotNull() & total.isNotNull() & (total != 0), q)


def _floor_div_exact(a: Column, b: Column) -> Column:
    """floor(a / b) for decimal(38,0) integers, without rounding error."""
    a_abs, b_abs = F.abs(a), F.abs(b)
    # integer quotient of magnitudes: a_abs - (a_abs % b_abs) is a multiple of b_abs
    mag = ((a_abs - a_abs % b_abs) / b_abs).cast("decimal(38,0)")
    same_sign = (a >= 0) == (b > 0)
    exact = a_abs % b_abs == 0
    return F.when(same_sign, mag).when(exact, -mag).otherwise(-mag - 1)


def percent_text(count: Column, total: Column) -> Column:
    """Share as text with two decimals and ``%``, halves rounded up.

    ``10`` of ``35`` gives ``28.57%``; ``23`` of ``160`` gives ``14.38%``.
    """
    bp = basis_points(count, total)
    mag = F.abs(bp)
    whole = ((mag - mag % 100) / 100).cast("decimal(38,0)").cast("string")
    frac = F.lpad((mag % 100).cast("int").cast("string"), 2, "0")
    sign = F.when(bp < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(bp.isNotNull(), F.concat(sign, whole, F.lit("."), frac, F.lit("%")))


def caption(label_emoji: Column, percent: Column) -> Column:
    return F.when(percent.isNotNull(), F.concat(label_emoji, F.lit(" : "), percent))


def count_payload(label: Column, count: Column) -> Column:
    """The compact message pushed per count: ``{"sentiment":..,"count":..}``."""
    return F.to_json(F.struct(label.alias("sentiment"), count.cast("bigint").alias("count")))
