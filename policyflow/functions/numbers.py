"""Number expressions: strict and lenient reading of ids and amounts, rounding.

Each reader guards the text with a regular expression that states exactly
what it accepts and only then casts, so results do not depend on the
session's ANSI setting and junk never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyflow.functions.text import trim_space

_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DIGITS_US = r"\d(_?\d)*"
_PY_FLOAT = (r"[+-]?((" + _DIGITS_US + r")(\.(" + _DIGITS_US + r")?)?|\.(" + _DIGITS_US + r"))"
             r"([eE][+-]?" + _DIGITS_US + r")?")


def parse_id(c: Column) -> Column:
    """Int where the trimmed text is a whole number (optional sign), else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def parse_id_csv(c: Column) -> Column:
    """Int where the CSV field is signed or unsigned digits with no spaces, else NULL."""
    return F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast("int"))


def _special_value(t: Column) -> Column:
    """NaN or a signed infinity for nan/inf/infinity text in any case and sign."""
    low = F.lower(t)
    return (F.when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
            .when(low.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
            .when(low.rlike(r"^\+?inf(inity)?$"), F.lit(float("inf"))))


def parse_amount(c: Column) -> Column:
    """Double where the trimmed text is a decimal or scientific number, or
    nan, inf or infinity in any case and sign; NULL otherwise."""
    t = trim_space(c)
    return F.when(t.rlike("^" + _DECIMAL + "$"), t.try_cast("double")).otherwise(_special_value(t))


def parse_amount_csv(c: Column) -> Column:
    """Double where the CSV field, spaces aside, is a decimal or scientific
    number or exactly NaN; NULL otherwise."""
    t = F.regexp_replace(c, r"^ +| +$", "")
    ok = t.rlike("^" + _DECIMAL + "$") | (t == F.lit("NaN"))
    return F.when(ok, t.try_cast("double"))


def parse_number_or_zero(c: Column) -> Column:
    """Lenient reading used by the event publisher: strip white space; a
    decimal or scientific number (single underscores allowed between digits)
    or nan/inf/infinity in any case and sign gives its value; NULL, blank and
    anything else give 0.0. Never NULL."""
    t = trim_space(c)
    value = (F.when(t.rlike("^" + _PY_FLOAT + "$"), F.regexp_replace(t, "_", "").try_cast("double"))
             .otherwise(_special_value(t)))
    return F.coalesce(value, F.lit(0.0))


def round_amount(c: Column, scale: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form (1.005 -> 1.01)."""
    return F.round(c, scale)


def zero_to_null(c: Column) -> Column:
    """Treat a zero of either sign as unknown; NaN stays NaN."""
    return F.when(c != F.lit(0.0), c).when(F.isnan(c), c)
