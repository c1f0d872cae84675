"""Text expressions: trimming, name repair and payment-method labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the advanced profile keeps in names: ASCII plus these Spanish letters.
SPANISH_LETTERS = "ñÑáéíóúÁÉÍÓÚ"
FOREIGN_CHAR_PATTERN = "[^\\x{0000}-\\x{007F}" + SPANISH_LETTERS + "]"

# Two mis-decodings of "Ñ" that the basic profile repairs in client names: the
# UTF-8 bytes of Ñ decoded twice, once through Windows-1252 and once through
# Latin-1.
MOJIBAKE_N_TILDE = [
    "Ãƒâ€˜",
    "Ã\u0083â\u0080\u0098",
]

CARD_TOKEN = "CREDITO"
CARD_LABEL = "TARJETA_CREDITO"


# White space removed around ids and amounts: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def strip_foreign_chars(c: Column) -> Column:
    """Delete every character outside ASCII and the Spanish letters kept.

    Deletion, not repair: "GÜIZA" becomes "GIZA", and names differing only
    in deleted characters merge.
    """
    return F.regexp_replace(c, FOREIGN_CHAR_PATTERN, "")


def repair_mojibake(c: Column) -> Column:
    """Replace the doubly mis-decoded forms of Ñ with Ñ."""
    out = c
    for bad in MOJIBAKE_N_TILDE:
        out = F.replace(out, F.lit(bad), F.lit("Ñ"))
    return out


def normalize_payment_method(c: Column, token: str = CARD_TOKEN, label: str = CARD_LABEL) -> Column:
    """Relabel any method containing ``token`` (case and accents counting); NULL stays NULL."""
    return F.when(c.contains(token), F.lit(label)).otherwise(c)
