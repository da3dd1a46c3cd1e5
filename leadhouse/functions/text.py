"""Normalisation of manually entered text."""

from __future__ import annotations

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters. The highest code point is the ideographic space, U+3000.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
SPACE_CLASS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
PHONE_DIGITS = 10


def phrase(column: str) -> Column:
    """Lowercase the text and trim leading and trailing Unicode whitespace."""
    return F.btrim(F.lower(column), F.lit(WHITE_SPACE))


def normalise_text(column: str) -> Column:
    """Lowercase and trim a name or address, and collapse repeated spaces. Return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(column), " {2,}", " ")), F.lit(""))


def normalise_characters(text: Column | str) -> Column:
    """Map Arabic-Indic digits, alef variants, en and em dashes and full-width characters to canonical forms."""
    full_width_codes = range(0xFF01, 0xFF5F)
    variants = ARABIC_INDIC_DIGITS + "أإآ" + "–—" + "".join(map(chr, full_width_codes))
    replacements = (
        digits + "ااا" + "--" + "".join(chr(code - 0xFEE0) for code in full_width_codes)
    )
    return F.translate(text, variants, replacements)


def phone_key(column: str) -> Column:
    """Extract the last ten digits of a phone number in any format, or null if they are incomplete or all zeros."""
    digits_only = F.regexp_replace(
        F.translate(column, ARABIC_INDIC_DIGITS, digits), "[^0-9]+", ""
    )
    return F.regexp_substr(
        digits_only, F.lit(rf"(?!0{{{PHONE_DIGITS}}})[0-9]{{{PHONE_DIGITS}}}\z")
    )
