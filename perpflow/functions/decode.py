"""Decoders for the two wire encodings of the landed records.

Amounts arrive as integer text scaled by 10^18 ("1500000000000000000" is
1.5). Labels arrive as ``0x`` hex of UTF-8 text padded with NUL bytes to
32 bytes. Both are decoded with native expressions so they stay inside
whole-stage codegen; a value that cannot be decoded becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An amount is an optional minus sign and 1 to 38 decimal digits, nothing else.
AMOUNT_PATTERN = r"^-?[0-9]{1,38}\z"
# A label is 0x followed by an even number of hex digits, in either case.
LABEL_PATTERN = r"^0x([0-9a-fA-F]{2})*\z"

# A balance is plain decimal text: an optional minus sign, 1 to 20 digits, and at most 18 more behind a point.
BALANCE_PATTERN = r"^-?[0-9]{1,20}(\.[0-9]{1,18})?\z"

AMOUNT_TYPE = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_amount(c) -> Column:
    """True when the text is a decodable amount; NULL for NULL input."""
    return _col(c).rlike(AMOUNT_PATTERN)


def amount(c, scale: int = 18) -> Column:
    """Integer text divided by 10^scale, exactly, as ``decimal(38, scale)``.

    The exponent form keeps all digits: ``'-1'`` becomes ``-1E-18``.
    Text outside the pattern (junk, spaces, points, NaN, 39+ digits) is NULL.
    """
    c = _col(c)
    return F.when(is_valid_amount(c), F.concat(c, F.lit(f"E-{scale}")).try_cast(f"decimal(38,{scale})"))


def balance(c) -> Column:
    """Unscaled decimal text as ``decimal(38,18)``; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(BALANCE_PATTERN), c.try_cast(AMOUNT_TYPE))


def amount_or_zero(c, scale: int = 18) -> Column:
    """As :func:`amount`, with NULL and invalid text counting 0."""
    return F.coalesce(amount(c, scale), F.lit(0).cast(f"decimal(38,{scale})"))


def is_valid_label(c) -> Column:
    """True when the text is 0x hex of valid UTF-8; NULL for NULL input."""
    c = _col(c)
    return c.rlike(LABEL_PATTERN) & F.is_valid_utf8(F.unhex(F.substring(c, 3, 1 << 30)).cast("string"))


def label(c) -> Column:
    """The bytes after ``0x`` read as UTF-8 with every NUL removed.

    Odd-length or non-hex text and invalid UTF-8 give NULL; all NULs give ''.
    """
    c = _col(c)
    text = F.try_validate_utf8(F.unhex(F.substring(c, 3, 1 << 30)).cast("string"))
    return F.when(c.rlike(LABEL_PATTERN), F.replace(text, F.lit("\u0000"), F.lit("")))


def address(c) -> Column:
    """Addresses compare case-insensitively, so they are stored lower-cased."""
    return F.lower(_col(c))


def encode_label(c) -> Column:
    """Text to its ``0x`` hex label, right-padded with NUL bytes to 32 bytes (for lookups by name)."""
    c = _col(c)
    return F.concat(F.lit("0x"), F.rpad(F.lower(F.hex(F.encode(c, "UTF-8"))), 64, "0"))
