"""Text expressions: whitespace, blank tests, name joining, encodings and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: TAB, LF, VT, FF, CR,
# SPACE, NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD through HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True when the value is '' after stripping; NULL stays NULL."""
    return strip_ws(c) == F.lit("")


def format_and_truncate(first, last, length: int = 100, sep: str = " ") -> Column:
    """``strip(first) + sep + strip(last)[:length]``; a NULL part counts as ''."""
    first_part = F.coalesce(strip_ws(first), F.lit(""))
    last_part = F.coalesce(F.substring(strip_ws(last), 1, length), F.lit(""))
    return F.concat(first_part, F.lit(sep), last_part)


# Spark's names for the encodings a destination may ask for.
_CHARSETS = {
    "utf-16le": "UTF-16LE",
    "utf16le": "UTF-16LE",
    "latin-1": "ISO-8859-1",
    "latin1": "ISO-8859-1",
    "iso-8859-1": "ISO-8859-1",
    "utf-8": "UTF-8",
    "utf8": "UTF-8",
}


def encode_text(c, charset: str = "utf-16le") -> Column:
    """Encode a string column to bytes; NULL stays NULL.

    Characters the charset cannot hold raise an error at run time (Spark's
    ``encode`` reports unmappable characters instead of replacing them).
    """
    name = _CHARSETS.get(charset.lower(), charset)
    return F.encode(_col(c), name)


def sha256_hex(c) -> Column:
    """Lower-case hex SHA-256 of a binary column."""
    return F.sha2(_col(c), 256)


def lenient_int(c) -> Column:
    """Strip, then read an optional sign and ASCII digits as int; anything else is NULL.

    Leading zeros are allowed ('007' is 7); values outside the int range are NULL.
    """
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))
