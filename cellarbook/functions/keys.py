"""Join-key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs), in code point order:
# U+0020 SPACE, U+00A0 NO-BREAK SPACE, U+1680 OGHAM SPACE MARK,
# U+2000..U+200A (EN QUAD .. HAIR SPACE), U+202F NARROW NO-BREAK SPACE,
# U+205F MEDIUM MATHEMATICAL SPACE, U+3000 IDEOGRAPHIC SPACE.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """Text key: cast to string, strip edge space separators, empty -> NULL.

    Tabs, line breaks, inner spaces, case, leading zeros and forms such as
    '123456.0' are kept, so '007' and '7' or 'a' and 'A' stay different.
    """
    trimmed = F.btrim(_col(c).cast("string"), F.lit(SPACE_SEPARATORS))
    return F.nullif(trimmed, F.lit(""))


def priority_rank(c, preferred: str = "product") -> Column:
    """0 when the value is exactly ``preferred``, otherwise 1 (NULL included)."""
    return F.when(_col(c) == F.lit(preferred), F.lit(0)).otherwise(F.lit(1))
