"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators that trimming removes: U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and newlines are not among them.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def unicode_trim(col) -> Column:
    """Strip Unicode space separators from both ends; tabs, newlines and case stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_SPACES))


def canonical_vin(col="vin") -> Column:
    """A vehicle id as analysts write it: space-trimmed and upper-cased."""
    return F.upper(unicode_trim(col))
