"""String normalization shared by decoding and scope handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true: ASCII tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators, space, next line, no-break space, Ogham space, the eleven
# spaces U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_string(col: Column) -> Column:
    """Strip leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(col, F.lit(WHITESPACE))
