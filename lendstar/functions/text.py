"""Text clean-up expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of names and cities: the characters that
# Python's str.isspace() accepts -- ASCII tab, newline, vertical tab, form feed,
# carriage return, the file/group/record/unit separators U+001C..U+001F, space,
# NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Removes leading and trailing white space; inner spacing and NULL stay."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def capitalize(c) -> Column:
    """First character upper-cased, all others lower-cased ('new CAIRO' -> 'New cairo').

    A letter whose capital is two letters (a sharp s) stays as it is, so
    capitalizing twice equals capitalizing once.
    """
    c = _col(c)
    first = F.substring(c, 1, 1)
    return F.concat(F.when(F.length(F.upper(first)) > 1, first).otherwise(F.upper(first)),
                    F.lower(F.substr(c, F.lit(2))))


def normalize_label(c, missing: str = "Unknown") -> Column:
    """Strips and capitalizes a label; NULL and any casing of 'none' become ``missing``."""
    s = strip(c)
    return F.when(s.isNull() | (F.lower(s) == "none"), F.lit(missing)).otherwise(capitalize(s))


def repair_text(c, old: str = "ERR", new: str = "00") -> Column:
    """Replaces every exact, case-sensitive occurrence of ``old``; NULL stays."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def normalize_method(c, missing: str = "unknown") -> Column:
    """Payment method key: stripped and lower-cased, NULL as ``missing``."""
    return F.coalesce(F.lower(strip(c)), F.lit(missing))
