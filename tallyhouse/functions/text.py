"""Text cleaning for raw export values.

Exports pad text with several kinds of space and leave blanks where a value is
missing. The warehouse strips the Unicode space separators below (not tabs or
newlines, which stay part of the value) and replaces a blank or NULL result by a
default, so every dimension attribute has a printable value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from both ends of text values: space, no-break space,
# ogham space mark, en quad to hair space (U+2000-U+200A), narrow no-break space,
# medium mathematical space and ideographic space.
SPACE_CHARACTERS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Lower-casing follows Unicode simple case mapping, where the dotted capital I
# lowers to a plain "i" rather than "i" plus a combining dot.
_LOWER_FIXUPS_FROM = "\u0130"
_LOWER_FIXUPS_TO = "i"


def _as_column(col: Column | str) -> Column:
    # F.expr resolves a quoted name in fewer JVM round trips than F.col.
    return F.expr(f"`{col}`") if isinstance(col, str) else col


def clean_text(col: Column | str, default: str) -> Column:
    """Trim the space characters from both ends; a NULL or empty result gives ``default``."""
    trimmed = F.btrim(_as_column(col), F.lit(SPACE_CHARACTERS))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(default))


def unicode_lower(col: Column | str) -> Column:
    """Lower-case a string the way the warehouse compares codes (dotted I gives i)."""
    return F.lower(F.translate(_as_column(col), _LOWER_FIXUPS_FROM, _LOWER_FIXUPS_TO))


def clean_code(col: Column | str, default: str) -> Column:
    """``clean_text`` followed by lower-casing; used for e-mails and statuses."""
    return unicode_lower(clean_text(col, default))
