"""Whitespace handling.

Spark's ``trim`` only removes the ASCII space, while the catalogue and the
text files carry tabs, no-break spaces, em spaces and the file separator
U+001C.  The class below is the set of characters the jobs treat as
white space: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000 (the characters
Python's ``str.split()`` and ``str.strip()`` treat as white space).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class of the white space characters listed above.
WHITESPACE_CLASS = (
    "[\\x{0009}-\\x{000D}\\x{001C}-\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

_EDGES = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_RUNS = f"{WHITESPACE_CLASS}+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (NULL stays NULL)."""
    return F.regexp_replace(col, _EDGES, "")


def blank_to_null(col: Column) -> Column:
    """Turn the empty string into NULL."""
    return F.nullif(col, F.lit(""))


def strip_to_null(col: Column) -> Column:
    """Strip white space at both ends; a value that becomes empty is NULL."""
    return blank_to_null(strip_ws(col))


def split_words(col: Column) -> Column:
    """Array of the maximal runs of non-white-space characters of ``col``.

    A blank line gives an empty array.  Case, accents and punctuation stay
    inside the tokens.
    """
    return F.filter(F.split(strip_ws(col), _RUNS), lambda w: w != "")
