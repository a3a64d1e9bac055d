"""Text expressions: case- and accent-blind comparison, word tokens, names.

The shop compares names, emails and search terms the way a case- and
accent-insensitive database collation does.  Spark 4 offers the ICU collation
``UNICODE_CI_AI`` for that; ``contains``, ``startswith``, ``=`` and grouping
all honour it, so no string is rewritten by hand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive ICU collation used for every "ignore case and
# accents" comparison in the shop.
FOLDED = "UNICODE_CI_AI"

# A word is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"

# Words shorter than this are not indexed.
MIN_TOKEN_LENGTH = 3


def fold(col: Column | str) -> Column:
    """The column under the case- and accent-blind collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, FOLDED)


def folded_contains(col: Column | str, term: str) -> Column:
    """True when ``term`` occurs anywhere in ``col``, ignoring case and accents.

    The term is literal text: ``%`` and ``_`` have no special meaning.
    NULL stays NULL, so a filter drops it.
    """
    return fold(col).contains(F.lit(term))


def folded_startswith(col: Column | str, term: str) -> Column:
    """True when ``col`` begins with ``term``, ignoring case and accents."""
    return fold(col).startswith(F.lit(term))


def folded_equals(col: Column | str, value: str) -> Column:
    """Equality that ignores case and accents but not spaces."""
    return fold(col) == F.lit(value)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first last``; NULL when either part is NULL (``concat`` semantics)."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def tokens(col: Column | str) -> Column:
    """Lower-cased words of at least three characters, accents kept.

    Words are cut before they are lower-cased: some capitals become a letter
    and a combining mark, which would end the word.

    A NULL text has no words (an empty array).
    """
    col = F.col(col) if isinstance(col, str) else col
    words = F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)
    long_enough = F.filter(
        F.coalesce(words, F.array().cast("array<string>")),
        lambda w: F.char_length(w) >= MIN_TOKEN_LENGTH,
    )
    return F.transform(long_enough, F.lower)
