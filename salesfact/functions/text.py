"""Text comparisons with the ERP database's matching rules.

The ERP compares text ignoring case, accents and trailing spaces.  Spark's
``UNICODE_CI_AI_RTRIM`` collation gives exactly that, evaluated inside
whole-stage code generation, so no Python runs per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with an accent, and the letters they are without it.
_ACCENTED = {c: bare for c, bare in ((chr(n), unicodedata.normalize("NFD", chr(n))[0]) for n in range(0xC0, 0x250))
             if c != bare}

LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"


def loosely(col: Column) -> Column:
    """The column under the case-, accent- and trailing-space-insensitive collation."""
    return F.collate(col, LOOSE_COLLATION)


def loose_equals(col: Column, text: str) -> Column:
    """``col = text`` ignoring case, accents and trailing spaces; NULL stays NULL."""
    return loosely(col) == F.lit(text)


def is_blank(col: Column) -> Column:
    """True for NULL, empty or all-space text."""
    return col.isNull() | (F.rtrim(col) == F.lit(""))


def bare_letters(text: Column) -> Column:
    """Text in lower case without accents and white space."""
    plain = F.translate(F.lower(text), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.regexp_replace(F.lower(plain), r"(?U)[\p{M}\s]", "")
