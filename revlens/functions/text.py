"""Text measures of a review body.

Training counts words as the pieces between single spaces; profiling and
free-text scoring count runs of non-whitespace characters. Both are kept,
under distinct names, because a model sees whichever rule it was fed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_length(text: str | Column = "review_body") -> Column:
    """Characters (code points, not bytes); a null body has length 0."""
    return F.length(F.coalesce(_col(text), F.lit("")))


def space_word_count(text: str | Column = "review_body") -> Column:
    """Pieces when split at every single space, empty pieces included; null for a null body."""
    t = _col(text)
    return F.when(t.isNotNull(), F.size(F.split(t, " ", -1)))


def whitespace_word_count(text: str | Column = "review_body") -> Column:
    """Maximal runs of non-whitespace, any Unicode white space separating; 0 for null."""
    return F.regexp_count(F.coalesce(_col(text), F.lit("")), F.lit(r"(?U)\S+"))
