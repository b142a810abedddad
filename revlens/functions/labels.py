"""Label and numeric-feature expressions derived from review columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment(stars: str | Column = "star_rating") -> Column:
    """4 stars or more is positive, 2 or less negative, anything else neutral (null too)."""
    s = _col(stars)
    return F.when(s >= 4, F.lit(POSITIVE)).when(s <= 2, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL))


def is_trainable(body: str | Column = "review_body", stars: str | Column = "star_rating") -> Column:
    """A row can train a model when it has a non-empty body and a rating.

    A body of spaces or the text NA is kept: only null and the empty string go.
    """
    b = _col(body)
    return b.isNotNull() & (b != F.lit("")) & _col(stars).isNotNull()


def binary_label(stars: str | Column = "star_rating") -> Column:
    """1.0 for a positive rating, 0.0 for a negative one, null for neutral."""
    s = _col(stars)
    return F.when(s >= 4, F.lit(1.0)).when(s <= 2, F.lit(0.0))


def helpfulness_ratio(
    helpful: str | Column = "helpful_votes", total: str | Column = "total_votes"
) -> Column:
    """helpful / total when total is above 0, else 0.0; a null numerator also gives 0.0.

    The ratio is not capped at 1, since later crawls can report more helpful
    votes than total votes.
    """
    h = _col(helpful).cast("double")
    t = _col(total)
    return F.when(t > 0, F.coalesce(h / t.cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))


def is_verified(flag: str | Column = "verified_purchase") -> Column:
    """1.0 for exactly 'Y' (case matters), 0.0 for anything else, null included."""
    return _col(flag).eqNullSafe(F.lit("Y")).cast("double")


def title_first(name: str | Column) -> Column:
    """First letter upper-case, the rest lower-case: 'POSITIVE' -> 'Positive'."""
    n = _col(name)
    return F.concat(F.upper(F.substring(n, 1, 1)), F.lower(F.substring(n, 2, 1 << 30)))


def display_class(index: str | Column, names: Column | None = None) -> Column:
    """Readable name of a class index.

    Without a name list (binary models) 0 is Negative and 1 is Positive. With a
    name list, index i names entry i in title form; a null list names the index
    by its decimal text, such as 0.0. Nulls and indices without a name give null.
    """
    i = _col(index)
    if names is None:
        return F.when(i == 0.0, F.lit("Negative")).when(i == 1.0, F.lit("Positive"))
    whole = (i == F.floor(i)) & (i >= 0)
    picked = F.when(whole, F.get(names, i.cast("int")))
    return F.when(names.isNull(), i.cast("string")).otherwise(title_first(picked))
