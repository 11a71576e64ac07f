"""URL expressions: canonical posting links, posting numbers and search URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, strip


def canonical_url(c: str | Column) -> Column:
    """Text before the first '?', stripped; NULL for NULL or blank input.

    Scheme, case, trailing slash and a fragment without a '?' before it all stay
    significant, so two links are the same posting only when this text is equal.
    An input that starts with '?' gives '', which link sets drop.
    """
    c = col(c)
    return F.when(strip(c) == F.lit(""), F.lit(None).cast("string")).otherwise(
        strip(F.substring_index(c, "?", 1))
    )


def posting_number(c: str | Column) -> Column:
    """Decimal digits right after the first '/vacancy/' that a digit follows, as text."""
    c = col(c)
    pattern = r"/vacancy/(\p{Nd}+)"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def form_encode(c: str | Column) -> Column:
    """application/x-www-form-urlencoded text of the UTF-8 bytes (space becomes '+')."""
    return F.url_encode(col(c))
