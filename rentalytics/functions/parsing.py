"""Parsing expressions for the raw text forms a scrape delivers.

All of them are null-safe and never raise under ANSI mode: they use
``try_cast`` and ``try_to_date`` so that bad input gives NULL (or false for
flags) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_exactly(c: ColumnOrName, true_value: str = "t") -> Column:
    """True only when the text equals ``true_value`` exactly; anything else,
    NULL included, is false.  The result is never NULL."""
    return _col(c).eqNullSafe(F.lit(true_value))


def digits_to_int(c: ColumnOrName) -> Column:
    """The integer spelled by all ASCII digits of the text, every other
    character deleted.  ``$1,250.00`` gives 125000, so two-decimal prices
    become cents.  NULL, digit-free text and values above 2147483647 give
    NULL."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return digits.try_cast("int")


def strict_iso_date(c: ColumnOrName) -> Column:
    """DATE of text written exactly as ``yyyy-MM-dd`` (four-digit year,
    two-digit month and day); any other form, or an impossible day such as
    ``2021-02-30``, gives NULL."""
    text = _col(c)
    well_formed = (F.length(text) == 10) & text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    # Once the form is checked, a plain cast parses it (about twice as fast
    # as a pattern-based parse) and gives NULL for impossible days.
    return F.when(well_formed, text.try_cast("date"))
