"""Column expressions that type the raw listing text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.  Malformed input gives null instead of
an error (ANSI mode would otherwise fail the job on one bad row).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2024-06-30"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: str | Column) -> Column:
    """A text of digits with an optional sign and decimal part as a double.

    A cast alone would also read 'NaN', 'inf', '12d' and ' 7', and one NaN spoils
    every mean after it.
    """
    c = _col(c)
    return F.when(c.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), c.try_cast("double"))


def parse_money(c: str | Column) -> Column:
    """'$1,234.00' -> 1234.0: drop one leading '$' and every ',', read a number."""
    return plain_number(F.regexp_replace(F.regexp_replace(_col(c), r"^\$", ""), ",", ""))


def parse_date(c: str | Column) -> Column:
    """A strict YYYY-MM-DD text as a date; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_flag(c: str | Column) -> Column:
    """'t' -> true, 'f' -> false, anything else (null, other case) -> null."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def flag_is_true(c: str | Column) -> Column:
    """True only for exactly 't'; null and everything else are false."""
    return _col(c).eqNullSafe("t")


def as_of_date(as_of: str | _dt.date) -> Column:
    return F.lit(str(as_of)).cast("date")


def tenure_years(since: str | Column, as_of: str | _dt.date = DEFAULT_AS_OF) -> Column:
    """Whole years from ``since`` to ``as_of``: floor(days / 365).

    Floor, not truncation, so a start date after ``as_of`` gives -1, not 0.
    """
    days = F.datediff(as_of_date(as_of), _col(since))
    return F.floor(days / F.lit(365.0)).cast("int")


def capacity(beds="beds", bedrooms="bedrooms", accommodates="accommodates") -> Column:
    """beds + bedrooms + accommodates; null when any is null."""
    return (_col(beds) + _col(bedrooms) + _col(accommodates)).cast("double")


def nightly_price(price: Column, minimum_nights="minimum_nights") -> Column:
    """price / minimum_nights; null for a null price or a null or zero divisor."""
    return F.try_divide(price, _col(minimum_nights).cast("double"))


def review_count(number_of_reviews="number_of_reviews",
                 reviews_per_month="reviews_per_month") -> Column:
    """number_of_reviews + 12 * reviews_per_month (null if either is null)."""
    return _col(number_of_reviews) + F.lit(12.0) * _col(reviews_per_month)

