"""Join keys: five-digit ZIP text and integer county codes.

ZIPs arrive as free text in provider deliveries and as integers (leading zeros
lost) in the income and crosswalk tables.  Both are brought to one text key,
``zip5``, so no join ever compares text with numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"^\s+|\s+$"
_ZIP_PLUS4_HYPHEN = r"^[0-9]{5}-[0-9]{4}$"
_DIGITS_1_5 = r"^[0-9]{1,5}$"
_DIGITS_6_9 = r"^[0-9]{6,9}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def zip5_of_text(c: Column | str) -> Column:
    """Normalise raw ZIP text to five digits, or null.

    Outer white space is removed and ``NNNNN-NNNN`` loses its hyphen.  One to
    five digits are a ZIP whose leading zeros were lost: left-pad to 5.  Six
    to nine digits are a ZIP+4 that lost leading zeros: left-pad to 9.  The
    first five characters are the ZIP.  Anything else (foreign postcodes,
    empty text) gives null.
    """
    t = _trimmed(c)
    t = F.when(t.rlike(_ZIP_PLUS4_HYPHEN), F.regexp_replace(t, "-", "")).otherwise(t)
    return (F.when(t.rlike(_DIGITS_1_5), F.lpad(t, 5, "0"))
             .when(t.rlike(_DIGITS_6_9), F.substring(F.lpad(t, 9, "0"), 1, 5)))


def zip_form(c: Column | str) -> Column:
    """Classify raw ZIP text: null, five, nine, hyphen, short or other."""
    t = _trimmed(c)
    return (F.when(_col(c).isNull(), F.lit("null"))
             .when(t.rlike(r"^[0-9]{5}$"), F.lit("five"))
             .when(t.rlike(r"^[0-9]{9}$"), F.lit("nine"))
             .when(t.rlike(_ZIP_PLUS4_HYPHEN), F.lit("hyphen"))
             .when(t.rlike(r"^([0-9]{1,4}|[0-9]{6,8})$"), F.lit("short"))
             .otherwise(F.lit("other")))


def zip5_of_int(c: Column | str) -> Column:
    """Integer ZIP (0-99999) as zero-padded five-character text, else null."""
    z = _col(c)
    return F.when((z >= 0) & (z <= 99999), F.lpad(z.cast("string"), 5, "0"))


def state_code_of(fips: Column | str) -> Column:
    """State part of a county FIPS code (state * 1000 + county)."""
    return F.floor(_col(fips) / 1000).cast("int")


def county_code_of(fips: Column | str) -> Column:
    """County part of a county FIPS code, as an integer (6037 gives 37)."""
    return F.pmod(_col(fips), F.lit(1000)).cast("int")
