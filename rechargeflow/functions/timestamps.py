"""Compact 17-digit times, ``yyyyMMddHHmmssSSS``, read as UTC wall-clock time.

Request ids start with such a time and the end-time fields hold one. Spark's
datetime patterns cannot parse the 17 digits run together, so a ``.`` is put
before the milliseconds and an explicit ``Z`` offset after them: the text is
then parsed with ``yyyyMMddHHmmss.SSSX``, which makes the result independent
of the session time zone. Spark's strict resolver returns NULL (through
``try_to_timestamp``) for impossible dates such as month 13 or 30 February,
hours above 23 and minutes or seconds above 59. The first 17 characters must
all be digits (the pattern alone would accept 16), and year 0000, which has
no calendar date, is refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEVENTEEN_DIGITS = r"^[0-9]{17}"
_PATTERN = "yyyyMMddHHmmss.SSSX"


def compact_timestamp(text: Column) -> Column:
    """Timestamp of the first 17 digits, or NULL when they are not a valid time."""
    plausible = text.rlike(_SEVENTEEN_DIGITS) & (F.substring(text, 1, 4) != F.lit("0000"))
    zoned = F.concat(F.substring(text, 1, 14), F.lit("."), F.substring(text, 15, 3), F.lit("Z"))
    return F.when(plausible, F.try_to_timestamp(zoned, F.lit(_PATTERN)))


def is_compact_timestamp(text: Column) -> Column:
    """True when the first 17 characters are a valid compact time; never null."""
    return compact_timestamp(text).isNotNull()
