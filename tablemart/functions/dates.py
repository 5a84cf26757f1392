"""Strict ``yyyy-MM-dd`` date parsing.

A sale date counts as valid only when the whole text is four digits, a dash,
two digits, a dash and two digits, and names a real calendar day.  Anything
else (``2024-3-5``, ``15.03.2024``, a leading space, ``2024-02-30``) gives NULL
instead of an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """DATE for a valid ``yyyy-MM-dd`` text, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, ISO_DATE_FORMAT))


def is_iso_date(text: Column | str) -> Column:
    """TRUE when the text is a valid ``yyyy-MM-dd`` calendar date (NULL text is FALSE)."""
    return F.coalesce(parse_iso_date(text).isNotNull(), F.lit(False))
